"""Hashes of the words of many texts at once, for use inside tasks."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mix(hashes: np.ndarray) -> np.ndarray:
    """``hashes`` spread evenly over 64 bits."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(29))


def word_codes(texts: pa.Array, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A number for each word of ``texts``, where each text's words end, and the words by number.

    Words are what ASCII white space separates.  ``fold_case`` lower-cases A to Z first.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts) if fold_case else texts)
    words = pc.dictionary_encode(split.flatten())
    distinct = words.dictionary.to_numpy(zero_copy_only=False)
    codes = words.indices.to_numpy(zero_copy_only=False)
    ends = np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64))
    blank = distinct == ""
    if blank.any():  # left by white space at a text's ends
        real = ~blank[codes]
        ends = np.append(0, np.cumsum(real))[ends]
        codes = codes[real]
    return codes, ends, distinct


def word_hashes(texts: pa.Array, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word of ``texts``, and where each text's words end."""
    codes, ends, distinct = word_codes(texts, fold_case)
    return pd.util.hash_array(distinct.astype(object), categorize=False)[codes], ends


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` consecutive words."""
    total = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for at in range(size):
        total = total * FACTOR + words[at:at + len(total)]
    return mix(total)
