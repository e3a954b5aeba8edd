"""Pack tokenized documents into sequences of a fixed length.

Documents are tokenized in tasks and cut only where they are longer than a sequence.  The pieces
are spread over groups of a fixed mean size, and each group is packed in one pass by best fit: the
open sequences sit in a bitset keyed by their free space, so the tightest one that still fits is
found in one step.  A group keeps a fixed number of sequences open; beyond it the fullest closes.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlake.llm.tables import table, text_or_empty

SEQUENCE_TOKENS = 4096
END_ID = 1
#: Pieces that are packed together on average, and sequences held open at a time.
GROUP_PIECES = 8_192
OPEN_SEQUENCES = 4_096
TOKENIZER_FILE = "word_bpe_49k.json"
#: How that tokenizer marks a word's end and cuts a word into parts, for plain words.
WORD_END = "</w>"
PLAIN_WORD = r"^[!-~\x{C0}-\x{24F}]+$"
WORD_PARTS = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[^\W\d_]+|\d|(?:[^\w\n]|_)+")


class WordTokenizer:
    """Token ids of whole texts for a byte-pair tokenizer that never joins words across white space.

    The distinct words of a block of texts are tokenized once.  Words of Latin letters, digits and
    ASCII signs take a fast path: the same vocabulary as byte ranks, with a zero byte as the mark
    of a word's end, encodes all of them in one call.  Other words go to the tokenizer itself.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tiktoken
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel
        self.tokenizer = Tokenizer.from_file(path)
        byte_of = {ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(n))[0][0][-1]: raw[-1]
                   for n in range(0x800) for raw in [chr(n).encode()]}
        byte_of |= {ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(n))[0][0][0]: raw[0]
                    for n in (*range(0x80, 0x800, 64), *range(0x800, 0x10000, 4096), *range(0x10000, 0x110000, 0x40000))
                    if not 0xD800 <= n < 0xE000 for raw in [chr(n).encode()]}
        ranks: dict[bytes, int] = {}
        for token, number in self.tokenizer.get_vocab(with_added_tokens=False).items():
            stem = token.removesuffix(WORD_END)
            if all(char in byte_of for char in stem):
                ranks[bytes(byte_of[char] for char in stem) + b"\0" * (stem != token)] = number
        for n in range(256):  # bytes that no text has still need a rank
            ranks.setdefault(bytes([n]), 1_000_000 + n)
        self.line = ranks[b"\n"]
        self.fast = tiktoken.Encoding("words", pat_str=r"[^\x00\n]+\x00|\n", mergeable_ranks=ranks, special_tokens={})

    def ids_of(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids of ``words`` in one array, and where each word's ids start and how many they are."""
        plain = pc.and_(pc.match_substring_regex(words, PLAIN_WORD), pc.invert(pc.match_substring(words, "<|")))
        here = plain.to_numpy(zero_copy_only=False)
        starts, lengths = np.zeros((2, len(words)), np.int64)
        lines = "\n".join(words.filter(plain).to_numpy(zero_copy_only=False)).lower() + "\n"
        pool = self.fast.encode_to_numpy(WORD_PARTS.sub("\\g<0>\0", lines)).astype("<u4")
        ends = np.flatnonzero(pool == self.line)[:int(here.sum())]
        starts[here] = np.append(0, ends[:-1] + 1)[:len(ends)]
        lengths[here] = ends - starts[here]
        others = [encoded.ids for encoded in self.tokenizer.encode_batch_fast(
            words.filter(pc.invert(plain)).to_pylist(), add_special_tokens=False)]
        lengths[~here] = [len(ids) for ids in others]
        starts[~here] = len(pool) + np.cumsum(lengths[~here]) - lengths[~here]
        return np.concatenate([pool, *(np.array(ids, "<u4") for ids in others)]), starts, lengths

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, in order."""
        split = pc.ascii_split_whitespace(texts)
        words = pc.dictionary_encode(split.flatten())
        pool, starts, lengths = self.ids_of(words.dictionary.filter(pc.not_equal(words.dictionary, "")))
        empty = pc.index(words.dictionary, "").as_py()
        if empty >= 0:
            starts, lengths = np.insert(starts, empty, 0), np.insert(lengths, empty, 0)
        codes = words.indices.to_numpy(zero_copy_only=False)
        ends = np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))
        begin = 0
        for end in ends:
            here = codes[begin:end]
            counts = lengths[here]
            shift = np.repeat(starts[here] - (np.cumsum(counts) - counts), counts)
            yield pool[shift + np.arange(len(shift))]
            begin = end


@functools.cache
def tokenizer_at(path: str) -> WordTokenizer:
    """One tokenizer per file and worker process, kept for the tasks that follow."""
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE_TOKENS,
                 end_id: int = END_ID) -> DataFrame:
    """The pieces of each document: doc_id, piece, start, length and ids.

    ``ids`` holds little-endian unsigned 32-bit token ids.  Every document ends with ``end_id``, so
    null and empty texts give one piece with that id alone.  Only documents longer than ``length``
    are cut.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                        ("length", pa.int64()), ("ids", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_at(tokenizer_path)
        for whole in batches:
            for first in range(0, whole.num_rows, 1_000):
                batch = whole.slice(first, 1_000)
                rows: list[tuple] = []
                for doc_id, ids in zip(batch.column(0).to_pylist(), tokenizer.encode(batch.column(1))):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    rows += [(doc_id, at // length, at, len(part := ids[at:at + length]), part.tobytes())
                             for at in range(0, len(ids), length)]
                yield pa.record_batch([pa.array(column, kind.type) for column, kind in
                                       zip(zip(*rows), schema)], schema=schema)

    return (docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
            .mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary"))


class OpenSequences:
    """Best fit over a fixed number of open sequences, found through a bitset of free spaces."""

    def __init__(self, length: int, limit: int):
        self.length, self.limit = length, limit
        self.by_free: list[list[int]] = [[] for _ in range(length + 1)]
        self.free_bits = 0
        self.count = self.made = 0

    def take(self, free: int) -> int:
        number = self.by_free[free].pop()
        if not self.by_free[free]:
            self.free_bits ^= 1 << free
        self.count -= 1
        return number

    def place(self, size: int) -> tuple[int, int]:
        """The sequence that takes ``size`` more tokens, and where in it they start."""
        fitting = self.free_bits >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            number = self.take(free)
        else:
            if self.count == self.limit:
                self.take((self.free_bits & -self.free_bits).bit_length() - 1)
            free, number = self.length, self.made
            self.made += 1
        if left := free - size:
            self.by_free[left].append(number)
            self.free_bits |= 1 << left
            self.count += 1
        return number, self.length - free


def pack(pieces: DataFrame, groups: int, length: int = SEQUENCE_TOKENS,
         open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` that each one gets.

    The pieces of a group arrive from the longest to the shortest.  Their group depends on doc_id
    and piece alone, so a task that runs again packs the same sequences.
    """
    schema = pieces.drop("sequence_id", "offset").schema.add("sequence_id", "long").add("offset", "long")

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, sequences = None, OpenSequences(length, open_sequences)
        for batch in batches:
            placed = []
            for at, size in zip(batch.column("pack_group").to_pylist(), batch.column("length").to_pylist()):
                if at != group:
                    group, sequences = at, OpenSequences(length, open_sequences)
                number, offset = sequences.place(size)
                placed.append(((group << 32) + number, offset))
            numbers, offsets = zip(*placed) if placed else ((), ())
            kept = [name for name in batch.schema.names if name != "pack_group"]
            yield pa.RecordBatch.from_arrays(
                [batch.column(name) for name in kept] + [pa.array(numbers, pa.int64()), pa.array(offsets, pa.int64())],
                names=[*kept, "sequence_id", "offset"])

    return (pieces.drop("sequence_id", "offset")
            .withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
            .repartition("pack_group")
            .sortWithinPartitions("pack_group", F.desc("length"), "doc_id", "piece")
            .mapInArrow(fill, schema))


def pack_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and pack them; one row per piece with its token ids."""
    groups = -(-docs.count() // GROUP_PIECES) or 1
    return pack(token_pieces(docs, tokenizer_path), groups)


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: sequence_id, its token ids and the documents in it."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (packed.groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id", F.expr("aggregate(parts, X'', (all, x) -> all || x.ids)").alias("ids"),
                    F.col("parts.doc_id").alias("doc_ids")))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document goes when the corpus is packed into training sequences."""
    packed = pack_documents(table(spark, folder, "documents"), default_tokenizer())
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "sequence_id", "offset")
