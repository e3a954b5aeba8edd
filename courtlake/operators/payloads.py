"""Header-and-rows payloads: values positioned by a header list, decoded into named columns.

Feeds deliver tables as ``headers`` (field names) plus rows of values, either inside a
result-set list (``resultSets[0].headers`` / ``.rowSet``) or as a flat ``headers`` / ``data``
pair.  The decoder finds each wanted field's position once per payload, then explodes the rows
keeping each row's 1-based position, so payloads with different header orders decode alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_result_set(col: str = "resultSets") -> tuple[Column, Column]:
    """(headers, rows) of the first element of a result-set list (null when absent)."""
    first = F.get(F.col(col), 0)
    return first["headers"], first["rowSet"]


def flat_envelope(headers: str = "headers", rows: str = "data") -> tuple[Column, Column]:
    """(headers, rows) of a flat envelope."""
    return F.col(headers), F.col(rows)


def decode_rows(df: DataFrame, headers: Column, rows: Column, fields: Sequence[str],
                keep: Sequence[str], aliases: dict | None = None, min_length_only: bool = False) -> DataFrame:
    """One row per payload row: ``keep`` columns, ``row_ord`` and each field by header name.

    Rows whose length differs from the header count are skipped (with ``min_length_only``,
    only shorter rows are).  A field missing from the headers decodes as null.
    """
    aliases = aliases or {}
    with_pos = df.select(
        *keep, headers.alias("_h"),
        *[F.array_position(headers, name).cast("int").alias(f"_p_{i}") for i, name in enumerate(fields)],
        F.posexplode(rows).alias("_i", "_row"))
    n, size = F.size("_h"), F.size("_row")
    ok = (size >= n) if min_length_only else (size == n)
    return with_pos.filter(ok).select(
        *keep, (F.col("_i") + 1).cast("int").alias("row_ord"),
        *[F.when(F.col(f"_p_{i}") > 0, F.element_at("_row", F.col(f"_p_{i}"))).alias(aliases.get(name, name))
          for i, name in enumerate(fields)])
