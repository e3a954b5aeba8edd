"""Documents whose word shingles overlap by three quarters or more, and the groups they form.

A document's shingle hashes are dealt over the parts of a sketch by their value and combined with XOR in
each part.  Each shingle that only one of two documents has changes one part at most, so the number of
parts that differ is a lower bound of the symmetric difference.  Similar documents of sizes a and b differ in
at most (a + b) / 7 shingles, which is a / 3 or less.  All but that many parts therefore agree, and by the
pigeonhole principle any a / 3 + 1 of them contain one that does.  Each document is looked up by its rarest parts,
within a band of sizes; pairs that meet are verified on their whole shingle sets.  In bands of large sets, the
sketch covers the shingles in a fixed fraction of the hash space, with wider bounds.

Documents with equal sets count as one.  Links are sought first between each document and the central ones of its
parts: those with the fewest shingles of their own, which are nearest to all others.  Then only documents that are
still in different groups are compared, so a group of thousands of near copies never becomes all its pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtlake.llm.components import connected_components
from courtlake.llm.tables import table, text_or_empty, written
from courtlake.llm.words import mix, window_hashes, word_hashes

SHINGLE_WORDS = 5
#: Shingles with the smallest hashes that tell whether a document can have a similar one at all, and how many
#: of them others must share.  A similar document shares each with a chance of 0.75 or more; that fewer than 8
#: of 32 are shared has a chance below 1e-8.  Where only one of two similar sets exceeds 32 shingles, they share
#: 22 or more in any case.
SAMPLED, SHARED = 32, 8
#: Each band spans this many steps of 4 / 3 in size, and one more that it shares with the next band.
BAND_STEPS = 3
#: Parts of the sketch in bands of small sets.  In other bands it has half as many parts as the largest set has shingles.
SMALL_PARTS, SMALL_SET = 65536, 256
#: Small sets hardly ever share a part by chance, so a shingle of one document alone changes a part of that document only.
#: Two similar ones have more than this many parts in which that fails with a chance below 1e-7.
SHARED_BY_CHANCE = 4
#: Shingles that the smallest set of a sampled band keeps on average, at least.  Two similar samples differ in
#: a seventh of their joint size on average, and in over two ninths with a chance below 1e-7.
SAMPLE_LEAST = 256
#: Bits of the whole-set sketch that candidate pairs must pass before their shingles are fetched.
PARITY_BITS = 1024
#: Turns in which each document is first compared with its likeliest partners, and how many these are.
TURNS, LEADERS = 2, 2
#: Documents of a part that share one central document, on average.
CIRCLE = 64
#: Bits of the map that tells which texts can be needed again (8 MB, whatever the number of texts).
MAP_BITS = 1 << 26


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; shorter texts are one shingle."""
    words, ends = word_hashes(texts, fold_case=True)
    begin = 0
    for end in ends:
        count = min(end - begin, SHINGLE_WORDS)
        yield np.unique(window_hashes(words[begin:end], count)) if count else np.empty(0, np.uint64)
        begin = end


def digest(hashes: np.ndarray) -> bytes:
    return hashlib.blake2b(hashes.tobytes(), digest_size=16).digest()


def set_summaries(docs: DataFrame) -> DataFrame:
    """row, doc_id, n_shingles, set_digest and the sampled hashes of every document."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_digest", pa.binary()),
                        ("sampled", pa.list_(pa.int64()))])

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1_000):
                batch = whole.slice(start, 1_000)
                sets = list(shingle_sets(batch.column(1)))
                yield pa.record_batch([batch.column(0), pa.array(map(len, sets), pa.int64()), pa.array(map(digest, sets), pa.binary()),
                                       pa.array([x[:SAMPLED].view(np.int64) for x in sets], pa.list_(pa.int64()))], schema=schema)

    summaries = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).mapInArrow(
        summarize, "doc_id long, n_shingles long, set_digest binary, sampled array<long>")
    return written(summaries.withColumn("row", F.monotonically_increasing_id()), "shingle-summaries")


def promising(firsts: DataFrame) -> DataFrame:
    """The rows of ``firsts`` that share enough sampled hashes with others to have a similar set."""
    same = Window.partitionBy("hash").orderBy("row")
    shared = (firsts.select("row", F.explode("sampled").alias("hash"))
              .select("row", (F.lag("row").over(same).isNotNull() | F.lead("row").over(same).isNotNull()).alias("shared"))
              .where("shared").groupBy("row").agg(F.count(F.lit(1)).alias("n_shared")))
    needed = F.least(F.lit(SHARED), F.ceil(F.col("n_shingles") * 0.75))
    return firsts.join(shared, "row").where(F.col("n_shared") >= needed).drop("sampled", "n_shared")


def parity_sketch(hashes: np.ndarray) -> np.ndarray:
    """Whether each of PARITY_BITS parts of the hash space holds an odd number of ``hashes``, in 64-bit words."""
    odd = np.bincount((mix(hashes) % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def may_be_in(ids: DataFrame) -> Callable[[Column], Column]:
    """A test that every one of ``ids`` (doc_id) passes, and few others while they are few against MAP_BITS.

    It keeps texts that nobody needs out of a shuffle.  The map has a fixed size; the join after it is exact.
    """
    def place(doc_id: Column) -> Column:
        return F.pmod(F.xxhash64(F.coalesce(doc_id.cast("long"), F.lit(0))), F.lit(MAP_BITS))

    words = ids.select(place(F.col("doc_id")).alias("place")).select(
        F.shiftright("place", 6).alias("word"), F.expr("shiftleft(1L, cast(place & 63 as int))").alias("bit"))
    found = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(MAP_BITS // 64, np.int64)
    bits[found["word"].to_numpy()] = found["bits"].to_numpy()
    shared = ids.sparkSession.sparkContext.broadcast(bits)

    @F.pandas_udf("boolean")
    def test(places: pd.Series) -> pd.Series:
        at = places.to_numpy()
        return pd.Series((shared.value[at >> 6] >> (at & 63)) & 1 == 1)

    return lambda doc_id: test(place(doc_id))


def shingles_of(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """row, size, sorted shingle hashes and parity sketch of the ``chosen`` documents.

    The merge join puts the test of ids and the hashing into stages of their own, so a task never holds two Python workers.
    """
    schema = pa.schema([("row", pa.int64()), ("size", pa.int32()), ("shingles", pa.list_(pa.int64())), ("parity", pa.list_(pa.int64()))])

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1_000):
                batch = whole.slice(start, 1_000)
                rows = [(row, len(hashes), hashes.view(np.int64), parity_sketch(hashes)) for row, known, hashes in
                        zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), shingle_sets(batch.column(2)))
                        if digest(hashes) == known]  # an id may stand for several texts
                yield pa.record_batch([pa.array(x, field.type) for x, field in
                                       zip(zip(*rows) if rows else ((),) * len(schema), schema)], schema=schema)

    needed = may_be_in(chosen)
    texts = docs.where(needed(F.col("doc_id"))).select(F.col("doc_id").cast("long").alias("text_id"), text_or_empty().alias("text"))
    matched = chosen.select("row", "doc_id", "set_digest").join(texts.hint("merge"), F.col("doc_id").eqNullSafe(F.col("text_id"))).select("row", "set_digest", "text")
    return written(matched.mapInArrow(collect, "row long, size int, shingles array<long>, parity array<long>"), "shingle-sets")


def bands_of(size: int) -> list[int]:
    """The bands in which a set takes part: similar sets have one in common."""
    step = int(math.log(size) / math.log(4 / 3) + 1e-9)
    band = step // BAND_STEPS
    return [band] if step % BAND_STEPS else [band, band - 1]


def sketch_parts(hashes: np.ndarray, band: int) -> tuple[np.ndarray, int]:
    """A key for each part of the sketch that has shingles (its XOR, its place and the band), and how many shingles it covers."""
    least, most = (4 / 3) ** (BAND_STEPS * band), (4 / 3) ** (BAND_STEPS * (band + 1) + 1)
    halvings = max(int(math.log2(least / SAMPLE_LEAST)), 0) if least > 1 else 0
    if halvings:
        hashes = hashes[mix(hashes) >> np.uint64(64 - halvings) == 0]
        parts = math.ceil(most / 2 ** halvings)
    else:
        parts = SMALL_PARTS if most < SMALL_SET else math.ceil(most / 2)
    place = (mix(hashes) >> np.uint64(16)) % np.uint64(parts)
    order = np.argsort(place)
    place = place[order]
    starts = np.flatnonzero(np.append(True, place[1:] != place[:-1])[:len(place)])
    keys = np.bitwise_xor.reduceat(hashes[order], starts) if len(starts) else hashes
    return mix(keys + place[starts] * np.uint64(0x9E3779B1) + np.uint64(band + 1)), len(hashes)


def part_keys(sets: DataFrame) -> DataFrame:
    """key, row, band, size, covered and n_parts for each part of each document's sketches."""
    schema = pa.schema([("key", pa.int64()), ("row", pa.int64()), *((name, pa.int32()) for name in ("band", "size", "covered", "n_parts"))])

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                columns: list[list] = [[] for _ in schema]
                for row, hashes in zip(*(whole.slice(start, 500).column(k) for k in (0, 1))):
                    hashes = hashes.values.to_numpy().view(np.uint64)
                    for band in bands_of(len(hashes)):
                        keys, covered = sketch_parts(hashes, band)
                        for column, values in zip(columns, (keys.view(np.int64), *(
                                np.full(len(keys), x) for x in (row.as_py(), band, len(hashes), covered, len(keys))))):
                            column.append(values)
                if columns[0]:
                    yield pa.record_batch([pa.array(np.concatenate(x), field.type) for x, field in zip(columns, schema)], schema=schema)

    return sets.select("row", "shingles").mapInArrow(sketch, "key long, row long, band int, size int, covered int, n_parts int")


def shared_parts(parts: DataFrame) -> DataFrame:
    """The parts by which documents are looked up: the rarest ones, where others have them too.

    ``differing`` is how many shingles two documents differ in at least, as a multiple of the share allowed, if this is the first
    part in which they agree: all rarer ones then differ.  ``alone`` is the share of a document's parts that no other has.
    """
    by_key = Window.partitionBy("key")
    counted = (parts.select("*", F.lag("row").over(by_key.orderBy("row")).alias("previous"), F.count(F.lit(1)).over(by_key).alias("n"))
               .where("n > 1 and not row <=> previous"))
    by_row = Window.partitionBy("row", "band")
    alone = F.col("n_parts") - F.count(F.lit(1)).over(by_row)
    rarer = alone + F.row_number().over(by_row.orderBy("n", "key")) - 1
    sampled = F.col("covered") < F.col("size")
    return written(counted.select("key", "row", "size", "covered", (rarer * F.when(sampled, 4.5).otherwise(7.0)).alias("differing"),
                                  (alone / F.col("n_parts")).alias("alone"),
                                  (F.pow(F.lit(4 / 3), BAND_STEPS * (F.col("band") + 1) + 1) < SMALL_SET).alias("spread"),
                                  F.when(sampled, 2.7).otherwise(7 / 3 + 1e-9).alias("reach"))
                   .where("differing <= reach * covered").drop("reach"), "shared-parts")


def sizes_fit(a: Column, b: Column) -> Column:
    return 4 * F.least(a, b) >= 3 * F.greatest(a, b)


def near_in_parity(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) whose parity sketches differ in no more bits than similar sets have shingles apart.

    A shingle of one set alone flips one bit, so no similar pair is lost.
    """
    sketches = [sets.select(F.col("row").alias(end), F.col("size").alias(f"size_{end}"), F.col("parity").alias(f"parity_{end}"))
                for end in "ab"]
    flipped = F.aggregate(F.zip_with("parity_a", "parity_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)
    return (pairs.join(sketches[0], "a").join(sketches[1], "b")
            .where(7 * flipped <= F.col("size_a") + F.col("size_b")).select("a", "b"))


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) whose sets really overlap enough.

    Only the sets of pairs near in parity are fetched; these pairs are written first, so Spark plans with their true size.
    """
    near = written(near_in_parity(pairs, sets), "near-pairs")
    needed = near.select(F.explode(F.array("a", "b")).alias("row"))
    fetched = sets.join(needed, "row", "left_semi")
    left = fetched.select(F.col("row").alias("a"), F.col("shingles").alias("of_a"))
    right = fetched.select(F.col("row").alias("b"), F.col("shingles").alias("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    return (near.join(left, "a").join(right, "b")
            .where(100 * both >= 75 * (F.size("of_a") + F.size("of_b") - both)).select("a", "b"))


def may_link(other: str) -> Column:
    """Whether two documents that meet in a part, the second with its columns ending in ``other``, can be similar."""
    limit = F.col("covered") + F.col(f"covered{other}")
    one, two = F.col("differing"), F.col(f"differing{other}")
    together = F.col("spread") & F.col(f"spread{other}")
    return (sizes_fit(F.col("size"), F.col(f"size{other}")) & (F.col("label") != F.col(f"label{other}"))
            & (F.greatest(one, two) <= limit) & (~together | (one + two <= limit + 7 * SHARED_BY_CHANCE)))


def likely_pairs(parts: DataFrame, turn: int) -> DataFrame:
    """For each row, the LEADERS central ones of another group that it meets most often.

    Each turn deals the rows of a part into other circles, so that no central row meets all rows of a crowded part.
    """
    names = ["row", "size", "covered", "differing", "spread", "label"]
    circles = F.ceil(F.count(F.lit(1)).over(Window.partitionBy("key")) / CIRCLE)
    order = Window.partitionBy("key", "circle").orderBy("alone", "row")
    met = (parts.withColumn("circle", F.pmod(F.xxhash64("row", F.lit(turn)), circles))
           .withColumn("central", F.first(F.struct(*names)).over(order))
           .select(*names, *[F.col(f"central.{name}").alias(f"{name}_central") for name in names]).where(may_link("_central"))
           .groupBy("row", "row_central").agg(F.count(F.lit(1)).alias("n")))
    best = Window.partitionBy("row").orderBy(F.desc("n"), "row_central")
    return (met.withColumn("place", F.row_number().over(best)).where(F.col("place") <= LEADERS)
            .select(F.least("row", "row_central").alias("a"), F.greatest("row", "row_central").alias("b")).distinct())


def still_apart(parts: DataFrame, groups: DataFrame) -> DataFrame:
    """The ``parts`` in which rows of different ``groups`` meet, with the group as ``label``."""
    by_key = Window.partitionBy("key")
    return written(parts.drop("label").join(groups, F.col("row") == F.col("node"), "left")
                   .select("key", "row", "size", "covered", "differing", "spread", "alone", F.coalesce("component", "row").alias("label"))
                   .withColumn("mixed", F.min("label").over(by_key) != F.max("label").over(by_key))
                   .where("mixed").drop("mixed"), "mixed-parts")


def near_pairs(parts: DataFrame, sets: DataFrame) -> DataFrame:
    """All pairs (a, b) that meet in a part and whose parity sketches are near enough.

    The sketches travel with the parts, so that pairs too far apart never leave the join.
    """
    words = PARITY_BITS // 64
    here = parts.join(sets.select("row", *[F.get("parity", at).alias(f"bits{at}") for at in range(words)]), "row")
    other = here.select("key", *[F.col(name).alias(f"{name}_other") for name in here.columns if name != "key"])
    flipped = sum((F.bit_count(F.col(f"bits{at}").bitwiseXOR(F.col(f"bits{at}_other"))) for at in range(words)), F.lit(0))
    near = (F.col("row") < F.col("row_other")) & may_link("_other") & (7 * flipped <= F.col("size") + F.col("size_other"))
    return (here.join(other, "key").where(near).select(F.col("row").alias("a"), F.col("row_other").alias("b")).distinct())


def similar_groups(sets: DataFrame) -> DataFrame:
    """node (a row) and component of every set that is similar to another one.

    The turns only save work: whatever they leave in different groups is compared in full at the end.
    """
    parts = shared_parts(part_keys(sets)).withColumn("label", F.col("row"))
    links = None
    for turn in range(TURNS):
        found = written(verified(likely_pairs(parts, turn), sets), "similar-links")
        links = found if links is None else links.union(found)
        groups = connected_components(links)
        parts = still_apart(parts, groups)
    more = written(verified(written(near_pairs(parts, sets), "similar-candidates"), sets), "similar-links")
    return groups if more.isEmpty() else connected_components(links.union(more))


def near_copies(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of each row of ``docs`` (doc_id, text).

    Null and blank texts have no shingles and are alone in their component, as is any unlinked text.
    """
    summaries = set_summaries(docs)
    firsts = (summaries.where("n_shingles > 0").groupBy("set_digest")
              .agg(F.min_by(F.struct("row", "doc_id", "n_shingles", "sampled"), "row").alias("first"), F.min("doc_id").alias("least_id")))
    firsts = written(firsts.select("set_digest", "first.*", "least_id"), "distinct-sets")
    chosen = written(promising(firsts), "promising-sets")
    groups = similar_groups(shingles_of(docs, chosen))
    labels = firsts.select("set_digest", "row", "least_id").join(groups, F.col("row") == F.col("node"), "left")
    least = (labels.where("component is not null").groupBy("component").agg(F.min("least_id").alias("group_id"))
             .withColumnRenamed("component", "of"))
    named = written(labels.join(least, F.col("component") == F.col("of"), "left")
                    .select(F.col("set_digest").alias("digest"), F.coalesce("group_id", "least_id").alias("group_id")), "named-sets")
    return (summaries.join(named, (F.col("set_digest") == F.col("digest")) & (F.col("n_shingles") > 0), "left")
            .select("doc_id", "n_shingles", F.coalesce("group_id", "doc_id").alias("component_id")))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with one document of each group: the one with the smallest doc_id."""
    dropped = near_copies(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copies(table(spark, folder, "documents"))
