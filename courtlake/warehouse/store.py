"""Parquet-backed warehouse: one folder per declared table under a root on shared storage.

Writes are appends of whole files, so a task lost mid-write leaves no partial rows: Spark's
commit protocol publishes a job's files only when it succeeds.  Idempotence comes from
``append_new``, which writes only keys the table does not hold yet; a job that is retried or
rerun therefore adds nothing twice.

Tables with many rows a game are stored in blocks of a hundred games, or of a thousand where one
write brings very many, and a write reads only the blocks it touches.  ``replace`` gives games new rows without rewriting a file: it appends
them under a new version and then marks that version as the games' current one.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from courtlake.warehouse.tables import LAYERS, TABLES, Table, table


# Stored beside the declared columns: the version a row belongs to (null unless its game was
# replaced) and the block of games that names its partition.
VERSION, BLOCK = "row_version", "game_block"
# A write makes a file per block.  One that touches more blocks than this uses larger ones, named by
# fewer characters, as so many small files would take longer than their rows.
MANY_BLOCKS, LARGE_BLOCK_CHARS = 50, 8
# Which merge of a versioned table wrote a row or a mark.
MERGE = "merge_id"


def game_block(game_id: str = "game_id") -> Column:
    """The block of a game: its id without the last two digits (the letter keeps leading zeros)."""
    return F.concat(F.lit("g"), F.substring(game_id, 1, 8))


def within(column: Column, bounds: tuple) -> Column:
    """``column`` between two values, which Spark turns into pruned partitions or row groups."""
    return column.between(*bounds) if bounds[0] is not None else F.lit(False)


class Warehouse:
    """The normalized and star layers stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._ensured: set[tuple[str, str]] = set()

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def create(self, layers: Sequence[str] = LAYERS, eager: bool = False) -> "Warehouse":
        """Declare the layers; each table is created (empty, typed) before its first use.

        ``eager=True`` creates every table of ``layers`` now.
        """
        if eager:
            for t in TABLES:
                if t.layer in layers:
                    self._ensure(t.layer, t.name)
        return self

    def _ensure(self, layer: str, name: str) -> None:
        if (layer, name) not in self._ensured:
            t = table(layer, name)
            empty = self.spark.createDataFrame([], t.ddl)
            empty.write.mode("ignore").parquet(self.path(layer, name) + (f"/{BLOCK}=none" if t.by_game else ""))
            self._ensured.add((layer, name))

    def _read_or_empty(self, path: str, ddl: str) -> DataFrame:
        try:
            return self.spark.read.schema(ddl).parquet(path)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            return self.spark.createDataFrame([], ddl)

    def _stored(self, t: Table) -> DataFrame:
        """Every stored row, replaced ones included."""
        return self._read_or_empty(self.path(t.layer, t.name), f"{t.ddl}, {VERSION} long" + (f", {BLOCK} string" if t.by_game else ""))

    def _versions(self, t: Table) -> DataFrame | None:
        """The current version of each replaced group, or None when nothing was ever replaced."""
        try:
            marks = self.spark.read.parquet(f"{self.root}/versions/{t.layer}/{t.name}")
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            return None
        return marks.groupBy(*t.group).agg(F.max(VERSION).alias("current_version"))

    def _current(self, t: Table, blocks: tuple | None = None) -> DataFrame:
        """The rows that count, of all games or of those in a range of blocks."""
        rows, versions = self._stored(t), self._versions(t)
        if blocks and t.by_game:
            bounds, stored = blocks[:2], F.col(BLOCK)
            large = tuple(name and name[:LARGE_BLOCK_CHARS] for name in bounds)
            rows = rows.where(stored.isNotNull() & (within(stored, bounds) | (F.length(stored) <= LARGE_BLOCK_CHARS) & within(stored, large)))
        if versions is not None:
            rows = rows.join(versions, list(t.group), "left").where(F.col(VERSION).eqNullSafe(F.col("current_version")))
        return rows.select(*t.columns)

    def read(self, layer: str, name: str) -> DataFrame:
        """The table's rows; a table never written yet reads as empty (with its declared schema)."""
        return self._current(table(layer, name))

    @staticmethod
    def conform(df: DataFrame, t: Table) -> DataFrame:
        """Columns in declared order and types; missing columns become null."""
        schema = df.sparkSession.createDataFrame([], t.ddl).schema
        have = {c.lower() for c in df.columns}
        return df.select(*[
            (F.col(f.name) if f.name.lower() in have else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields])

    def _write(self, rows: DataFrame, t: Table, blocks: tuple | None) -> None:
        """Append rows; files sorted by key keep statistics tight, so reads of one game skip the rest."""
        rows = rows.select(*t.columns, F.col(VERSION).cast("long").alias(VERSION))
        if t.by_game:
            block = game_block() if blocks[2] <= MANY_BLOCKS else F.substring(game_block(), 1, LARGE_BLOCK_CHARS)
            rows.withColumn(BLOCK, block).repartition(BLOCK).sortWithinPartitions(BLOCK, *t.keys) \
                .write.mode("append").partitionBy(BLOCK).parquet(self.path(t.layer, t.name))
        else:
            rows.sortWithinPartitions(*t.keys).write.mode("append").parquet(self.path(t.layer, t.name))

    def _blocks(self, rows: DataFrame, t: Table) -> tuple | None:
        """The first and last block of ``rows`` and about how many they touch."""
        block = game_block()
        return tuple(rows.agg(F.min(block), F.max(block), F.approx_count_distinct(block)).first()) if t.by_game else None

    def append_new(self, df: DataFrame, layer: str, name: str,
                   keys: Sequence[str] | None = None) -> None:
        """Append only rows whose key the table does not hold; rows already there win."""
        t = table(layer, name)
        keys = list(keys or t.keys)
        incoming = self.conform(df, t).dropDuplicates(keys).persist()
        try:
            blocks = self._blocks(incoming, t)
            held, versions = self._current(t, blocks), self._versions(t)
            fresh = incoming.join(held.select(*keys), keys, "left_anti")
            if versions is None:
                fresh = fresh.withColumn(VERSION, F.lit(None))
            else:  # rows added to a replaced game belong to its current version
                fresh = fresh.join(versions.withColumnRenamed("current_version", VERSION), list(t.group), "left")
            self._write(fresh, t, blocks)
        finally:
            incoming.unpersist()

    def replace(self, df: DataFrame, groups: DataFrame, layer: str, name: str) -> None:
        """Make ``df`` all that the table holds of ``groups`` (games, or keys of tables without games).

        Groups whose rows stay the same are not written again, and a group without rows in ``df``
        becomes empty.  Rows are written before the marks that make them current, so a run that
        stops between the two changes nothing that a reader sees.
        """
        t = table(layer, name)
        group = list(t.group)
        groups = groups.select(*group).distinct().persist()
        incoming = self.conform(df, t).dropDuplicates(list(t.keys)).join(groups, group, "left_semi").persist()
        try:
            blocks = self._blocks(groups, t)
            held = self._current(t, blocks).join(groups, group, "left_semi")
            changed = materialize(incoming.exceptAll(held).select(*group).union(held.exceptAll(incoming).select(*group)).distinct())
            if changed.isEmpty():
                return
            version = F.lit(time.time_ns())
            self._write(incoming.join(changed, group, "left_semi").withColumn(VERSION, version), t, blocks)
            changed.withColumn(VERSION, version).write.mode("append").parquet(f"{self.root}/versions/{layer}/{name}")
        finally:
            incoming.unpersist()
            groups.unpersist()

    def progress(self, name: str, ddl: str) -> DataFrame:
        """What a step noted about its work so far."""
        return self._read_or_empty(f"{self.root}/progress/{name}", ddl)

    def note_progress(self, rows: DataFrame, name: str) -> None:
        rows.write.mode("append").parquet(f"{self.root}/progress/{name}")

    def set_aside(self, rows: DataFrame, name: str) -> None:
        """Keep rejected ``rows`` in the side table ``name``; those it already holds are not added again."""
        path = f"{self.root}/rejects/{name}"
        try:
            new = rows.subtract(self.spark.read.schema(rows.schema).parquet(path))
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            new = rows.distinct()
        new.write.mode("append").parquet(path)

    def count(self, layer: str, name: str) -> int:
        return self.read(layer, name).count()


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage through the session's checkpoint folder (reliable, on shared storage).

    Used for a work list that feeds two writes, so the second write sees the same rows even
    though the first one changed the tables the list was computed from.
    """
    from courtlake.session import checkpoint_root
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


class VersionedTable:
    """A table whose rows are replaced a group at a time (for example all lines of a game).

    A merge appends the rows of newer versions (by ``version_col``, such as the fetch time), then marks
    that make them current.  It compares versions with the marks alone and never reads stored rows.
    Replaying a version, or merging one older than the stored one, changes nothing, and rows of a run
    that stopped before its marks are never seen.

    ``compact`` starts a new generation of files with the current rows only.  Older generations are left
    for whoever keeps the storage to remove.
    """

    def __init__(self, spark: SparkSession, path: str, ddl: str, group: Sequence[str],
                 version_col: str = "fetched_at"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.group = list(group)
        self.version_col = version_col
        declared = StructType.fromDDL(ddl)
        self.columns = declared.names
        merge_id = StructField(MERGE, LongType())
        self._schemas = {"rows": StructType([*declared, merge_id]),
                         "marks": StructType([*[declared[name] for name in (*self.group, version_col)], merge_id]),
                         "generations": StructType([StructField("generation", LongType())])}
        for name in self._schemas:
            self._write(spark.createDataFrame([], self._schemas[name]), name, 0, mode="ignore")

    def _folder(self, name: str, generation: int) -> str:
        return f"{self.path}/generations" if name == "generations" else f"{self.path}/{name}-{generation}"

    def _write(self, rows: DataFrame, name: str, generation: int, mode: str = "append") -> None:
        rows.select(*self._schemas[name].names).write.mode(mode).parquet(self._folder(name, generation))

    def _read(self, name: str, generation: int = 0) -> DataFrame:
        return self.spark.read.schema(self._schemas[name]).parquet(self._folder(name, generation))

    def generation(self) -> int:
        """The newest complete generation of files."""
        return self._read("generations").agg(F.max("generation")).first()[0] or 0

    def _newest_marks(self, generation: int) -> DataFrame:
        newest = F.max(F.struct(self.version_col, MERGE)).alias("newest")
        return self._read("marks", generation).groupBy(*self.group).agg(newest).select(*self.group, "newest.*")

    def merge(self, rows: DataFrame, fetches: DataFrame | None = None) -> None:
        """Make each group's newest version in ``rows`` its current one, if it is newer than the stored one.

        ``fetches`` (the group and its version) names every version that arrived: a newer one without rows
        empties its group.  Without it, only versions with rows count.
        """
        generation = self.generation()
        newest = (rows if fetches is None else fetches).groupBy(*self.group).agg(F.max(self.version_col).alias(self.version_col))
        stored = self._newest_marks(generation).select(*self.group, F.col(self.version_col).alias("stored_version"))
        newer = materialize(newest.join(stored, self.group, "left")
                            .where(F.col("stored_version").isNull() | (F.col(self.version_col) > F.col("stored_version")))
                            .drop("stored_version").withColumn(MERGE, F.lit(time.time_ns())))
        if newer.isEmpty():
            return
        self._write(rows.select(*self.columns).dropDuplicates().join(newer, [*self.group, self.version_col]), "rows", generation)
        self._write(newer, "marks", generation)

    def _current(self, generation: int) -> DataFrame:
        return self._read("rows", generation).join(self._newest_marks(generation), [*self.group, self.version_col, MERGE], "left_semi")

    def current(self) -> DataFrame:
        """Rows of each group's newest version."""
        return self._current(self.generation()).select(*self.columns)

    def compact(self) -> None:
        """Copy the current rows and marks to new files, so that later reads skip all replaced rows.

        Run it while nothing merges.  A run that stops early changes nothing; the next one uses other files.
        """
        old, new = self.generation(), time.time_ns()
        self._write(self._current(old), "rows", new)
        self._write(self._newest_marks(old), "marks", new)
        self._write(self.spark.createDataFrame([(new,)], self._schemas["generations"]), "generations", new)
