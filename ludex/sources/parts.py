"""Stores split into parts by key, so that a load writes only the parts that it changes.

A manifest lists the folders that hold the parts of both stores. A load finds the parts that
its keys belong to, reads and rewrites only those, and then publishes a new manifest: the new
parts beside the untouched ones. Both stores change with this one write, and whoever still
reads the old manifest sees the old stores.

Score ids compare ignoring case and accents. Ids of ASCII letters, digits and plain marks are
equal exactly if they are in lower case, so their part follows from that. Any other id
(``SCR1é``) may equal an id of every part. Stored rows with such ids have parts of their own,
which every load reads, and a batch with such an id reads all parts.

A load can also leave its rows beside the parts, as a change that readers merge. A series of
loads then costs its own rows and one merge at the end, not a merge of the stores for each.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from ludex.operators import conform, upsert
from ludex.sources.stores import PLAYER_SCHEMA, SCORE_SCHEMA, StoreSet

ROWS_PER_PART = 500_000
LEAST_PARTS = 16
SCHEMAS = {"players": PLAYER_SCHEMA, "scores": SCORE_SCHEMA}
MERGES = {"players": upsert.upsert_players, "scores": upsert.upsert_scores}
MANIFEST = "table_name string, buckets int, part int, path string, rows bigint, until int"


@dataclass(frozen=True)
class PartedStores:
    """Both stores, as the manifest in this folder lists them."""

    manifest: str


def part_of(table: str, buckets: int, key: Column) -> Column:
    """The part of a row by its key: 0 to ``buckets`` - 1, or below 0 for score ids that can equal those of any part."""
    if table == "players":
        return F.pmod(F.xxhash64(key.cast("long")), F.lit(buckets)).cast("int")
    part = F.pmod(F.xxhash64(F.lower(key)), F.lit(buckets))
    return F.when(key.rlike(upsert.PLAIN_ID), part).otherwise(-1 - part).cast("int")


@dataclass(frozen=True)
class Table:
    """One store: its number of buckets, and for each part its folder and rows.

    A store that was never split has no buckets and a single part 0. ``changes`` are folders of
    clean, valid rows that are not merged into the parts yet, each with the last drop that counts.
    """

    name: str
    buckets: int
    parts: dict[int, tuple[str, int]]
    changes: tuple[tuple[str, int], ...] = ()

    def read(self, spark: SparkSession, parts: set[int] | None = None) -> DataFrame:
        """The rows of some parts (None: of the whole store, with its changes), with the stored column types."""
        if self.changes and parts is None:
            return MERGES[self.name](replace(self, changes=()).read(spark), self.changed(spark))
        schema = SCHEMAS[self.name]
        paths = [path for part, (path, _) in sorted(self.parts.items()) if parts is None or part in parts]
        if not paths:
            return spark.createDataFrame([], schema)
        rows = spark.read.parquet(*paths) if not self.buckets else spark.read.schema(schema).parquet(*paths)
        return rows.select(*[F.col(f.name).cast(f.dataType) for f in schema])

    def drops(self, spark: SparkSession) -> DataFrame:
        """The conformed rows of all changes, with their position."""
        clean = [spark.read.parquet(path).where(F.col("batch_no") <= until) for path, until in self.changes]
        shape = conform.conform_players if self.name == "players" else conform.conform_scores
        return shape(reduce(DataFrame.unionByName, clean), keep_position=True)

    def changed(self, spark: SparkSession) -> DataFrame:
        """The changes as one batch, which has the same effect as its drops one by one."""
        rows = self.drops(spark)
        if self.name == "scores":
            return rows  # the merge itself goes by position
        last = F.max_by(F.struct(*PLAYER_SCHEMA.names), "batch_no").alias("_last")
        return rows.groupBy("player_id").agg(last).select("_last.*")

    def touched(self, keys: DataFrame) -> set[int]:
        """Parts that can hold a row with one of ``keys``, found without reading any stored row."""
        key = F.col(keys.columns[0])
        homes = {part for part, in keys.select(part_of(self.name, self.buckets, key)).distinct().collect()}
        if any(part < 0 for part in homes):
            return set(self.parts) | homes
        return homes | {part for part in self.parts if homes and part < 0}


@dataclass(frozen=True)
class Rewrite:
    """What a merge did to a table: the table now, and the rewritten rows before and after."""

    table: Table
    before: DataFrame
    after: DataFrame


def fitting_buckets(rows: int) -> int:
    """A power of two that gives parts of at most ``ROWS_PER_PART`` rows on average."""
    return max(LEAST_PARTS, 1 << (max(0, rows - 1) // ROWS_PER_PART).bit_length())


def rewrite(spark: SparkSession, table: Table, batch: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame], folder: str) -> Rewrite:
    """Merge ``batch`` into the parts that its keys touch; write these to the new folder ``folder``.

    ``merge`` takes stored and batch rows, and must keep or replace every stored row. The whole
    store is rewritten only when it is split for the first time, or anew after its parts have
    grown to twice their size.
    """
    table = merged(spark, table, f"{folder}-before")
    key, rows = SCHEMAS[table.name][0].name, sum(n for _, n in table.parts.values())
    buckets, touched = table.buckets, None
    if buckets and rows <= 2 * ROWS_PER_PART * buckets:
        touched = table.touched(batch.select(key))
        if not touched:
            none = table.read(spark, touched)
            return Rewrite(table, none, none)
    else:
        buckets = fitting_buckets(rows)
    before = table.read(spark, touched)
    part = part_of(table.name, buckets, F.col(key))
    if merge is upsert.upsert_scores and upsert.only_plain_ids(before, batch):
        after = merge(before, batch, plain=True, part=part)  # equal ids are in one part, so rows are shuffled once
    else:
        after = merge(before, batch).select(*SCHEMAS[table.name].names, part.alias("part")).repartition("part")
    after.write.partitionBy("part").option("compression", "zstd").parquet(folder)
    # row counts come from the files' footers
    files = spark.read.schema(StructType([*SCHEMAS[table.name], StructField("part", IntegerType())])).parquet(folder)
    written = {p: (f"{folder}/part={p}", n) for p, n in files.groupBy("part").count().collect()}
    kept = {} if touched is None else {p: at for p, at in table.parts.items() if p not in touched}
    now = replace(table, buckets=buckets, parts=kept | written)
    return Rewrite(now, before, now.read(spark, set(written)))


def merged(spark: SparkSession, table: Table, folder: str) -> Table:
    """The same table without changes beside its parts; the parts that they touch are written to ``folder``."""
    if not table.changes:
        return table
    return rewrite(spark, replace(table, changes=()), table.changed(spark), MERGES[table.name], folder).table


def open_stores(spark: SparkSession, stores: StoreSet | PartedStores) -> dict[str, Table]:
    """The tables ``players`` and ``scores`` of split stores, or of plain folders."""
    if isinstance(stores, StoreSet):
        folders = {"players": stores.players, "scores": stores.scores}
        return {name: Table(name, 0, {0: (path, spark.read.parquet(path).count())}) for name, path in folders.items()}
    tables = {name: Table(name, 0, {}) for name in SCHEMAS}
    for name, buckets, part, path, rows, until in spark.read.schema(MANIFEST).json(stores.manifest).collect():
        table = tables[name]
        if part is None:
            tables[name] = replace(table, changes=(*table.changes, (path, until)))
        else:
            tables[name] = replace(table, buckets=buckets, parts=table.parts | {part: (path, rows)})
    return tables


def publish(spark: SparkSession, tables: dict[str, Table], folder: str) -> PartedStores:
    """Write the manifest of both tables; readers that are given it see both of them as they are now."""
    rows = [(name, table.buckets, part, path, n, None) for name, table in tables.items() for part, (path, n) in table.parts.items()]
    rows += [(name, table.buckets, None, path, None, until) for name, table in tables.items() for path, until in table.changes]
    spark.createDataFrame(rows, MANIFEST).coalesce(1).write.json(folder)
    return PartedStores(folder)


def read_stores(spark: SparkSession, stores: StoreSet | PartedStores) -> tuple[DataFrame, DataFrame]:
    """The players and the scores of both kinds of stores."""
    tables = open_stores(spark, stores)
    return tables["players"].read(spark), tables["scores"].read(spark)
