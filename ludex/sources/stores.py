"""Typed store tables on files, run folders and commit markers.

A store is a parquet folder with a fixed schema.  A load never overwrites the
store it reads: it writes the new store to a new folder and then records a
commit marker, so readers only ever see stores whose writes completed.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PLAYER_SCHEMA = T.StructType([
    T.StructField("player_id", T.LongType(), False),
    T.StructField("username", T.StringType(), True),
    T.StructField("email", T.StringType(), True),
    T.StructField("registration_date", T.DateType(), True),
    T.StructField("country", T.StringType(), True),
    T.StructField("level", T.IntegerType(), True),
])

SCORE_SCHEMA = T.StructType([
    T.StructField("scores_id", T.StringType(), False),
    T.StructField("player_id", T.LongType(), False),
    T.StructField("game", T.StringType(), True),
    T.StructField("score", T.IntegerType(), True),
    T.StructField("duration_minutes", T.IntegerType(), True),
    T.StructField("played_at", T.TimestampNTZType(), True),
    T.StructField("platform", T.StringType(), True),
])

# Stored column layout: (table, schema, key column, text limits in characters).
STORE_TABLES = (
    ("players", PLAYER_SCHEMA, "player_id", {"username": 100, "email": 200, "country": 100}),
    ("scores", SCORE_SCHEMA, "scores_id", {"scores_id": 20, "game": 100, "platform": 50}),
)


@dataclass(frozen=True)
class StoreSet:
    """Locations of the two stores that belong together."""

    players: str
    scores: str


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session's ``spark.checkpoint.dir`` (required)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write need a shared folder")
    return current.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint directory for one run's files."""
    return f"{checkpoint_root(spark)}/ludex-{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh run folder and return it read back, so that its size is known."""
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is anything at ``path``; a table there that can't be read is an error of its own."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def read_store(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a store with its stored column types."""
    df = spark.read.parquet(path)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def ensure_store_tables(spark: SparkSession, stores: StoreSet) -> list[str]:
    """Create each missing store as an empty typed table; existing ones are left as they are.

    Returns the names of the tables created.
    """
    created = []
    for (name, schema, _, _), path in zip(STORE_TABLES, (stores.players, stores.scores)):
        if not exists(spark, path):
            spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
            created.append(name)
    return created


def store_layout(spark: SparkSession, stores: StoreSet) -> DataFrame:
    """``table_name, column_name, position, data_type, max_chars, is_key, nullable`` of both stores, as stored."""
    rows = []
    for (name, _, key, limits), path in zip(STORE_TABLES, (stores.players, stores.scores)):
        for i, f in enumerate(spark.read.parquet(path).schema.fields, start=1):
            rows.append((name, f.name, i, f.dataType.simpleString(), limits.get(f.name),
                         f.name == key, f.name != key))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, position int, data_type string, "
              "max_chars int, is_key boolean, nullable boolean")


def write_marker(spark: SparkSession, path: str, **fields) -> None:
    """Write a one-row JSON marker; it appears only once its write job has committed."""
    cols = ", ".join(f"{k} {('bigint' if isinstance(v, int) else 'string')}" for k, v in fields.items())
    spark.createDataFrame([tuple(fields.values())], cols).coalesce(1).write.mode("overwrite").json(path)


def read_markers(spark: SparkSession, path: str) -> DataFrame | None:
    """All markers under ``path`` (partition folders become columns), or None when there are none."""
    return spark.read.json(path) if exists(spark, path) else None
