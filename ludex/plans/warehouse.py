"""The stores published for analysis: sessions with lasting numbers instead of free text.

Games, platforms and countries come in many spellings. Each list gives every entry one number,
and spellings that differ only in case or accents are one entry. Numbers never change: a later
run takes over the lists of the run before and numbers new entries after the highest.

A run writes all tables to a new folder and then one marker that names it. Readers go by the
marker, so they see all tables of a run or none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludex.functions.collation import fold
from ludex.sources.stores import exists, write_marker

ENTRY = "number int, label string"
MARKER = "_published"


def extended(spellings: DataFrame, before: DataFrame) -> DataFrame:
    """The list ``before`` (``number, label``) with an entry for every new value of ``spellings``.

    New entries are numbered in code-point order of their labels. The ordering runs in one task,
    over one row for each new entry. An entry's label is its smallest spelling of all runs.
    """
    found = spellings.groupBy(fold("spelling").alias("key")).agg(F.min("spelling").alias("found"))
    both = found.join(before.withColumn("key", fold("label")), "key", "full_outer").select(
        "number", F.least("label", "found").alias("label"))
    last = before.agg(F.coalesce(F.max("number"), F.lit(0)).alias("last"))
    new = both.where("number is null").crossJoin(F.broadcast(last)).select(
        (F.col("last") + F.row_number().over(Window.orderBy("label"))).cast("int").alias("number"), "label")
    return both.where("number is not null").unionByName(new)


def _write_list(spark: SparkSession, values: DataFrame, name: str, run: str, earlier: str | None) -> DataFrame:
    """Write the list ``name`` of this run; returns ``spelling, number`` for every spelling in use."""
    spellings = values.toDF("spelling").where("spelling is not null").distinct()
    before = spark.read.schema(ENTRY).parquet(f"{earlier}/{name}") if earlier else spark.createDataFrame([], ENTRY)
    extended(spellings, before).write.parquet(f"{run}/{name}")
    entries = spark.read.schema(ENTRY).parquet(f"{run}/{name}").select("number", fold("label").alias("key"))
    # written, so that Spark knows its size and can broadcast it
    spellings.withColumn("key", fold("spelling")).join(entries, "key").select("spelling", "number").write.parquet(f"{run}/spellings/{name}")
    return spark.read.schema("spelling string, number int").parquet(f"{run}/spellings/{name}")


def publish(spark: SparkSession, players: DataFrame, scores: DataFrame, run: str, earlier: str | None = None) -> None:
    """Write lists and sessions to the new folder ``run``, going on from the published folder ``earlier``.

    Writes ``games``, ``platforms`` and ``countries`` (``number, label``), and ``sessions`` with one
    row for each score. An id is null where its value is null or the player is not stored.
    """
    if earlier and not exists(spark, f"{earlier}/{MARKER}"):
        raise ValueError(f"{earlier} was never published")
    games = _write_list(spark, scores.select("game"), "games", run, earlier)
    platforms = _write_list(spark, scores.select("platform"), "platforms", run, earlier)
    countries = _write_list(spark, players.select("country"), "countries", run, earlier)
    homes = players.join(countries, players["country"] == countries["spelling"]).select("player_id", F.col("number").alias("country_id"))
    sessions = (
        scores.join(homes, "player_id", "left")
        .join(games.toDF("game", "game_id"), "game", "left")
        .join(platforms.toDF("platform", "platform_id"), "platform", "left")
    )
    sessions.select("scores_id", "player_id", "country_id", "game_id", "platform_id", "score", "duration_minutes", "played_at"
                    ).write.parquet(f"{run}/sessions")
    write_marker(spark, f"{run}/{MARKER}", run=run)


def published(spark: SparkSession, run: str, table: str) -> DataFrame:
    """One table of a published run."""
    if not exists(spark, f"{run}/{MARKER}"):
        raise ValueError(f"{run} was never published")
    return spark.read.parquet(f"{run}/{table}")
