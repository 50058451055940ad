"""The record history of every game."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludex.functions.collation import spelling_labels
from ludex.functions.datetimes import seconds_since
from ludex.sources.stores import written


def game_records(scores: DataFrame) -> DataFrame:
    """Each score that was its game's best when played, with the time of the next record.

    Of several scores at one moment only the highest can be a record, and among equals the one
    with the smallest id. Equalling a record does not beat it.

    Scores that do not beat the best of all earlier hours are dropped before any are put in order.
    That leaves the records and little else, however popular the game.
    """
    rows = scores.where("game is not null and played_at is not null and score is not null").select(
        "game", "scores_id", "player_id", "score", F.col("played_at").alias("set_at"),
        F.floor(seconds_since(F.col("played_at"), "1970-01-01") / 3600).alias("hour"))
    hours = rows.groupBy("game", "hour").agg(F.max("score").alias("best"))
    hours = hours.join(spelling_labels(hours, "game", "label"), "game")
    earlier = Window.partitionBy("label").orderBy("hour").rangeBetween(Window.unboundedPreceding, -1)
    # written, so that Spark knows its size and moves the scores only where it is large
    to_beat = written(hours.select("game", "label", "hour", F.max("best").over(earlier).alias("to_beat")), "records-to-beat")
    best = rows.join(to_beat, ["game", "hour"]).where("to_beat is null or score > to_beat").groupBy("label", "set_at").agg(
        F.min(F.struct((-F.col("score").cast("bigint")).alias("order"), "scores_id", "player_id", "score")).alias("best")
    ).select(F.col("label").alias("game"), "best.scores_id", "best.player_id", "best.score", "set_at")
    game = Window.partitionBy("game").orderBy("set_at")
    before = F.max("score").over(game.rowsBetween(Window.unboundedPreceding, -1))
    records = best.withColumn("before", before).where("before is null or score > before").drop("before")
    return records.withColumn("beaten_at", F.lead("set_at").over(game))
