"""Set-based upserts into the stores.

Players: ids compare as integers; a batch row replaces the stored row whole,
nulls included; rows absent from the batch stay.

Scores: keys compare ignoring case and accents.  A key group keeps the stored
``scores_id`` and ``player_id`` when a stored row exists, else takes them from
its first batch row in file order; the other columns come from its last batch
row (nulls included).  Implemented as one aggregation over the union of store
and batch, so stored and incoming rows meet in a single shuffle on the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.functions.collation import fold

PLAYER_COLUMNS = ("player_id", "username", "email", "registration_date", "country", "level")
SCORE_COLUMNS = ("scores_id", "player_id", "game", "score", "duration_minutes", "played_at", "platform")
SCORE_VALUES = ("game", "score", "duration_minutes", "played_at", "platform")
# Score ids of these characters are equal under the stores' comparison exactly if they are in lower case.
PLAIN_ID = r"^[0-9A-Za-z _.:/-]*$"


def only_plain_ids(*tables: DataFrame) -> bool:
    """Whether all score ids are plain; reads no other column."""
    return all(rows.where(~F.col("scores_id").rlike(PLAIN_ID)).select("scores_id").isEmpty() for rows in tables)


def upsert_players(target: DataFrame, batch: DataFrame) -> DataFrame:
    """New player store: batch rows replace stored rows of the same id; nothing is deleted."""
    batch = batch.select(*PLAYER_COLUMNS)
    kept = target.select(*PLAYER_COLUMNS).join(batch.select("player_id"), "player_id", "left_anti")
    return kept.unionByName(batch)


def upsert_scores(target: DataFrame, batch: DataFrame, plain: bool = False, part: Column | None = None) -> DataFrame:
    """New score store from ``target`` and a conformed ``batch`` that carries its file position.

    ``batch`` must have ``batch_no, file_name, line_no`` besides the stored columns. All rows
    of one case- and accent-blind key become one row, whatever the size of the batch; stored
    rows of one key count in the order of their ``scores_id``. With ``plain`` (see
    :func:`only_plain_ids`) keys compare in lower case, which sorts them several times faster.
    ``part``, the same for all ids of one key, becomes a column by which the result is already dealt out.
    """
    stored = target.select(
        *SCORE_COLUMNS,
        F.struct(F.lit(0).alias("src"), F.lit(None).cast("int").alias("b"),
                 F.col("scores_id").alias("f"), F.lit(None).cast("int").alias("l")).alias("_ord"),
    )
    incoming = batch.select(
        *SCORE_COLUMNS,
        F.struct(F.lit(1).alias("src"), F.col("batch_no").alias("b"),
                 F.col("file_name").alias("f"), F.col("line_no").alias("l")).alias("_ord"),
    )
    # a key has few rows, so they are shipped as they are: partial aggregates would hold their order twice
    key = F.lower("scores_id") if plain else fold("scores_id")
    both = stored.unionByName(incoming).withColumn("_k", key)
    both = both.repartition("_k") if part is None else both.withColumn("part", part).repartition("part")
    merged = both.groupBy(*[c for c in ("part", "_k") if c in both.columns]).agg(
        # stored row first, else the first batch row
        F.min_by(F.struct("scores_id", "player_id"), F.col("_ord")).alias("_id"),
        # last batch row, else the stored row
        F.max_by(F.struct(*SCORE_VALUES), F.col("_ord")).alias("_v"),
    )
    return merged.select(
        F.col("_id.scores_id").alias("scores_id"),
        F.col("_id.player_id").alias("player_id"),
        *[F.col(f"_v.{c}").alias(c) for c in SCORE_VALUES],
        *([] if part is None else ["part"]),
    )
