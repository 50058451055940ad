"""Cleaning of one batch of raw player and score lines.

Players: keep the first line per numeric id, strip usernames, keep the first
line per stripped username, parse the registration date with the column's
inferred format, null emails without ``@``.

Scores: keep the first line per exact score id (before any validity test), parse
the play time with the column's inferred format, parse the score, keep strictly
positive scores of players that survived this batch's player cleaning.

Every step keeps the line position (``batch_no, file_name, line_no``) so later
steps can order rows and report them. With ``by`` the values of those columns are
batches of their own, cleaned side by side: ``by=("batch_no",)`` cleans every weekly
drop as if it came alone, in one plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.functions.datetimes import (
    DEFAULT_DATE_FORMAT,
    DEFAULT_TIMESTAMP_FORMAT,
    format_of_sample,
    parse_with,
)
from ludex.functions.numbers import parse_number, parse_whole_id
from ludex.functions.text import strip_white
from ludex.operators.dedup import keep_first
from ludex.sources.feeds import POSITION, file_order


def with_player_key(lines: DataFrame) -> DataFrame:
    """Add ``pid``: the player id read as a whole number (else null)."""
    return lines.withColumn("pid", parse_whole_id("player_id"))


def dedup_players_by_id(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """First line per numeric player id in file order (all null ids are one key)."""
    return keep_first(with_player_key(lines), *by, "pid")


def dedup_players_by_username(kept_by_id: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """First line per stripped username, compared exactly (null is one name)."""
    return keep_first(kept_by_id.withColumn("uname", strip_white("username")), *by, "uname")


def dedup_scores_by_id(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """First line per exact score id in file order (all null ids are one key)."""
    return keep_first(lines, *by, "score_id")


def inferred_format(kept: DataFrame, column: str, default: str, by: Sequence[str] = ()) -> DataFrame:
    """One row ``(sample, fmt)``: the column's first non-null value in file order and its format.

    The result has exactly one row (for each batch of ``by``), so joining it to a table
    is a broadcast of a few values.
    """
    return (
        kept.where(F.col(column).isNotNull())
        .groupBy(*by).agg(F.min_by(F.col(column), file_order()).alias("sample"))
        .select(*by, "sample", format_of_sample(F.col("sample"), default).alias("fmt"))
    )


def with_format(df: DataFrame, fmt: DataFrame, name: str, by: Sequence[str] = ()) -> DataFrame:
    """Attach the format table to every row (of the same batch) as column ``name``."""
    fmt = F.broadcast(fmt.select(*by, F.col("fmt").alias(name)))
    return df.join(fmt, list(by), "left") if by else df.crossJoin(fmt)


def clean_players(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Clean a batch of player lines.

    Returns ``player_id bigint, username, email, registration_date date, country,
    level`` (level still text) plus the line position.
    """
    kept = dedup_players_by_id(lines, by)
    fmt = inferred_format(kept, "registration_date", DEFAULT_DATE_FORMAT, by)
    named = with_format(dedup_players_by_username(kept, by), fmt, "_fmt", by)
    return named.select(
        *POSITION,
        F.col("pid").alias("player_id"),
        F.col("uname").alias("username"),
        F.when(F.col("email").contains("@"), F.col("email")).alias("email"),
        parse_with("registration_date", F.col("_fmt")).cast("date").alias("registration_date"),
        "country",
        "level",
    )


def parsed_scores(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Score lines kept by id dedup, with ``played_at``, ``score`` and ``pid`` parsed.

    Adds ``played_at_raw`` and ``score_raw`` (the text) beside the parsed values.
    """
    kept = dedup_scores_by_id(lines, by)
    fmt = inferred_format(kept, "played_at", DEFAULT_TIMESTAMP_FORMAT, by)
    return with_format(kept, fmt, "_fmt", by).select(
        *POSITION,
        "score_id",
        F.col("player_id").alias("player_id_raw"),
        parse_whole_id("player_id").alias("pid"),
        "game",
        F.col("score").alias("score_raw"),
        parse_number("score").alias("score"),
        "duration_minutes",
        F.col("played_at").alias("played_at_raw"),
        parse_with("played_at", F.col("_fmt")).alias("played_at"),
        "platform",
    )


def surviving_ids(clean_players_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``pid``: ids of the players that survived cleaning (unique in a batch, never null)."""
    return clean_players_df.where(F.col("player_id").isNotNull()).select(*by, F.col("player_id").alias("pid"))


def clean_scores(lines: DataFrame, survivors: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Clean a batch of score lines against the ids in ``survivors`` (column ``pid``, and those of ``by``).

    Returns ``score_id, player_id bigint, game, score double, duration_minutes
    (text), played_at timestamp_ntz, platform`` plus the line position.
    """
    valid = parsed_scores(lines, by).where(F.col("score") > 0)
    kept = valid.join(survivors, [*by, "pid"], "left_semi")
    return kept.select(
        *POSITION,
        "score_id",
        F.col("pid").alias("player_id"),
        "game",
        "score",
        "duration_minutes",
        "played_at",
        "platform",
    )


def rejected_players(lines: DataFrame) -> DataFrame:
    """Player lines that cleaning drops, with the reason.

    ``duplicate_id`` when an earlier line has the same parsed id, else
    ``duplicate_username`` when an earlier line kept by the id step has the same
    stripped username.  Input lines may hold copies; each line is reported once.
    """
    keyed = with_player_key(lines)
    kept_id = keep_first(keyed, "pid")
    kept_name = dedup_players_by_username(kept_id)
    by_id = keyed.join(kept_id.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti")
    by_name = kept_id.join(kept_name.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti")
    out = by_id.withColumn("reason", F.lit("duplicate_id")).unionByName(
        by_name.drop("uname").withColumn("reason", F.lit("duplicate_username"))
    )
    return out.select(*POSITION, "player_id", "username", "reason").dropDuplicates(["file_name", "line_no"])


def rejected_scores(lines: DataFrame, survivors: DataFrame) -> DataFrame:
    """Score lines that cleaning drops, with the first reason that applies.

    ``duplicate_id`` (an earlier line has the exact same id), ``bad_score``
    (score not a positive number), ``orphan`` (player not among ``survivors``).
    """
    kept = dedup_scores_by_id(lines)
    dup = lines.join(kept.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti")
    dup = dup.select(*POSITION, "score_id", "player_id", F.lit("duplicate_id").alias("reason"))
    scored = kept.withColumn("_score", parse_number("score"))
    bad = scored.where(~F.coalesce(F.col("_score") > 0, F.lit(False)))
    bad = bad.select(*POSITION, "score_id", "player_id", F.lit("bad_score").alias("reason"))
    orphan = (
        scored.where(F.col("_score") > 0)
        .withColumn("pid", parse_whole_id("player_id"))
        .join(survivors, "pid", "left_anti")
        .select(*POSITION, "score_id", "player_id", F.lit("orphan").alias("reason"))
    )
    return dup.dropDuplicates(["file_name", "line_no"]).unionByName(bad).unionByName(orphan)
