"""Casting clean rows to the stored types, and the checks a load must pass.

Lenient columns (dates, emails, scores) were already nulled during cleaning.
Strict columns are not: a missing key, a level or duration that is not a number,
a value beyond 32 bits or text longer than its stored column makes the whole
batch fail.  :func:`player_violations` and :func:`score_violations` list those
problems as rows; a load runs them before it writes anything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.functions.numbers import (
    INT32_MAX,
    INT32_MIN,
    outside_int32,
    parse_number,
    round_half_away,
    truncate_toward_zero,
)
from ludex.functions.text import too_long
from ludex.sources.feeds import POSITION

# Character limits of the stored text columns.
PLAYER_TEXT_LIMITS = {"username": 100, "email": 200, "country": 100}
SCORE_TEXT_LIMITS = {"score_id": 20, "game": 100, "platform": 50}


class BatchRejected(Exception):
    """Raised when a batch has violations; nothing has been written."""


def _problem(cond: Column, column: str, problem: str) -> Column:
    return F.when(cond, F.struct(F.lit(column).alias("column_name"), F.lit(problem).alias("problem")))


def _int_problems(text: str) -> list[Column]:
    num = parse_number(text)
    trunc = truncate_toward_zero(text)
    return [
        _problem(F.col(text).isNotNull() & num.isNull(), text, "not_a_number"),
        _problem(outside_int32(trunc), text, "out_of_range"),
    ]


def player_problems(clean: DataFrame) -> Column:
    """Array of ``(column_name, problem)`` for one clean player row."""
    checks = [
        _problem(F.col("player_id").isNull(), "player_id", "null_key"),
        _problem(outside_int32(F.col("player_id")), "player_id", "out_of_range"),
        *_int_problems("level"),
        *[_problem(too_long(c, n), c, "too_long") for c, n in PLAYER_TEXT_LIMITS.items()],
    ]
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def score_problems(clean: DataFrame) -> Column:
    """Array of ``(column_name, problem)`` for one clean score row."""
    checks = [
        _problem(F.col("score_id").isNull(), "score_id", "null_key"),
        _problem(outside_int32(F.col("player_id")), "player_id", "out_of_range"),
        *_int_problems("duration_minutes"),
        _problem(outside_int32(round_half_away("score")), "score", "out_of_range"),
        *[_problem(too_long(c, n), c, "too_long") for c, n in SCORE_TEXT_LIMITS.items()],
    ]
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def _explode(df: DataFrame, table: str, key: Column, problems: Column) -> DataFrame:
    return (
        df.select(key.alias("key_value"), F.explode(problems).alias("_p"))
        .select(
            F.lit(table).alias("table_name"),
            "key_value",
            F.col("_p.column_name").alias("column_name"),
            F.col("_p.problem").alias("problem"),
        )
    )


def player_violations(clean: DataFrame) -> DataFrame:
    """``table_name, key_value, column_name, problem`` for every problem in clean players."""
    return _explode(clean, "players", F.col("player_id").cast("string"), player_problems(clean))


def score_violations(clean: DataFrame) -> DataFrame:
    """``table_name, key_value, column_name, problem`` for every problem in clean scores."""
    return _explode(clean, "scores", F.col("score_id"), score_problems(clean))


def conform_players(clean: DataFrame, keep_position: bool = False) -> DataFrame:
    """Stored player types: level read as a number and truncated toward zero.

    Call :func:`player_violations` first; this cast assumes a valid batch.
    """
    level = truncate_toward_zero("level")
    cols = [
        F.col("player_id").cast("bigint").alias("player_id"),
        "username",
        "email",
        F.col("registration_date").cast("date").alias("registration_date"),
        "country",
        F.when((level >= INT32_MIN) & (level <= INT32_MAX), level).cast("int").alias("level"),
    ]
    return clean.select(*(list(POSITION) if keep_position else []), *cols)


def conform_scores(clean: DataFrame, keep_position: bool = False) -> DataFrame:
    """Stored score types: ``scores_id``, rounded score, truncated duration.

    Call :func:`score_violations` first; this cast assumes a valid batch.
    """
    score = round_half_away("score")
    duration = truncate_toward_zero("duration_minutes")
    cols = [
        F.col("score_id").alias("scores_id"),
        F.col("player_id").cast("bigint").alias("player_id"),
        "game",
        F.when(~outside_int32(score), score).cast("int").alias("score"),
        F.when(~outside_int32(duration), duration).cast("int").alias("duration_minutes"),
        F.col("played_at").cast("timestamp_ntz").alias("played_at"),
        "platform",
    ]
    return clean.select(*(list(POSITION) if keep_position else []), *cols)


def require_no_rows(violations: DataFrame, what: str) -> None:
    """Raise :class:`BatchRejected` when ``violations`` has any row (reads at most one)."""
    first = violations.take(1)
    if first:
        raise BatchRejected(f"{what}: {first[0].asDict()}")
