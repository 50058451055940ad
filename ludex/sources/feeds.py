"""Raw feed lines: every CSV field as text, with its file position.

A feed table has ``batch_no, file_name, line_no`` plus the CSV fields as text.
File order is ``(batch_no, file_name, line_no)`` ascending.  A line can occur
more than once in full (a re-sent chunk); such copies share file name and line
number and count as one line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.functions.text import null_missing

PLAYER_FIELDS = ("player_id", "username", "email", "registration_date", "country", "level")
SCORE_FIELDS = ("score_id", "player_id", "game", "score", "duration_minutes", "played_at", "platform")
POSITION = ("batch_no", "file_name", "line_no")
LINES_PER_TASK = 500_000


def file_order() -> Column:
    """Sort key of a line in file order."""
    return F.struct(*[F.col(c) for c in POSITION])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def as_lines(feed: DataFrame, fields) -> DataFrame:
    """Project a feed to its position and fields, with missing-value tokens as null."""
    return feed.select(*POSITION, *[null_missing(f).alias(f) for f in fields])


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per line: copies of a line (same file and line number) collapse.

    Copies are identical in every column, so a plain ``distinct`` keeps exactly one
    row per line. Most lines have no copy, so collapsing them before the shuffle would
    only fill the memory of a task with all lines of its file split, which can be
    millions. They are therefore dealt out first, and each task holds one partition. Where
    the session's partitions would hold more than ``LINES_PER_TASK`` lines each, there are more.
    """
    parts = lines.count() // LINES_PER_TASK + 1
    more = [parts] if parts > int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []
    return lines.repartition(*more, *lines.columns).distinct()


def player_lines(spark: SparkSession, root: str) -> DataFrame:
    """The player feed as text lines (copies not yet collapsed)."""
    return as_lines(read_table(spark, root, "player_feed"), PLAYER_FIELDS)


def score_lines(spark: SparkSession, root: str) -> DataFrame:
    """The score feed as text lines (copies not yet collapsed)."""
    return as_lines(read_table(spark, root, "score_feed"), SCORE_FIELDS)
