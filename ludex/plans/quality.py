"""Data-quality views over the raw feeds and the stores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.functions.collation import fold
from ludex.functions.datetimes import DEFAULT_DATE_FORMAT, DEFAULT_TIMESTAMP_FORMAT, parse_with, seconds_since
from ludex.functions.numbers import parse_number, parse_whole_id
from ludex.operators import cleaning
from ludex.operators.checks import column_bound_violations, orphan_rows, primary_key_violations
from ludex.operators.conform import PLAYER_TEXT_LIMITS, SCORE_TEXT_LIMITS


def registration_format(player_lines: DataFrame) -> DataFrame:
    """One row ``(sample, fmt)`` for the registration date column."""
    return cleaning.inferred_format(cleaning.dedup_players_by_id(player_lines), "registration_date",
                                    DEFAULT_DATE_FORMAT)


def played_at_format(score_lines: DataFrame) -> DataFrame:
    """One row ``(sample, fmt)`` for the play time column."""
    return cleaning.inferred_format(cleaning.dedup_scores_by_id(score_lines), "played_at",
                                    DEFAULT_TIMESTAMP_FORMAT)


def infer_datetime_formats(player_lines: DataFrame, score_lines: DataFrame) -> DataFrame:
    """``table_name, column_name, sample, format`` for the two raw date columns."""
    reg = registration_format(player_lines).select(
        F.lit("player_feed").alias("table_name"), F.lit("registration_date").alias("column_name"),
        "sample", F.col("fmt").alias("format"))
    played = played_at_format(score_lines).select(
        F.lit("score_feed").alias("table_name"), F.lit("played_at").alias("column_name"),
        "sample", F.col("fmt").alias("format"))
    return reg.unionByName(played)


def parsed_registration_dates(distinct_player_lines: DataFrame) -> DataFrame:
    """``file_name, line_no, registration_date`` for every line, with the column's format."""
    fmt = registration_format(distinct_player_lines)
    return cleaning.with_format(distinct_player_lines, fmt, "_fmt").select(
        "file_name", "line_no",
        parse_with("registration_date", F.col("_fmt")).cast("date").alias("registration_date"))


def parsed_play_times(distinct_score_lines: DataFrame) -> DataFrame:
    """``file_name, line_no, played_at`` for every line, with the column's format."""
    fmt = played_at_format(distinct_score_lines)
    return cleaning.with_format(distinct_score_lines, fmt, "_fmt").select(
        "file_name", "line_no", parse_with("played_at", F.col("_fmt")).alias("played_at"))


def parse_failure_summary(players: DataFrame, scores: DataFrame) -> DataFrame:
    """Per raw column, non-null values and how many of them cleaning turns into null."""
    p_fmt = registration_format(players)
    s_fmt = played_at_format(scores)
    p = cleaning.with_format(players, p_fmt, "_fmt").agg(
        F.count("registration_date").alias("rd_present"),
        F.count_if(F.col("registration_date").isNotNull()
                   & parse_with("registration_date", F.col("_fmt")).isNull()).alias("rd_failed"),
        F.count("email").alias("em_present"),
        F.count_if(F.col("email").isNotNull() & ~F.col("email").contains("@")).alias("em_failed"),
    )
    s = cleaning.with_format(scores, s_fmt, "_fmt").agg(
        F.count("score").alias("sc_present"),
        F.count_if(F.col("score").isNotNull() & parse_number("score").isNull()).alias("sc_failed"),
        F.count("played_at").alias("pa_present"),
        F.count_if(F.col("played_at").isNotNull()
                   & parse_with("played_at", F.col("_fmt")).isNull()).alias("pa_failed"),
    )
    both = p.crossJoin(s)
    def row(t, c, present, failed):
        return F.struct(F.lit(t).alias("t"), F.lit(c).alias("c"),
                        F.col(present).cast("bigint").alias("p"), F.col(failed).cast("bigint").alias("f"))

    rows = F.array(
        row("player_feed", "registration_date", "rd_present", "rd_failed"),
        row("player_feed", "email", "em_present", "em_failed"),
        row("score_feed", "score", "sc_present", "sc_failed"),
        row("score_feed", "played_at", "pa_present", "pa_failed"),
    )
    return both.select(F.inline(rows)).select(
        F.col("t").alias("table_name"), F.col("c").alias("column_name"),
        F.col("p").cast("bigint").alias("present"), F.col("f").cast("bigint").alias("failed"))


def check_primary_keys(player_lines: DataFrame, score_lines: DataFrame,
                       player_store: DataFrame, score_store: DataFrame) -> DataFrame:
    """Null or repeated keys in both feeds (distinct lines) and both stores."""
    return (
        primary_key_violations(player_lines.select(parse_whole_id("player_id").alias("k")), "player_feed", "k")
        .unionByName(primary_key_violations(player_store.select(F.col("player_id").alias("k")), "player_store", "k"))
        .unionByName(primary_key_violations(score_lines.select(F.col("score_id").alias("k")), "score_feed", "k",
                                            collated=True))
        .unionByName(primary_key_violations(score_store.select(F.col("scores_id").alias("k")), "score_store", "k",
                                            collated=True))
    )


def check_foreign_keys(player_lines: DataFrame, score_lines: DataFrame,
                       player_store: DataFrame, score_store: DataFrame) -> DataFrame:
    """Score rows whose player has no parent, in the store and in the deduplicated feed."""
    stored = orphan_rows(score_store, player_store, "player_id").select(
        F.lit("score_store").alias("table_name"), F.col("scores_id").alias("score_id"), "player_id")
    parents = player_store.select("player_id").unionByName(
        cleaning.clean_players(player_lines).where(F.col("player_id").isNotNull()).select("player_id"))
    kept = cleaning.dedup_scores_by_id(score_lines).select(
        "score_id", parse_whole_id("player_id").alias("player_id"))
    feed = orphan_rows(kept, parents, "player_id").select(
        F.lit("score_feed").alias("table_name"), "score_id", "player_id")
    return stored.unionByName(feed)


def check_column_bounds(player_lines: DataFrame, score_lines: DataFrame) -> DataFrame:
    """Raw values that the stored columns cannot hold, one row per line and column."""
    return column_bound_violations(
        player_lines, "player_feed", PLAYER_TEXT_LIMITS, truncated_ints=("player_id", "level"),
    ).unionByName(column_bound_violations(
        score_lines, "score_feed", SCORE_TEXT_LIMITS, truncated_ints=("duration_minutes",),
        rounded_ints=("score",),
    ))


def username_conflicts(players: DataFrame) -> DataFrame:
    """Stored usernames (exact) held by two or more player ids."""
    return (
        players.where(F.col("username").isNotNull())
        .groupBy("username")
        .agg(F.count(F.lit(1)).alias("players"), F.sort_array(F.collect_list("player_id")).alias("player_ids"))
        .where(F.col("players") > 1)
        .select("username", F.col("players").cast("bigint"), "player_ids")
    )


def score_id_case_collisions(score_lines: DataFrame, score_store: DataFrame) -> DataFrame:
    """Score id spellings that differ as written but are one key ignoring case and accents.

    The spelling list of a group holds distinct spellings only, so it is bounded
    by the variants of one id, not by the number of lines.
    """
    spellings = (
        score_lines.select(F.col("score_id").alias("s"))
        .unionByName(score_store.select(F.col("scores_id").alias("s")))
        .where(F.col("s").isNotNull())
        .distinct()
    )
    groups = spellings.groupBy(fold("s").alias("_k")).agg(
        F.sort_array(F.collect_list("s")).alias("spellings"), F.count(F.lit(1)).alias("n"))
    return groups.where(F.col("n") > 1).select(
        F.col("spellings")[0].alias("id_group"), "spellings", F.col("n").cast("int").alias("spelling_count"))


def duplicate_content_scores(clean_scores_df: DataFrame) -> DataFrame:
    """Clean scores whose whole content repeats under two or more score ids."""
    content = ["player_id", "game", "score", "duration_minutes", "played_at", "platform"]
    groups = (
        clean_scores_df.select(*content, "score_id")
        .groupBy(*content)
        .agg(F.count("score_id").alias("ids"), F.sort_array(F.collect_list("score_id")).alias("score_ids"))
        .where(F.col("ids") > 1)
    )
    return groups.select(F.col("score_ids")[0].alias("first_score_id"), F.col("ids").cast("bigint"), "score_ids")


def late_arrivals(score_lines: DataFrame, epoch: str = "2024-01-01") -> DataFrame:
    """Deduplicated score lines that arrive in a later weekly drop than the week they were played in.

    Week ``w`` of a play time counts whole weeks from midnight of ``epoch``, from 1.
    """
    parsed = cleaning.parsed_scores(score_lines).where(F.col("played_at").isNotNull())
    seconds = seconds_since(F.col("played_at"), epoch)
    week = (F.floor(seconds / F.lit(7 * 86400)) + 1).cast("int")
    return (
        parsed.withColumn("_w", week)
        .where(F.col("batch_no") > F.col("_w"))
        .select("score_id", "batch_no", "played_at", (F.col("batch_no") - F.col("_w")).cast("int").alias("weeks_late"))
    )


def orphan_scores(score_lines: DataFrame, player_lines: DataFrame, player_store: DataFrame) -> DataFrame:
    """Orphaned score lines counted by why their player is missing from the cleaned batch."""
    clean = cleaning.clean_players(player_lines)
    survivors = cleaning.surviving_ids(clean)
    orphans = cleaning.rejected_scores(score_lines, survivors).where(F.col("reason") == "orphan")
    ids = orphans.select(parse_whole_id("player_id").alias("pid"))
    in_feed = player_lines.select(parse_whole_id("player_id").alias("pid")).where(F.col("pid").isNotNull()) \
        .distinct().withColumn("_in_feed", F.lit(True))
    in_store = player_store.select(F.col("player_id").alias("pid")).distinct().withColumn("_in_store", F.lit(True))
    tagged = ids.join(in_feed, "pid", "left").join(in_store, "pid", "left")
    category = (
        F.when(F.col("pid").isNull(), "unreadable")
        .when(F.col("_in_feed").isNotNull(), "dropped_in_cleaning")
        .when(F.col("_in_store").isNotNull(), "stored_only")
        .otherwise("unknown")
    )
    return tagged.groupBy(category.alias("category")).agg(F.count(F.lit(1)).cast("bigint").alias("lines"))


def upsert_changes(player_store: DataFrame, score_store: DataFrame,
                   new_players: DataFrame, new_scores: DataFrame,
                   player_batch: DataFrame, score_batch: DataFrame) -> DataFrame:
    """Each batch key classified as inserted, updated or unchanged against the old stores."""
    pcols = [c for c in new_players.columns if c != "player_id"]
    p_keys = player_batch.select("player_id").distinct()
    p_new = new_players.join(p_keys, "player_id", "left_semi")
    p_old = player_store.select("player_id", *[F.col(c).alias(f"_o_{c}") for c in pcols],
                                F.lit(True).alias("_had"))
    p = p_new.join(p_old, "player_id", "left")
    p_same = F.lit(True)
    for c in pcols:
        p_same = p_same & F.col(c).eqNullSafe(F.col(f"_o_{c}"))
    players = p.select(
        F.lit("players").alias("table_name"), F.col("player_id").cast("string").alias("key_value"),
        F.when(F.col("_had").isNull(), "inserted").when(p_same, "unchanged").otherwise("updated").alias("change"))

    scols = [c for c in new_scores.columns if c != "scores_id"]
    s_keys = score_batch.select(fold("scores_id").alias("_k")).distinct()
    s_new = new_scores.withColumn("_k", fold("scores_id")).join(s_keys, "_k", "left_semi")
    s_old = score_store.select(fold("scores_id").alias("_k"), *[F.col(c).alias(f"_o_{c}") for c in scols],
                               F.lit(True).alias("_had"))
    s = s_new.join(s_old, "_k", "left")
    s_same = F.lit(True)
    for c in scols:
        s_same = s_same & F.col(c).eqNullSafe(F.col(f"_o_{c}"))
    scores = s.select(
        F.lit("scores").alias("table_name"), F.col("scores_id").alias("key_value"),
        F.when(F.col("_had").isNull(), "inserted").when(s_same, "unchanged").otherwise("updated").alias("change"))
    return players.unionByName(scores)



# SQL (DuckDB dialect) stating the store checks, an independent check used by the tests.

USERNAME_CONFLICTS_SQL = """
SELECT username, count(*) AS players, list(player_id ORDER BY player_id) AS player_ids
FROM player_store WHERE username IS NOT NULL GROUP BY username HAVING count(*) > 1
"""
