"""Ready-to-run jobs over a folder of tables.

Every function here takes a ``SparkSession`` and the folder that holds the
parquet tables (``player_feed``, ``score_feed``, ``player_store``,
``score_store``) and returns a DataFrame.  They are thin: each reads its tables
and calls the plan that does the work.  Jobs that write (loads, reports) keep
their files under a fresh folder inside the session's checkpoint directory.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.operators import cleaning, conform
from ludex.plans import accounts, analytics, history, quality, ratings, records, report
from ludex.sources.feeds import distinct_lines, player_lines, read_table, score_lines

# Generation time printed by report jobs that are run without one.
DEFAULT_RUN_TIME = datetime(2024, 7, 1)


def _stores(spark: SparkSession, root: str):
    return read_table(spark, root, "player_store"), read_table(spark, root, "score_store")


def _empty_when_rejected(schema: str):
    """Run a job; when its batch is rejected the job has failed and returns no rows."""
    def wrap(fn):
        def run(spark: SparkSession, root: str, *args, **kwargs) -> DataFrame:
            try:
                return fn(spark, root, *args, **kwargs)
            except conform.BatchRejected:
                return spark.createDataFrame([], schema)
        run.__name__, run.__doc__ = fn.__name__, fn.__doc__
        return run
    return wrap


PLAYER_ROW = ("player_id bigint, username string, email string, registration_date date, country string, "
              "level int")
SCORE_ROW = ("scores_id string, player_id bigint, game string, score int, duration_minutes int, "
             "played_at timestamp_ntz, platform string")


def _materialized(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder so that checks and outputs reuse it."""
    from ludex.sources.stores import checkpoint_root
    checkpoint_root(spark)
    return df.checkpoint(eager=True)


def _survivors(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.surviving_ids(cleaning.clean_players(player_lines(spark, root)))


# ---- report sections over the stores -------------------------------------------------------

def total_counts(spark: SparkSession, root: str) -> DataFrame:
    players, scores = _stores(spark, root)
    return report.total_counts(players, scores)


def count_distinct_games(spark: SparkSession, root: str) -> DataFrame:
    return report.count_distinct_games(read_table(spark, root, "score_store"))


def top_scores(spark: SparkSession, root: str) -> DataFrame:
    players, scores = _stores(spark, root)
    return report.top_scores(scores, players)


def avg_score_by_game(spark: SparkSession, root: str) -> DataFrame:
    return report.avg_score_by_game(read_table(spark, root, "score_store"))


def players_by_country(spark: SparkSession, root: str) -> DataFrame:
    return report.players_by_country(read_table(spark, root, "player_store"))


def sessions_by_platform(spark: SparkSession, root: str) -> DataFrame:
    return report.sessions_by_platform(read_table(spark, root, "score_store"))


def join_scores_players(spark: SparkSession, root: str) -> DataFrame:
    players, scores = _stores(spark, root)
    return report.join_scores_players(scores, players)


def summary_report(spark: SparkSession, root: str, run_time: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    players, scores = _stores(spark, root)
    return report.summary_report(players, scores, run_time)


# ---- analytics -----------------------------------------------------------------------------

def leaderboard_by_game(spark: SparkSession, root: str) -> DataFrame:
    players, scores = _stores(spark, root)
    return analytics.leaderboard_by_game(scores, players)


def player_stats(spark: SparkSession, root: str) -> DataFrame:
    players, scores = _stores(spark, root)
    return analytics.player_stats(players, scores)


def country_game_means(spark: SparkSession, root: str) -> DataFrame:
    players, scores = _stores(spark, root)
    return analytics.country_game_means(scores, players)


def sessions_by_day(spark: SparkSession, root: str) -> DataFrame:
    return analytics.sessions_by_day(read_table(spark, root, "score_store"))


def registrations_by_month(spark: SparkSession, root: str) -> DataFrame:
    return analytics.registrations_by_month(read_table(spark, root, "player_store"))


def most_active_players(spark: SparkSession, root: str) -> DataFrame:
    players, scores = _stores(spark, root)
    return analytics.most_active_players(scores, players)


def score_duration_fit(spark: SparkSession, root: str) -> DataFrame:
    return analytics.score_duration_fit(read_table(spark, root, "score_store"))


def score_outliers(spark: SparkSession, root: str) -> DataFrame:
    return analytics.score_outliers(read_table(spark, root, "score_store"))


def game_records(spark: SparkSession, root: str) -> DataFrame:
    """The record history of every game."""
    return records.game_records(read_table(spark, root, "score_store"))


def account_sharing(spark: SparkSession, root: str) -> DataFrame:
    """Players whose sessions ran on two platforms at once."""
    return accounts.account_sharing(read_table(spark, root, "score_store"))


def player_ratings(spark: SparkSession, root: str) -> DataFrame:
    """One strength for every player over all games."""
    return ratings.player_ratings(read_table(spark, root, "score_store"))


def player_merge(spark: SparkSession, root: str) -> DataFrame:
    """Players of ``player_accounts`` with one email address, and the id to merge them into."""
    return accounts.player_merge(read_table(spark, root, "player_accounts"))


def complete_players(spark: SparkSession, root: str) -> DataFrame:
    """The best known value of every player column over the store and all drops."""
    return accounts.complete_players(player_lines(spark, root), read_table(spark, root, "player_store"))


def approx_players_per_game(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_players_per_game(read_table(spark, root, "score_store"))


def approx_daily_active_players(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_daily_active_players(read_table(spark, root, "score_store"))


def approx_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_score_quantiles(read_table(spark, root, "score_store"))


def player_clusters(spark: SparkSession, root: str) -> DataFrame:
    players, scores = _stores(spark, root)
    return analytics.player_clusters(players, scores)


def weekly_retention(spark: SparkSession, root: str) -> DataFrame:
    return analytics.weekly_retention(read_table(spark, root, "score_store"))


def game_popularity_trend(spark: SparkSession, root: str) -> DataFrame:
    return analytics.game_popularity_trend(read_table(spark, root, "score_store"))


def player_standings(spark: SparkSession, root: str) -> DataFrame:
    return analytics.player_standings(read_table(spark, root, "score_store"))


def peak_concurrent_sessions(spark: SparkSession, root: str) -> DataFrame:
    return analytics.peak_concurrent_sessions(read_table(spark, root, "score_store"))


def linked_accounts(spark: SparkSession, root: str) -> DataFrame:
    return analytics.linked_accounts(read_table(spark, root, "player_store"))


# ---- cleaning steps over the raw feeds -----------------------------------------------------

def strip_usernames(spark: SparkSession, root: str) -> DataFrame:
    from ludex.functions.text import strip_white
    lines = distinct_lines(player_lines(spark, root))
    return lines.select("file_name", "line_no", strip_white("username").alias("username"))


def null_invalid_emails(spark: SparkSession, root: str) -> DataFrame:
    lines = distinct_lines(player_lines(spark, root))
    return lines.select("file_name", "line_no", F.when(F.col("email").contains("@"), F.col("email")).alias("email"))


def parse_scores(spark: SparkSession, root: str) -> DataFrame:
    from ludex.functions.numbers import parse_number
    lines = distinct_lines(score_lines(spark, root).select("file_name", "line_no", "score"))
    return lines.select("file_name", "line_no", parse_number("score").alias("score"))


def filter_positive_scores(spark: SparkSession, root: str) -> DataFrame:
    from ludex.functions.numbers import parse_number
    lines = distinct_lines(score_lines(spark, root).select("file_name", "line_no", "score_id", "score"))
    return lines.select("file_name", "line_no", "score_id", parse_number("score").alias("score")).where(
        F.col("score") > 0)


def drop_orphan_scores(spark: SparkSession, root: str) -> DataFrame:
    from ludex.functions.numbers import parse_whole_id
    lines = distinct_lines(score_lines(spark, root).select("file_name", "line_no", "score_id", "player_id")).select(
        "file_name", "line_no", "score_id", parse_whole_id("player_id").alias("pid"))
    kept = lines.join(_survivors(spark, root), "pid", "left_semi")
    return kept.select("file_name", "line_no", "score_id", F.col("pid").alias("player_id"))


def parse_registration_dates(spark: SparkSession, root: str) -> DataFrame:
    return quality.parsed_registration_dates(distinct_lines(player_lines(spark, root)))


def parse_played_at(spark: SparkSession, root: str) -> DataFrame:
    return quality.parsed_play_times(distinct_lines(score_lines(spark, root)))


def infer_datetime_format(spark: SparkSession, root: str) -> DataFrame:
    return quality.infer_datetime_formats(player_lines(spark, root), score_lines(spark, root))


def dedup_players_by_id(spark: SparkSession, root: str) -> DataFrame:
    kept = cleaning.dedup_players_by_id(player_lines(spark, root))
    return kept.select(F.col("pid").alias("player_id"), "file_name", "line_no")


def dedup_players_by_username(spark: SparkSession, root: str) -> DataFrame:
    kept = cleaning.dedup_players_by_username(cleaning.dedup_players_by_id(player_lines(spark, root)))
    return kept.select(F.col("uname").alias("username"), F.col("pid").alias("player_id"), "file_name", "line_no")


def dedup_scores_by_id(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.dedup_scores_by_id(score_lines(spark, root)).select("score_id", "file_name", "line_no")


def clean_players(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_players(player_lines(spark, root)).select(
        "player_id", "username", "email", "registration_date", "country", "level")


def clean_scores(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_scores(score_lines(spark, root), _survivors(spark, root)).select(
        "score_id", "player_id", "game", "score", "duration_minutes", "played_at", "platform")


@_empty_when_rejected(PLAYER_ROW)
def conform_players(spark: SparkSession, root: str) -> DataFrame:
    clean = _materialized(spark, cleaning.clean_players(player_lines(spark, root)))
    # over-long text is a matter for the stores, so only loads reject it
    conform.require_no_rows(conform.player_violations(clean).where("problem <> 'too_long'"), "player batch")
    return conform.conform_players(clean)


@_empty_when_rejected(SCORE_ROW)
def conform_scores(spark: SparkSession, root: str) -> DataFrame:
    clean = _materialized(spark, cleaning.clean_scores(score_lines(spark, root), _survivors(spark, root)))
    # over-long text is a matter for the stores, so only loads reject it
    conform.require_no_rows(conform.score_violations(clean).where("problem <> 'too_long'"), "score batch")
    return conform.conform_scores(clean)


def validate_batch(spark: SparkSession, root: str) -> DataFrame:
    clean_p = cleaning.clean_players(player_lines(spark, root))
    clean_s = cleaning.clean_scores(score_lines(spark, root), cleaning.surviving_ids(clean_p))
    return conform.player_violations(clean_p).unionByName(conform.score_violations(clean_s))


def rejected_players(spark: SparkSession, root: str) -> DataFrame:
    """Player lines that cleaning drops, with the reason, kept in a run folder."""
    from ludex.sources.stores import written
    return written(cleaning.rejected_players(player_lines(spark, root)), "rejected-players").drop("batch_no")


def rejected_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score lines that cleaning drops, with the reason, kept in a run folder."""
    from ludex.sources.stores import written
    return written(cleaning.rejected_scores(score_lines(spark, root), _survivors(spark, root)), "rejected-scores").drop("batch_no")


def orphan_scores(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_scores(score_lines(spark, root), player_lines(spark, root),
                                 read_table(spark, root, "player_store"))


def recover_orphan_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores dropped for want of a player that do belong to a known one, ready to be loaded for that player."""
    return history.recovered_orphans(score_lines(spark, root), player_lines(spark, root),
                                     read_table(spark, root, "player_store"))


# ---- data quality ----------------------------------------------------------------------------

def check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    players, scores = _stores(spark, root)
    return quality.check_primary_keys(distinct_lines(player_lines(spark, root)),
                                      distinct_lines(score_lines(spark, root)), players, scores)


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    players, scores = _stores(spark, root)
    return quality.check_foreign_keys(player_lines(spark, root), score_lines(spark, root), players, scores)


def check_column_bounds(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_column_bounds(distinct_lines(player_lines(spark, root)),
                                       distinct_lines(score_lines(spark, root)))


def parse_failure_summary(spark: SparkSession, root: str) -> DataFrame:
    return quality.parse_failure_summary(distinct_lines(player_lines(spark, root)),
                                         distinct_lines(score_lines(spark, root)))


def username_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.username_conflicts(read_table(spark, root, "player_store"))


def score_id_case_collisions(spark: SparkSession, root: str) -> DataFrame:
    return quality.score_id_case_collisions(score_lines(spark, root), read_table(spark, root, "score_store"))


def duplicate_content_scores(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_content_scores(
        cleaning.clean_scores(score_lines(spark, root), _survivors(spark, root)))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_arrivals(score_lines(spark, root))


# ---- loads and runs that write -----------------------------------------------------------------

def _given_stores(root: str):
    from ludex.sources.stores import StoreSet
    return StoreSet(f"{root.rstrip('/')}/player_store.parquet", f"{root.rstrip('/')}/score_store.parquet")


def create_store_tables(spark: SparkSession, root: str) -> DataFrame:
    """Create each store that is missing, leave existing ones as they are, and report their column layout."""
    from ludex.sources.stores import ensure_store_tables, store_layout
    stores = _given_stores(root)
    ensure_store_tables(spark, stores)
    return store_layout(spark, stores)


@_empty_when_rejected(PLAYER_ROW)
def load_players(spark: SparkSession, root: str) -> DataFrame:
    """Player half of a load: the new player store after loading the whole player feed."""
    from ludex.plans.load import run_load
    from ludex.sources.parts import read_stores
    from ludex.sources.stores import new_run_folder
    outcome = run_load(spark, player_lines(spark, root), score_lines(spark, root), _given_stores(root),
                       new_run_folder(spark, "load-players"), load_players=True, load_scores=False)
    return read_stores(spark, outcome.stores)[0]


@_empty_when_rejected(SCORE_ROW)
def load_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score half of a load: the new score store after loading the whole score feed."""
    from ludex.plans.load import run_load
    from ludex.sources.parts import read_stores
    from ludex.sources.stores import new_run_folder
    outcome = run_load(spark, player_lines(spark, root), score_lines(spark, root), _given_stores(root),
                       new_run_folder(spark, "load-scores"), load_players=False, load_scores=True)
    return read_stores(spark, outcome.stores)[1]


@_empty_when_rejected("table_name string, stage string, rows bigint")
def etl_load(spark: SparkSession, root: str, drops: str) -> DataFrame:
    """Whole load run: read the CSV drop folders below ``drops`` and load them into the stores of ``root``.

    Returns row counts per table and stage. New stores, and the lines that cleaning drops, are in the run folder.
    """
    from ludex.plans.load import counts_frame, load_drop_folders
    from ludex.sources.stores import new_run_folder
    return counts_frame(spark, load_drop_folders(spark, drops, _given_stores(root), new_run_folder(spark, "etl-load")).counts)


@_empty_when_rejected(PLAYER_ROW)
def upsert_players(spark: SparkSession, root: str) -> DataFrame:
    """The player store merged with the conformed whole-feed batch (not written)."""
    from ludex.operators import upsert
    clean = _materialized(spark, cleaning.clean_players(player_lines(spark, root)))
    conform.require_no_rows(conform.player_violations(clean), "player batch")
    return upsert.upsert_players(read_table(spark, root, "player_store"), conform.conform_players(clean))


@_empty_when_rejected(SCORE_ROW)
def upsert_scores(spark: SparkSession, root: str) -> DataFrame:
    """The score store merged with the conformed whole-feed batch (not written)."""
    from ludex.operators import upsert
    clean = _materialized(spark, cleaning.clean_scores(score_lines(spark, root), _survivors(spark, root)))
    conform.require_no_rows(conform.score_violations(clean), "score batch")
    stored, batch = read_table(spark, root, "score_store"), conform.conform_scores(clean, keep_position=True)
    return upsert.upsert_scores(stored, batch, plain=upsert.only_plain_ids(stored, batch))


def upsert_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each key of the whole-feed batch as inserted, updated or unchanged."""
    from ludex.operators import upsert
    players, scores = _stores(spark, root)
    clean_p = _materialized(spark, cleaning.clean_players(player_lines(spark, root)))
    clean_s = _materialized(spark, cleaning.clean_scores(score_lines(spark, root), cleaning.surviving_ids(clean_p)))
    batch_p = conform.conform_players(clean_p)
    batch_s = conform.conform_scores(clean_s, keep_position=True)
    new_p = upsert.upsert_players(players, batch_p)
    new_s = upsert.upsert_scores(scores, batch_s, plain=upsert.only_plain_ids(scores, batch_s))
    return quality.upsert_changes(players, scores, new_p, new_s, batch_p, batch_s)


def write_report_text(spark: SparkSession, root: str, run_time: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Write the summary report to a text file in a new run folder and read it back."""
    from ludex.sources.report_text import read_report_text
    from ludex.sources.report_text import write_report_text as write_text
    from ludex.sources.stores import new_run_folder
    path = f"{new_run_folder(spark, 'report')}/report.txt"
    write_text(spark, summary_report(spark, root, run_time), path)
    return read_report_text(spark, path)


@_empty_when_rejected("section_no int, line_no int, line string")
def full_run(spark: SparkSession, root: str, run_time: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Create stores if absent, load both feeds, then write the report over the new stores."""
    from ludex.plans.load import run_load
    from ludex.sources.parts import read_stores
    from ludex.sources.report_text import write_report_text as write_text
    from ludex.sources.stores import ensure_store_tables, new_run_folder
    run = new_run_folder(spark, "full-run")
    given = _given_stores(root)
    ensure_store_tables(spark, given)
    outcome = run_load(spark, player_lines(spark, root), score_lines(spark, root), given, f"{run}/load")
    players, scores = read_stores(spark, outcome.stores)
    lines = report.summary_report(players, scores, run_time)
    write_text(spark, lines, f"{run}/report.txt")
    return spark.read.parquet(_persist(lines, f"{run}/report_lines"))


def _persist(df: DataFrame, path: str) -> str:
    df.write.mode("overwrite").parquet(path)
    return path


def replay_batches(spark: SparkSession, root: str) -> DataFrame:
    """Load the weekly drops one by one in order; the final score store."""
    from ludex.plans.load import replay_drops
    from ludex.sources.parts import read_stores
    from ludex.sources.stores import new_run_folder
    stores, _ = replay_drops(spark, player_lines(spark, root), score_lines(spark, root), _given_stores(root),
                             new_run_folder(spark, "replay"))
    return read_stores(spark, stores)[1]


def weekly_reports(spark: SparkSession, root: str) -> DataFrame:
    """The summary report after every weekly drop, in a new run folder."""
    from ludex.plans import weekly
    from ludex.sources.stores import new_run_folder
    return weekly.weekly_reports(spark, player_lines(spark, root), score_lines(spark, root), _given_stores(root),
                                 new_run_folder(spark, "weekly-reports"))


def publish_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """A first publication of the stores in a new run folder; its sessions."""
    from ludex.plans import warehouse
    from ludex.sources.stores import new_run_folder
    run = new_run_folder(spark, "warehouse")
    warehouse.publish(spark, *_stores(spark, root), run)
    return warehouse.published(spark, run, "sessions")


def player_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each stored player over the weekly drops that :func:`replay_batches` commits."""
    by = history.DROP
    clean_p = _materialized(spark, cleaning.clean_players(player_lines(spark, root), by))
    clean_s = cleaning.clean_scores(score_lines(spark, root), cleaning.surviving_ids(clean_p, by), by)
    return history.player_versions(read_table(spark, root, "player_store"), clean_p,
                                   history.first_rejected_drop(clean_p, clean_s))


@_empty_when_rejected("table_name string, key_value string, column_name string, change string, old_value string, "
                      "new_value string")
def store_history(spark: SparkSession, root: str) -> DataFrame:
    """Audit trail of one load of both feeds: each value that it changed, kept in the run folder beside the new stores."""
    from ludex.plans.load import run_load
    from ludex.sources.stores import new_run_folder
    run = new_run_folder(spark, "store-history")
    run_load(spark, player_lines(spark, root), score_lines(spark, root), _given_stores(root), run,
             count_lines=False, history=True)
    return spark.read.parquet(f"{run}/history")


@_empty_when_rejected("statement_no bigint, statement string")
def mysql_load_script(spark: SparkSession, root: str) -> DataFrame:
    """Both feeds as a script of upserts for a MySQL database, written to a new run folder."""
    from ludex.sources.sql_script import upsert_script
    from ludex.sources.stores import new_run_folder
    clean_p = _materialized(spark, cleaning.clean_players(player_lines(spark, root)))
    clean_s = _materialized(spark, cleaning.clean_scores(score_lines(spark, root), cleaning.surviving_ids(clean_p)))
    conform.require_no_rows(conform.player_violations(clean_p).unionByName(conform.score_violations(clean_s)), "batch rejected")
    return upsert_script(conform.conform_players(clean_p, keep_position=True),
                         conform.conform_scores(clean_s, keep_position=True), new_run_folder(spark, "mysql-script"))
