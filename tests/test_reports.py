import datetime
from decimal import Decimal

import duckdb
import pytest

from ludex import jobs
from ludex.plans import analytics, quality, report

P = "player_id bigint, username string, email string, registration_date date, country string, level int"
S = "scores_id string, player_id bigint, game string, score int, duration_minutes int, " \
    "played_at timestamp_ntz, platform string"


def small_stores(spark):
    t = datetime.datetime(2024, 1, 1, 10, 0)
    players = spark.createDataFrame([
        (1, "a", None, None, "Pérou", 1), (2, "b", None, None, "perou", 2), (3, "c", None, None, "PEROU", 3),
        (4, "d", None, None, None, 4), (5, "e", None, None, "Canada ", 5), (6, "f", None, None, "Canada", 6),
    ], P)
    scores = spark.createDataFrame([
        ("s1", 1, "x", 10, 1, t, "PC"), ("s2", 2, "X", 10, 2, t, "pc"), ("s3", 3, "x", 10, 3, t, "PC "),
        ("s4", 4, "x", 11, 4, t, None), ("s5", 5, None, 7, 5, None, "Mobile"), ("s6", 99, "y", 50, 6, t, "PC"),
    ], S)
    return players, scores


def test_collated_groups_and_labels(spark):
    players, scores = small_stores(spark)
    countries = {r.country: r.players for r in report.players_by_country(players).collect()}
    assert countries == {"PEROU": 3, "Canada ": 1, "Canada": 1}
    platforms = {r.platform: r.sessions for r in report.sessions_by_platform(scores).collect()}
    assert platforms == {"PC": 3, "PC ": 1, "Mobile": 1}
    means = {r.game: (r.sessions, r.avg_score) for r in report.avg_score_by_game(scores).collect()}
    assert means == {"X": (4, Decimal("10.2500")), None: (1, Decimal("7.0000")), "y": (1, Decimal("50.0000"))}
    assert report.total_counts(players, scores).first().asDict() == {"players": 6, "scores": 6, "games": 2}


def test_top_scores_ties_by_id_and_leaves_out_unknown_players(spark):
    players, scores = small_stores(spark)
    top = [(r["rank"], r.scores_id) for r in report.top_scores(scores, players).collect()]
    assert top == [(1, "s4"), (2, "s1"), (3, "s2"), (4, "s3"), (5, "s5")]


def test_summary_report_layout(spark):
    players, scores = small_stores(spark)
    lines = report.summary_report(players, scores, datetime.datetime(2024, 7, 1, 12)).orderBy("line_no").collect()
    text = [r.line for r in lines]
    assert text[:5] == ["=" * 60, "Game score report", "Generated: 2024-07-01 12:00:00", "=" * 60, ""]
    assert text[5:10] == ["--- Totals ---", "Players : 6", "Scores : 6", "Games : 2", ""]
    assert "X : 10.2" in text and "None : 7.0" in text and text[-1] == "=" * 60
    assert [r.line_no for r in lines] == list(range(1, len(lines) + 1))
    assert lines[0].section_no == 0 and lines[-1].section_no == 6


def test_top_k_plans_without_a_global_sort(spark):
    players, scores = small_stores(spark)
    plan = report.top_scores(scores, players)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan and "PythonUDF" not in plan


ORACLE = {
    "total_counts": report.TOTAL_COUNTS_SQL,
    "count_distinct_games": report.COUNT_DISTINCT_GAMES_SQL,
    "top_scores": report.TOP_SCORES_SQL,
    "avg_score_by_game": report.AVG_SCORE_BY_GAME_SQL,
    "players_by_country": report.PLAYERS_BY_COUNTRY_SQL,
    "sessions_by_platform": report.SESSIONS_BY_PLATFORM_SQL,
    "join_scores_players": report.JOIN_SCORES_PLAYERS_SQL,
    "registrations_by_month": analytics.REGISTRATIONS_BY_MONTH_SQL,
    "player_stats": analytics.PLAYER_STATS_SQL,
    "most_active_players": analytics.MOST_ACTIVE_PLAYERS_SQL,
    "sessions_by_day": analytics.SESSIONS_BY_DAY_SQL,
    "leaderboard_by_game": analytics.LEADERBOARD_BY_GAME_SQL,
    "username_conflicts": quality.USERNAME_CONFLICTS_SQL,
}


def _norm(v):
    if isinstance(v, (Decimal, float)):
        return round(float(v), 4)
    if isinstance(v, list):
        return tuple(v)
    return v


@pytest.mark.parametrize("name", sorted(ORACLE))
def test_store_queries_match_their_sql(spark, sf_small, name):
    got = sorted((tuple(_norm(v) for v in r) for r in getattr(jobs, name)(spark, sf_small).collect()), key=repr)
    con = duckdb.connect()
    for t in ("player_store", "score_store"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{sf_small}/{t}.parquet'")
    want = sorted((tuple(_norm(v) for v in r) for r in con.sql(ORACLE[name]).fetchall()), key=repr)
    assert got == want
