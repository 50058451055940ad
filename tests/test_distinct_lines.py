"""Queries over all lines of a feed: copies collapse, and no task holds the lines of a whole file split."""

import pytest

from ludex import jobs
from ludex.sources import feeds
from ludex.sources.stores import new_run_folder
from tests.conftest import PLAYER_COLS, SCORE_COLS, scores_df


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up feeds in which one line of each was sent twice."""
    run = new_run_folder(spark, "test-lines")
    players = [(1, "players/a", 2, "1", "ann", "a@x", None, None, "x"), (1, "players/a", 3, "2", "bob", None, None, None, "1")]
    scores = [(1, "scores/a", 2, "S1", "1", "Go", "10", "5", None, "PC"), (1, "scores/a", 3, "S2", "9", "Go", "-1", "no", None, "PC")]
    spark.createDataFrame(players + players[:1], PLAYER_COLS).write.parquet(f"{run}/player_feed.parquet")
    spark.createDataFrame(scores + scores[:1], SCORE_COLS).write.parquet(f"{run}/score_feed.parquet")
    return run


def lines_are_dealt_out_first(df):
    """Whether the lines are shuffled by all their columns as they are read, before any copies collapse."""
    return "REPARTITION_BY_COL" in df._jdf.queryExecution().sparkPlan().toString()


def test_column_bounds(spark, tables):
    df = jobs.check_column_bounds(spark, tables)
    assert lines_are_dealt_out_first(df)
    assert sorted((r.line_no, r.column_name, r.value) for r in df.collect()) == [(2, "level", "x"), (3, "duration_minutes", "no")]


def test_positive_scores(spark, tables):
    df = jobs.filter_positive_scores(spark, tables)
    assert lines_are_dealt_out_first(df)
    assert [(r.line_no, r.score_id, r.score) for r in df.collect()] == [(2, "S1", 10.0)]


def test_parsed_scores(spark, tables):
    df = jobs.parse_scores(spark, tables)
    assert lines_are_dealt_out_first(df)
    assert sorted((r.line_no, r.score) for r in df.collect()) == [(2, 10.0), (3, -1.0)]


def test_scores_of_surviving_players(spark, tables):
    df = jobs.drop_orphan_scores(spark, tables)
    assert lines_are_dealt_out_first(df)
    assert [(r.line_no, r.score_id, r.player_id) for r in df.collect()] == [(2, "S1", 1)]


def test_no_task_gets_more_lines_than_it_can_hold(spark, monkeypatch):
    monkeypatch.setattr(feeds, "LINES_PER_TASK", 50)
    lines = scores_df(spark, [(i // 2, f"S{i // 2}", "1", "g", "5", "1", None, None) for i in range(2000)])
    kept = feeds.distinct_lines(lines)
    assert kept.rdd.getNumPartitions() == 41 and kept.count() == 1000
