"""The cleaning state of a stream keeps what a micro-batch brought, so that it is cleaned once."""

from ludex.operators.dedup import keep_first
from ludex.sources.feeds import PLAYER_FIELDS, SCORE_FIELDS, as_lines
from tests.conftest import players_df, scores_df


def lines(spark):
    """Made-up lines of one player and two scores, with one repeated id each."""
    players = players_df(spark, [(2, "1", "ann", None, None, None, "1"), (3, "1", "bob", None, None, None, "1")])
    scores = scores_df(spark, [(i, s, "1", "Go", "5", "1", None, "PC") for i, s in enumerate(["S1", "S1", "S2"], 2)])
    return as_lines(players, PLAYER_FIELDS), as_lines(scores, SCORE_FIELDS)


def test_first_lines_are_not_shuffled_again_to_compare_their_keys(spark):
    seen = spark.createDataFrame([("S2",)], "score_id string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        new = keep_first(lines(spark)[1], "score_id").join(seen, "score_id", "left_anti")
        plan = new._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange hashpartitioning") == 2  # one for the lines, one for the keys
    assert [r.score_id for r in new.collect()] == ["S1"]
