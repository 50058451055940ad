import datetime

from ludex.functions.datetimes import parse_as
from ludex.functions.numbers import parse_whole_id
from ludex.plans import analytics, quality

S = "scores_id string, player_id bigint, game string, score int, duration_minutes int, " \
    "played_at timestamp_ntz, platform string"


def test_weekly_retention_against_hand_counts(spark):
    d = datetime.datetime
    # week of 2024-01-01: players 1, 2, 3 (player 1 twice); next week: players 1 and 3; then player 9 alone
    rows = [("a", 1, "g", 1, 1, d(2024, 1, 1, 10), "PC"), ("b", 1, "g", 1, 1, d(2024, 1, 7, 23), "PC"),
            ("c", 2, "g", 1, 1, d(2024, 1, 3), "PC"), ("d", 3, "g", 1, 1, d(2024, 1, 2), "PC"),
            ("e", 1, "g", 1, 1, d(2024, 1, 8), "PC"), ("f", 3, "g", 1, 1, d(2024, 1, 14, 23, 59), "PC"),
            ("g", 9, "g", 1, 1, d(2024, 1, 22), "PC"), ("h", 9, "g", 1, 1, None, "PC")]
    got = {r.week.isoformat(): (r.active_players, r.returning_players)
           for r in analytics.weekly_retention(spark.createDataFrame(rows, S)).collect()}
    assert got == {"2024-01-01": (3, 2), "2024-01-08": (2, 0), "2024-01-22": (1, 0)}


def test_game_popularity_groups_spellings_and_tracks_change(spark):
    d = datetime.datetime
    rows = [("a", 1, "Écho", 1, 1, d(2024, 1, 1), "PC"), ("b", 2, "echo", 1, 1, d(2024, 1, 2), "PC"),
            ("c", 3, "ECHO", 1, 1, d(2024, 1, 9), "PC"), ("d", 4, None, 1, 1, d(2024, 1, 9), "PC")]
    got = {(r.game, r.week.isoformat()): (r.sessions, r.change)
           for r in analytics.game_popularity_trend(spark.createDataFrame(rows, S)).collect()}
    assert got == {("ECHO", "2024-01-01"): (2, None), ("ECHO", "2024-01-08"): (1, -1)}


def test_popularity_counts_missing_weeks_as_zero(spark):
    d = datetime.datetime
    rows = [("a", 1, "g", 1, 1, d(2024, 1, 1), "PC"), ("b", 2, "g", 1, 1, d(2024, 1, 22), "PC"), ("c", 2, "g", 1, 1, d(2024, 1, 23), "PC")]
    got = [r.change for r in analytics.game_popularity_trend(spark.createDataFrame(rows, S)).orderBy("week").collect()]
    assert got == [None, 2]


def test_long_chains_of_accounts_are_one_group(spark):
    # player i shares a name with one neighbour and an address with the other
    rows = [(i, f"u{i // 2}", f"m{(i + 1) // 2}@x", None, None, None) for i in range(40)]
    players = spark.createDataFrame(rows, "player_id long, username string, email string, registration_date date, country string, level int")
    groups = {(r.group_id, r.group_size) for r in analytics.linked_accounts(players, checkpoint_every=8).collect()}
    assert groups == {(0, 40)}


def test_duplicate_content_needs_two_ids(spark):
    rows = [("a", 1, "g", 5, 1, None, "PC"), (None, 1, "g", 5, 1, None, "PC"), ("b", 2, "g", 5, 1, None, "PC"), ("c", 2, "g", 5, 1, None, "PC")]
    found = quality.duplicate_content_scores(spark.createDataFrame(rows, S.replace("scores_id", "score_id"))).collect()
    assert [(r.first_score_id, r.ids, r.score_ids) for r in found] == [("b", 2, ["b", "c"])]


def test_times_need_two_digits_and_ids_whole_numbers(spark):
    df = spark.createDataFrame([("2024-1-5 3:4:5", "1.0000000000000000001"), ("2024-01-05 03:04:05\n", "1e-30"), ("2024-01-05 03:04:05", "42.0")], "t string, i string")
    got = df.select(parse_as("t", "yyyy-MM-dd HH:mm:ss").isNotNull(), parse_whole_id("i")).collect()
    assert [tuple(r) for r in got] == [(False, None), (False, None), (True, 42)]
