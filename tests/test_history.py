import datetime

from ludex import jobs
from ludex.plans.load import replay_drops, run_load
from ludex.sources.sql_script import numbered, upsert_script
from ludex.sources.parts import read_stores
from ludex.sources.stores import SCORE_SCHEMA, StoreSet, new_run_folder
from tests.test_loads import empty_stores, feeds

P = "player_id bigint, username string, email string, registration_date date, country string, level int"


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_current_versions_equal_a_replay_of_the_drops(spark, sf_small):
    versions = jobs.player_versions(spark, sf_small)
    lines = [jobs.player_lines(spark, sf_small), jobs.score_lines(spark, sf_small)]
    stores, _ = replay_drops(spark, *lines, jobs._given_stores(sf_small), new_run_folder(spark, "test-versions"))
    assert rows(versions.where("until_drop is null").drop("from_drop", "until_drop")) == rows(read_stores(spark, stores)[0])


def test_history_lists_each_changed_value_and_a_second_run_none(spark):
    players, scores = feeds(spark)
    run = new_run_folder(spark, "test-history")
    before = empty_stores(spark)
    old = spark.createDataFrame([("s1", 1, "g", 10, 5, datetime.datetime(2024, 1, 1, 10), None)], SCORE_SCHEMA)
    old.write.parquet(f"{run}/old")
    first = run_load(spark, players, scores, StoreSet(before.players, f"{run}/old"), f"{run}/one", history=True)
    changes = rows(spark.read.parquet(f"{run}/one/history"))
    assert ("players", "1", "player_id", "inserted", None, "1") in changes
    assert {c[2:] for c in changes if c[1] == "s1"} == {
        ("game", "updated", "g", "G"), ("score", "updated", "10", "12"), ("duration_minutes", "updated", "5", "6"),
        ("played_at", "updated", "2024-01-01 10:00:00", "2024-01-08 10:00:00"), ("platform", "updated", None, "PC")}
    assert {c[2] for c in changes if c[1] == "S2"} == {"scores_id", "player_id", "game", "score"}
    run_load(spark, players, scores, first.stores, f"{run}/two", history=True)
    assert spark.read.parquet(f"{run}/two/history").isEmpty()


def test_script_quotes_text_and_applies_in_one_transaction(spark):
    players = spark.createDataFrame([(1, "f", 3, 7, "O'Neil \\ co", None, datetime.date(2024, 1, 2), "FR", None),
                                     (1, "f", 2, 8, "b", None, None, None, 3)], "batch_no int, file_name string, line_no int, " + P)
    scores = spark.createDataFrame([(1, "a", 1, "S1", 7, "g", 5, None, datetime.datetime(2024, 1, 2, 3, 4, 5), None)],
                                   "batch_no int, file_name string, line_no int, scores_id string, player_id bigint, game string, "
                                   "score int, duration_minutes int, played_at timestamp_ntz, platform string")
    folder = new_run_folder(spark, "test-script")
    got = [tuple(r) for r in upsert_script(players, scores, folder).orderBy("statement_no").collect()]
    assert [n for n, _ in got] == [1, 2, 3]
    assert got[1][1] == (
        "INSERT INTO players (player_id, username, email, registration_date, country, level) "
        "VALUES (7, 'O''Neil \\\\ co', NULL, '2024-01-02', 'FR', NULL) ON DUPLICATE KEY UPDATE username = VALUES(username), "
        "email = VALUES(email), registration_date = VALUES(registration_date), country = VALUES(country), level = VALUES(level);")
    assert got[2][1].endswith(
        "VALUES ('S1', 7, 'g', 5, NULL, '2024-01-02 03:04:05', NULL) ON DUPLICATE KEY UPDATE game = VALUES(game), score = VALUES(score), "
        "duration_minutes = VALUES(duration_minutes), played_at = VALUES(played_at), platform = VALUES(platform);")
    lines = [r.value for r in spark.read.text(folder).collect()]
    assert {"START TRANSACTION;", "COMMIT;"} < set(lines) and len(lines) == 5
    assert all(name.endswith(".txt.gz") for name in spark.read.text(folder).inputFiles())


def test_numbers_follow_the_order_over_many_partitions(spark):
    got = numbered(spark.range(5000).selectExpr("(id * 7919) % 5000 as v").repartition(16), ["v"], "place").collect()
    assert sorted(r.place for r in got) == list(range(1, 5001)) and all(r.place == r.v + 1 for r in got)
