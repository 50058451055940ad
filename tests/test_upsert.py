import datetime

from pyspark.sql import functions as F

from ludex.operators import upsert
from ludex.sources.parts import part_of
from ludex.sources.stores import SCORE_SCHEMA

P = "player_id bigint, username string, email string, registration_date date, country string, level int"
S = "scores_id string, player_id bigint, game string, score int, duration_minutes int, " \
    "played_at timestamp_ntz, platform string"
SB = S + ", batch_no int, file_name string, line_no int"


def test_player_batch_replaces_whole_rows_including_nulls(spark):
    target = spark.createDataFrame([(1, "a", "a@x", None, "FR", 3), (2, "b", "b@x", None, "FR", 4)], P)
    batch = spark.createDataFrame([(1, "a", None, None, None, 5), (3, "c", "c@x", None, None, None)], P)
    out = {r.player_id: r for r in upsert.upsert_players(target, batch).collect()}
    assert set(out) == {1, 2, 3}
    assert out[1].email is None and out[1].level == 5 and out[2].email == "b@x"
    again = {tuple(r) for r in upsert.upsert_players(upsert.upsert_players(target, batch), batch).collect()}
    assert again == {tuple(r) for r in out.values()}


def test_score_keys_ignore_case_and_keep_the_stored_player(spark):
    t = datetime.datetime(2024, 1, 1, 10, 0)
    target = spark.createDataFrame([("SCR1", 7, "g", 10, 5, t, "PC")], S)
    batch = spark.createDataFrame([
        ("scr1", 8, "h", 20, None, None, "Mobile", 1, "f", 2),   # matches SCR1: new values, old id and player
        ("c", 3, "x", 30, 1, t, "PC", 1, "f", 3),
        ("C", 4, "y", 40, 2, t, "VR", 1, "f", 4),                 # same key as c: first id, last values
    ], SB)
    out = {r.scores_id: r for r in upsert.upsert_scores(target, batch).collect()}
    assert set(out) == {"SCR1", "c"}
    assert (out["SCR1"].player_id, out["SCR1"].game, out["SCR1"].score, out["SCR1"].duration_minutes) == (7, "h", 20, None)
    assert (out["c"].player_id, out["c"].game, out["c"].score) == (3, "y", 40)
    twice = upsert.upsert_scores(upsert.upsert_scores(target, batch), batch)
    assert {tuple(r) for r in twice.collect()} == {tuple(r) for r in out.values()}


def test_stored_spellings_of_one_key_merge_whatever_the_batch(spark):
    t = datetime.datetime(2024, 1, 1, 10, 0)
    target = spark.createDataFrame([("a1", 2, "h", 6, 1, t, "PC"), ("A1", 1, "g", 5, 1, t, "PC")], S)
    for n in (1, 300):
        batch = spark.createDataFrame([(f"s{i}", i, "h", i, None, None, None, 1, "f", i) for i in range(n)], SB)
        out = [r for r in upsert.upsert_scores(target, batch).collect() if r.scores_id in ("A1", "a1")]
        assert [(r.scores_id, r.player_id) for r in out] == [("A1", 1)]


def test_plain_ids_merge_alike_in_lower_case(spark):
    columns = "scores_id string, player_id bigint, game string, score int, duration_minutes int, played_at timestamp_ntz, platform string"
    stored = spark.createDataFrame([("Ab1", 1, "g", 5, 1, None, None), ("c-2", 2, "g", 6, 1, None, None)], columns)
    batch = spark.createDataFrame([(1, "f", n, i, 9, "h", n, None, None, None) for n, i in enumerate(["aB1", "AB1", "d", "D"])],
                                  "batch_no int, file_name string, line_no int, " + columns)
    assert upsert.only_plain_ids(stored, batch)
    assert not upsert.only_plain_ids(stored, batch.withColumn("scores_id", F.concat("scores_id", F.lit("\u00e9"))))
    merged = upsert.upsert_scores(stored, batch, plain=True)
    assert sorted(merged.collect()) == sorted(upsert.upsert_scores(stored, batch).collect())
    assert {(r.scores_id, r.player_id, r.score) for r in merged.collect()} == {("Ab1", 1, 1), ("c-2", 2, 6), ("d", 9, 3)}


def test_rows_are_shuffled_once_to_merge_them_into_parts(spark):
    stored = spark.createDataFrame([("S1", 1, "g", 1, 1, None, None), ("S2", 1, "g", 1, 1, None, None)], SCORE_SCHEMA)
    batch = spark.createDataFrame([(1, "f", 2, "s1", 9, "h", 5, None, None, None)], "batch_no int, file_name string, line_no int, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in SCORE_SCHEMA))
    merged = upsert.upsert_scores(stored, batch, plain=True, part=part_of("scores", 16, F.col("scores_id")))
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted(tuple(r)[:4] for r in merged.collect()) == [("S1", 1, "h", 5), ("S2", 1, "g", 1)]
    assert merged.select("part").join(stored.select(part_of("scores", 16, F.col("scores_id")).alias("part")), "part", "left_anti").isEmpty()
