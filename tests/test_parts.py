"""Stores split into parts: what a load reads, what it writes, and what it leaves alone."""

import random
import re

from ludex.operators import upsert
from ludex.plans.load import run_load
from ludex.sources import parts
from ludex.sources.feeds import PLAYER_FIELDS, SCORE_FIELDS, as_lines
from ludex.sources.parts import open_stores, read_stores
from ludex.sources.stores import PLAYER_SCHEMA, SCORE_SCHEMA, StoreSet, new_run_folder
from tests.conftest import players_df, scores_df

POSITIONED = "scores_id string, player_id bigint, game string, score int, duration_minutes int, played_at timestamp_ntz, " \
             "platform string, batch_no int, file_name string, line_no int"


def plain_stores(spark, players=200, scores=400):
    run = new_run_folder(spark, "test-parts")
    spark.createDataFrame([(i, f"u{i}", None, None, None, 1) for i in range(players)], PLAYER_SCHEMA).write.parquet(f"{run}/players")
    spark.createDataFrame([(f"SCR{i:06d}", i % players, "g", 1, 1, None, None) for i in range(scores)], SCORE_SCHEMA).write.parquet(f"{run}/scores")
    return StoreSet(f"{run}/players", f"{run}/scores")


def drop(spark, player, score_ids):
    """One line for a player, and one line for each score id."""
    lines = players_df(spark, [(2, str(player), "new", None, "2024-01-01", None, "2")])
    scores = scores_df(spark, [(i, s, str(player), "h", "9", "3", "2024-01-01 00:00:00", "PC") for i, s in enumerate(score_ids, 2)])
    return as_lines(lines, PLAYER_FIELDS), as_lines(scores, SCORE_FIELDS)


def test_a_small_drop_rewrites_only_the_parts_of_its_keys(spark):
    first = run_load(spark, *drop(spark, 7, ["SCR000001"]), plain_stores(spark), new_run_folder(spark, "test-parts"))
    second = run_load(spark, *drop(spark, 9, ["scr000005", "NEW1"]), first.stores, new_run_folder(spark, "test-parts"))
    before, after = open_stores(spark, first.stores), open_stores(spark, second.stores)
    changed = {name: [p for p in after[name].parts if after[name].parts[p] != before[name].parts.get(p)] for name in before}
    assert len(changed["players"]) == 1 and 1 <= len(changed["scores"]) <= 2
    assert len(before["players"].parts) == len(before["scores"].parts) == parts.LEAST_PARTS
    players, scores = (df.collect() for df in read_stores(spark, second.stores))
    assert {r["player_id"]: r["username"] for r in players} == {i: "new" if i in (7, 9) else f"u{i}" for i in range(200)}
    assert len(scores) == 401 and {(r["scores_id"], r["player_id"], r["score"]) for r in scores if r["score"] == 9} == {
        ("SCR000001", 1, 9), ("SCR000005", 5, 9), ("NEW1", 9, 9)}
    # whoever still holds the first manifest sees the stores of the first load
    assert read_stores(spark, first.stores)[1].where("score = 9").count() == 1


def test_touched_parts_are_known_before_stored_rows_are_read(spark):
    first = run_load(spark, *drop(spark, 7, ["SCR000001"]), plain_stores(spark), new_run_folder(spark, "test-parts"))
    table = open_stores(spark, first.stores)["scores"]
    batch = spark.createDataFrame([("scr000005", 5, "h", 9, None, None, None, 1, "f", 2)], POSITIONED)
    done = parts.rewrite(spark, table, batch, upsert.upsert_scores, f"{new_run_folder(spark, 'test-parts')}/scores")
    read = {re.search(r"part=(-?\d+)/", path)[1] for path in done.before.inputFiles()}
    assert len(read) == 1 and done.before.count() < 60


def test_ids_outside_ascii_meet_their_equals_in_any_part(spark):
    rng = random.Random(4)
    stored = [("SCR1é", 1), ("straße", 2), *[(f"id{i}", 3) for i in range(200)]]
    run = new_run_folder(spark, "test-parts")
    stores = plain_stores(spark)
    spark.createDataFrame([(s, p, "g", 1, None, None, None) for s, p in stored], SCORE_SCHEMA).write.parquet(f"{run}/scores")
    table = open_stores(spark, StoreSet(stores.players, f"{run}/scores"))["scores"]
    expected = table.read(spark)
    for n, ids in enumerate([["id5", "x1"], ["scr1e"], ["STRASSE", "ID7"], ["íd9", "ñew"], ["id11"], []]):
        batch = spark.createDataFrame([(s, 9, "h", rng.randint(2, 99), None, None, None, 1, "f", i) for i, s in enumerate(ids)], POSITIONED)
        table = parts.rewrite(spark, table, batch, upsert.upsert_scores, f"{run}/{n}").table
        expected = spark.createDataFrame(upsert.upsert_scores(expected, batch).collect(), SCORE_SCHEMA)
        assert sorted(map(str, table.read(spark).collect())) == sorted(map(str, expected.collect()))
    assert table.read(spark).count() == 204


def test_grown_parts_are_split_anew(spark, monkeypatch):
    first = run_load(spark, *drop(spark, 7, ["SCR000001"]), plain_stores(spark), new_run_folder(spark, "test-parts"))
    monkeypatch.setattr(parts, "ROWS_PER_PART", 10)
    second = run_load(spark, *drop(spark, 7, ["SCR000002"]), first.stores, new_run_folder(spark, "test-parts"))
    tables = open_stores(spark, second.stores)
    assert (tables["players"].buckets, tables["scores"].buckets) == (16, 64)
    assert read_stores(spark, second.stores)[1].where("score = 9").count() == 2
    assert [parts.fitting_buckets(n) for n in (0, 160, 161, 320, 321)] == [16, 16, 32, 32, 64]
