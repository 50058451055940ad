import pytest

from ludex.operators.conform import BatchRejected
from ludex.plans.load import committed_drops, replay_drops, run_load
from ludex.sources.feeds import PLAYER_FIELDS, SCORE_FIELDS, as_lines
from ludex.sources.parts import open_stores, read_stores
from ludex.sources.stores import StoreSet, ensure_store_tables, exists, new_run_folder
from tests.conftest import PLAYER_COLS, SCORE_COLS


def feeds(spark, bad=False):
    players = spark.createDataFrame([
        (1, "players/2024-01-07/u.csv", 2, "1", "a", "a@x", "2024-01-01", "FR", "3"),
        (2, "players/2024-01-14/u.csv", 2, "2", "b", None, "2024-01-02", None, "abc" if bad else "4"),
    ], PLAYER_COLS)
    scores = spark.createDataFrame([
        (1, "scores/2024-01-07/u.csv", 2, "S1", "1", "g", "10", "5", "2024-01-01 10:00:00", "PC"),
        (2, "scores/2024-01-14/u.csv", 2, "s1", "2", "G", "12", "6", "2024-01-08 10:00:00", "PC"),
        (2, "scores/2024-01-14/u.csv", 3, "S2", "2", "g", "7", None, None, None),
    ], SCORE_COLS)
    return as_lines(players, PLAYER_FIELDS), as_lines(scores, SCORE_FIELDS)


def empty_stores(spark):
    run = new_run_folder(spark, "test-stores")
    stores = StoreSet(f"{run}/players", f"{run}/scores")
    assert ensure_store_tables(spark, stores) == ["players", "scores"]
    assert ensure_store_tables(spark, stores) == []
    return stores


def test_load_then_rerun_changes_nothing(spark):
    players, scores = feeds(spark)
    first = run_load(spark, players, scores, empty_stores(spark), new_run_folder(spark, "test-load"))
    assert dict(((t, s), n) for t, s, n in first.counts)[("scores", "cleaned")] == 3
    rows = {tuple(r) for r in read_stores(spark, first.stores)[1].collect()}
    assert {r[0] for r in rows} == {"S1", "S2"}
    second = run_load(spark, players, scores, first.stores, new_run_folder(spark, "test-load"))
    assert {tuple(r) for r in read_stores(spark, second.stores)[1].collect()} == rows
    assert first.counts == second.counts


def test_copies_of_lines_count_once_and_are_not_written(spark):
    players, scores = feeds(spark)
    run = new_run_folder(spark, "test-counts")
    stores = StoreSet(f"{run}/p", f"{run}/s")
    ensure_store_tables(spark, stores)
    counts = run_load(spark, players.union(players), scores.union(scores), stores, f"{run}/load").counts
    assert {(table, stage): n for table, stage, n in counts if stage != "loaded"} == {
        ("players", "extracted"): 2, ("players", "cleaned"): 2, ("scores", "extracted"): 3, ("scores", "cleaned"): 3}
    assert not exists(spark, f"{run}/load/_lines")


def test_bad_batch_writes_nothing(spark):
    players, scores = feeds(spark, bad=True)
    stores = empty_stores(spark)
    out = new_run_folder(spark, "test-bad")
    with pytest.raises(BatchRejected):
        run_load(spark, players, scores, stores, out)
    assert read_stores(spark, stores)[0].count() == 0


def test_replay_resumes_after_the_last_committed_drop(spark):
    players, scores = feeds(spark)
    stores = empty_stores(spark)
    full, last = replay_drops(spark, players, scores, stores, new_run_folder(spark, "test-replay"))
    assert last == 2
    run = new_run_folder(spark, "test-replay")
    _, stopped = replay_drops(spark, players, scores, stores, run, stop_after=1)
    assert stopped == 1 and set(committed_drops(spark, run)) == {1}
    resumed, last = replay_drops(spark, players, scores, stores, run)
    assert last == 2
    want = {tuple(r) for r in read_stores(spark, full)[1].collect()}
    assert {tuple(r) for r in read_stores(spark, resumed)[1].collect()} == want
    # second drop's s1 hits S1 from the first drop: stored id kept, new values taken
    assert ("S1", 1, "G", 12) in {r[:4] for r in want}


def test_a_replayed_drop_leaves_the_parts_of_the_stores_alone(spark):
    players, scores = feeds(spark)
    stores, run = empty_stores(spark), new_run_folder(spark, "test-replay")
    replay_drops(spark, players, scores, stores, run)
    given, first = open_stores(spark, stores)["scores"], open_stores(spark, committed_drops(spark, run)[1])["scores"]
    assert first.parts == given.parts and len(first.changes) == 1
    assert [tuple(r)[:4] for r in first.read(spark).collect()] == [("S1", 1, "g", 10)]


def test_restarting_a_finished_replay_writes_no_stores(spark):
    players, scores = feeds(spark)
    stores, run = empty_stores(spark), new_run_folder(spark, "test-replay")
    replay_drops(spark, players, scores, stores, run, stop_after=1)
    finished = replay_drops(spark, players, scores, stores, run)
    assert replay_drops(spark, players, scores, stores, run) == finished
    assert not open_stores(spark, finished[0])["scores"].changes


def test_history_is_packed_tightly(spark):
    players, scores = feeds(spark)
    run = new_run_folder(spark, "test-history")
    run_load(spark, players, scores, empty_stores(spark), run, history=True)
    files = spark.read.parquet(f"{run}/history").inputFiles()
    assert files and all(f.endswith(".zstd.parquet") for f in files)
