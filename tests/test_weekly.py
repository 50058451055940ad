"""Weekly reports over a few made-up drops."""

import datetime
import random

from ludex.plans import weekly
from ludex.plans.report import summary_report
from ludex.sources.feeds import PLAYER_FIELDS, SCORE_FIELDS, as_lines
from ludex.sources.parts import read_stores
from ludex.sources.stores import PLAYER_SCHEMA, SCORE_SCHEMA, StoreSet, ensure_store_tables, new_run_folder
from ludex.plans.load import committed_drops
from tests.conftest import PLAYER_COLS, SCORE_COLS


def test_every_drop_has_its_own_report(spark):
    players = [(1, "a", 2, "1", "ann", None, None, "Peru", "1"), (3, "c", 2, "2", "bob", None, None, None, "1"),
               (5, "e", 2, "3", "eve", None, None, None, "no number")]  # the last drop is rejected
    scores = [(1, "a", 2, "S1", "1", "Go", "10", "5", None, "PC"), (3, "c", 2, "S2", "2", "Go", "20", "5", None, "PC")]
    run = new_run_folder(spark, "test-weekly")
    initial = StoreSet(f"{run}/players", f"{run}/scores")
    ensure_store_tables(spark, initial)
    feeds = (as_lines(spark.createDataFrame(players, PLAYER_COLS), PLAYER_FIELDS),
             as_lines(spark.createDataFrame(scores, SCORE_COLS), SCORE_FIELDS))
    got = weekly.weekly_reports(spark, *feeds, initial, run).orderBy("batch_no", "line_no").collect()

    lines = {drop: [r.line for r in got if r.batch_no == drop] for drop in (1, 2, 3, 4)}
    assert {r.batch_no for r in got} == {1, 2, 3, 4}
    assert [[x for x in lines[d] if x.startswith(("Scores", "Generated"))] for d in lines] == [
        ["Generated: 2024-01-07 00:00:00", "Scores : 1"], ["Generated: 2024-01-14 00:00:00", "Scores : 1"],
        ["Generated: 2024-01-21 00:00:00", "Scores : 2"], ["Generated: 2024-01-28 00:00:00", "Scores : 2"]]
    assert all(r.generated_at == weekly.drop_date(r.batch_no) for r in got)
    last = summary_report(*read_stores(spark, committed_drops(spark, run)[3]), datetime.datetime(2024, 1, 21)).orderBy("line_no")
    assert [r.line for r in last.collect()] == lines[3]
    text = spark.read.text(f"{run}/reports/00001.txt", wholetext=True).first()[0]
    assert text == "\n".join(lines[1])
    again = weekly.weekly_reports(spark, *feeds, initial, run)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, got))


def test_reports_of_all_drops_equal_those_of_the_stores_after_each(spark):
    """Made-up drops in which players and scores change, under several spellings."""
    rng = random.Random(7)
    run = new_run_folder(spark, "test-weekly")
    initial = StoreSet(f"{run}/players", f"{run}/scores")
    spark.createDataFrame([(i, f"old{i}", None, None, "peru", 1) for i in range(4)], PLAYER_SCHEMA).write.parquet(initial.players)
    spark.createDataFrame([(f"s{i}", i, "GO", 50 + i, 1, None, "pc") for i in range(9)], SCORE_SCHEMA).write.parquet(initial.scores)
    players, scores = [], []
    for drop in (1, 2, 4):
        for i in range(8):
            players.append((drop, f"p{drop}", i + 2, str(i), f"u{i}-{drop}", None, None, rng.choice(["Peru", "Pérou", None]), "1"))
            scores += [(drop, f"s{drop}", 9 * i + j + 2, rng.choice("sS") + str(rng.randrange(30)), str(i), rng.choice(["Go", "go", "Chess", None]),
                        str(rng.randrange(1, 99)), "5", None, rng.choice(["PC", "pc", None])) for j in range(3)]
    feeds = (as_lines(spark.createDataFrame(players, PLAYER_COLS), PLAYER_FIELDS),
             as_lines(spark.createDataFrame(scores, SCORE_COLS), SCORE_FIELDS))
    got = weekly.weekly_reports(spark, *feeds, initial, run).orderBy("batch_no", "line_no").collect()
    for drop, stores in committed_drops(spark, run).items():
        want = summary_report(*read_stores(spark, stores), weekly.drop_date(drop)).orderBy("line_no").collect()
        assert [(r.section_no, r.line_no, r.line) for r in got if r.batch_no == drop] == [tuple(r) for r in want]
