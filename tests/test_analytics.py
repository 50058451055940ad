"""Analytics over made-up scores, compared with plain Python over the same rows."""

import datetime
import math
import random
import statistics
import unicodedata
from collections import Counter, defaultdict

import pytest

from ludex import jobs
from ludex.plans import analytics
from ludex.plans.load import load_drop_folders
from ludex.sources.parts import read_stores
from ludex.sources.stores import StoreSet, ensure_store_tables, new_run_folder, store_layout

SCORES = "scores_id string, player_id bigint, game string, score int, duration_minutes int, " \
         "played_at timestamp_ntz, platform string"
GAMES = ["Écho", "echo", "ECHO", "Chess", "chess ", "Go", None]
START = datetime.datetime(2024, 1, 1)


def key(game):
    return "".join(c for c in unicodedata.normalize("NFD", game.lower()) if not unicodedata.combining(c))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    out = []
    for i in range(1500):
        minutes = rng.choice([None, 0, -3, rng.randint(1, 90), rng.randint(1, 3000)])
        played = None if i % 50 == 0 else START + datetime.timedelta(minutes=rng.randint(0, 8000))
        score = 1_000_000 + rng.randint(0, 60) if i % 97 else 1_002_000
        out.append((f"S{i}", rng.choice([7, rng.randint(1, 60)]), rng.choice(GAMES), score, minutes, played, "PC"))
    return out + [("X1", 1, "Flat", 5, 9, START, "PC"), ("X2", 2, "flat", 6, 9, START, "PC")]


@pytest.fixture(scope="module")
def scores(spark, rows):
    return spark.createDataFrame(rows, SCORES)


@pytest.fixture(scope="module")
def games(rows):
    """Rows of each game group by the group's label."""
    groups = defaultdict(list)
    for r in rows:
        if r[2] is not None:
            groups[key(r[2])].append(r)
    return {min(r[2] for r in g): g for g in groups.values()}


def test_fit_is_least_squares(scores, games):
    got = {r.game: r for r in analytics.score_duration_fit(scores).collect()}
    assert set(got) == set(games)
    for label, group in games.items():
        x, y = zip(*[(r[4], r[3]) for r in group if r[4] is not None])
        assert got[label].rows == len(x)
        if len(set(x)) == 1:
            assert (got[label].slope, got[label].intercept, got[label].r2) == (None, None, None)
            continue
        line = statistics.linear_regression(x, y)
        assert math.isclose(got[label].slope, line.slope, rel_tol=1e-6)
        assert math.isclose(got[label].intercept, line.intercept, rel_tol=1e-9)
        assert math.isclose(got[label].r2, statistics.correlation(x, y) ** 2, rel_tol=1e-6)


def test_outliers_exceed_three_deviations_of_the_whole_game(scores, games):
    expected = {}
    for label, group in games.items():
        mean, dev = statistics.fmean(r[3] for r in group), statistics.pstdev(r[3] for r in group)
        if len(group) >= 30:
            expected |= {r[0]: (label, (r[3] - mean) / dev) for r in group if r[3] > mean + 3 * dev}
    got = {r.scores_id: (r.game, r.z) for r in analytics.score_outliers(scores).collect()}
    assert expected and set(got) == set(expected)
    assert all(got[i][0] == expected[i][0] and math.isclose(got[i][1], expected[i][1], rel_tol=1e-6) for i in got)


def test_quantiles_have_the_right_ranks(scores, games):
    for r in analytics.approx_score_quantiles(scores).collect():
        values = sorted(x[3] for x in games[r.game])
        assert r.rows == len(values)
        assert [r.p50, r.p90, r.p99] == [values[math.ceil(q * len(values)) - 1] for q in (0.5, 0.9, 0.99)]


def test_small_groups_of_players_are_counted_exactly(scores, rows, games):
    got = {r.game: r.players_estimate for r in analytics.approx_players_per_game(scores).collect()}
    assert got == {label: len({r[1] for r in group}) for label, group in games.items()}
    days = defaultdict(set)
    for r in rows:
        if r[5]:
            days[r[5].date()].add(r[1])
    got = {r.day: r.players_estimate for r in analytics.approx_daily_active_players(scores).collect()}
    assert got == {d: len(p) for d, p in days.items()}


def test_standings_share_places(scores, games):
    expected = set()
    for label, group in games.items():
        best = {}
        for r in group:
            best[r[1]] = max(best.get(r[1], 0), r[3])
        expected |= {(label, p, b, 1 + sum(o > b for o in best.values()), len(best)) for p, b in best.items()}
    assert {tuple(r) for r in analytics.player_standings(scores).collect()} == expected


def test_peaks_count_running_sessions(scores, games):
    expected = {}
    for label, group in games.items():
        steps = defaultdict(Counter)
        for r in group:
            if r[5] and (r[4] or 0) > 0:
                end, at = r[5] + datetime.timedelta(minutes=r[4]), r[5]
                while at < end:
                    midnight = datetime.datetime.combine(at.date() + datetime.timedelta(days=1), datetime.time())
                    steps[at.date()][at] += 1
                    steps[at.date()][min(end, midnight)] -= 1
                    at = midnight
        for day, changes in steps.items():
            running, peak = 0, (0, None)
            for moment in sorted(changes):
                running += changes[moment]
                if running > peak[0]:
                    peak = (running, moment)
            expected[label, day] = peak
    got = {(r.game, r.day): (r.peak_sessions, r.reached_at) for r in analytics.peak_concurrent_sessions(scores).collect()}
    assert got == expected


def test_missing_store_is_created_and_the_other_keeps_its_rows(spark, scores):
    run = new_run_folder(spark, "test-layout")
    scores.write.parquet(f"{run}/score_store.parquet")
    layout = jobs.create_store_tables(spark, run).collect()
    assert [r.column_name for r in layout if r.table_name == "scores"] == scores.columns
    assert {(r.column_name, r.data_type, r.max_chars, r.is_key) for r in layout if r.is_key} == {
        ("player_id", "bigint", None, True), ("scores_id", "string", 20, True)}
    assert spark.read.parquet(f"{run}/score_store.parquet").count() == scores.count()
    assert spark.read.parquet(f"{run}/player_store.parquet").count() == 0


def test_load_starts_from_csv_files_and_keeps_dropped_lines(spark, tmp_path):
    # invented files; the second column order differs from the first
    for name, text in {
        "players/2024-01-07/a.csv": "player_id,username,email,registration_date,country,level\n1,ann,a@x,2024-01-01,FR,3\n",
        "players/2024-01-14/b.csv": "username,player_id,email,registration_date,country,level\nbob,1,,2024-01-02,FR,4\ncy,2,,2024-01-02,,1\n",
        "scores/2024-01-07/a.csv": "score_id,player_id,game,score,duration_minutes,played_at,platform\n"
                                   "S1,1,g,10,5,2024-01-01 10:00:00,PC\nS2,9,g,10,5,2024-01-01 10:00:00,PC\n",
    }.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)
    run = new_run_folder(spark, "test-csv-load")
    stores = StoreSet(f"{run}/old/players", f"{run}/old/scores")
    ensure_store_tables(spark, stores)
    assert store_layout(spark, stores).count() == 13
    done = load_drop_folders(spark, str(tmp_path), stores, f"{run}/new")
    assert set(done.counts) == {("players", "extracted", 3), ("players", "cleaned", 2), ("players", "loaded", 2),
                                ("scores", "extracted", 2), ("scores", "cleaned", 1), ("scores", "loaded", 1)}
    assert {r.username for r in read_stores(spark, done.stores)[0].collect()} == {"ann", "cy"}
    assert [r.username for r in spark.read.parquet(f"{run}/new/rejected/players").collect()] == ["bob"]
    assert [r.score_id for r in spark.read.parquet(f"{run}/new/rejected/scores").collect()] == ["S2"]
