"""Published tables and player ratings over made-up stores."""

import math
import random

import numpy as np
import pytest

from ludex.plans import ratings, warehouse
from ludex.sources.stores import new_run_folder

SCORES = "scores_id string, player_id bigint, game string, score int, duration_minutes int, " \
         "played_at timestamp_ntz, platform string"
PLAYERS = "player_id bigint, country string"


def test_numbers_last_over_runs(spark):
    def scores(*rows):
        return spark.createDataFrame([(f"S{i}", *r[:2], 5, None, None, r[2]) for i, r in enumerate(rows)], SCORES)

    players = spark.createDataFrame([(1, "Pérou"), (2, "chad"), (3, None)], PLAYERS)
    first, second = new_run_folder(spark, "publish"), new_run_folder(spark, "publish")
    with pytest.raises(ValueError):
        warehouse.published(spark, first, "sessions")
    warehouse.publish(spark, players, scores((1, "go", "PC"), (2, "Écho", "pc"), (3, "echo", None), (4, None, "PC ")), first)
    assert {tuple(r) for r in warehouse.published(spark, first, "games").select("number", "label").collect()} == {(1, "echo"), (2, "go")}
    got = {tuple(r)[:5] for r in warehouse.published(spark, first, "sessions").collect()}
    assert got == {("S0", 1, 1, 2, 1), ("S1", 2, 2, 1, 1), ("S2", 3, None, 1, None), ("S3", 4, None, None, 2)}

    warehouse.publish(spark, players, scores((1, "ECHO", "PC"), (1, "Chess", "PC"), (1, "a", "PC")), second, earlier=first)
    games = {tuple(r) for r in warehouse.published(spark, second, "games").select("number", "label").collect()}
    assert games == {(1, "ECHO"), (2, "go"), (3, "Chess"), (4, "a")}
    assert [r.game_id for r in warehouse.published(spark, second, "sessions").orderBy("scores_id").collect()] == [1, 3, 4]


def test_ratings_are_the_least_squares_fit(spark):
    rng = random.Random(2)
    games = {"Go": 10, "gO": 10, "Chess": 5000, "Écho": 80, "echo": 80, "Solo": 7}
    rows = []
    for i in range(600):
        player = rng.choice([7, rng.randint(1, 40)]) if i % 9 else 100 + i % 2
        game = rng.choice(["Go", "gO", "Chess", "Écho", "echo"]) if player < 100 else "Solo"  # two sets with nothing in common
        rows.append((f"S{i}", player, game, int(games[game] * rng.uniform(0.5, 20)), None, None, None))
    rows += [("X", 1, None, 5, None, None, None), ("Y", 1, "Go", 0, None, None, None)]
    got = {r.player_id: (r.sessions, r.strength) for r in ratings.player_ratings(spark.createDataFrame(rows, SCORES)).collect()}

    used = [(r[1], r[2].lower().replace("é", "e"), math.log(r[3])) for r in rows if r[2] and r[3] > 0]
    columns = {key: i for i, key in enumerate(sorted({("p", r[0]) for r in used}) + sorted({("g", r[1]) for r in used}))}
    x = np.zeros((len(used), len(columns)))
    for row, (player, game, _) in zip(x, used):
        row[columns["p", player]] = row[columns["g", game]] = 1
    fit = np.linalg.lstsq(x, np.array([r[2] for r in used]), rcond=None)[0]
    own = np.array([fit[columns["p", r[0]]] for r in used])
    solo = np.array([r[1] == "solo" for r in used])
    assert got.keys() == {r[0] for r in used}
    for (player, _, _), strength, alone in zip(used, own, solo):
        assert got[player][0] == sum(r[0] == player for r in used)
        assert math.isclose(got[player][1], math.exp(strength - own[solo == alone].mean()), rel_tol=1e-9)


def test_ratings_of_no_scores(spark):
    assert ratings.player_ratings(spark.createDataFrame([], SCORES)).count() == 0
