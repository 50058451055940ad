"""One fair strength for every player, over games with very different scales.

The logarithm of a score is taken as its game's level plus its player's strength, fitted by
least squares. Given the levels, a player's best strength is a plain mean, so only the levels
have to be solved for. They are found by conjugate gradients: each step is one pass over a table with one row
per player, and gathers one number for each game. Only these vectors are on the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.plans.analytics import with_label
from ludex.sources.stores import written

EXACT = 1e-12


def _total(value) -> Column:
    """The sum of ``value(cell)`` over a player's games."""
    return F.aggregate("cells", F.lit(0.0), lambda total, cell: total + value(cell))


def _with_vector(players: DataFrame, vector: np.ndarray) -> DataFrame:
    one = players.sparkSession.createDataFrame([(vector.tolist(),)], "v array<double>")
    return players.crossJoin(F.broadcast(one))


def _by_game(rows: DataFrame, value: Column, games: int, merge=F.sum, start: float = 0.0) -> np.ndarray:
    """``value`` of every cell, merged for each game."""
    out = np.full(games, start)
    for game, merged in rows.select(F.explode("cells").alias("cell"), "*").groupBy("cell.game").agg(merge(value)).collect():
        out[game] = merged
    return out


def connected_sets(players: DataFrame, games: int) -> np.ndarray:
    """The smallest game that each game is linked to by players of both, directly or through others."""
    sets = np.arange(games)
    while True:
        rows = _with_vector(players, sets.astype(float)).withColumn("least", F.array_min(F.transform("cells", lambda c: F.col("v")[c["game"]])))
        near = _by_game(rows, F.col("least"), games, F.min).astype(int)
        if (near == sets).all():
            return sets
        np.minimum.at(near, sets, near.copy())  # a set follows the one of its games that moved furthest
        sets = near[sets]
        while (sets[sets] != sets).any():
            sets = sets[sets]


def _levels(players: DataFrame, games: int) -> np.ndarray:
    """The log level of every game, up to a constant for each connected set."""
    cell = F.col("cell")
    sizes = _by_game(players, cell["n"].cast("double"), games)
    mean = players.withColumn("mean", _total(lambda c: c["logs"]) / F.col("sessions"))
    rest = _by_game(mean, cell["logs"] - cell["n"] * F.col("mean"), games)
    levels, limit = np.zeros(games), EXACT * np.abs(rest).max(initial=0)
    step, last = np.zeros(games), 1.0
    while np.abs(rest).max(initial=0) > limit:
        size = rest @ (rest / sizes)
        step = rest / sizes + size / last * step
        rows = _with_vector(players, step)
        rows = rows.withColumn("mean", _total(lambda c: c["n"] * F.col("v")[c["game"]]) / F.col("sessions"))
        moved = _by_game(rows, cell["n"] * (F.col("v")[cell["game"]] - F.col("mean")), games)
        if step @ moved <= 0:  # nothing left but rounding errors
            break
        length = size / (step @ moved)
        levels, rest, last = levels + length * step, rest - length * moved, size
    return levels


def player_ratings(scores: DataFrame) -> DataFrame:
    """Sessions and strength of every player with a score above 0 in a named game.

    A strength of 1.6 means scores 60 % above the average for the same games. Where players and
    games fall into sets with nothing in common, each set has its own average. Multiplying all
    scores of a game by one number changes no strength.
    """
    cells = scores.where("game is not null and score > 0").groupBy("player_id", "game").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.log(F.col("score").cast("double"))).alias("logs"))
    cells = with_label(cells, "game").groupBy("player_id", "game").agg(F.sum("n").alias("n"), F.sum("logs").alias("logs"))
    cells = written(cells, "rating-cells")
    spark = scores.sparkSession
    names = [name for name, in cells.select("game").distinct().orderBy("game").collect()]
    numbers = spark.createDataFrame(list(zip(names, range(len(names)))), "name string, number int")
    players = written(cells.join(F.broadcast(numbers), F.col("game") == F.col("name")).groupBy("player_id").agg(
        F.sum("n").alias("sessions"), F.collect_list(F.struct(F.col("number").alias("game"), "n", "logs")).alias("cells")), "rating-players")

    rated = _with_vector(players, _levels(players, len(names))).select(
        "player_id", "sessions", F.col("cells")[0]["game"].alias("game"),
        (_total(lambda c: c["logs"] - c["n"] * F.col("v")[c["game"]]) / F.col("sessions")).alias("strength"))
    sets = spark.createDataFrame([(i, int(s)) for i, s in enumerate(connected_sets(players, len(names)))], "game int, set int")
    rated = rated.join(F.broadcast(sets), "game")
    means = rated.groupBy("set").agg((F.sum(F.col("strength") * F.col("sessions")) / F.sum("sessions")).alias("mean"))
    return rated.join(means, "set").select("player_id", "sessions", F.exp(F.col("strength") - F.col("mean")).alias("strength"))
