"""Report sections over the stored tables.

Each function takes the stored players and/or scores as DataFrames and returns
a small result.  Groupings of stored text ignore case and accents (see
:mod:`ludex.functions.collation`): measures are first reduced per exact
spelling, with map-side combine, then merged per collated value.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludex.functions.collation import fold, merge_spellings
from ludex.plans.measures import exact_sum, mean_half_up, mean_to_one_place


def total_counts(players: DataFrame, scores: DataFrame) -> DataFrame:
    """One row: stored players, stored scores and distinct games (case- and accent-blind)."""
    per_game = scores.groupBy("game").agg(F.count(F.lit(1)).alias("n"))
    score_side = per_game.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("scores"),
        F.count_distinct(fold("game")).cast("bigint").alias("games"),
    )
    player_side = players.agg(F.count(F.lit(1)).cast("bigint").alias("players"))
    return player_side.crossJoin(score_side).select("players", "scores", "games")


def count_distinct_games(scores: DataFrame) -> DataFrame:
    """One row: number of distinct non-null games, compared ignoring case and accents."""
    spellings = scores.select("game").where(F.col("game").isNotNull()).distinct()
    return spellings.agg(F.count_distinct(fold("game")).cast("bigint").alias("games"))


def scores_with_players(scores: DataFrame, players: DataFrame) -> DataFrame:
    """Inner join on ``player_id``: each score with its player's username."""
    return scores.join(players.select("player_id", "username"), "player_id", "inner")


def join_scores_players(scores: DataFrame, players: DataFrame) -> DataFrame:
    """``scores_id, player_id, username, game, score`` for scores with a stored player."""
    return scores_with_players(scores, players).select("scores_id", "player_id", "username", "game", "score")


def top_scores(scores: DataFrame, players: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best joined scores, ties by ``scores_id``, ranked from 1.

    Only the ``k`` best of each player can be among them, so the others never reach the join.
    """
    best = (F.col("score").desc(), F.col("scores_id").asc())
    own = F.row_number().over(Window.partitionBy("player_id").orderBy(*best))
    few = scores.select("scores_id", "player_id", "game", "score").withColumn("_own", own).where(F.col("_own") <= k)
    top = scores_with_players(few, players).orderBy(*best).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*best)).cast("int").alias("rank"),
        "scores_id", "username", "game", "score",
    )


def avg_score_by_game(scores: DataFrame) -> DataFrame:
    """Sessions and exact mean score per game group (null games are one group)."""
    partial = scores.groupBy("game").agg(
        F.count(F.lit(1)).alias("n"), exact_sum("score").alias("total")
    )
    merged = merge_spellings(partial, "game", {"sessions": "n", "total": "total"})
    return merged.select(
        "game",
        F.col("sessions").cast("bigint").alias("sessions"),
        mean_half_up(F.col("total"), F.col("sessions")).alias("avg_score"),
    )


def players_by_country(players: DataFrame) -> DataFrame:
    """Stored players per country group, leaving out players without a country."""
    partial = players.where(F.col("country").isNotNull()).groupBy("country").agg(F.count(F.lit(1)).alias("n"))
    merged = merge_spellings(partial, "country", {"players": "n"})
    return merged.select("country", F.col("players").cast("bigint").alias("players"))


def sessions_by_platform(scores: DataFrame) -> DataFrame:
    """Stored score rows per platform group, leaving out rows without a platform."""
    partial = scores.where(F.col("platform").isNotNull()).groupBy("platform").agg(F.count(F.lit(1)).alias("n"))
    merged = merge_spellings(partial, "platform", {"sessions": "n"})
    return merged.select("platform", F.col("sessions").cast("bigint").alias("sessions"))


RULE = "=" * 60
TITLE = "Game score report"


SECTIONS = ("Totals", "Top 5 scores", "Mean score per game", "Players per country", "Sessions per platform")


def _ranked_lines(df: DataFrame, label: str, measure: str, text: F.Column) -> DataFrame:
    """Lines of each report ordered by measure descending, ties by label ascending with nulls last."""
    order = Window.partitionBy("report").orderBy(F.col(measure).desc(), F.col(label).asc_nulls_last())
    return df.select("report", F.row_number().over(order).cast("bigint").alias("pos"), text.alias("line"))


def _shown(c: str) -> F.Column:
    return F.coalesce(F.col(c).cast("string"), F.lit("None"))


def report_lines(totals: DataFrame, top: DataFrame, means: DataFrame, countries: DataFrame, platforms: DataFrame,
                 times: dict[int, datetime]) -> DataFrame:
    """Any number of reports as ``(report, section_no, line_no, line)``.

    ``times`` has the number and the generation time of each report. The tables are the results of
    the functions above with the number of their report in ``report``. Only these aggregated rows
    reach the ordering windows.
    """
    fixed = []
    for n, time in times.items():
        fixed += [(n, 0, pos, line) for pos, line in enumerate((RULE, TITLE, f"Generated: {time:%Y-%m-%d %H:%M:%S}", RULE, ""))]
        for no, heading in enumerate(SECTIONS, 1):
            fixed += [(n, no, 0, f"--- {heading} ---"), (n, no, 1 << 40, "")]
        fixed.append((n, len(SECTIONS) + 1, 0, RULE))
    body = totals.sparkSession.createDataFrame(fixed, "report int, section_no int, pos bigint, line string")
    bodies = (
        totals.select("report", F.posexplode(F.array(
            F.concat(F.lit("Players : "), F.col("players").cast("string")),
            F.concat(F.lit("Scores : "), F.col("scores").cast("string")),
            F.concat(F.lit("Games : "), F.col("games").cast("string")))).alias("pos", "line")).withColumn("pos", F.col("pos") + 1),
        top.select("report", F.col("rank").alias("pos"), F.concat(
            F.col("rank").cast("string"), F.lit(". "), _shown("username"), F.lit(" | "),
            _shown("game"), F.lit(" | "), F.col("score").cast("string")).alias("line")),
        _ranked_lines(means, "game", "avg_score",
                      F.concat(_shown("game"), F.lit(" : "), mean_to_one_place(F.col("avg_score")))),
        _ranked_lines(countries, "country", "players",
                      F.concat(_shown("country"), F.lit(" : "), F.col("players").cast("string"))),
        _ranked_lines(platforms, "platform", "sessions",
                      F.concat(_shown("platform"), F.lit(" : "), F.col("sessions").cast("string"))),
    )
    for no, lines in enumerate(bodies, 1):
        body = body.unionByName(lines.select("report", F.lit(no).alias("section_no"), F.col("pos").cast("bigint").alias("pos"), "line"))
    order = Window.partitionBy("report").orderBy("section_no", "pos")
    return body.select("report", "section_no", F.row_number().over(order).cast("int").alias("line_no"), "line")


def summary_report(players: DataFrame, scores: DataFrame, run_time: datetime) -> DataFrame:
    """The five-section report as ``(section_no, line_no, line)``.

    ``run_time`` is printed as the generation time, to the second, which
    keeps the report reproducible.
    """
    parts = (total_counts(players, scores), top_scores(scores, players), avg_score_by_game(scores),
             players_by_country(players), sessions_by_platform(scores))
    return report_lines(*[df.withColumn("report", F.lit(0)) for df in parts], {0: run_time}).drop("report")


# SQL (DuckDB dialect) stating the same results over the stored tables, an independent check
# used by the tests.  ``lower(strip_accents(x))`` is the case- and accent-blind key.

TOTAL_COUNTS_SQL = """
SELECT (SELECT count(*) FROM player_store) AS players,
       (SELECT count(*) FROM score_store) AS scores,
       (SELECT count(DISTINCT lower(strip_accents(game))) FROM score_store) AS games
"""

COUNT_DISTINCT_GAMES_SQL = """
SELECT count(DISTINCT lower(strip_accents(game))) AS games FROM score_store
"""

TOP_SCORES_SQL = """
SELECT row_number() OVER (ORDER BY s.score DESC, s.scores_id) AS rank, s.scores_id, p.username, s.game, s.score
FROM score_store s JOIN player_store p USING (player_id)
ORDER BY s.score DESC, s.scores_id LIMIT 5
"""

AVG_SCORE_BY_GAME_SQL = """
SELECT min(game) AS game, count(*) AS sessions,
       CAST(((sum(score)::HUGEINT * 20000 + count(*)) // (2 * count(*))) AS DECIMAL(24,0))::DECIMAL(24,4) / 10000
         AS avg_score
FROM score_store GROUP BY lower(strip_accents(game))
"""

PLAYERS_BY_COUNTRY_SQL = """
SELECT min(country) AS country, count(*) AS players FROM player_store
WHERE country IS NOT NULL GROUP BY lower(strip_accents(country))
"""

SESSIONS_BY_PLATFORM_SQL = """
SELECT min(platform) AS platform, count(*) AS sessions FROM score_store
WHERE platform IS NOT NULL GROUP BY lower(strip_accents(platform))
"""

JOIN_SCORES_PLAYERS_SQL = """
SELECT s.scores_id, s.player_id, p.username, s.game, s.score
FROM score_store s JOIN player_store p USING (player_id)
"""
