"""Analytics over the stored players and scores.

Groupings by game, country or platform ignore case and accents.  Measures are
first reduced for each exact spelling, with map-side combine: to the best few rows,
to moments, to sketches or to distinct pairs.  Only these reduced rows are then
merged over the spellings of one group, so a popular game never moves whole.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludex.functions.collation import fold, merge_groups, spelling_labels
from ludex.sources.stores import checkpoint_root, written
from ludex.plans.measures import exact_sum, mean_half_up
from ludex.plans.report import scores_with_players


def with_label(df: DataFrame, col: str) -> DataFrame:
    """Replace ``col`` by its group label (rows with a null ``col`` are dropped).

    The labels are written and read back, so that Spark knows their size and can broadcast
    them instead of moving all rows by ``col``.
    """
    labels = written(spelling_labels(df, col, "_label"), "labels")
    return df.join(labels, col, "inner").drop(col).withColumnRenamed("_label", col)


def leaderboard_by_game(scores: DataFrame, players: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` joined scores within every game group, ties by ``scores_id``.

    ``row_number() <= k`` lets Spark limit each spelling map-side before the
    shuffle, so a popular game sends no more than ``k`` rows per task.
    """
    joined = scores_with_players(
        scores.where(F.col("game").isNotNull()).select("scores_id", "player_id", "game", "score"), players
    )
    best = (F.col("score").desc(), F.col("scores_id").asc())
    few = joined.withColumn("rank", F.row_number().over(Window.partitionBy("game").orderBy(*best))).where(F.col("rank") <= k)
    group = Window.partitionBy("_k")
    return (
        few.withColumn("_k", fold("game"))
        .withColumn("game", F.min("game").over(group))
        .withColumn("rank", F.row_number().over(group.orderBy(*best)))
        .where(F.col("rank") <= k)
        .select("game", F.col("rank").cast("int"), "scores_id", "username", "score")
    )


def player_stats(players: DataFrame, scores: DataFrame) -> DataFrame:
    """Per stored player: sessions, total, best and mean score, first and last play."""
    per_player = scores.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum(F.col("score").cast("bigint")).alias("total_score"),
        F.max("score").alias("best_score"),
        F.min("played_at").alias("first_played"),
        F.max("played_at").alias("last_played"),
    )
    joined = players.select("player_id", "username").join(per_player, "player_id", "left")
    return joined.select(
        "player_id",
        "username",
        F.coalesce(F.col("sessions"), F.lit(0)).cast("bigint").alias("sessions"),
        F.col("total_score").cast("bigint"),
        F.col("best_score").cast("int"),
        mean_half_up(F.col("total_score"), F.col("sessions")).alias("avg_score"),
        F.col("first_played").cast("timestamp_ntz"),
        F.col("last_played").cast("timestamp_ntz"),
    )


def country_game_means(scores: DataFrame, players: DataFrame) -> DataFrame:
    """Sessions and exact mean score per (country group, game group)."""
    joined = scores.select("player_id", "game", "score").join(
        players.select("player_id", "country"), "player_id", "inner"
    ).where(F.col("country").isNotNull() & F.col("game").isNotNull())
    partial = joined.groupBy("country", "game").agg(
        F.count(F.lit(1)).alias("n"), exact_sum("score").alias("total")
    )
    merged = merge_groups(partial, [], ["country", "game"], {"sessions": "n", "total": "total"})
    return merged.select(
        "country", "game",
        F.col("sessions").cast("bigint").alias("sessions"),
        mean_half_up(F.col("total"), F.col("sessions")).alias("avg_score"),
    )


def sessions_by_day(scores: DataFrame) -> DataFrame:
    """Stored sessions per calendar day of play (wall clock) and platform group."""
    partial = (
        scores.where(F.col("played_at").isNotNull() & F.col("platform").isNotNull())
        .groupBy(F.to_date("played_at").alias("day"), "platform")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    merged = merge_groups(partial, ["day"], ["platform"], {"sessions": "n"})
    return merged.select("day", "platform", F.col("sessions").cast("bigint"))


def registrations_by_month(players: DataFrame) -> DataFrame:
    """Stored players per month of registration (first day of the month)."""
    return (
        players.where(F.col("registration_date").isNotNull())
        .groupBy(F.trunc("registration_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("players"))
    )


def most_active_players(scores: DataFrame, players: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` players with the most stored sessions, ties by id, with their names.

    Counts are combined map-side, so the heavy account is summed in pieces. Players are
    reduced to the ``k`` winners before names are attached.
    """
    counts = scores.groupBy("player_id").agg(F.count(F.lit(1)).alias("sessions"))
    top = counts.orderBy(F.col("sessions").desc(), F.col("player_id").asc()).limit(k)
    names = players.select("player_id", "username").join(F.broadcast(top.select("player_id")), "player_id", "left_semi")
    named = top.join(F.broadcast(names), "player_id", "left")
    order = Window.orderBy(F.col("sessions").desc(), F.col("player_id").asc())
    return named.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "player_id", "username", F.col("sessions").cast("bigint"),
    )


def score_duration_fit(scores: DataFrame) -> DataFrame:
    """Per game group, the least-squares line ``score = intercept + slope * duration``.

    Each spelling is reduced to its moments around its own means; these are then
    moved to the means of the group and added up.
    """
    rows = scores.where(F.col("game").isNotNull() & F.col("duration_minutes").isNotNull())
    y, x = F.col("score").cast("double"), F.col("duration_minutes").cast("double")
    parts = rows.groupBy("game").agg(
        F.count(F.lit(1)).alias("n"), F.avg(x).alias("x"), F.avg(y).alias("y"),
        F.regr_sxx(y, x).alias("xx"), F.regr_syy(y, x).alias("yy"), F.regr_sxy(y, x).alias("xy"),
        F.min(x).alias("x0"), F.max(x).alias("x1"), F.min(y).alias("y0"), F.max(y).alias("y1"),
    ).withColumn("_k", fold("game"))
    group = Window.partitionBy("_k")
    for c in "xy":
        parts = parts.withColumn(f"m{c}", F.sum(F.col("n") * F.col(c)).over(group) / F.sum("n").over(group))
    dx, dy = F.col("x") - F.col("mx"), F.col("y") - F.col("my")
    fit = parts.groupBy("_k", "mx", "my").agg(
        F.min("game").alias("game"), F.sum("n").cast("bigint").alias("rows"),
        F.sum(F.col("xx") + F.col("n") * dx * dx).alias("xx"),
        F.sum(F.col("yy") + F.col("n") * dy * dy).alias("yy"),
        F.sum(F.col("xy") + F.col("n") * dx * dy).alias("xy"),
        (F.min("x0") < F.max("x1")).alias("x_varies"), (F.min("y0") < F.max("y1")).alias("y_varies"),
    ).withColumn("slope", F.when(F.col("x_varies"), F.try_divide("xy", "xx")))
    return fit.select(
        "game", "rows", (F.col("my") - F.col("slope") * F.col("mx")).alias("intercept"), "slope",
        F.when(F.col("y_varies"), F.col("slope") * F.try_divide("xy", "yy")).alias("r2"),
    )


def score_outliers(scores: DataFrame, min_rows: int = 30, sigmas: float = 3.0) -> DataFrame:
    """Scores more than ``sigmas`` population standard deviations above their game's mean.

    Means and deviations have one row for each spelling. They are written and read back, so
    that Spark knows their size and can broadcast them instead of moving all scores.
    """
    score = F.col("score").cast("double")
    parts = scores.where(F.col("game").isNotNull()).groupBy("game").agg(
        F.count("score").alias("n"), F.avg(score).alias("mean"), F.var_pop(score).alias("var"))
    group = Window.partitionBy(fold("game"))
    parts = parts.withColumn("rows", F.sum("n").over(group)).withColumn("m", F.sum(F.col("n") * F.col("mean")).over(group) / F.col("rows"))
    off = F.col("mean") - F.col("m")
    limits = parts.select(
        "game", F.min("game").over(group).alias("label"), "rows", "m",
        F.sqrt(F.sum(F.col("n") * (F.col("var") + off * off)).over(group) / F.col("rows")).alias("s"),
    ).where((F.col("rows") >= min_rows) & (F.col("s") > 0))
    return (
        scores.select("scores_id", "player_id", "game", "score").join(written(limits, "score-limits"), "game")
        .where(F.col("score") > F.col("m") + F.lit(sigmas) * F.col("s"))
        .select("scores_id", "player_id", F.col("label").alias("game"), "score",
                ((F.col("score") - F.col("m")) / F.col("s")).alias("z"))
    )


def approx_distinct(df: DataFrame, group: str, value: str, rsd: float = 0.01,
                    exact_below: int = 2000) -> DataFrame:
    """``(group, estimate)``: distinct ``value`` per ``group``.

    Large groups use a HyperLogLog++ sketch (relative standard error ``rsd``),
    merged map-side, so no task ever holds a group's distinct values.  Groups
    whose estimate is under ``exact_below`` are small by construction and are
    counted exactly in a second pass over the distinct pairs.
    """
    rows = df.where(F.col(group).isNotNull()).select(group, value)
    est = rows.groupBy(group).agg(F.approx_count_distinct(value, rsd).alias("est"))
    small = est.where(F.col("est") < exact_below).select(group)
    exact = (
        rows.where(F.col(value).isNotNull()).distinct().join(small, group)
        .groupBy(group).agg(F.count(F.lit(1)).alias("exact"))
    )
    return est.join(exact, group, "left").select(
        group, F.coalesce(F.col("exact"), F.col("est")).cast("double").alias("players_estimate")
    )


def approx_players_per_game(scores: DataFrame) -> DataFrame:
    """Estimated distinct players per game group."""
    labelled = with_label(scores.where(F.col("game").isNotNull()).select("game", "player_id").distinct(), "game")
    return approx_distinct(labelled, "game", "player_id")


def approx_daily_active_players(scores: DataFrame) -> DataFrame:
    """Estimated distinct players per calendar day of play."""
    days = scores.where(F.col("played_at").isNotNull()).select(
        F.to_date("played_at").alias("day"), "player_id"
    )
    return approx_distinct(days, "day", "player_id")


def approx_score_quantiles(scores: DataFrame, k: int = 2000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of score per game group.

    Every spelling is reduced to a KLL sketch, and the sketches of a group are merged. With
    ``k`` of 2000 ranks are within about 0.2 % of the group's size.
    """
    parts = scores.where(F.col("game").isNotNull()).groupBy("game").agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_bigint(F.col("score").cast("bigint"), k).alias("sketch"))
    merged = parts.groupBy(fold("game").alias("_k")).agg(
        F.min("game").alias("game"), F.sum("n").cast("bigint").alias("rows"), F.kll_merge_agg_bigint("sketch", k).alias("sketch"))
    return merged.select("game", "rows", *[
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).cast("int").alias(name)
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))])


def player_standings(scores: DataFrame) -> DataFrame:
    """Place of every player in every game group by best score; equal scores share a place.

    Places come from the number of players at each distinct best score, so that a
    popular game's players are never ranked row by row in one task.
    """
    rows = scores.where(F.col("game").isNotNull()).groupBy("game", "player_id").agg(F.max("score").alias("best_score"))
    best = with_label(rows, "game").groupBy("game", "player_id").agg(F.max("best_score").alias("best_score"))
    levels = best.groupBy("game", "best_score").agg(F.count(F.lit(1)).alias("n"))
    game = Window.partitionBy("game")
    higher = game.orderBy(F.col("best_score").desc()).rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.select("game", "best_score", (F.coalesce(F.sum("n").over(higher), F.lit(0)) + 1).alias("place"), F.sum("n").over(game).alias("players"))
    return best.join(levels, ["game", "best_score"]).select("game", "player_id", "best_score", "place", "players")


def peak_concurrent_sessions(scores: DataFrame) -> DataFrame:
    """Per game group and day, the most sessions running at one moment and when that was first so.

    A session runs from ``played_at`` until ``duration_minutes`` later, that moment excluded, and
    counts on every day it touches. Starts and ends are added up for each second before
    they are put in order, so a day has a bounded number of moments however popular the game.
    """
    minutes = F.make_dt_interval(mins=F.col("duration_minutes"))
    runs = scores.where("game is not null and played_at is not null and duration_minutes > 0").select(
        "game", F.col("played_at").alias("start"), (F.col("played_at") + minutes).alias("end"))
    last_day = F.to_date(F.col("end") - F.expr("interval 1 microsecond"))
    days = runs.withColumn("day", F.explode(F.sequence(F.to_date("start"), last_day, F.expr("interval 1 day"))))
    begins = F.greatest("start", F.col("day").cast("timestamp_ntz"))
    moments = days.select("game", "day", F.explode(F.array(
        F.struct(begins.alias("moment"), F.lit(1).alias("step")),
        F.struct(F.col("end").alias("moment"), F.lit(-1).alias("step")))).alias("m")).select("game", "day", "m.*")
    steps = moments.where(F.to_date("moment") == F.col("day")).groupBy("game", "day", "moment").agg(F.sum("step").alias("step"))
    steps = with_label(steps, "game").groupBy("game", "day", "moment").agg(F.sum("step").alias("step"))
    running = F.sum("step").over(Window.partitionBy("game", "day").orderBy("moment"))
    return steps.withColumn("running", running).groupBy("game", "day").agg(
        F.max("running").alias("peak_sessions"),
        F.min_by("moment", F.struct(-F.col("running"), "moment")).alias("reached_at"))


def player_clusters(players: DataFrame, scores: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Behaviour segments of stored players by k-means over level, sessions and mean score.

    Features are standardised so no single scale dominates; players without
    scores have 0 sessions and a mean of 0, players without a level get 0.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    per_player = scores.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("sessions"), F.avg(F.col("score").cast("double")).alias("mean_score")
    )
    feats = players.select("player_id", "level").join(per_player, "player_id", "left").select(
        "player_id",
        F.coalesce(F.col("level").cast("double"), F.lit(0.0)).alias("level"),
        F.coalesce(F.col("sessions").cast("double"), F.lit(0.0)).alias("sessions"),
        F.coalesce(F.col("mean_score"), F.lit(0.0)).alias("mean_score"),
    )
    vec = VectorAssembler(inputCols=["level", "sessions", "mean_score"], outputCol="raw").transform(feats)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(vec).transform(vec)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment").fit(scaled)
    return model.transform(scaled).select(
        "player_id", F.col("level").cast("int").alias("level"),
        F.col("sessions").cast("bigint").alias("sessions"),
        F.col("mean_score").alias("mean_score"), F.col("segment").cast("int"),
    )


def linked_accounts(players: DataFrame, checkpoint_every: int = 4) -> DataFrame:
    """Players linked through a shared username (exact) or email (ignoring case), transitively.

    Connected components by min-label propagation over the player-attribute
    graph: each round every attribute takes the smallest label of its players,
    then every player the smallest label of its attributes.  No pairs are
    materialised, so a name shared by many players costs one row per player.
    Lineage is cut with ``checkpoint()`` every few rounds.
    """
    spark: SparkSession = players.sparkSession
    checkpoint_root(spark)
    attrs = (
        players.where(F.col("username").isNotNull())
        .select("player_id", F.concat(F.lit("u:"), F.col("username")).alias("attr"))
        .unionByName(
            players.where(F.col("email").isNotNull())
            .select("player_id", F.concat(F.lit("e:"), F.lower("email")).alias("attr"))
        )
        .distinct()
    )
    # only attributes shared by two or more players can link anyone
    shared = attrs.groupBy("attr").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("attr")
    edges = attrs.join(shared, "attr", "left_semi").checkpoint()
    labels = edges.select("player_id").distinct().withColumn("label", F.col("player_id"))
    for i in itertools.count():  # until no label changes, however long the chains
        attr_min = edges.join(labels, "player_id").groupBy("attr").agg(F.min("label").alias("label"))
        new = edges.join(attr_min, "attr").groupBy("player_id").agg(F.min("label").alias("label"))
        if (i + 1) % checkpoint_every == 0:
            new = new.checkpoint()
        changed = new.join(labels.withColumnRenamed("label", "old"), "player_id").where(
            F.col("label") != F.col("old")
        )
        labels = new
        if changed.isEmpty():
            break
    labels = labels.checkpoint()
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").where(F.col("group_size") >= 2).select(
        "player_id", F.col("label").cast("bigint").alias("group_id"), F.col("group_size").cast("bigint")
    )


# SQL (DuckDB dialect) stating the analytics that SQL can state directly, an independent check
# used by the tests.

REGISTRATIONS_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', registration_date) AS DATE) AS month, count(*) AS players
FROM player_store WHERE registration_date IS NOT NULL GROUP BY 1
"""

PLAYER_STATS_SQL = """
SELECT p.player_id, p.username, count(s.player_id) AS sessions, sum(s.score) AS total_score,
       max(s.score) AS best_score,
       CASE WHEN count(s.player_id) > 0 THEN
         CAST(((sum(s.score)::HUGEINT * 20000 + count(s.player_id)) // (2 * count(s.player_id))) AS DECIMAL(24,0))
           ::DECIMAL(24,4) / 10000 END AS avg_score,
       min(s.played_at) AS first_played, max(s.played_at) AS last_played
FROM player_store p LEFT JOIN score_store s USING (player_id)
GROUP BY p.player_id, p.username
"""

MOST_ACTIVE_PLAYERS_SQL = """
WITH c AS (SELECT player_id, count(*) AS sessions FROM score_store GROUP BY player_id
           ORDER BY sessions DESC, player_id LIMIT 10)
SELECT row_number() OVER (ORDER BY c.sessions DESC, c.player_id) AS rank, c.player_id, p.username, c.sessions
FROM c LEFT JOIN player_store p USING (player_id)
"""

SESSIONS_BY_DAY_SQL = """
SELECT CAST(played_at AS DATE) AS day, min(platform) AS platform, count(*) AS sessions
FROM score_store WHERE played_at IS NOT NULL AND platform IS NOT NULL
GROUP BY CAST(played_at AS DATE), lower(strip_accents(platform))
"""

LEADERBOARD_BY_GAME_SQL = """
WITH j AS (
  SELECT s.scores_id, s.game, s.score, p.username, lower(strip_accents(s.game)) AS k
  FROM score_store s JOIN player_store p USING (player_id) WHERE s.game IS NOT NULL),
l AS (SELECT k, min(game) AS label FROM j GROUP BY k),
r AS (SELECT j.*, row_number() OVER (PARTITION BY j.k ORDER BY j.score DESC, j.scores_id) AS rank FROM j)
SELECT l.label AS game, r.rank, r.scores_id, r.username, r.score FROM r JOIN l USING (k) WHERE r.rank <= 5
"""


def _play_week(played_at: F.Column, epoch: str = "2023-01-02") -> F.Column:
    """Monday-based week start of a wall-clock play time (no time zone involved)."""
    day = F.to_date(played_at)
    return F.date_sub(day, F.pmod(F.datediff(day, F.to_date(F.lit(epoch))), F.lit(7)).cast("int"))


def weekly_retention(scores: DataFrame) -> DataFrame:
    """Per play week: active players, how many play again the next week, and that share.

    Activity is reduced to distinct ``(player, week)`` pairs first (map-side
    combined, so the heavy account is one pair per week); the next-week test is an
    equi-join of those pairs with themselves shifted by seven days.
    """
    active = scores.where(F.col("played_at").isNotNull()).select(
        "player_id", _play_week(F.col("played_at")).alias("week")).distinct()
    nxt = active.select("player_id", F.date_sub(F.col("week"), 7).alias("week"), F.lit(1).alias("_back"))
    joined = active.join(nxt, ["player_id", "week"], "left")
    return joined.groupBy("week").agg(
        F.count(F.lit(1)).cast("bigint").alias("active_players"),
        F.count("_back").cast("bigint").alias("returning_players"),
    ).withColumn("retention", F.round(F.col("returning_players") / F.col("active_players"), 4))


def game_popularity_trend(scores: DataFrame) -> DataFrame:
    """Sessions per game group and play week, with the change from the week before.

    A week without sessions counts as 0; the first week of a game has no change.
    """
    partial = (scores.where(F.col("played_at").isNotNull() & F.col("game").isNotNull())
               .groupBy(_play_week(F.col("played_at")).alias("week"), "game")
               .agg(F.count(F.lit(1)).alias("n")))
    labelled = with_label(partial, "game")
    weekly = labelled.groupBy("game", "week").agg(F.sum("n").cast("bigint").alias("sessions"))
    order = Window.partitionBy("game").orderBy("week")
    last_week, last = F.lag("week").over(order), F.lag("sessions").over(order)
    before = F.when(last_week == F.date_sub("week", 7), last).when(last_week.isNotNull(), 0)
    return weekly.withColumn("change", (F.col("sessions") - before).cast("bigint"))
