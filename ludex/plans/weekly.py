"""The summary report after every weekly drop, kept so that weeks can be compared."""

from __future__ import annotations

import datetime
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludex.functions.collation import fold, merge_groups
from ludex.operators.upsert import PLAYER_COLUMNS, SCORE_VALUES
from ludex.plans.load import committed_drops, replay_drops
from ludex.plans.measures import mean_half_up
from ludex.plans.report import report_lines
from ludex.sources.csv_drops import DROP_DAYS, FIRST_DROP
from ludex.sources.feeds import file_order
from ludex.sources.parts import PartedStores, Table, open_stores
from ludex.sources.report_text import write_report_text
from ludex.sources.stores import StoreSet, exists, read_markers, write_marker, written

LINES = "generated_at timestamp_ntz, section_no int, line_no int, line string"


def drop_date(drop: int, first_drop: str = FIRST_DROP) -> datetime.datetime:
    """Midnight of the day of a weekly drop; drops are numbered from 1."""
    return datetime.datetime.fromisoformat(first_drop) + datetime.timedelta(days=DROP_DAYS * (drop - 1))


def _last_good(player_lines: DataFrame, score_lines: DataFrame, last: int) -> int:
    """The last drop before the one that failed: those without lines after ``last`` count as well."""
    drops = player_lines.select("batch_no").union(score_lines.select("batch_no"))
    failed = drops.where(F.col("batch_no") > last).agg(F.min("batch_no")).first()[0]
    return last if failed is None else failed - 1


def _versions(rows: DataFrame, key: Column) -> DataFrame:
    """Add ``until``: the drop that replaced the row, the next one (column ``since``) with the same key."""
    later = Window.partitionBy(key).orderBy("since").rangeBetween(1, Window.unboundedFollowing)
    return rows.withColumn("until", F.min("since").over(later))


def _player_versions(spark: SparkSession, table: Table) -> DataFrame:
    """Every row that the player store had, from drop ``since`` to before ``until``; 0 is the store at the start."""
    rows = replace(table, changes=()).read(spark).withColumn("since", F.lit(0))
    if table.changes:
        rows = rows.unionByName(table.drops(spark).select(*PLAYER_COLUMNS, F.col("batch_no").alias("since")))
    return _versions(rows, F.col("player_id"))


def _score_versions(spark: SparkSession, table: Table) -> DataFrame:
    """The same for scores: a key keeps its first id and player, and has the values of its last line so far."""
    rows = replace(table, changes=()).read(spark).withColumn("since", F.lit(0))
    if not table.changes:
        return _versions(rows, F.col("scores_id"))
    sent = table.drops(spark).withColumn("_k", fold("scores_id")).groupBy("_k", F.col("batch_no").alias("since")).agg(
        F.min_by(F.struct("scores_id", "player_id"), file_order()).alias("_id"),
        F.max_by(F.struct(*SCORE_VALUES), file_order()).alias("_v")).select("since", "_id.*", "_v.*")
    rows = rows.unionByName(sent).withColumn("_k", fold("scores_id"))
    first = F.first(F.struct("scores_id", "player_id")).over(Window.partitionBy("_k").orderBy("since", "scores_id"))
    return _versions(rows.withColumn("_id", first), F.col("_k")).select("_id.*", *SCORE_VALUES, "since", "until")


def _sums(versions: DataFrame, column: str, drops: DataFrame, **measures: Column) -> DataFrame:
    """Sums over the rows that a store had after each drop, for every spelling of ``column``.

    Rows count from the drop that brought them and are taken off again at the one that replaced them,
    so only a few sums for each drop and spelling meet the list of drops.
    """
    steps = F.array(F.struct(F.col("since").alias("at"), F.lit(1).alias("sign")),
                    F.struct(F.col("until").alias("at"), F.lit(-1).alias("sign")))
    changes = versions.select(column, *[m.alias(name) for name, m in measures.items()], F.inline(steps)).where("at is not null")
    summed = changes.groupBy(column, "at").agg(*[F.sum(F.col(m) * F.col("sign")).alias(m) for m in measures])
    upto = summed.join(F.broadcast(drops), F.col("at") <= F.col("report")).groupBy("report", column)
    return upto.agg(*[F.sum(m).alias(m) for m in measures]).where("n > 0")


def _top_scores(scores: DataFrame, players: DataFrame, drops: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best scores after each drop, with the names that their players had then."""
    best = (F.col("score").desc(), F.col("scores_id").asc())
    born = players.groupBy("player_id").agg(F.min("since").alias("born"))
    known = scores.join(born, "player_id").withColumn("since", F.greatest("since", "born")).where("until is null or since < until")
    # rows with the same first and last drop are in the same reports, so only the best of them count
    among = Window.partitionBy("since", "until").orderBy(*best)
    few = known.withColumn("_place", F.row_number().over(among)).where(F.col("_place") <= k)
    live = few.select("scores_id", "player_id", "game", "score", "since", "until").join(
        F.broadcast(drops), (F.col("since") <= F.col("report")) & F.coalesce(F.col("report") < F.col("until"), F.lit(True)))
    names = players.select(F.col("player_id").alias("_p"), "username", F.col("since").alias("_s"), F.col("until").alias("_u"))
    named = live.join(names, (F.col("player_id") == F.col("_p")) & (F.col("_s") <= F.col("report"))
                      & F.coalesce(F.col("report") < F.col("_u"), F.lit(True)))
    rank = F.row_number().over(Window.partitionBy("report").orderBy(*best)).cast("int")
    return named.select("report", rank.alias("rank"), "username", "game", "score").where(F.col("rank") <= k)


def reports_by_drop(spark: SparkSession, stores: StoreSet | PartedStores, times: dict[int, datetime.datetime]) -> DataFrame:
    """The summary reports of both stores as each drop in ``times`` left them, all in one plan."""
    tables = open_stores(spark, stores)
    players = written(_player_versions(spark, tables["players"]), "player-versions")
    scores = written(_score_versions(spark, tables["scores"]), "score-versions")
    drops = spark.createDataFrame([(n,) for n in times], "report int")
    one = F.lit(1)
    games = _sums(scores, "game", drops, n=one, valued=F.col("score").isNotNull().cast("int"),
                  total=F.coalesce(F.col("score"), F.lit(0)).cast("decimal(28,0)"))
    countries = _sums(players, "country", drops, n=one)
    platforms = _sums(scores.where("platform is not null"), "platform", drops, n=one)
    totals = drops.join(countries.groupBy("report").agg(F.sum("n").alias("players")), "report", "left").join(
        games.groupBy("report").agg(F.sum("n").alias("scores"), F.count_distinct(fold("game")).alias("games")), "report", "left")
    means = merge_groups(games, ["report"], ["game"], {"sessions": "n", "valued": "valued", "total": "total"})
    total = F.when(F.col("valued") > 0, F.col("total"))
    return report_lines(
        totals.na.fill(0), _top_scores(scores, players, drops),
        means.select("report", "game", mean_half_up(total, F.col("sessions")).alias("avg_score")),
        merge_groups(countries.where("country is not null"), ["report"], ["country"], {"players": "n"}),
        merge_groups(platforms, ["report"], ["platform"], {"sessions": "n"}), times)


def weekly_reports(spark: SparkSession, player_lines: DataFrame, score_lines: DataFrame,
                   initial: StoreSet | PartedStores, run: str) -> DataFrame:
    """Load the drops one by one and report on both stores as each drop left them.

    Stops at the first drop that fails. A drop without lines changes no store but has its report.
    Every report is a text file ``run/reports/<drop>.txt`` of its own, and its lines are a table
    beside it. A restarted run keeps the reports it has, as later drops never change them.
    """
    _, last = replay_drops(spark, player_lines, score_lines, initial, run)
    stores = committed_drops(spark, run).get(last, initial)
    drops = range(1, _last_good(player_lines, score_lines, last) + 1)
    missing = {drop: drop_date(drop) for drop in drops if not exists(spark, f"{run}/reported/batch_no={drop}")}
    if missing:
        lines = written(reports_by_drop(spark, stores, missing), "weekly-lines")
        for drop, time in missing.items():
            report = lines.where(F.col("report") == drop).withColumn("generated_at", F.lit(time).cast("timestamp_ntz"))
            report.select("generated_at", "section_no", "line_no", "line").coalesce(1).write.mode("overwrite").parquet(
                f"{run}/reports/lines/batch_no={drop}")
            write_report_text(spark, report, f"{run}/reports/{drop:05d}.txt")
            write_marker(spark, f"{run}/reported/batch_no={drop}", drop=drop)
    if read_markers(spark, f"{run}/reported") is None:
        return spark.createDataFrame([], f"batch_no int, {LINES}")
    return spark.read.schema(f"{LINES}, batch_no int").parquet(f"{run}/reports/lines").select(
        "batch_no", "generated_at", "section_no", "line_no", "line")
