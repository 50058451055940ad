"""Questions about accounts: who owns several, who shares one, and what is known about each player.

One account holds a large share of all sessions. Its sessions are therefore cut at
midnight and put in order day by day, never all in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludex.functions.datetimes import parse_as
from ludex.functions.numbers import outside_int32, parse_whole_id, truncate_toward_zero
from ludex.functions.text import strip_white, too_long
from ludex.operators.conform import PLAYER_TEXT_LIMITS
from ludex.plans.analytics import with_label

DAY = 86_400_000_000  # microseconds


def player_merge(accounts: DataFrame) -> DataFrame:
    """Players that share an email address, each with the smallest id among them as ``target_id``.

    Addresses compare ignoring case only. An email with nothing before or after its first
    ``@`` is no address. The smallest id has a row too, and is its own target.
    """
    at = F.locate("@", "email")
    # in upper case, as some letters have one upper-case form but several lower-case ones
    address = F.upper("email").alias("address")
    known = accounts.where((at > 1) & (at < F.char_length("email"))).select("player_id", address)
    shared = known.groupBy("address").agg(F.min("player_id").alias("target_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return known.join(shared, "address").select("player_id", "target_id")


def _time_of_day(moment: Column) -> Column:
    """Microseconds from midnight to a wall-clock time."""
    second = (F.extract(F.lit("SECOND"), moment) * 1_000_000).cast("bigint")
    return (F.hour(moment) * 60 + F.minute(moment)).cast("bigint") * 60_000_000 + second


def account_sharing(scores: DataFrame) -> DataFrame:
    """Players with sessions on two platforms at one moment: when first, and for how many minutes.

    A session runs from ``played_at`` until ``duration_minutes`` later, that moment excluded.
    Platforms compare ignoring case, accents and white space around them. ``shared_minutes``
    and ``played_minutes`` count time covered by several sessions once.
    """
    runs = with_label(scores.where("played_at is not null and platform is not null and duration_minutes > 0").select(
        "player_id", strip_white("platform").alias("platform"), F.col("played_at").alias("start"),
        (F.col("played_at") + F.make_dt_interval(mins=F.col("duration_minutes"))).alias("end")), "platform")
    last_day = F.to_date(F.col("end") - F.expr("interval 1 microsecond"))
    days = runs.withColumn("day", F.explode(F.sequence(F.to_date("start"), last_day, F.expr("interval 1 day"))))
    moments = days.select("player_id", "day", "platform", F.explode(F.array(
        F.struct(F.greatest("start", F.col("day").cast("timestamp_ntz")).alias("moment"), F.lit(1).alias("step")),
        F.struct(F.col("end").alias("moment"), F.lit(-1).alias("step")))).alias("m")).select("player_id", "day", "platform", "m.*")
    steps = moments.where(F.to_date("moment") == F.col("day")).groupBy("player_id", "day", "platform", "moment").agg(F.sum("step").alias("step"))

    # a platform counts once, however many sessions run on it
    platform = Window.partitionBy("player_id", "day", "platform").orderBy("moment")
    running = steps.withColumn("runs", (F.sum("step").over(platform) > 0).cast("int"))
    changes = running.withColumn("change", F.col("runs") - F.lag("runs", 1, 0).over(platform))
    day = Window.partitionBy("player_id", "day").orderBy("moment")
    spans = changes.groupBy("player_id", "day", "moment").agg(F.sum("change").alias("change")).select(
        "player_id", "moment", F.sum("change").over(day).alias("platforms"),
        (F.coalesce(F.lead(_time_of_day(F.col("moment"))).over(day), F.lit(DAY)) - _time_of_day(F.col("moment"))).alias("length"))
    shared = F.col("platforms") > 1
    return spans.where("platforms > 0").groupBy("player_id").agg(
        F.min(F.when(shared, F.col("moment"))).alias("first_shared_at"),
        (F.sum(F.when(shared, F.col("length"))) / 60_000_000).alias("shared_minutes"),
        (F.sum("length") / 60_000_000).alias("played_minutes"),
    ).where("first_shared_at is not null")


def _usable() -> dict[str, Column]:
    """The value that a raw player line gives for each stored column, null where it is not usable."""
    def short(column: Column, name: str) -> Column:
        return F.when(~too_long(column, PLAYER_TEXT_LIMITS[name]), column)

    name, level = strip_white("username"), truncate_toward_zero("level")
    date = F.coalesce(parse_as("registration_date", "yyyy-MM-dd"), parse_as("registration_date", "dd/MM/yyyy"))
    return {
        "username": F.when(name != "", short(name, "username")),
        "email": F.when(F.col("email").contains("@"), short(F.col("email"), "email")),
        "registration_date": date.cast("date"),
        "country": short(F.col("country"), "country"),
        "level": F.when(~outside_int32(level), level).cast("int"),
    }


def complete_players(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """The best known value of every column of every player, over all drops and the store.

    Loads replace a stored player whole, so a known value can be lost to a null. Here each
    column is settled on its own: by the latest drop with a usable value, there by the first
    such line in file order, else by the store. Lines count even where cleaning drops them;
    only those without a 32-bit id do not.
    """
    pid = parse_whole_id("player_id")
    values = lines.where(pid.isNotNull() & ~outside_int32(pid)).select(
        pid.alias("pid"), F.struct(-F.col("batch_no"), F.col("file_name"), F.col("line_no")).alias("place"),
        *[value.alias(name) for name, value in _usable().items()])
    latest = values.groupBy("pid").agg(*[
        F.min_by(name, F.when(F.col(name).isNotNull(), F.col("place"))).alias(f"new_{name}") for name in _usable()])
    both = stored.join(latest, stored["player_id"] == latest["pid"], "full_outer")
    return both.select(F.coalesce("player_id", "pid").alias("player_id"),
                       *[F.coalesce(f"new_{name}", name).alias(name) for name in _usable()])
