import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from ludex.functions.datetimes import format_of_sample, parse_as, seconds_since
from ludex.functions.numbers import parse_number, parse_whole_id, round_half_away, truncate_toward_zero
from ludex.functions.text import null_missing, strip_white
from ludex.plans.measures import mean_half_up, mean_to_one_place


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_missing_tokens_become_null_but_blanks_stay(spark):
    got = one_col(spark, ["NA", "", "null", "#N/A N/A", " NA", "x", None, " "], null_missing)
    assert got == [None, None, None, None, " NA", "x", None, " "]


def test_strip_removes_unicode_white_space_only_at_the_ends(spark):
    got = one_col(spark, ["\ta ", " a b ", "　\u001fz ", "   ", None, "Bob"], strip_white)
    assert got == ["a", "a b", "z", "", None, "Bob"]


def test_parse_number_accepts_plain_decimals_only(spark):
    got = one_col(spark, ["1e3", " 1500 ", "2.5", "-5", ".5", "inf", "Infinity", "1d", "12x", "0x1p3", "", None,
                          "1e400", "NaN"], parse_number)
    assert got == [1000.0, 1500.0, 2.5, -5.0, 0.5, None, None, None, None, None, None, None, None, None]


def test_whole_ids(spark):
    got = one_col(spark, ["0042", "42.0", "4.2e1", "42.5", "abc", "4294967296", "-7", "99999999999999999999"],
                  parse_whole_id)
    assert got == [42, 42, 42, None, None, 4294967296, -7, None]


def test_truncate_and_round(spark):
    assert one_col(spark, ["12.7", "-12.7", "4.7", "abc"], truncate_toward_zero) == [12.0, -12.0, 4.0, None]
    assert one_col(spark, [2.5, 0.4, 0.5, -2.5], round_half_away, "double") == [3.0, 0.0, 1.0, -3.0]


def test_dates_follow_one_format(spark):
    values = ["2021-04-09", "2021-4-9", "09/04/2021", "2021-02-30", "2021", "2021-04-09 junk", "unknown"]
    got = one_col(spark, values, lambda c: parse_as(c, "yyyy-MM-dd").cast("date"))
    assert got == [datetime.date(2021, 4, 9), datetime.date(2021, 4, 9), None, None, None, None, None]


def test_timestamps_do_not_shift_in_a_daylight_saving_gap(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        got = one_col(spark, ["2024-03-31 02:30:00", "2024-03-31T02:30:00", "2024-03-31"],
                      lambda c: parse_as(c, "yyyy-MM-dd HH:mm:ss"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [datetime.datetime(2024, 3, 31, 2, 30), None, None]


def test_format_inference_picks_the_first_matching_pattern(spark):
    got = one_col(spark, ["2021-04-09", "25/04/2021", "05/04/2021", "2024-01-01T10:00:00", "junk"],
                  lambda c: format_of_sample(c, "yyyy-MM-dd"))
    assert got == ["yyyy-MM-dd", "dd/MM/yyyy", "MM/dd/yyyy", "yyyy-MM-dd'T'HH:mm:ss", "yyyy-MM-dd"]


def test_seconds_since_ignores_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(datetime.datetime(2024, 3, 11, 0, 0),)], "t timestamp_ntz")
        got = df.select(seconds_since(F.col("t"), "2024-03-10")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == 86400


def test_mean_rounds_half_up_then_prints_half_even(spark):
    df = spark.createDataFrame([(41, 4), (-41, 4), (2, 3), (0, 0)], "t long, n long")
    out = df.select(mean_half_up(F.col("t"), F.col("n")).alias("m")).select(
        "m", mean_to_one_place(F.col("m")).alias("s")).collect()
    assert [r.m for r in out] == [Decimal("10.2500"), Decimal("-10.2500"), Decimal("0.6667"), None]
    assert out[0].s == "10.2"
