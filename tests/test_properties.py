from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ludex.functions.numbers import parse_number
from ludex.functions.text import strip_white
from tests.test_bruteforce import STRIP, number

pieces = st.sampled_from(["1", "0", "42", ".", "5", "e", "E", "+", "-", " ", "\t", "x", "d", "inf", "NaN", "3",
                          "1e400", "0x1p3", ""])
texts = st.lists(pieces, max_size=6).map("".join)


@settings(max_examples=25, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_number_parsing_agrees_with_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_number("v")).collect()]
    assert got == [number(v) for v in values]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab É") + list(STRIP[:12]) + ["　"]), max_size=8),
                min_size=1, max_size=30))
def test_stripping_is_idempotent_and_matches_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = df.select(strip_white("v").alias("s"))
    rows = once.select("s", strip_white("s").alias("t")).collect()
    assert [r.s for r in rows] == [v.strip(STRIP) for v in values]
    assert all(r.s == r.t for r in rows)
