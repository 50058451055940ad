"""Integrity checks that a load would otherwise hit as database errors.

Each check returns the offending rows instead of failing, so it can run as a
data-quality report or as a gate before a write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.functions.collation import fold
from ludex.functions.numbers import outside_int32, parse_number, parse_whole_id, round_half_away, truncate_toward_zero
from ludex.functions.text import too_long


def primary_key_violations(keys: DataFrame, table: str, key: str, label: str | None = None,
                           collated: bool = False) -> DataFrame:
    """``table_name, key_value, rows`` for keys that are null or occur more than once.

    With ``collated`` the key compares ignoring case and accents and is shown by
    its smallest spelling.  Counting is an aggregate with map-side combine.
    """
    if collated:
        per_spelling = keys.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        grouped = per_spelling.groupBy(fold(key).alias("_k")).agg(
            F.min(key).alias("key_value"), F.sum("n").alias("rows")
        ).drop("_k")
    else:
        grouped = keys.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("rows")).select(
            F.col("_k").cast("string").alias("key_value"), "rows"
        )
    return grouped.where(F.col("key_value").isNull() | (F.col("rows") > 1)).select(
        F.lit(table).alias("table_name"), "key_value", F.col("rows").cast("bigint")
    )


def orphan_rows(child: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Child rows with a non-null ``key`` that no parent has."""
    return child.where(F.col(key).isNotNull()).join(parents.select(key).distinct(), key, "left_anti")


def integer_bound_problems(text: str, rounded: bool = False) -> F.Column:
    """True when a non-null text cannot be stored as a 32-bit integer.

    Truncating columns also fail on text that is not a number; a rounded column
    (the score) fails only when it is a number whose rounded value is too large.
    """
    c = F.col(text)
    if rounded:
        return outside_int32(round_half_away(parse_number(text)))
    return c.isNotNull() & (parse_number(text).isNull() | outside_int32(truncate_toward_zero(text)))


def column_bound_violations(lines: DataFrame, table: str, text_limits: dict[str, int],
                            truncated_ints: tuple[str, ...] = (), rounded_ints: tuple[str, ...] = ()) -> DataFrame:
    """``table_name, file_name, line_no, column_name, value`` for values a stored column cannot hold."""
    checks = [F.when(too_long(c, n), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
              for c, n in text_limits.items()]
    checks += [F.when(integer_bound_problems(c), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
               for c in truncated_ints]
    checks += [F.when(integer_bound_problems(c, rounded=True),
                      F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
               for c in rounded_ints]
    found = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return lines.select("file_name", "line_no", F.explode(found).alias("_v")).select(
        F.lit(table).alias("table_name"), "file_name", "line_no",
        F.col("_v.column_name").alias("column_name"), F.col("_v.value").alias("value"),
    )


def player_keys(lines: DataFrame) -> DataFrame:
    """Parsed player ids of raw lines as ``key``."""
    return lines.select(parse_whole_id("player_id").alias("key"))
