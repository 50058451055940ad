"""Keep the first row per key in file order.

``dropDuplicates`` keeps an arbitrary row, and a ``row_number`` window sends every
row of a key to one task.  Instead the first row is chosen by an aggregate, the least
row with its position in front: Spark combines it map-side, so each task ships at most
one row per key to the shuffle and a hot key (or the one key shared by all
missing ids) costs no more than any other. Every column is shipped once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.sources.feeds import POSITION


def keep_first(df: DataFrame, *keys: str) -> DataFrame:
    """One row per value of the columns ``keys`` (null is one value): the first in file order.

    Rows stay where the aggregate puts them, so that a join on ``keys`` need not shuffle them again.
    """
    others = [c for c in (*POSITION, *df.columns) if c not in keys]
    first = df.groupBy(*keys).agg(F.min(F.struct(*dict.fromkeys(others))).alias("_first"))
    return first.select(*[F.col(c if c in keys else f"_first.{c}") for c in df.columns])
