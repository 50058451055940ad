"""Case- and accent-blind grouping of stored text.

Stored strings compare ignoring case and accents, while blanks still matter:
``'Pérou'``, ``'perou'`` and ``'PEROU'`` are one value, ``'PC '`` and ``'PC'`` are
two.  Spark's ``UNICODE_CI_AI`` collation gives exactly this equality.  A group
is labelled by its smallest spelling in code-point order.

Grouping directly on a collated string plans as a sort-based aggregate.  The
helpers here therefore aggregate on the exact spelling first (a hash aggregate
with map-side combine that shrinks every table to one row per spelling) and only
then merge spellings under the collation, so the sort runs over the handful of
distinct spellings rather than over every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COLLATION = "UNICODE_CI_AI"


def fold(col: Column | str) -> Column:
    """The value under the case- and accent-blind collation (usable as a grouping key)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.collate(c, COLLATION)


def spelling_labels(df: DataFrame, col: str, label: str | None = None) -> DataFrame:
    """Map each distinct spelling of ``col`` to its group label (null maps to null).

    Returns ``(col, label)``; one row per distinct spelling, so it stays as small as
    the vocabulary of the column, not the table.
    """
    label = label or f"{col}_label"
    spellings = df.select(col).where(F.col(col).isNotNull()).distinct()
    labels = spellings.groupBy(fold(col).alias("_k")).agg(F.min(col).alias(label))
    return (
        spellings.withColumn("_k", fold(col))
        .join(labels, "_k")
        .select(col, label)
    )


def merge_spellings(partials: DataFrame, col: str, sums: dict[str, str], label: str | None = None) -> DataFrame:
    """Second phase of a two-phase grouping.

    ``partials`` holds one row per exact spelling of ``col`` with additive
    measures.  Rows are merged per collated value; ``sums`` maps output names to
    the measure columns to add up.  Null spellings form their own group.
    """
    label = label or col
    aggs = [F.sum(src).alias(dst) for dst, src in sums.items()]
    return (
        partials.groupBy(fold(col).alias("_k"))
        .agg(F.min(col).alias(label), *aggs)
        .drop("_k")
    )


def merge_groups(partials: DataFrame, exact: list[str], folded: list[str], sums: dict[str, str]) -> DataFrame:
    """Second phase of a two-phase grouping on several keys.

    ``exact`` keys compare as they are; ``folded`` keys compare ignoring case and
    accents and are labelled by the smallest spelling within each group.
    """
    keys = [F.col(c) for c in exact] + [fold(c).alias(f"_k{i}") for i, c in enumerate(folded)]
    aggs = [F.min(c).alias(c) for c in folded] + [F.sum(src).alias(dst) for dst, src in sums.items()]
    return partials.groupBy(*keys).agg(*aggs).drop(*[f"_k{i}" for i in range(len(folded))])
