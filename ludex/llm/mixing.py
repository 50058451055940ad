"""Mixing sources to target weights by weighted sampling without replacement.

Every document draws an exponential key, divided by its quality weight (Efraimidis and
Spirakis). In the order of these keys, documents are taken from each source until its
token budget is full. A source whose budget exceeds its size is first taken whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored

WORD = r"[^\x20\x09-\x0D]+"
ROWS_PER_BIN = 500


def quality_weight() -> Column:
    """A weight from 0.05 to 1 that falls with the number of mark-up symbols per word."""
    symbols = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[#*$%&|<>{}]"))
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD))
    return F.greatest(F.lit(0.05), 1 - symbols / F.greatest(words, F.lit(1)))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Budgets per source: ``share`` of all sizes, divided by weight, at most ``most`` times a source's size.

    What a full source can't take goes to the others by weight. The common level is the
    largest that any source reaches when all sources that fill up sooner are full.
    """
    ranks = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sized = sizes.withColumn("weight", F.element_at(cycle, (F.pmod(F.row_number().over(ranks) - 1, F.lit(len(weights))) + 1).cast("int")))
    sized = sized.withColumn("limit", F.col("source_size") * F.lit(float(most)))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    return sized.withColumn("level", level).select(
        "source", "source_size", F.least("limit", F.col("weight") * F.max("level").over(everything)).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                quality: Column | None = None, seed: int = 17, drawn_by: Column | None = None) -> DataFrame:
    """How many words a mix takes from each document.

    Reads ``doc_id``, ``text`` and ``source`` of ``docs``. ``weights`` repeat over the sources in
    the order of their names, with null last; ``quality`` is a positive weight for each row. Returns
    ``doc_id``, ``size`` (words; null and blank texts have none), ``source_size``, ``target`` (both of
    its source) and ``taken`` (words taken, repeats counted; the last document taken from a source
    may be cut). Keys depend on ``drawn_by`` (``doc_id`` if not given) and ``seed`` only, so reruns agree.
    An empty table gives an empty result.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id" if drawn_by is None else drawn_by, F.lit(seed)), 11) + 0.5) / float(2**53)
    rows = stored(docs.select(
        "doc_id", "source", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size"),
        (-F.log(uniform) / (quality_weight() if quality is None else quality)).alias("key")), "mix-keys")

    # a bin of this width holds about ROWS_PER_BIN rows at most, as no key has a density over 1
    rows = rows.withColumn("bin", F.floor(F.col("key") * (rows.count() // ROWS_PER_BIN + 1)))
    bins = rows.groupBy("source", "bin").agg(F.sum("size").alias("bin_size"))
    earlier = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.withColumn("bins_before", F.coalesce(F.sum("bin_size").over(earlier), F.lit(0))).alias("b")
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most).alias("t")
    bins = bins.join(targets, F.col("b.source").eqNullSafe(F.col("t.source"))).select("b.source", "bin", "bins_before", "source_size", "target").alias("b")

    inside = Window.partitionBy("r.source", "r.bin").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.alias("r").join(bins, F.col("r.source").eqNullSafe(F.col("b.source")) & (F.col("r.bin") == F.col("b.bin")))
    before = F.col("bins_before") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    partial = F.floor(F.col("target") - epochs * F.col("source_size"))
    return placed.withColumn("before", before).select(
        "doc_id", "size", "source_size", "target",
        (epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), partial - F.col("before")))).cast("long").alias("taken"))
