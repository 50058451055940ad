"""Shards of near-equal bytes from a K-d tree over the documents' metadata.

Each node is cut at the weighted median of its widest dimension. Medians come from sums of
bytes in a fixed number of bins, refined bin by bin, so the driver sees a few thousand sums
whatever the size of the corpus. Equal texts share a shard, unless their group alone
outweighs half a shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored

BINS = 256
STEPS = (20, 8, 0)  # bits of the tie-breaking hash that each refinement of a median leaves open
ROWS_PER_CHUNK = 500


def metadata() -> dict[str, Column]:
    """Dimensions of the tree, each as a bin from 0 to 255."""
    return {
        "source": F.pmod(F.xxhash64("source"), F.lit(BINS)),
        "lang": F.pmod(F.xxhash64("lang"), F.lit(BINS)),
        "length": F.least(F.lit(BINS - 1), F.floor(F.log2("size") * 8)),
    }


def _spread(weights: dict[int, int]) -> float:
    """Standard deviation of the bins, weighted by bytes."""
    total = sum(weights.values()) or 1
    mean = sum(b * w for b, w in weights.items()) / total
    return (sum(w * (b - mean) ** 2 for b, w in weights.items()) / total) ** 0.5


def _median(weights: dict[int, int], wanted: float) -> tuple[int, float]:
    """The bin in which the running sum reaches ``wanted``, and what is wanted inside it."""
    last = max(weights)
    for b in sorted(weights):
        if wanted <= weights[b] or b == last:
            return b, wanted
        wanted -= weights[b]


def _sums(items: DataFrame, *by: Column) -> dict:
    sums: dict = {}
    for *keys, last, weight in items.groupBy(*by).agg(F.sum("weight")).collect():
        sums.setdefault(tuple(keys), {})[last] = weight
    return sums


def shard_by_bytes(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Deal all rows to ``shards`` shards of near-equal bytes.

    Reads ``doc_id``, ``text``, ``source`` and ``lang`` of ``docs``; any of them may be null. A row's
    ``size`` is the UTF-8 length of its text plus 1. Returns ``doc_id``, ``size``, ``text_crc32``,
    ``shard`` and ``slot``, a number without gaps in each shard. Shards can stay empty next to a text that
    is longer than a shard, or with fewer texts than shards. An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", "source", "lang", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("content"))
    rows = stored(rows.select("*", *[c.cast("int").alias(f"d_{n}") for n, c in metadata().items()]), "shard-rows")
    count, total = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    leaf = max(1, total // shards)

    # the items of the tree: groups of equal texts, with heavy groups in parts
    dims = [f"d_{n}" for n in metadata()]
    groups = rows.groupBy("content").agg(F.sum("size").alias("weight"), *[F.min(d).alias(d) for d in dims])
    parts = F.when(F.col("weight") * 2 > leaf, F.ceil(F.col("weight") * 16 / leaf)).otherwise(1)
    heavy = groups.select("content", parts.alias("parts")).where("parts > 1")
    rows = rows.join(heavy, "content", "left").withColumn("part", F.pmod(F.xxhash64("doc_id", "content"), F.coalesce("parts", F.lit(1)))).drop("parts")
    items = rows.groupBy("content", "part").agg(F.sum("size").alias("weight"), *[F.min(d).alias(d) for d in dims])
    items = stored(items.withColumn("tie", F.shiftrightunsigned(F.xxhash64("content", "part"), 32)), "shard-items")

    node, leaves = F.lit(0), {0: (0, shards)}  # each open node's first shard and number of shards
    while count and any(n > 1 for _, n in leaves.values()):
        placed = items.withColumn("node", node)
        bins = F.explode(F.array(*[F.struct(F.lit(d).alias("dim"), F.col(d).alias("bin")) for d in dims])).alias("at")
        sums = _sums(placed.select("node", "weight", bins), F.col("node"), F.col("at.dim"), F.col("at.bin"))
        cuts = {}
        for key, (_, n) in leaves.items():
            own = {d: sums[key, d] for d in dims if (key, d) in sums}
            if n > 1 and own:
                widest = max(own, key=lambda d: _spread(own[d]))
                b, wanted = _median(own[widest], sum(own[widest].values()) * (n // 2) / n)
                cuts[key] = (widest, b, 0, wanted)
        for shift in STEPS:
            inside = F.lit(False)
            for key, (dim, b, tie, _) in cuts.items():
                width = 32 if shift == STEPS[0] else STEPS[STEPS.index(shift) - 1]
                inside |= (F.col("node") == key) & (F.col(dim) == b) & (F.shiftrightunsigned("tie", width) == tie >> width)
            sums = _sums(placed.where(inside), F.col("node"), F.shiftrightunsigned("tie", shift))
            for key, (dim, b, _, wanted) in cuts.items():
                cell, rest = _median(sums[key,], wanted)
                if shift == 0 and rest * 2 > sums[key,][cell]:
                    cell += 1
                cuts[key] = (dim, b, cell << shift, rest)
        following, grown = node * 2, {}
        for key, (first, n) in leaves.items():
            left = n // 2 if key in cuts else 1  # a node without items is not cut any further
            grown[key * 2] = (first, left)
            if key in cuts:
                dim, b, tie, _ = cuts[key]
                grown[key * 2 + 1] = (first + left, n - left)
                right = (F.col(dim) > b) | ((F.col(dim) == b) & (F.col("tie") >= tie))
                following += F.when((F.col("node") == key) & right, 1).otherwise(0)
        items, node, leaves = placed.withColumn("node", following), F.col("node"), grown
    shard = F.lit(0)
    for key, (first, _) in leaves.items():
        shard = F.when(F.col("node") == key, first).otherwise(shard)
    rows = rows.join(items.withColumn("node", node).select("content", "part", shard.cast("int").alias("shard")), ["content", "part"])

    # numbers without gaps: rows are counted by chunk, then numbered inside their chunk
    rows = stored(rows.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "content"), F.lit(count // (ROWS_PER_CHUNK * shards) + 1))), "shards")
    earlier = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = rows.groupBy("shard", "chunk").agg(F.count(F.lit(1)).alias("rows")).withColumn("before", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
    inside = Window.partitionBy("shard", "chunk").orderBy("doc_id", "content")
    return rows.join(chunks, ["shard", "chunk"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.row_number().over(inside) - 1).cast("long").alias("slot"))
