"""Near-duplicate texts: MinHash signatures, joined through an inverted index of their coordinates.

1. Each text becomes its set of five-word shingles and a MinHash signature of it. Texts with
   equal sets form a class, and one member stands for the class.
2. Similar texts agree in at least ``matches`` of ``COORDINATES`` coordinates. So they share one
   of the ``COORDINATES - matches + 1`` coordinate-value pairs that come first in any common
   order. Texts are posted under those only, rarest pairs first, which skips the long lists.
3. Each posting list first links its members with a few leaders, one of them the text whose
   coordinates are the most common: the likely origin of a group of copies. So large groups
   never form all their pairs. Then the lists whose members are still in different components
   yield the remaining pairs between components, each pair once.
4. Pairs whose signatures differ in too many coordinates are dropped inside the joins, by two
   bits kept for each coordinate. Odd sketches then drop pairs whose sets surely differ in too
   many shingles. The others are confirmed on their full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .components import components
from .tables import stored
from .texts import BASE, LOWER, Slice, mixed, running_sums, slices, span_fingerprints, windows, words

SHINGLE = 5
COORDINATES = 64
_RNG = np.random.default_rng(64)
FACTORS = _RNG.integers(0, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
COUNTERS = 1 << 22
ID_BITS = 1 << 23
SKETCH_LONGS = 8


def shingle_sets(part: Slice) -> Iterator[np.ndarray]:
    """The distinct shingles of every text, as sorted fingerprints; A-Z count as a-z.

    A text of fewer words than a shingle is one shingle, a text without words has none.
    """
    found = words(part)
    hashes = span_fingerprints(running_sums(LOWER[part.data]), found.starts, found.ends)
    shingles = windows(hashes, SHINGLE)
    for a, b in zip(found.first, found.first[1:]):
        if b - a >= SHINGLE:
            yield np.unique(shingles[a:b - SHINGLE + 1])
        elif b > a:
            steps = np.array([pow(BASE, int(i) + 9, 2**64) for i in range(b - a)], np.uint64)
            yield mixed(np.array([(hashes[a:b] * steps).sum(dtype=np.uint64)], np.uint64))
        else:
            yield np.zeros(0, np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of ``COORDINATES`` hash functions."""
    least = np.full(COORDINATES, 2**64 - 1, np.uint64)
    for lo in range(0, len(shingles), 4096):
        least = np.minimum(least, (shingles[lo:lo + 4096, None] * FACTORS).min(0))
    return (least >> np.uint64(32)).astype(np.uint32)


def odd_sketch(shingles: np.ndarray) -> np.ndarray:
    """For each of ``64 * SKETCH_LONGS`` cells, whether an odd number of shingles falls into it.

    Two sketches differ in no more bits than their sets differ in shingles.
    """
    cells = 64 * SKETCH_LONGS
    odd = np.bincount((shingles % np.uint64(cells)).astype(np.int64), minlength=cells) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def pairs_of(signatures: np.ndarray) -> np.ndarray:
    """Coordinate-value pairs of signatures (rows) as one 64-bit number each."""
    return mixed(signatures.astype(np.uint64) | (np.arange(COORDINATES, dtype=np.uint64) << np.uint64(32)))


def by_batch(df: DataFrame, function: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from function(batch)

    return df.mapInArrow(run, schema)


def _signed(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for part in slices(batch["text"]):
        sets = list(shingle_sets(part))
        sums = [np.concatenate([[len(s)], [s.sum(dtype=np.uint64), np.bitwise_xor.reduce(s * s)]]).astype(np.uint64).tobytes() if len(s) else None for s in sets]
        yield pa.RecordBatch.from_arrays([
            batch["doc_id"][part.first:part.last], pa.array([len(s) for s in sets], pa.int64()),
            pa.array(sums, pa.binary()), pa.array([signature(s).tobytes() if len(s) else None for s in sets], pa.binary()),
            pa.array([odd_sketch(s) for s in sets], pa.list_(pa.int64())),
        ], ["doc_id", "n_shingles", "set_key", "signature", "odd"])


def _signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, COORDINATES)


def _counted(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    cells, counts = np.unique(pairs_of(_signatures(batch["signature"])) % np.uint64(COUNTERS), return_counts=True)
    yield pa.RecordBatch.from_arrays([pa.array(cells.astype(np.int64)), pa.array(counts.astype(np.int64))], ["cell", "n"])


def least_matches(similarity: float) -> int:
    """Coordinates in which similar texts agree, but for one pair in a million (five deviations)."""
    return max(1, math.floor(COORDINATES * similarity - 5 * math.sqrt(COORDINATES * similarity * (1 - similarity))))


def bit_planes(signatures: np.ndarray) -> list[np.ndarray]:
    """The two lowest bits of each coordinate, each as one 64-bit number for a signature."""
    return [np.packbits((signatures >> np.uint32(k)) & np.uint32(1), axis=1).view(np.int64).ravel() for k in range(2)]


def _may_match(matches: int) -> Column:
    """Whether rows ``a`` and ``b`` can agree in ``matches`` coordinates: no more than the others differ in a bit."""
    return F.expr(f"bit_count((a.low ^ b.low) | (a.high ^ b.high)) <= {COORDINATES - matches}")


def _may_be_similar(percent: int) -> Column:
    """Whether the sets of rows ``a`` and ``b`` can be similar, by the least number of shingles in which they differ."""
    differ = " + ".join(f"bit_count(a.odd[{i}] ^ b.odd[{i}])" for i in range(SKETCH_LONGS))
    return F.expr(f"{100 + percent} * ({differ}) <= {100 - percent} * (a.n + b.n)")


def similar_groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Group texts whose shingle sets are linked by a Jaccard similarity of ``percent`` or more.

    Reads ``doc_id`` and ``text`` of ``docs`` and returns for each row ``doc_id``, ``n_shingles``
    (distinct shingles), ``component_id`` (smallest id reachable over links, itself included)
    and ``kept`` (it has that id itself). Null, empty and blank texts have no shingles and are
    linked with nothing. Rows that share an id count as one node; rows without an id are
    never linked and are kept. An empty table gives an empty result.
    """
    if not 50 <= percent <= 100:
        raise ValueError("percent must be from 50 to 100")
    matches = least_matches(percent / 100)
    texts = docs.select("doc_id", "text")
    signed = stored(by_batch(texts, _signed, "doc_id long, n_shingles long, set_key binary, signature binary, odd array<long>"), "near-signatures")
    classes = signed.where("doc_id is not null and n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("n"), F.first("signature").alias("signature"), F.first("odd").alias("odd"))
    classes = stored(classes, "near-classes")

    # rarity of coordinate-value pairs, from a table of counters whose size is fixed
    cells = by_batch(classes.select("signature"), _counted, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    usual = classes.count() * COORDINATES // COUNTERS  # a counter far above this holds a common pair
    common = cells.where(F.col("n") > 2 * usual + 4).toArrow()
    counts = np.zeros(COUNTERS, np.int32)
    counts[common["cell"].to_numpy()] = common["n"].to_numpy()
    rarity = docs.sparkSession.sparkContext.broadcast(counts)
    prefix = COORDINATES - matches + 1

    def posted(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        signatures = _signatures(batch["signature"])
        pairs = pairs_of(signatures)
        first = np.lexsort((pairs, rarity.value[pairs % np.uint64(COUNTERS)]), axis=1)[:, :prefix]
        chosen = np.take_along_axis(pairs, first, 1).view(np.int64).ravel()
        central = rarity.value[pairs % np.uint64(COUNTERS)].sum(1, dtype=np.int64)
        columns = [batch["node"].to_numpy(), batch["n"].to_numpy(), *bit_planes(signatures), central]
        yield pa.RecordBatch.from_arrays([pa.array(chosen), *(pa.array(np.repeat(c, prefix)) for c in columns)], ["pair", "node", "n", "low", "high", "central"])

    postings = by_batch(classes.select("node", "n", "signature"), posted, "pair long, node long, n long, low long, high long, central long")
    # a central node, the smallest node, and one that differs from list to list
    varied = F.min(F.col("node").bitwiseXOR(F.col("pair"))).bitwiseXOR(F.col("pair"))
    leaders = F.array(F.max_by("node", "central"), F.min("node"), varied)
    lists = postings.groupBy("pair").agg(F.count(F.lit(1)).alias("members"), leaders.alias("leaders")).where("members > 1").drop("members")
    lists = stored(postings.drop("central").join(lists, "pair"), "near-lists")

    alike = F.expr(f"100 * least(a.n, b.n) >= {percent} * greatest(a.n, b.n)") & _may_match(matches)
    stars = lists.withColumn("leader", F.explode(F.array_distinct("leaders"))).where("node <> leader").drop("pair", "leaders").distinct().alias("a")
    nodes = lists.select("node", "n", "low", "high").distinct().alias("b")
    stars = stars.join(nodes, (F.col("a.leader") == F.col("b.node")) & alike)
    links = _confirmed(stars, texts, percent)
    groups = components(links)

    # pairs between components that share a posting list
    placed = lists.drop("leaders").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    apart = placed.groupBy("pair").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    placed = stored(placed.join(apart.select("pair"), "pair"), "near-apart")
    placed = placed.join(placed.groupBy("node").agg(F.collect_set("pair").alias("pairs")), "node").join(classes.select("node", "odd"), "node")
    once = F.expr("a.pair = array_min(array_intersect(a.pairs, b.pairs))")  # texts may share several lists
    rest = placed.alias("a").join(placed.alias("b"), F.expr("a.pair = b.pair and a.component < b.component") & alike & _may_be_similar(percent) & once)
    more = _confirmed(rest, texts, percent)
    if not more.isEmpty():
        groups = components(links.unionByName(more))

    merged = classes.join(groups, "node", "left").select("set_key", F.coalesce("component", "node").alias("component"))
    return signed.join(merged, "set_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
        F.coalesce(F.col("component") == F.col("doc_id"), F.lit(True)).alias("kept"))


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs of nodes ``a.node`` and ``b.node`` whose full sets are similar, as links ``a, b``."""
    pairs = stored(pairs.select(F.greatest("a.node", "b.node").alias("a"), F.least("a.node", "b.node").alias("b")).distinct(), "near-pairs")
    sets = _full_sets(texts, pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    joined = pairs
    for side in ("a", "b"):
        joined = joined.join(sets.select(F.col("node").alias(side), F.col("shingles").alias(f"shingles_{side}")), side)
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    union = F.size("shingles_a") + F.size("shingles_b") - common
    return stored(joined.where(common * 100 >= union * percent).select("a", "b").distinct(), "near-links")


def _full_sets(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Full shingle sets of the texts with the given ids.

    A bit map of fixed size tells most other texts apart while they are read, so texts are not shuffled.
    """
    spot = F.pmod(F.xxhash64("node"), F.lit(ID_BITS))
    bits = nodes.select(spot.alias("spot")).groupBy(F.floor(F.col("spot") / 32).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(spot % 32 as int)))").alias("bits")).toArrow()
    table = np.zeros(ID_BITS // 32, np.uint32)
    table[bits["word"].to_numpy()] = bits["bits"].to_numpy().astype(np.uint32)
    wanted = texts.sparkSession.sparkContext.broadcast(table)

    def built(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        spots = batch["spot"].to_numpy()
        batch = batch.filter(pa.array((wanted.value[spots // 32] >> (spots % 32).astype(np.uint32)) & np.uint32(1) == 1))
        for part in slices(batch["text"]):
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"][part.first:part.last], pa.array([s.view(np.int64) for s in shingle_sets(part)], pa.list_(pa.int64())),
            ], ["node", "shingles"])

    marked = texts.where("doc_id is not null").select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(ID_BITS)).alias("spot"))
    return stored(by_batch(marked, built, "node long, shingles array<long>"), "near-sets")
