"""Ranked search for whole texts among documents: exact inner products, pruned by ball trees.

1. Documents are cut into terms once. Only the terms that the queries use are kept, as sparse
   rows of a number for each term.
2. Counts over all documents give the terms' weights, and so the documents' vectors.
3. Each task puts its documents into ball trees: a node knows the centre and the radius of its
   documents. No document scores more than ``query * centre + |query| * radius``. Nodes are
   opened best first until none can beat the documents found; in leaves, scores are exact integers.
4. The best documents of every task are ranked together.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from .tables import stored

TERM_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))
PIECE = 1 << 20
LEAF_ROWS = 32
TREE_ROWS = 8192
CELLS = 4_000_000
QUERY_BYTES = 16_000_000
TERMS = "doc_id long, length long, terms array<int>, counts array<int>"
SLACK = 1e-9  # far above what rounding can add to a sum of a tree's size

RANKED_SEARCH_SQL = r"""
WITH words AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM documents),
lengths AS (SELECT doc_id, count(*) AS n FROM words GROUP BY doc_id),
corpus AS (SELECT count(*)::BIGINT AS docs, sum(n)::BIGINT AS terms FROM lengths),
counts AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY ALL),
weights AS (
  SELECT term, floor(1000 * ln((2.0::DOUBLE * docs + 2) / (2.0::DOUBLE * count(*) + 1)))::BIGINT AS weight
  FROM counts, corpus GROUP BY term, docs),
queries AS (
  SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM benchmark),
scores AS (
  SELECT item_id, doc_id, sum(weight * ((1000000000 * tf) // (1000 * tf + 8 * (25 + (75 * n * docs) // terms))))::BIGINT AS score
  FROM queries JOIN counts USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), corpus
  GROUP BY item_id, doc_id)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""


def terms(text: str | None) -> Iterator[list[bytes]]:
    """Terms of a text, a list for about every million bytes: runs of letters, digits and non-ASCII characters, with A-Z as a-z."""
    data, at = (text or "").encode().translate(TERM_BYTES), 0
    while at < len(data):
        end = data.find(b" ", at + PIECE)
        end = len(data) if end < 0 else end
        yield data[at:end].split()
        at = end


@dataclass
class Vectors:
    """Sparse integer rows without empty ones; row ``i`` lies from ``starts[i]`` on."""

    docs: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> Vectors:
        sizes = self.sizes[rows]
        starts = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(self.starts[rows] - starts, sizes)
        return Vectors(self.docs[rows], starts, sizes, self.terms[at], self.values[at])

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Inner product of every row with a dense vector."""
        return np.add.reduceat(self.values * vector[self.terms], self.starts)


class BallTree:
    """Nodes over some vectors: centres, radii, and either two children or the rows of a leaf."""

    def __init__(self, rows: Vectors, width: int):
        self.width, self.centres, self.radii, self.below = width, [], [], []
        waiting = [(rows, None)]
        while waiting:
            rows, parent = waiting.pop()
            if parent is not None:
                self.below[parent].append(len(self.below))
            halves = self._add(rows)
            waiting += [(half, len(self.below) - 1) for half in halves]
        self.centres, self.radii = np.array(self.centres), np.array(self.radii)

    def _add(self, rows: Vectors) -> list[Vectors]:
        """Append a node; returns its halves, cut across the line between two distant rows."""
        squares = np.add.reduceat(rows.values.astype(float) ** 2, rows.starts)
        centre = np.bincount(rows.terms, rows.values, self.width) / len(rows.docs)
        length = centre @ centre
        apart = squares - 2 * rows.times(centre) + length
        self.centres.append(centre)
        self.radii.append(math.sqrt(max(0.0, apart.max()) + SLACK * (squares.max() + length)))
        if len(rows.docs) <= LEAF_ROWS:
            self.below.append(rows)
            return []
        self.below.append([])
        one = self._dense(rows, int(apart.argmax()))
        other = self._dense(rows, int((squares - 2 * rows.times(one)).argmax()))
        order = np.argsort(rows.times(one - other), kind="stable")
        return [rows.take(order[:len(order) // 2]), rows.take(order[len(order) // 2:])]

    def _dense(self, rows: Vectors, i: int) -> np.ndarray:
        vector = np.zeros(self.width)
        own = slice(rows.starts[i], rows.starts[i] + rows.sizes[i])
        vector[rows.terms[own]] = rows.values[own]
        return vector

    def search(self, query: np.ndarray, used: np.ndarray, best: list[tuple], ids: list, k: int) -> list[tuple]:
        """Merge the documents of the tree into ``best``: the ``k`` highest scores, then the smallest ids.

        ``query`` has an integer for each term, and is 0 but for the terms ``used``.
        """
        weights = query[used].astype(float)
        bounds = (self.centres[:, used] @ weights + math.sqrt(weights @ weights) * self.radii) * (1 + SLACK) + 1
        nodes = [(-bounds[0], 0)]
        while nodes and (len(best) < k or -nodes[0][0] >= -best[-1][0]):
            below = self.below[heapq.heappop(nodes)[1]]
            if isinstance(below, list):
                for child in below:
                    heapq.heappush(nodes, (-bounds[child], child))
                continue
            scores = below.times(query)
            found = np.flatnonzero(scores >= (max(1, -best[-1][0]) if len(best) == k else 1))
            if len(found):
                new = [(-int(scores[i]), ids[below.docs[i]] is None, ids[below.docs[i]] or 0) for i in found]
                best = heapq.nsmallest(k, best + new)
        return best


def _counted(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Every text's number of terms, and how often it has each term of the vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for first in range(0, len(batch), 1000):
                part, lengths, rows = batch.slice(first, 1000), [], []
                for text in part["text"].to_pylist():
                    counts: Counter = Counter()
                    for piece in terms(text):
                        counts.update(map(known.get, piece))
                    lengths.append(counts.total())
                    counts.pop(None, None)
                    rows.append(counts)
                columns = [pa.array([list(c) for c in rows], pa.list_(pa.int32())), pa.array([list(c.values()) for c in rows], pa.list_(pa.int32()))]
                yield pa.RecordBatch.from_arrays([part["doc_id"].cast(pa.int64()), pa.array(lengths, pa.int64()), *columns], ["doc_id", "length", "terms", "counts"])

    return stored(docs.select("doc_id", "text").mapInArrow(run, TERMS), "search-terms")


def _frequencies(counted: DataFrame, width: int) -> np.ndarray:
    """For each term of the vocabulary, the number of documents that have it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, np.int64)
        for batch in batches:
            total += np.bincount(batch["terms"].flatten().to_numpy(zero_copy_only=False), minlength=width)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], ["term", "docs"])

    total = np.zeros(width, np.int64)
    for term, docs in counted.select("terms").mapInArrow(run, "term int, docs long").groupBy("term").agg(F.sum("docs")).collect():
        total[term] = docs
    return total


def _vectors(batch: pa.RecordBatch, docs: int, total: int) -> Vectors:
    """Documents as vectors of saturated term counts, for ``docs`` documents of ``total`` terms; those without a known term are left out."""
    sizes = pc.list_value_length(batch["terms"]).to_numpy(zero_copy_only=False).astype(np.int64)
    length = batch["length"].to_numpy()
    allowance = 25 + 75 * length * docs // max(1, total)
    counts = batch["counts"].flatten().to_numpy().astype(np.int64)
    values = 1_000_000_000 * counts // (1000 * counts + 8 * np.repeat(allowance, sizes))
    rows = np.flatnonzero(sizes)
    return Vectors(rows, np.cumsum(sizes[rows]) - sizes[rows], sizes[rows], batch["terms"].flatten().to_numpy().astype(np.int64), values)


def _search_block(docs: DataFrame, items: Iterable[Row], k: int) -> DataFrame:
    """The ``k`` best documents of every task for each item, as ``item, doc_id, score``."""
    asked = {row["item"]: Counter(t for piece in terms(row["text"]) for t in piece) for row in items}
    vocabulary = {term: i for i, term in enumerate(sorted({t for counts in asked.values() for t in counts}))}
    counted, width = _counted(docs, vocabulary), len(vocabulary)
    n, total = counted.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    frequencies = _frequencies(counted, width)
    weights = [math.floor(1000 * math.log((2 * n + 2) / (2 * int(f) + 1))) for f in frequencies]
    queries = {}
    for item, counts in asked.items():
        used = np.array([vocabulary[t] for t in counts], np.int64)
        queries[item] = used, np.array([c * weights[vocabulary[t]] for t, c in counts.items()], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast(queries)
    at_once = max(LEAF_ROWS, min(TREE_ROWS, CELLS // max(1, width) * LEAF_ROWS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list[tuple]] = {item: [] for item in shared.value}
        query = np.zeros(width, np.int64)
        for batch in batches:
            for first in range(0, len(batch), at_once):
                part = batch.slice(first, at_once)
                rows, ids = _vectors(part, n, total), part["doc_id"].to_pylist()
                if not len(rows.docs):
                    continue
                tree = BallTree(rows, width)
                for item, (used, values) in shared.value.items():
                    query[used] = values
                    best[item] = tree.search(query, used, best[item], ids, k)
                    query[used] = 0
        found = [(item, None if missing else doc, -score) for item, rows in best.items() for score, missing, doc in rows]
        columns = zip(*found) if found else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item", "doc_id", "score"])

    return stored(counted.where(F.size("terms") > 0).mapInArrow(run, "item long, doc_id long, score long"), "search-found")


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that match each item best, as ``item_id, rank, doc_id, score``.

    Both tables have a ``text``, ``docs`` a ``doc_id`` and ``items`` an ``item_id``. A term weighs more the
    fewer documents have it, and counts less with every repeat in a document and with the document's
    length. Equal scores rank by ascending ``doc_id``, null last; documents without a common term are
    left out. Every row of ``items`` is searched for, those with repeated or null ids too; null texts
    and empty tables give no rows.

    Items are searched for in blocks, whose texts take at most ``QUERY_BYTES`` (or are a single one),
    so what the driver and the workers hold of them is bounded.
    """
    items = stored(items.select("item_id", "text").withColumn("item", F.monotonically_increasing_id()), "search-items")
    longest = items.agg(F.max(F.octet_length("text"))).first()[0] or 0
    at_once, last, found = max(1, min(2000, QUERY_BYTES // max(1, longest))), -1, None
    while block := items.where(F.col("item") > last).orderBy("item").take(at_once):
        part = _search_block(docs, block, k)
        found, last = part if found is None else found.unionByName(part), block[-1]["item"]
    if found is None:
        found = docs.sparkSession.createDataFrame([], "item long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(items.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")
