"""Removal of long strings that occur more than once anywhere in a corpus.

Strings of the given length are compared by fingerprints, which a difference cover thins out:

* A difference cover modulo ``v`` holds two elements at every distance. So any two
  suffixes have a common offset below ``v`` at which both stand on a sampled position.
* Ranks of the sampled positions come first: short fingerprints, not places in an order.
  Suffixes that share ``length`` bytes share the ``length - v + 1`` bytes from that common
  offset too, so a suffix with only unique ranks among its next samples is no repeat.
* The remaining suffixes are dealt to buckets by the fingerprint of their first ``length``
  bytes. The fingerprints of each bucket are sorted, and equal neighbours are repeats.

Texts are handled in blocks of bounded size. Only keys of distinct strings leave a block,
so memory is bounded by one block or bucket, and a string with many copies costs one key
in each block. Fingerprints have 64 bits: two different strings agree with probability 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import partitions, stored
from .texts import running_sums, span_fingerprints

BLOCK_BYTES = 8 << 20
BUCKET_BYTES = 4 << 20
PIECE = 1 << 20
KEYS = "block long, kind string, bucket long, n long, keys binary"
RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
COPY, SAMPLE, SUFFIX = "copy", "sample", "suffix"


def difference_cover(r: int) -> tuple[int, np.ndarray]:
    """A modulus ``24 r**2 + 36 r + 13`` and a cover of ``6 r + 4`` residues (Colbourn and Ling)."""
    steps = [1] * r + [r + 1] + [2 * r + 1] * r + [4 * r + 3] * (2 * r + 1) + [2 * r + 2] * (r + 1) + [1] * r
    return 24 * r * r + 36 * r + 13, np.cumsum([0, *steps])


def among(keys: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Which keys are in the sorted array ``chosen``."""
    if not len(chosen):
        return np.zeros(len(keys), bool)
    return chosen[np.minimum(np.searchsorted(chosen, keys), len(chosen) - 1)] == keys


def distinct(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys, and those of them that occur twice or more."""
    keys = np.sort(np.concatenate(parts)) if parts else np.zeros(0, np.uint64)
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    return keys[new], np.unique(keys[~new])


class Suffixes:
    """Sampled ranks and tied suffixes of single texts, for one string length and bucket count."""

    def __init__(self, length: int, buckets: int):
        r = 2 if length >= 362 else 1 if length >= 146 else 0
        self.length = length
        self.v, self.cover = difference_cover(r) if r else (1, np.zeros(1, np.int64))
        self.short = length - self.v + 1
        self.bits = (buckets - 1).bit_length()

    def _fingerprints(self, text: np.ndarray, size: int, where: np.ndarray) -> Iterator[np.ndarray]:
        for lo in range(0, len(text) - size + 1, PIECE):
            at = where[np.searchsorted(where, lo):np.searchsorted(where, lo + PIECE)] - lo
            if len(at):
                yield span_fingerprints(running_sums(text[lo:lo + PIECE + size - 1]), at, at + size)

    def samples(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sampled positions and their ranks, which are 32 bits and the bucket's."""
        n = max(0, len(text) - self.short + 1)
        where = (np.arange(0, n, self.v)[:, None] + self.cover).ravel()
        where = where[where < n]
        ranks = np.concatenate([np.zeros(0, np.uint64), *self._fingerprints(text, self.short, where)])
        return where, ranks >> np.uint64(32 - self.bits)

    def tied(self, text: np.ndarray, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes with a sample of repeated rank in their next ``v`` bytes, and their fingerprints."""
        n = len(text) - self.length + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        where, ranks = self.samples(text)
        hot = where[among(ranks, repeated)]
        edge = np.bincount(np.clip(hot - self.v + 1, 0, n), minlength=n + 1) - np.bincount(np.minimum(hot + 1, n), minlength=n + 1)
        at = np.flatnonzero(np.cumsum(edge[:n]) > 0)
        return at, np.concatenate([np.zeros(0, np.uint64), *self._fingerprints(text, self.length, at)])

    def dealt(self, block: int, kind: str, keys: np.ndarray) -> pa.Table:
        """A row for each bucket with this block's keys of it, in ascending order."""
        wide = kind == SUFFIX
        buckets = (keys >> np.uint64(64 - self.bits if wide else 32)).astype(np.int64) if self.bits else np.zeros(len(keys), np.int64)
        cuts = np.r_[np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]]), len(keys)] if len(keys) else np.zeros(1, np.int64)
        kept = keys if wide else keys.astype(np.uint32)
        return key_rows([(block, kind, int(buckets[a]), int(b - a), kept[a:b].tobytes()) for a, b in zip(cuts, cuts[1:])])


def key_rows(rows: list[tuple]) -> pa.Table:
    kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary())
    columns = zip(*rows) if rows else [[]] * 5
    return pa.table({name: pa.array(list(c), t) for name, c, t in zip(("block", "kind", "bucket", "n", "keys"), columns, kinds)})


def repeated_in_bucket(table: pa.Table) -> pa.Table:
    """Sort one bucket; return for each block a bit for each of its keys: also in another block."""
    rows = table.to_pylist()
    arrays = [np.frombuffer(r["keys"], np.uint64 if r["kind"] == SUFFIX else np.uint32) for r in rows]
    _, again = distinct(arrays)
    return key_rows([(r["block"], r["kind"], r["bucket"], r["n"], np.packbits(among(a, again)).tobytes())
                     for r, a in zip(rows, arrays)])


class Block:
    """One block of texts with what other steps found out about its keys."""

    def __init__(self, texts: pa.Table, side: pa.Table, plan: Suffixes):
        self.plan, self.side, self.texts = plan, side.to_pylist(), texts
        leads = {r["keys"]: r["bucket"] for r in self.side if r["kind"] == COPY}
        self.copies = set(leads)
        self.single = []  # rows whose strings are compared: one of each group of equal texts
        seen = set()
        for i, digest in enumerate(texts["digest"].to_pylist()):
            if leads.get(digest, 1) and digest not in seen:
                self.single.append(i)
            if digest in leads:
                seen.add(digest)

    def text(self, i: int) -> np.ndarray:
        return np.frombuffer(self.texts["text"][i].as_buffer() or b"", np.uint8)

    def repeated(self, kind: str, parts: list[np.ndarray]) -> np.ndarray:
        """Keys that occur twice in this block or in another one, in ascending order."""
        keys, again = distinct(parts)
        rows = sorted((r for r in self.side if r["kind"] == kind), key=lambda r: r["bucket"])
        bits = [np.unpackbits(np.frombuffer(r["keys"], np.uint8), count=r["n"]) for r in rows]
        elsewhere = keys[np.concatenate(bits).astype(bool)] if bits else keys[:0]
        return np.union1d(again, elsewhere)

    def sample_keys(self) -> list[np.ndarray]:
        return [self.plan.samples(self.text(i))[1] for i in self.single]

    def suffix_keys(self, repeated: np.ndarray) -> list[np.ndarray]:
        return [self.plan.tied(self.text(i), repeated)[1] for i in self.single]


def runs(starts: np.ndarray, length: int, n: int) -> list[tuple[int, int]]:
    """Maximal runs of bytes covered by strings of ``length`` bytes at the given starts."""
    if not len(starts):
        return []
    gaps = np.flatnonzero(np.diff(starts) > length)
    return list(zip(starts[np.r_[0, gaps + 1]].tolist(), (starts[np.r_[gaps, len(starts) - 1]] + length).tolist()))


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that also starts anywhere else.

    Reads ``doc_id`` and ``text`` of ``docs``, other columns are ignored. Texts are UTF-8
    bytes; null counts as empty; matches never cross texts, may overlap, and are judged on
    the texts as given, so all copies of a string go. Rows are told apart even when they
    repeat an id. Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs) and ``kept`` (the remaining bytes). An empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(total // BLOCK_BYTES, partitions(spark)) + 1
    plan = Suffixes(length, max(64, total // BUCKET_BYTES))
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"), digest.alias("digest"),
                        F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block"))

    # equal texts: only one of each group takes part in the comparison, the block named here has it
    places = texts.where(F.octet_length("text") >= length).groupBy("digest", "block").agg(F.count(F.lit(1)).alias("rows"))
    groups = places.groupBy("digest").agg(F.min("block").alias("lead"), F.sum("rows").alias("rows")).where("rows > 1")
    copies = places.join(groups.select("digest", "lead"), "digest").select(
        "block", F.lit(COPY).alias("kind"), (F.col("block") == F.col("lead")).cast("long").alias("bucket"),
        F.lit(0).cast("long").alias("n"), F.col("digest").alias("keys"))
    side = stored(copies, "repeats-copies")

    def sample_rows(key, left: pa.Table, right: pa.Table) -> pa.Table:
        keys, _ = distinct(Block(left, right, plan).sample_keys())
        return plan.dealt(key[0].as_py(), SAMPLE, keys)

    def suffix_rows(key, left: pa.Table, right: pa.Table) -> pa.Table:
        block = Block(left, right, plan)
        keys, _ = distinct(block.suffix_keys(block.repeated(SAMPLE, block.sample_keys())))
        return plan.dealt(key[0].as_py(), SUFFIX, keys)

    def cut(key, left: pa.Table, right: pa.Table) -> pa.Table:
        block = Block(left, right, plan)
        samples = block.repeated(SAMPLE, block.sample_keys())
        repeated = block.repeated(SUFFIX, block.suffix_keys(samples))
        out = []
        for i, (doc_id, mark) in enumerate(zip(left["doc_id"].to_pylist(), left["digest"].to_pylist())):
            text = block.text(i)
            if mark in block.copies:
                spans = [(0, len(text))]
            else:
                at, keys = plan.tied(text, samples)
                spans = runs(at[among(keys, repeated)], length, len(text))
            ends = [0, *(x for span in spans for x in span), len(text)]
            kept = b"".join(text[a:b].tobytes() for a, b in zip(ends[::2], ends[1::2]))
            out.append((doc_id, len(text), len(text) - len(kept), len(spans), kept))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
        names = ("doc_id", "n_bytes", "n_removed", "n_spans", "kept")
        return pa.table({n: pa.array(list(c), t) for n, c, t in zip(names, zip(*out) if out else [[]] * 5, kinds)})

    def by_block(function, schema: str) -> DataFrame:
        return texts.groupBy("block").cogroup(side.groupBy("block")).applyInArrow(function, schema)

    for name, function in (("repeats-ranks", sample_rows), ("repeats-suffixes", suffix_rows)):
        found = by_block(function, KEYS).groupBy("bucket").applyInArrow(repeated_in_bucket, KEYS)
        side = side.unionByName(stored(found, name))
    return by_block(cut, RESULT)
