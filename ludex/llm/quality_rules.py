"""Quality rules: base statistics of texts, and robust multivariate outliers.

Clean documents of a language and source look alike. Their centre and scatter are estimated
by the minimum covariance determinant: the half of a group whose covariance is smallest, found
by concentration steps that re-estimate from the closest half, and at last from all that lie
within the cutoff. Documents too far from the centre of their group by Mahalanobis distance
are rejected. Being longer than the centre never counts against a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .near_duplicates import by_batch
from .tables import stored
from .texts import SPACE, Slice, running_sums, slices, span_fingerprints, windows, words

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
WINDOW = 5
FEATURES = ("length", "word_length", "symbols", "dup_lines", "repeats")
#: Least standard deviations of the transformed statistics: no group is taken to be more uniform.
FLOORS = np.array([0.5, 0.15, 0.05, 0.08, 0.08])
STEPS = 4
#: 99.999 % quantile of the chi-square distribution with one degree of freedom for each of the five statistics.
CUTOFF = 30.856
STATS = "doc_id long, lang string, source string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _duplicate_lines(part: Slice, sums: np.ndarray, word_starts: np.ndarray) -> Iterator[int]:
    """For each text, the lines that hold a word and equal an earlier line of it."""
    breaks = np.flatnonzero(part.data == 10)
    for a, b in zip(part.offsets, part.offsets[1:]):
        cuts = breaks[np.searchsorted(breaks, a):np.searchsorted(breaks, b)]
        if not len(cuts):
            yield 0
            continue
        starts, ends = np.r_[a, cuts + 1], np.r_[cuts, b]
        held = np.searchsorted(word_starts, ends) > np.searchsorted(word_starts, starts)
        lines = span_fingerprints(sums, starts[held], ends[held])
        yield len(lines) - len(np.unique(lines))


def _repeated_words(hashes: np.ndarray) -> int:
    """Words inside any window of five words that occurs twice or more in the text."""
    found = windows(hashes, WINDOW)
    if not len(found):
        return 0
    _, where, counts = np.unique(found, return_inverse=True, return_counts=True)
    marks = np.zeros(len(hashes) + 1, np.int64)
    starts = np.flatnonzero(counts[where] > 1)
    marks[starts] += 1
    marks[starts + WINDOW] -= 1
    return int((np.cumsum(marks) > 0).sum())


def _measured(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for part in slices(batch["text"]):
        found, sums = words(part), running_sums(part.data)
        hashes = span_fingerprints(sums, found.starts, found.ends)
        points = np.r_[0, np.cumsum(~SPACE[part.data] & (part.data & 0xC0 != 0x80))]
        symbols = np.r_[0, np.cumsum(SYMBOLS[part.data])]
        columns = [np.diff(found.first), np.diff(points[part.offsets]), np.diff(symbols[part.offsets]),
                   list(_duplicate_lines(part, sums, found.starts)),
                   [_repeated_words(hashes[a:b]) for a, b in zip(found.first, found.first[1:])]]
        yield pa.RecordBatch.from_arrays(
            [*(batch[c][part.first:part.last] for c in ("doc_id", "lang", "source")), *(pa.array(c, pa.int64()) for c in columns)],
            [x.split()[0] for x in STATS.split(", ")])


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts for every whole text: see ``STATS``. Null texts count as empty."""
    return by_batch(docs.select("doc_id", "lang", "source", "text"), _measured, STATS)


def _features(stats: DataFrame) -> DataFrame:
    """Transformed statistics: logarithms of sizes, square roots of shares."""
    words_, lines = F.greatest("n_words", F.lit(1)), F.greatest(F.col("n_words") / 8, F.lit(1))
    return stats.withColumn("x", F.array(
        F.log1p("n_words"), F.log1p(F.col("word_chars") / words_), F.sqrt(F.col("n_symbols") / F.greatest("word_chars", F.lit(1))),
        F.sqrt(F.least(F.lit(1.0), F.col("n_dup_lines") / lines)), F.sqrt(F.col("n_repeat_words") / words_)))


def _shapes(moments: DataFrame, scale: float) -> DataFrame:
    """Centre and inverse scatter of each group, from its sums and sums of products."""
    d = len(FEATURES)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for r in frame.itertuples():
                mean = np.array(r.sums) / r.n
                scatter = np.array(r.products).reshape(d, d) / r.n - np.outer(mean, mean)
                out.append((r.lang, r.source, mean.tolist(), np.linalg.inv(scatter * scale + np.diag(FLOORS**2)).ravel().tolist()))
            yield pd.DataFrame(out, columns=["lang", "source", "centre", "inverse"])

    return moments.mapInPandas(run, "lang string, source string, centre array<double>, inverse array<double>")


def _distances(rows: DataFrame, shapes: DataFrame, any_length: bool = False) -> DataFrame:
    """Squared Mahalanobis distance of each row from the centre of its group.

    With ``any_length``, a text longer than the centre gets the least distance that its other
    statistics have at any length.
    """
    joined = rows.alias("r").join(shapes.alias("s"), F.col("r.lang").eqNullSafe(F.col("s.lang")) & F.col("r.source").eqNullSafe(F.col("s.source")))
    offset = [F.col("x")[i] - F.col("centre")[i] for i in range(len(FEATURES))]
    terms = [offset[i] * offset[j] * F.col("inverse")[i * len(FEATURES) + j] for i in range(len(FEATURES)) for j in range(len(FEATURES))]
    distance = sum(terms[1:], terms[0])
    if any_length:
        pull = [offset[i] * F.col("inverse")[i] for i in range(len(FEATURES))]
        distance -= F.when(offset[0] > 0, sum(pull[1:], pull[0])**2 / F.col("inverse")[0]).otherwise(0.0)
    return joined.select("r.*", distance.alias("distance"))


def _moments(rows: DataFrame) -> DataFrame:
    d = range(len(FEATURES))
    return rows.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.sum(F.col("x")[i]) for i in d]).alias("sums"),
        F.array(*[F.sum(F.col("x")[i] * F.col("x")[j]) for i in d for j in d]).alias("products"))


def judge(docs: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """Base statistics, base verdict and robust verdict for every row of ``docs``.

    Reads ``doc_id``, ``text``, ``lang`` and ``source``; null languages and sources form groups of
    their own. ``base_failed`` marks texts under 10 words, or with over 20 % of their words in
    repeated five-word windows; they take no part in the estimates. ``distance`` is the squared
    Mahalanobis distance from the group's centre (null where the base verdict decides), without
    what a text is longer than the centre; ``kept`` needs it to be at most ``cutoff``. An empty
    table gives an empty result.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    stats = stored(_features(text_statistics(docs)).withColumn("base_failed", failed), "quality-statistics")
    rows = stats.where("not base_failed")

    # start from the groups' medians, then concentrate on the closest half
    medians = rows.groupBy("lang", "source").agg(F.array(*[F.percentile_approx(F.col("x")[i], 0.5, 1000) for i in range(len(FEATURES))]).alias("centre"))
    identity = F.array(*[F.lit(float(i == j) / FLOORS[i]**2) for i in range(len(FEATURES)) for j in range(len(FEATURES))])
    shapes = medians.withColumn("inverse", identity)
    for _ in range(STEPS):
        placed = _distances(rows, stored(shapes, "quality-shapes"))
        half = placed.groupBy("lang", "source").agg(F.percentile_approx("distance", 0.5, 1000).alias("limit")).alias("h")
        closest = placed.alias("p").join(half, F.col("p.lang").eqNullSafe(F.col("h.lang")) & F.col("p.source").eqNullSafe(F.col("h.source")))
        shapes = _shapes(_moments(closest.where("distance <= limit").select("p.*")), 2.1)
    # the closest half understates how much clean texts vary in repeats
    inner = _distances(rows, stored(shapes, "quality-shapes")).where(F.col("distance") <= CUTOFF)
    judged = _distances(rows, stored(_shapes(_moments(inner), 1.0), "quality-shapes"), any_length=True)
    every = judged.unionByName(stats.where("base_failed").withColumn("distance", F.lit(None).cast("double")))
    return every.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                        (~F.col("base_failed") & (F.col("distance") <= cutoff)).alias("kept"), "distance")
