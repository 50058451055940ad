"""Personal data in texts: exact patterns, and a character tagger that adds what they miss.

The tagger learns from the spans that the patterns find in a bounded sample of texts, as they are and
rewritten in ways that no pattern matches: card numbers with other separators or written twice, phone
numbers without a plus sign, addresses with blanks around the at sign. It then
reads overlapping windows around every digit and at sign of every text, as no kind of personal
data here does without both. Spans decoded in different windows are reconciled over the whole
text: the set of disjoint spans with the largest total probability stays. What the tagger adds must
also have the digits or letters of its kind, and card numbers their check digit.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import tagger
from .near_duplicates import by_batch

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
SURE = 0.8
SHORTEST = 7
Span = tuple[int, int, int]


def passes_luhn(digits: str) -> bool:
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, found from their at signs in one pass."""
    free, at = 0, text.find("@")
    while at >= 0:
        head = text[free:at]
        start = free + len(head.rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def pattern_spans(text: str) -> list[Span]:
    """Spans ``(start, kind, end)`` of all kinds, in order; kinds are numbered as in ``KINDS``."""
    spans = [(a, 0, b) for a, b in emails(text)] if "@" in text else []
    if DIGIT.search(text):
        spans += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append((m.start(), 2, m.end()))
        spans += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(spans)


def rewritten(text: str, spans: list[Span]) -> tuple[str, list[Span]]:
    """``text`` with its disjoint spans written in unusual ways, and where they are now; the same for the same text."""
    rng, parts, out, end, size = random.Random(zlib.crc32(text.encode("utf-8", "surrogatepass"))), [], [], 0, 0
    for a, kind, b in spans:
        if a < end:
            continue
        new = text[a:b]
        if KINDS[kind] == "email":
            new = new.replace("@", rng.choice([" @ ", " @", "@ "]))
        elif KINDS[kind] == "card":
            digits = re.sub("[^0-9]", "", new)
            mark = rng.choice([".", "  ", "_", " - ", None])
            new = f"{new} {new}" if mark is None else mark.join(digits[i:i + 4] for i in range(0, len(digits), 4))
        elif KINDS[kind] == "phone":
            new = rng.choice(["", "00"]) + new[1:]
        parts += [text[end:a], new]
        size += a - end
        out.append((size, kind, size + len(new)))
        size, end = size + len(new), b
    return "".join(parts) + text[end:], out


def plausible(found: str, kind: int) -> bool:
    """Whether what the tagger found can be of its kind."""
    digits = re.sub("[^0-9]", "", found)
    if KINDS[kind] == "email":
        return re.fullmatch(r"[^\s@]+ ?@ ?[^\s@]+\.[^\s@]*[A-Za-z0-9]", found) is not None
    if KINDS[kind] == "card":
        half = len(digits) // 2
        number = digits[:half] if digits[:half] == digits[half:] else digits  # one written twice
        return re.fullmatch("[0-9]{4,}([ ._-]{1,3}[0-9]+)*", found) is not None and 14 <= len(number) <= 19 and passes_luhn(number)
    if KINDS[kind] == "phone":
        return 10 <= len(digits) <= 15 and len(re.findall("[0-9]+", found)) >= 3
    return False  # the pattern for IP addresses leaves none to add


def windows_of(text: str) -> tuple[list[int], np.ndarray]:
    """Starts and character classes of the windows that hold a digit or an at sign."""
    if "@" not in text and not DIGIT.search(text):
        return [], np.zeros((0, tagger.WINDOW), np.int64)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    marks = np.flatnonzero(((codes >= 48) & (codes <= 57)) | (codes == 64)) // tagger.STRIDE
    starts = np.unique(np.r_[marks, np.maximum(marks - 1, 0)]) * tagger.STRIDE
    padded = np.r_[tagger.classes_of(codes), np.zeros(tagger.WINDOW, np.int64)]
    return starts.tolist(), padded[starts[:, None] + np.arange(tagger.WINDOW)]


def labelled_windows(text: str, spans: list[Span]) -> list[tuple[bytes, bytes]]:
    """Character classes and tags of every window of a text that holds a digit or an at sign."""
    starts, x = windows_of(text)
    tags = np.zeros(len(text) + tagger.WINDOW, np.int8)
    for a, kind, b in spans:
        tags[a:b] = kind + 1
    return [(c.astype(np.int8).tobytes(), tags[s:s + tagger.WINDOW].tobytes()) for s, c in zip(starts, x)]


def learn(docs: DataFrame, most: int = 2000) -> dict | None:
    """Train the tagger on pattern spans in at most ``most`` texts with digits or at signs, chosen by hash.

    At most eight windows of a text, and eight of its rewritten spans, are used, so the sample is bounded. Returns None without any span.
    """
    def labelled(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows = []
        for text in batch["text"].to_pylist():
            spans = pattern_spans(text)
            rows += labelled_windows(text, spans)[:8]
            rows += [(x, y) for x, y in labelled_windows(*rewritten(text, spans)) if any(y)][:8]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.binary()) for i in range(2)], ["x", "y"])

    chosen = docs.where(F.col("text").rlike("[0-9@]")).select(F.xxhash64("text").alias("order"), "text")
    ids = chosen.select("order").distinct().orderBy("order").limit(most)
    rows = by_batch(chosen.join(F.broadcast(ids), "order").dropDuplicates(["order"]).select("text"), labelled, "x binary, y binary").toPandas().sort_values(["x", "y"])
    x, y = (np.array([np.frombuffer(v, np.int8) for v in rows[c]], np.int64).reshape(-1, tagger.WINDOW) for c in ("x", "y"))
    return tagger.train(x, y, len(KINDS)) if y.any() else None


def decoded_spans(start: int, tags: np.ndarray, sure: np.ndarray) -> Iterator[tuple[Span, float]]:
    """Runs of one tag in a window, with the sum of their probabilities where these are high on average."""
    edges = np.flatnonzero(np.diff(np.r_[0, tags, 0]))
    for a, b in zip(edges, edges[1:]):
        if tags[a] and b - a >= SHORTEST and sure[a:b].mean() >= SURE:
            yield (start + int(a), int(tags[a]) - 1, start + int(b)), float(sure[a:b].sum())


def joined(found: list[tuple[Span, float]]) -> list[tuple[Span, float]]:
    """``found``, and what overlapping spans of one kind cover together, as a window can end within a span."""
    found = sorted(set(found))
    out = list(found)
    for ((a, kind, b), score), ((c, other, d), more) in zip(found, found[1:]):
        if kind == other and a < c < b < d:
            out.append(((a, kind, d), score + more * (d - b) / (d - c)))
    return out


def tagged(texts: list[str], model: dict | None) -> list[list[tuple[Span, float]]]:
    """Spans that the tagger decodes in the windows of each text; windows of all texts share batches."""
    found: list[list[tuple[Span, float]]] = [[] for _ in texts]
    if model is None:
        return found
    cut = [windows_of(text) for text in texts]
    places = [(i, start) for i, (starts, _) in enumerate(cut) for start in starts]
    x = np.concatenate([np.zeros((0, tagger.WINDOW), np.int64), *(c for _, c in cut)])
    for lo in range(0, len(places), 512):
        for (i, start), tags, sure in zip(places[lo:lo + 512], *tagger.decode(model, x[lo:lo + 512])):
            found[i] += decoded_spans(start, tags, sure)
    return [joined(spans) for spans in found]


def reconcile(found: list[tuple[Span, float]]) -> list[Span]:
    """The disjoint spans with the largest total score."""
    found = sorted(found, key=lambda s: (s[0][2], s[0][0]))
    ends, best = [s[0][2] for s in found], [(0.0, None)]
    for i, ((a, _, _), score) in enumerate(found):
        before = bisect_right(ends, a, 0, i)
        best.append(max((best[i][0], None), (best[before][0] + score, before), key=lambda x: x[0]))
    chosen, i = [], len(found)
    while i:
        if best[i][1] is None:
            i -= 1
        else:
            chosen.append(found[i - 1][0])
            i = best[i][1]
    return chosen[::-1]


def listed(spans: list[Span]) -> str:
    """``kind:start:end`` of each span, joined by commas."""
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in sorted(spans))


def find(docs: DataFrame, model: dict | None) -> DataFrame:
    """Personal data in every whole text of ``docs``; null counts as empty.

    Returns ``doc_id``, the numbers of pattern matches ``n_email, n_ip, n_card, n_phone``, their digest
    ``base_sha256``, and ``spans``: these and what the tagger adds where no pattern matched, as
    ``kind:start:end`` in code points.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for lo in range(0, len(batch), 500):
            part = batch.slice(lo, 500)
            texts = [text or "" for text in part["text"].to_pylist()]
            rows = []
            for text, found in zip(texts, tagged(texts, shared.value)):
                base = pattern_spans(text)
                free = [(s, p) for s, p in found if plausible(text[s[0]:s[2]], s[1]) and all(s[2] <= c or d <= s[0] for c, _, d in base)]
                added = reconcile(free)
                counts = [sum(k == i for _, k, _ in base) for i in range(len(KINDS))]
                rows.append((*counts, hashlib.sha256(listed(base).encode()).hexdigest(), listed(base + added)))
            columns = [pa.array(c, pa.int64() if i < 4 else pa.string()) for i, c in enumerate(zip(*rows))]
            yield pa.RecordBatch.from_arrays([part["doc_id"], *columns], ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    return by_batch(docs.select("doc_id", "text"), run, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")
