"""Duplicate removal compared with brute force on small made-up texts."""

import random
import re
from collections import Counter

import duckdb
import numpy as np
import pytest

from ludex.llm.exact_duplicates import EXACT_GROUPS_SQL, exact_groups
from ludex.llm.near_duplicates import odd_sketch, similar_groups
from ludex.llm.repeats import difference_cover, remove_repeats

SCHEMA = "doc_id long, text string, lang string, source string, node long, bucket string"


def table(spark, texts):
    """Rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", "a", 7, "x") for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(2, 7))) for _ in range(3000)]
    base = [" ".join(rng.choices(words, k=rng.randint(60, 260))) for _ in range(12)]
    out = [None, "", "  ", "one", "One", "two words", base[0], base[0], base[1].upper(), base[1]]
    for t in base:
        for _ in range(4):  # near copies with a few words changed
            w = t.split()
            for _ in range(rng.randint(0, 4)):
                w[rng.randrange(len(w))] = rng.choice(words)
            out.append(" ".join(w))
    passage = " ".join(rng.choices(words, k=90))
    out += [f"{rng.choice(base)[:150]} {passage} {rng.random()}" for _ in range(5)]
    return [(i * 3 + 1, t) for i, t in enumerate(out)]


@pytest.mark.parametrize("percent", (80, 85))
def test_near_duplicates_equal_brute_force(spark, texts, percent):
    lower = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    sets, label = {}, {}
    for i, t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(lower))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
        label[i] = i
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                same = len(sets[a] & sets[b])
                if same and 100 * same >= percent * len(sets[a] | sets[b]) and label[a] > label[b]:
                    label[a], changed = label[b], True
    got = {r["doc_id"]: tuple(r)[1:] for r in similar_groups(table(spark, texts), percent).collect()}
    assert got == {i: (len(sets[i]), label[i], label[i] == i) for i in sets}
    assert len(set(label.values())) < len(label) - 10


def test_odd_sketches_differ_no_more_than_their_sets():
    rng = np.random.default_rng(3)
    for size, change in ((0, 5), (40, 0), (150, 9), (5000, 700)):
        a = rng.integers(0, 2**63, size, dtype=np.uint64)
        b = np.unique(np.concatenate([a[change:], rng.integers(0, 2**63, change, dtype=np.uint64)]))
        bits = sum(int(x).bit_count() for x in (odd_sketch(a) ^ odd_sketch(b)).view(np.uint64))
        assert bits <= len(np.setxor1d(a, b))
        assert bits > 0 or not change


def test_repeated_strings_equal_brute_force(spark, texts):
    data = {i: (t or "").encode() for i, t in texts}
    seen = Counter(b[k:k + 400] for b in data.values() for k in range(len(b) - 399))
    got = {r["doc_id"]: r for r in remove_repeats(table(spark, texts)).collect()}
    removed = 0
    for i, b in data.items():
        marks = bytearray(len(b))
        for k in range(len(b) - 399):
            if seen[b[k:k + 400]] > 1:
                marks[k:k + 400] = b"\1" * 400
        kept = bytes(c for c, m in zip(b, marks) if not m)
        assert (len(b), sum(marks), len(re.findall(b"\1+", bytes(marks))), kept) == (got[i]["n_bytes"], got[i]["n_removed"], got[i]["n_spans"], bytes(got[i]["kept"]))
        removed += sum(marks)
    assert removed


def test_difference_cover_has_every_distance():
    for r in (1, 2, 3):
        v, cover = difference_cover(r)
        assert {(a - b) % v for a in cover.tolist() for b in cover.tolist()} == set(range(v))


def test_exact_duplicates_equal_sql(spark, texts):
    docs = table(spark, [*texts, (900, "x. " * 5000), (901, "x. " * 5000), (None, "one")])
    con = duckdb.connect()
    con.register("documents", docs.toArrow())
    expected = con.sql(EXACT_GROUPS_SQL).fetchall()
    assert sorted(map(str, map(tuple, exact_groups(docs).collect()))) == sorted(map(str, expected))


def test_empty_tables(spark):
    empty = table(spark, [])
    for operator in (similar_groups, remove_repeats, exact_groups):
        assert operator(empty).collect() == []
