"""Ranked search against its SQL statement and a plain scorer."""

import math
import random
import re
from collections import Counter

import duckdb
import pytest

from ludex.llm import lexical_search


def plain(docs, items, k):
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    rows = [(i, Counter(split(t))) for i, t in docs]
    n, total = sum(bool(c) for _, c in rows), sum(c.total() for _, c in rows)
    df = Counter(t for _, c in rows for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in rows:
            m = 25 + 75 * c.total() * n // max(1, total)
            s = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in split(text) if t in c)
            if s > 0:
                scores.append((-s, i is None, i or 0))
        out += [(item, rank, None if missing else i, -s) for rank, (s, missing, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


def test_ranks_equal_sql(spark, sf_small):
    tables = {t: f"{sf_small}/{t}.parquet" for t in ("documents", "benchmark")}
    with duckdb.connect() as db:
        for name, path in tables.items():
            db.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
        expected = db.execute(lexical_search.RANKED_SEARCH_SQL).fetchall()
    got = lexical_search.search(*[spark.read.parquet(p) for p in tables.values()])
    assert len(expected) > 100 and sorted(map(tuple, got.collect())) == sorted(expected)


@pytest.mark.parametrize("at_once", [2000, 3])
def test_ranks_equal_a_plain_scorer(spark, monkeypatch, at_once):
    rng = random.Random(2)
    vocabulary = ["a", "Bb", "ccc", "é", "日本", "É", "x1", *[f"w{i}" for i in range(300)]]
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice([0, 1, 5, 60]))) for _ in range(1500)]
    docs = [*enumerate(texts), *[(2000 + i, texts[7]) for i in range(200)], (None, texts[7]), (None, None), (7, texts[7]), (5000, "w1 " * 500_000), (5001, "--- \x00")]
    items = [(1, texts[7]), (1, "ccc, CCC: é"), (None, "w1"), (2, None), (3, "nowhere"), (4, " ".join(vocabulary)), (5, "a" * 10_000)]
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", at_once * 10_000)
    got = lexical_search.search(spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, score int"),
                                spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, item int"), k=12)
    assert sorted(map(tuple, got.collect()), key=str) == plain(docs, items, 12)


def test_no_documents_or_items(spark):
    docs, none = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, text string")
    assert lexical_search.search(none, docs.withColumnRenamed("doc_id", "item_id")).collect() == []
    assert lexical_search.search(docs, none.withColumnRenamed("doc_id", "item_id")).collect() == []
