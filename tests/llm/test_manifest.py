"""The Merkle manifest against a plain recursive version."""

import random
from hashlib import sha256

from pyspark.sql import functions as F

from ludex.llm import merkle

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, received long, index int, tree string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(row, n_chars):
    values = [row[0], row[3], row[2], n_chars, row[1]]
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def root_and_siblings(nodes, arity):
    """The root, and each leaf's siblings as (before, after) from the bottom up."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            first = i - i % arity
            path.append(("".join(nodes[first:i]), "".join(nodes[i + 1:first + arity])))
        at = [i // arity for i in at]
        nodes = [digest("".join(nodes[i:i + arity])) for i in range(0, len(nodes), arity)]
    return nodes[0], paths


def expected(rows, arity):
    trees = {}
    for row in rows:
        trees.setdefault(row[2], []).append(row)
    langs = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    subs = []
    for lang in langs:
        trees[lang].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[4])))
        subs.append(root_and_siblings([leaf(r, r[4]) for r in trees[lang]], arity))
    root, upper = root_and_siblings([sub for sub, _ in subs], arity)
    out = []
    for lang, (sub, paths), above in zip(langs, subs, upper):
        for row, path in zip(trees[lang], paths):
            folded = leaf(row, row[5])
            for before, after in path + above:
                folded = digest(before + folded + after)
            proof = digest("".join(b + a for b, a in path + above))
            out.append((row[0], leaf(row, row[4]), sub, root, proof, folded, folded == root))
    return sorted(out, key=str)


def test_manifest_equals_a_plain_one(spark):
    rng = random.Random(5)
    langs = ["en"] * 8 + ["de", "", "é", "zz", None, "x1", "x2", "x3", "x4", "x5", "x6", "x7"]
    rows = []
    for i in range(300):
        n = rng.choice([None, i])
        rows.append((i, rng.choice(["", None, "é" * i, "text " * i]), rng.choice(langs), rng.choice(["a", None]), n, n and n + (i % 7 == 0), 5, "t"))
    rows += [(None, "no id", "en", "a", 1, 1, 5, "t"), (None, "nor here", "en", "a", 1, 2, 5, "t"), rows[3], rows[3], rows[3], (9000, "long " * 100_000, "only", "a", 1, 1, 5, "t")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for arity, height in ((2, 3), (3, 2)):  # blocks of 8 or 9 nodes, so several rounds
        got = merkle.verify(docs, received={"n_chars": "received"}, arity=arity, height=height).collect()
        assert sorted(map(tuple, got), key=str) == expected(rows, arity)


def test_one_row_and_no_rows(spark):
    row = (1, "x", None, None, None, None, 0, None)
    docs = spark.createDataFrame([row], SCHEMA)
    only = leaf(row, None)
    assert [tuple(r) for r in merkle.verify(docs).collect()] == [(1, only, only, only, digest(""), only, True)]
    assert merkle.verify(docs.where(F.lit(False))).collect() == []
