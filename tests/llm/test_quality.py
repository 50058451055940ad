"""Classifier, quality rules and tagger on made-up texts."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from ludex.llm import personal_data, quality_classifier, quality_rules, tagger

SCHEMA = "doc_id long, text string, lang string, source string, distance double"


def prose(rng, n=80):
    return " ".join("".join(rng.choices("aeiounrstl", k=rng.randint(2, 8))) for _ in range(n)) + "."


def corpus(spark, n=160):
    """Prose, with every fifth text made of mark-up junk."""
    rng = random.Random(1)
    rows = [(i, prose(rng) if i % 5 else prose(rng).replace(" ", "*** "), "en", "a" if i % 3 else None, 0.0) for i in range(n)]
    return spark.createDataFrame(rows + [(n, None, None, None, None), (n + 1, "", "en", "a", 0.0)], SCHEMA)


def test_classifier_finds_held_out_junk(spark):
    docs = corpus(spark)
    labels = docs.where("doc_id < 80").select("doc_id", (F.col("doc_id") % 5 > 0).cast("int").alias("label"))
    scores = {r["doc_id"]: r["score"] for r in quality_classifier.score(docs, quality_classifier.train(docs, labels)).collect()}
    right = [(scores[i] >= 0.5) == (i % 5 > 0) for i in range(80, 160)]
    assert np.mean(right) > 0.95 and all(0 <= s <= 1 for s in scores.values()) and len(scores) == 162


def test_classifier_without_labels_is_undecided(spark):
    docs = corpus(spark, 3)
    model = quality_classifier.train(docs, spark.createDataFrame([], "doc_id long, label int"))
    assert model is None and {r["score"] for r in quality_classifier.score(docs, model).collect()} == {0.5}


def test_quality_rules_reject_outliers_and_keep_prose(spark):
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.judge(corpus(spark)).collect()}
    assert all(kept[i] == (i % 5 > 0) for i in range(160))
    assert not kept[160] and not kept[161]


def test_quality_rules_reject_separators_and_keep_long_texts(spark):
    rng = random.Random(5)

    def words(n):
        return ["".join(rng.choices("aeiounrstl", k=rng.randint(5, 13))) for _ in range(n)]

    rows = [(i, " ".join(words(rng.randint(40, 400))), "en", "a", 0.0) for i in range(150)]
    rows += [(i, " | ".join(words(rng.randint(40, 200))), "en", "a", 0.0) for i in range(150, 160)]  # made-up table debris
    rows += [(i, " ".join(words(20000)), "en", "a", 0.0) for i in range(160, 163)]
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.judge(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {i for i in kept if not kept[i]} == set(range(150, 160))


def test_quality_cutoff_is_the_stated_quantile():
    x = quality_rules.CUTOFF
    beyond = math.erfc(math.sqrt(x / 2)) + math.sqrt(2 * x / math.pi) * math.exp(-x / 2) * (1 + x / 3)
    assert len(quality_rules.FEATURES) == 5 and abs(beyond - 1e-5) < 1e-8


def test_text_statistics(spark):
    text = "a b c d e\na b c d e\n\n\nÉ# x"
    docs = spark.createDataFrame([(1, text, "en", "a", 0.0)], SCHEMA)
    assert tuple(quality_rules.text_statistics(docs).first())[3:] == (12, 13, 1, 1, 10)


def test_patterns():
    # invented addresses and numbers
    text = "mail a.b@c.example or a@b, 10.0.0.255 not 10.0.0.256, 4111 1111-1111 1111, +1 (555) 123-4567."
    assert personal_data.listed(personal_data.pattern_spans(text)) == "email:5:18,ip:27:37,card:54:73,phone:75:92"


def test_tagger_gradient_is_right():
    rng = np.random.default_rng(0)
    p, x, y = tagger.start(4, rng), rng.integers(0, tagger.CLASSES, (7, 3)), rng.integers(0, 5, (7, 3))
    loss, grads = tagger.gradient(p, x, y)
    for name, g in grads.items():
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        moved = {**p, name: p[name].copy()}
        moved[name][at] += 1e-5
        assert abs((tagger.gradient(moved, x, y)[0] - loss) / 1e-5 - g[at]) < 1e-3


def test_tagger_finds_held_out_spans():
    rng = random.Random(2)

    def made_up():
        ip = ".".join(str(rng.randint(1, 255)) for _ in range(4))
        return f"{prose(rng, 8)} {ip} {prose(rng, 8)} {rng.randint(1, 99)} {prose(rng, 6)}"

    windows, tags = [], []
    for text in [made_up() for _ in range(200)]:
        marks = np.zeros(len(text) + tagger.WINDOW, np.int64)
        for a, kind, b in personal_data.pattern_spans(text):
            marks[a:b] = kind + 1
        for start, x in zip(*personal_data.windows_of(text)):
            windows.append(x)
            tags.append(marks[start:start + tagger.WINDOW])
    model = tagger.train(np.array(windows), np.array(tags), 4)
    texts = [made_up() for _ in range(60)]
    found = [personal_data.reconcile(f) for f in personal_data.tagged(texts, model)]
    assert np.mean([f == personal_data.pattern_spans(t) for f, t in zip(found, texts)]) > 0.8


def test_reconcile_prefers_the_whole_span():
    assert personal_data.reconcile([((0, 1, 9), 8.0), ((0, 1, 20), 19.0), ((12, 1, 20), 7.0), ((30, 0, 40), 9.0)]) == [(0, 1, 20), (30, 0, 40)]


def test_tagger_adds_what_patterns_miss(spark):
    # invented people and numbers; 4111 1111 1111 1111 is a well-known test number
    rng = random.Random(11)
    card = "4111111111111111"

    def known():
        return rng.choice([f"{prose(rng, 1)[:-1]}.{rng.randint(1, 99)}@mail{rng.randint(1, 9)}.example", f"+1 (555) {rng.randint(100, 999)}-{rng.randint(1000, 9999)}",
                           rng.choice([card, "4111 1111 1111 1111", "4111-1111-1111-1111"])])

    rows = [(i, f"{prose(rng, 9)} {known()} {prose(rng, 9)} {rng.randint(1, 2030)} {prose(rng, 9)} {known()} end") for i in range(400)]
    unusual = ["4111.1111.1111.1111", "4111_1111_1111_1111", f"{card} {card}", "ann.7 @ mail3.example", "1 (555) 234-5678"]
    texts = [(f"{prose(rng, 9)} ", text, f" {prose(rng, 9)}") for text in unusual * 4]
    clean = [f"{prose(rng, 9)} {rng.randint(1900, 2030)}-{rng.randint(10, 12)}-11 and {rng.random():.12f}, {rng.randint(1, 10**6)} of 12." for _ in range(30)]
    more = [(1000 + i, "".join(t)) for i, t in enumerate(texts)] + [(2000 + i, t) for i, t in enumerate(clean)] + [(3000, None), (3000, None), (3001, "")]
    schema = "doc_id long, text string"
    got = personal_data.find(spark.createDataFrame(rows + more, schema), personal_data.learn(spark.createDataFrame(rows, schema))).collect()
    assert len(got) == len(rows) + len(more)
    spans = {r.doc_id: r.spans for r in got}
    found = [spans[1000 + i].split(":")[1:] == [str(len(a)), str(len(a + b))] for i, (a, b, _) in enumerate(texts)]
    assert np.mean(found) > 0.7 and all(any(found[i::5]) for i in range(5))
    assert not any(spans[i] for i in spans if i >= 2000)
    for r in got:
        if r.doc_id < 400:
            base = personal_data.pattern_spans(rows[r.doc_id][1])
            assert set(personal_data.listed(base).split(",")) <= set(r.spans.split(","))
    assert personal_data.find(spark.createDataFrame([], schema), None).count() == 0
