"""Shards, mixes, archives and tokens on small made-up tables."""

import hashlib
import os
import random
import struct
import time
import zlib

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ludex.llm import archives, kd_shards, mixing, tokens

SCHEMA = "doc_id long, text string, lang string, source string, weight int"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def corpus(spark, n=400):
    rng = random.Random(3)
    rows = [(i, "word " * rng.randint(1, 60) + str(i // 2), rng.choice(["en", "de", None]), rng.choice(["a", "a", "a", "b", "ç", None]), 1) for i in range(n)]
    return spark.createDataFrame([*rows, (n, None, None, None, None), (n + 1, "", "en", "b", 0)], SCHEMA)


def test_shards_are_even_and_numbered_without_gaps(spark):
    rows = kd_shards.shard_by_bytes(corpus(spark), 8).collect()
    sizes = [sum(r["size"] for r in rows if r["shard"] == s) for s in range(8)]
    assert len(rows) == 402 and max(sizes) < 1.15 * min(sizes)
    for s in range(8):
        slots = sorted(r["slot"] for r in rows if r["shard"] == s)
        assert slots == list(range(len(slots)))


def test_shards_split_one_group_that_holds_everything(spark):
    docs = spark.createDataFrame([(i, "same text", "en", "a", 1) for i in range(400)], SCHEMA)
    counts = [r["count"] for r in kd_shards.shard_by_bytes(docs, 4).groupBy("shard").count().collect()]
    assert len(counts) == 4 and max(counts) < 200


def test_shards_with_one_row_or_one_long_text(spark):
    rows = [(i, f"short text {i}", "en", "a", 1) for i in range(299)] + [(299, "é" * 1_000_000, None, None, 1)]
    for some in (rows[:1], rows):
        got = {r["doc_id"]: r for r in kd_shards.shard_by_bytes(spark.createDataFrame(some, SCHEMA), 16).collect()}
        assert {i: (r["size"], r["text_crc32"]) for i, r in got.items()} == {i: (len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t, *_ in some}
        assert all(0 <= r["shard"] < 16 for r in got.values()) and len({(r["shard"], r["slot"]) for r in got.values()}) == len(some)


def test_mix_meets_its_targets(spark):
    docs = corpus(spark)
    rows = mixing.mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    total = 0
    for source, weight in (("a", 3), ("b", 1), ("ç", 2), (None, 3)):
        own = [r for r in rows if r["source"] == source]
        assert sum(r["size"] for r in own) == own[0]["source_size"]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 1
        assert all(r["taken"] <= 2 * r["size"] for r in own) and own[0]["target"] <= 2 * own[0]["source_size"]
        total += own[0]["target"]
    assert abs(total - 1.5 * sum(r["size"] for r in rows)) < 1e-6
    assert sorted(map(str, mixing.mix_sources(docs.repartition(5)).collect())) == sorted(map(str, mixing.mix_sources(docs).collect()))


def test_archives_round_trip(spark):
    page = "<html>" + "text é " * 40
    rows = [(3, "http://a.example/x y", page, 0), (1, None, page, 0), (2, "u", "short", 0), (4, "u", "short", 0), (5, "u", None, 0), (6, "u", "\r\n\r\n" * 90, 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest int")
    got = {r["page_id"]: r for r in archives.read_archives(archives.write_archives(pages)).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in got.items()} == {i: ("revisit", 1) if i == 3 else ("response", None) for i in range(1, 7)}
    for i, _, html, _ in rows:
        data = (html or "").encode()
        assert (got[i]["payload_bytes"], got[i]["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
        assert got[i]["payload"] is None if i == 3 else bytes(got[i]["payload"]) == data


def test_tokens_equal_the_library(spark):
    texts = [None, "", " \t", "Hello WORLD's it'll 123 4a5", "a\x1cb c\x85d\xa0e", "İstanbul ΣΑΣ", "<|endoftext|>x <|startoftext|> <|bad|>",
             "é ﬁ ½ 日本語 😀👍🏽 नमस्ते", "don't 's''s 'S!!!", "aaa aaaa aaaaa", "x" * 500]
    library = Tokenizer.from_file(TOKENIZER)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    digests = {r["doc_id"]: r for r in tokens.digests(docs, TOKENIZER).collect()}
    for r in tokens.encode(docs, TOKENIZER).collect():
        ids = library.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids
        assert list(struct.unpack(f"<{r['n_tokens']}I", r["ids"])) == ids
        spoken = library.decode(ids, skip_special_tokens=False)
        assert digests[r["doc_id"]]["decoded_sha256"] == hashlib.sha256(spoken.encode()).hexdigest()


def test_long_words_and_new_letters_equal_the_library():
    library = Tokenizer.from_file(TOKENIZER)
    with open(TOKENIZER, encoding="utf-8") as file:
        bpe = tokens.WordBpe(file.read())
    rng = random.Random(6)
    words = ["a\u1c89b", "\u1c89", *["".join(rng.choices("aabheint", k=rng.randint(101, 900))) for _ in range(50)], "thein" * 60_000]
    start = time.monotonic()
    for word in [*words, "a" * 1_000_000]:
        ids = library.encode(word, add_special_tokens=False).ids
        assert list(struct.unpack(f"<{len(ids)}I", bpe.encode(word))) == ids
    assert time.monotonic() - start < 100


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert kd_shards.shard_by_bytes(empty).collect() == [] and mixing.mix_sources(empty).collect() == []
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert archives.read_archives(archives.write_archives(pages)).collect() == []
    assert tokens.encode(empty.withColumn("ids", F.lit(1)), TOKENIZER).collect() == []


def test_words_in_use_stay_remembered(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 3)
    asked = []
    memory = tokens.Memory(lambda word: asked.append(word) or word.upper())
    for other in "bcdefghijk":
        assert memory["a"] + memory[other] == "A" + other.upper()
    assert asked.count("a") == 1 and len(memory) + len(memory.older) <= 6
