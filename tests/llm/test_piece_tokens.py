"""SentencePiece ids against the library."""

import os
import random
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor

from ludex.llm import piece_tokens

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = [None, "", " ", "  a  b ", "Hello wörld's 123,456.78\n\tx", "▁x ▁▁ y", "日本語 😀👍🏽 नमस्ते", "ｆｕｌｌ①", "a\x00b", "<s> </s> <unk> <0x41>", "é é",
         "snake_case__x _{y}_ ->_", "a" * 20_000, " " * 5_000 + "end", "$%^&*()_+" * 50]


def test_ids_and_texts_equal_the_library(spark):
    rng = random.Random(8)
    texts = TEXTS + ["".join(rng.choices("aabbtheinro  ▁\t\n\0é日😀'.,-_012", k=rng.randint(1, 40))) for _ in range(2000)]
    library = SentencePieceProcessor(model_file=MODEL)
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    encoded = piece_tokens.encode(docs, MODEL)
    decoded = {r["doc_id"]: r["text"] for r in piece_tokens.decode(encoded, MODEL).collect()}
    digests = {r["doc_id"]: r for r in piece_tokens.digests(docs, MODEL).collect()}
    for r in encoded.collect():
        ids = library.encode(texts[r["doc_id"]] or "")
        assert r["ids"] == ids and r["n_tokens"] == len(ids)
        assert decoded[r["doc_id"]] == library.decode(ids)
        numbers, text = (sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), library.decode(ids)))
        assert tuple(digests[r["doc_id"]]) == (r["doc_id"], len(ids), numbers, text)


def test_repeated_and_missing_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (1, "c"), (1, None)], "doc_id long, text string")
    assert sorted((str(r["doc_id"]), r["n_tokens"]) for r in piece_tokens.digests(docs, MODEL).collect()) == [("1", 0), ("1", 1), ("None", 2), ("None", 2)]
    assert piece_tokens.digests(docs.limit(0), MODEL).collect() == []


def test_other_models_are_refused():
    with pytest.raises((ValueError, RuntimeError)):
        piece_tokens.PieceBpe(b"")
