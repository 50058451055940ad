"""Registered jobs over a folder of tables; each takes the session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    archives, exact_duplicates, kd_shards, lexical_search, mixing, near_duplicates, personal_data, piece_tokens, quality_classifier, quality_rules,
    repeats, tokens)

TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def tokenizer_file(name: str = TOKENIZER) -> str:
    """A tokenizer in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deal all documents to 16 shards of near-equal bytes, so that training workers read alike amounts."""
    shards = kd_shards.shard_by_bytes(documents(spark, sf_dir), 16)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives and list their records as read back."""
    files = archives.write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"))
    return archives.read_archives(files, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def find_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in all documents, for redaction or review."""
    docs = documents(spark, sf_dir)
    return personal_data.find(docs, personal_data.learn(docs))


def encode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text decoded from them."""
    return tokens.digests(documents(spark, sf_dir), tokenizer_file())


def held_out() -> F.Column:
    """A third of all documents, by a checksum of their id, never takes part in training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def score_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality scores of all documents from a classifier trained on labelled documents outside the held-out third."""
    docs = documents(spark, sf_dir)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    scores = quality_classifier.score(docs, quality_classifier.train(docs, labels))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def group_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles are similar by 85 % or more."""
    return near_duplicates.similar_groups(documents(spark, sf_dir), percent=85)


def judge_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics of all documents, and which of them the quality rules keep."""
    return quality_rules.judge(documents(spark, sf_dir))


def group_exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents with identical texts, and which document of each stays."""
    return exact_duplicates.exact_groups(documents(spark, sf_dir))


def mix_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words a mix of 150 % of the corpus takes from each document."""
    return mixing.mix_sources(documents(spark, sf_dir), weights=(3, 1, 2), share=1.5, most=2.0)


def remove_repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What stays of each document without the 400-byte strings that occur more than once."""
    cut = repeats.remove_repeats(documents(spark, sf_dir), length=400)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def search_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents most like each benchmark item, to find leaked test data."""
    return lexical_search.search(documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SentencePiece token counts of all documents, with digests of their ids and of the text decoded from them."""
    return piece_tokens.digests(documents(spark, sf_dir), tokenizer_file(PIECE_MODEL))
