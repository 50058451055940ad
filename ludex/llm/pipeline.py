"""Stages that turn raw documents into training tokens.

Each stage takes the session, the documents that are left and the folder of tables. All but
the last return documents with the same columns as they got. Null texts count as empty, ids can
be null or repeated, and an empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import exact_duplicates, mixing, near_duplicates, quality_classifier, tokens
from .jobs import tokenizer_file
from .tables import stored


def _by_position(docs: DataFrame) -> DataFrame:
    """``docs`` with its columns named by position (but for ``text``), so that helper columns never clash with them."""
    return docs.toDF(*["text" if name == "text" else f"column_{i}" for i, name in enumerate(docs.columns)])


def _numbered(docs: DataFrame) -> DataFrame:
    """Documents, their columns named by position, with a unique number ``row``.

    Ids can be null or repeated, so verdicts are joined on this number. It is stored, because
    it could differ when computed again.
    """
    return stored(_by_position(docs).withColumn("row", F.monotonically_increasing_id()), "numbered-documents")


def _column(docs: DataFrame, name: str) -> Column:
    """The column ``name`` of ``docs`` in its numbered documents."""
    return F.col("text" if name == "text" else f"column_{docs.columns.index(name)}")


def _by_row(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """What operators read of numbered documents, with their number as id."""
    return rows.select(F.col("row").alias("doc_id"), "text", _column(docs, "source").alias("source"), _column(docs, "doc_id").alias("own_id"))


def _chosen(docs: DataFrame, rows: DataFrame, picks: DataFrame) -> DataFrame:
    """The documents, in their own columns, that ``picks`` names by ``row``, once for each ``copy`` of it.

    The picks are packed into words of 64 rows each. So they take one bit for each document and can
    always be broadcast, and texts are never shuffled, however many there are.
    """
    word = F.shiftright("row", 6).alias("word")
    bits = stored(picks.groupBy("copy", word).agg(F.expr("bit_or(shiftleft(1L, cast(row % 64 as int)))").alias("bits")), "chosen-documents")
    found = rows.select("*", word).join(F.broadcast(bits), "word").where("getbit(bits, cast(row % 64 as int)) = 1")
    return found.drop("row", "word", "copy", "bits").toDF(*docs.columns)


def _one_of_each(docs: DataFrame, rows: DataFrame, groups: DataFrame, best: Column) -> DataFrame:
    """The documents, in their own columns, with the greatest ``best`` of every group.

    ``groups`` has the group of each ``row``. Only numbers and ids are shuffled to choose.
    """
    ids = rows.select("row", _column(docs, "doc_id").alias("doc_id"))
    return _chosen(docs, rows, ids.join(groups, "row").groupBy("group").agg(F.max_by("row", best).alias("row")).select("row", F.lit(1).alias("copy")))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier, trained on all labelled ones, finds more likely bad than good."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    rows = _by_position(docs)
    scored = quality_classifier.score(rows, quality_classifier.train(docs, labels), keep=rows.columns)
    return scored.where("score >= 0.5").select(rows.columns).toDF(*docs.columns)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of identical texts: one with the largest id, or without any."""
    rows = _numbered(docs)
    groups = exact_duplicates.exact_groups(_by_row(rows, docs)).select(F.col("doc_id").alias("row"), F.col("keep_id").alias("group"))
    return _one_of_each(docs, rows, groups, F.struct("doc_id", "row"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of texts whose shingles are similar by 80 % or more: one with the smallest id, null last."""
    rows = _numbered(docs)
    groups = near_duplicates.similar_groups(_by_row(rows, docs), percent=80).select(F.col("doc_id").alias("row"), F.col("component_id").alias("group"))
    return _one_of_each(docs, rows, groups, F.struct(-F.col("doc_id"), "row"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources meet their target weights.

    A document comes once for each time that the mix takes it, whole or in part. Documents
    without an id are drawn by their text, so reruns agree.
    """
    rows = _numbered(docs)
    drawn_by = F.coalesce("own_id", F.xxhash64("text"))
    times = F.ceil(F.col("taken") / F.col("size")).cast("int")
    return _chosen(docs, rows, mixing.mix_sources(_by_row(rows, docs), drawn_by=drawn_by).where("taken > 0").select(
        F.col("doc_id").alias("row"), F.explode(F.sequence(F.lit(1), times)).alias("copy")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return tokens.encode(docs, tokenizer_file())
