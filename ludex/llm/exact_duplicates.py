"""Exact duplicates found by recipes of content-defined chunks, in DataFrame functions only.

Texts are cut where their content says so: at the first sentence or line end after
``MIN_CHUNK`` characters. Each distinct chunk is moved once to verify its identifier, and
documents are then compared by their ordered lists of identifiers. So a long text never
moves again, however many copies or comparisons it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored

MIN_CHUNK, MAX_CHUNK = 1024, 8192
CHUNK = rf"(?s).{{{MIN_CHUNK},{MAX_CHUNK}}}?(?<=[.!?\n])|.{{1,{MAX_CHUNK}}}"


def exact_groups(docs: DataFrame) -> DataFrame:
    """Group rows with identical texts; of each group the row with the largest ``doc_id`` stays.

    Reads ``doc_id`` and ``text`` of ``docs``; null counts as an empty text, and nothing is
    normalised. Returns for each row ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``. Rows that share the largest id all stay, as do rows of a group without
    any id. An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    chunks = F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))
    recipes = stored(docs.select("doc_id", F.sha2(text, 256).alias("text_sha256"), F.transform(chunks, lambda c: F.xxhash64(c)).alias("recipe")), "recipes")

    distinct = docs.select(F.explode(chunks).alias("chunk")).select(F.xxhash64("chunk").alias("id"), "chunk").distinct()
    shared = stored(distinct.groupBy("id").agg(F.count(F.lit(1)).alias("chunks")).where("chunks > 1").select("id"), "shared-ids")
    recipes = recipes.withColumn("unverified", F.lit(None).cast("string"))
    if not shared.isEmpty():
        # an identifier that two different chunks share decides nothing: digests of the texts do
        doubtful = recipes.select("recipe", F.explode("recipe").alias("id")).join(shared, "id").select("recipe").distinct()
        recipes = recipes.join(doubtful.withColumn("doubtful", F.lit(True)), "recipe", "left").withColumn(
            "unverified", F.when(F.col("doubtful"), F.col("text_sha256"))).drop("doubtful")

    groups = recipes.groupBy("recipe", "unverified").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    a, b = recipes.alias("a"), groups.alias("b")
    return a.join(b, (F.col("a.recipe") == F.col("b.recipe")) & F.col("a.unverified").eqNullSafe(F.col("b.unverified"))).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


EXACT_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
