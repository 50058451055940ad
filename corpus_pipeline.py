"""From raw documents to training tokens, stage by stage.

``run(spark, sf_dir)`` writes what each stage keeps to the checkpoint folder and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ludex.llm import pipeline
from ludex.llm.tables import stored

STAGES = [
    ("quality classifier", pipeline.keep_good_quality),
    ("exact duplicates", pipeline.drop_exact_duplicates),
    ("near duplicates", pipeline.drop_near_duplicates),
    ("source mix", pipeline.mix_sources),
    ("token ids", pipeline.encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; returns the token ids of what is left."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
