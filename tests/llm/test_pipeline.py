"""Stages of the corpus pipeline on small made-up tables."""

from collections import Counter

import corpus_pipeline
from ludex.llm import pipeline

SCHEMA = "doc_id long, text string, lang string, source string"


def text(name, n=104):
    return " ".join(f"{name}{i}" for i in range(n))


def test_near_copies_from_80_percent_go(spark):
    # of 100 shingles each, 90 are common to the first two (82 %) and 88 to the last two (79 %)
    rows = [(1, text("a")), (2, text("a", 94) + " " + text("b", 10)), (3, text("c")), (4, text("c", 92) + " " + text("d", 12))]
    docs = spark.createDataFrame([(*r, "en", "a") for r in rows], SCHEMA)
    assert sorted(r["doc_id"] for r in pipeline.drop_near_duplicates(spark, docs, "").collect()) == [1, 3, 4]


def left(stage, spark, rows, folder=""):
    docs = spark.createDataFrame([(*r, "en", "a") for r in rows], SCHEMA)
    out = stage(spark, docs, str(folder))
    assert out.columns == docs.columns
    return Counter((r["doc_id"], r["text"]) for r in out.collect())


def test_stages_handle_null_and_repeated_ids(spark, tmp_path):
    a, b, c = text("a"), text("b"), text("c")
    near_a, near_b = text("a", 100) + " x y z", text("b", 100) + " x y z"
    rows = [(None, a), (None, a), (1, b), (1, b), (2, b), (1, c)]

    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert left(pipeline.keep_good_quality, spark, rows, tmp_path) == Counter(rows)
    assert left(pipeline.drop_exact_duplicates, spark, rows) == Counter([(None, a), (2, b), (1, c)])
    assert left(pipeline.drop_near_duplicates, spark, [(None, a), (3, near_a), (4, b), (5, near_b), (5, c)]) == Counter([(3, near_a), (4, b), (5, c)])
    mixed = left(pipeline.mix_sources, spark, rows)
    assert mixed.keys() == set(rows) and all(n <= mixed[r] <= 2 * n for r, n in Counter(rows).items())


def test_choosing_documents_never_shuffles_texts(spark):
    docs = spark.range(0, 500, 1, 7).selectExpr("id as doc_id", "concat('made-up text ', id) as text")
    rows = pipeline._numbered(docs)
    picks = rows.where("column_0 % 3 = 0").selectExpr("row", "explode(sequence(1, if(column_0 % 2 = 0, 2, 1))) as copy")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if every table were large
    try:
        found = pipeline._chosen(docs, rows, picks)
        assert "hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
        got = Counter(r["doc_id"] for r in found.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert got == {i: 2 if i % 2 == 0 else 1 for i in range(0, 500, 3)}


def test_columns_with_clashing_names_come_out_unchanged(spark, tmp_path):
    extra = ["row", "time", "times", "drawn_by", "score", "group", "col", "label", "column_0"]
    values = {(i, text(f"t{i}_")): tuple(f"{name}{i}" for name in extra) for i in range(12)}
    docs = spark.createDataFrame([(i, t, "en", "a", *v) for (i, t), v in values.items()], SCHEMA + "".join(f", {name} string" for name in extra))
    spark.createDataFrame([(i, i % 2) for i in range(12)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    for stage in (pipeline.keep_good_quality, pipeline.drop_exact_duplicates, pipeline.drop_near_duplicates, pipeline.mix_sources):
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns and out.count() > 0
        assert all(values[r[0], r[1]] == tuple(r)[4:] for r in out.collect())


def test_all_stages_on_few_and_no_documents(spark, tmp_path):
    for name, rows in (("some", [(i, text(f"t{i}_"), "en", "a") for i in range(9)]), ("none", [])):
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/{name}/labels.parquet")
        found = corpus_pipeline.run(spark, f"{tmp_path}/{name}").collect()
        assert {r["doc_id"] for r in found} == {r[0] for r in rows} and all(r["n_tokens"] > 100 for r in found)
