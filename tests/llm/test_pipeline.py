"""The whole corpus pipeline on a small table with nulls, repeated rows and texts, and on one without rows."""

import corpus_pipeline
from usage_analytics.llm import jobs, mixing
from usage_analytics.session import fresh_dir


def write_tables(spark, docs, labels, folder):
    docs.write.parquet(f"{folder}/documents.parquet")
    labels.write.parquet(f"{folder}/labels.parquet")
    return folder


def test_pipeline(spark, odd):
    docs, labels = (spark.read.parquet(f"{odd}/{name}.parquet") for name in ("documents", "labels"))
    extra = docs.limit(3).selectExpr("doc_id + 1000000 AS doc_id", "text", "lang", "CAST(NULL AS STRING) AS source", "n_chars")
    nulls = spark.createDataFrame([(2_000_000, None, None, None, None)], docs.schema)
    folder = write_tables(spark, docs.union(extra).union(nulls), labels, fresh_dir(spark, "pipeline-test"))
    stage_docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = [set(r.doc_id for r in stage_docs.select("doc_id").collect())]
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, stage_docs, folder)
        if name != corpus_pipeline.STAGES[-1][0]:
            assert kept.columns == docs.columns
        written = fresh_dir(spark, "stage-test")
        kept.write.parquet(written)
        before, stage_docs = stage_docs, spark.read.parquet(written)
        if name == "source mixing":
            mixed = mixing.mix(before, most_repeats=jobs.MOST_REPEATS).orderBy("pass", "block", "draw")
            order = [r.doc_id for r in mixed.select("row.doc_id").collect()]
        ids.append({r.doc_id for r in stage_docs.select("doc_id").collect()})
        assert ids[-1] and ids[-1] <= ids[-2]
    assert order == [r.doc_id for r in stage_docs.orderBy("shard", "place").collect()]
    # The copies with the largest ids stay, the ones that they repeat go.
    copies = {r.doc_id for r in docs.limit(3).collect()}
    assert not copies & ids[2] and len(ids[3]) < len(ids[2]) and ids[3] == ids[4] == ids[5]


def test_pipeline_without_rows(spark, odd):
    docs, labels = (spark.read.parquet(f"{odd}/{name}.parquet") for name in ("documents", "labels"))
    folder = write_tables(spark, docs.limit(0), labels, fresh_dir(spark, "pipeline-test"))
    assert corpus_pipeline.run(spark, folder).count() == 0
