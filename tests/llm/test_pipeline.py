"""The corpus pipeline on made-up odd rows: every stage keeps the columns, and its decisions take effect."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.test_corpus import PASSAGE, SCHEMA, TEXTS, rows_of


def test_stages(spark, tmp_path):
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    documents = spark.createDataFrame(rows_of(TEXTS), SCHEMA).select("doc_id", "text", "lang", "source", "n_chars")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().collect()
    kept = {r.doc_id for r in packed}
    assert {1, 2, 9, 12, None} <= kept and not {7, 13} & kept
    result = spark.createDataFrame([], schema)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, result, str(tmp_path))
        assert result.columns == documents.columns and result.count() == 0
