"""Stages that leave out documents, on rows with missing and shared ids."""

import corpus_pipeline
from tests.llm.conftest import prose


def test_each_row_is_judged_by_its_own_text(spark, tmp_path):
    copied, clean, other = prose(1, 300), prose(2, 300), prose(5, 300)
    rows = [(2, copied), (1, copied), (1, clean), (None, copied), (None, other)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, left), key=str) == sorted([rows[1], rows[2], rows[4]], key=str)
    spark.createDataFrame([("i", copied)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, copied), (1, "clean text"), (None, copied)], "doc_id long, text string")
    assert [tuple(r) for r in corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()] == [(1, "clean text")]
