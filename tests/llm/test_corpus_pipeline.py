import pytest

import corpus_pipeline


@pytest.mark.parametrize("given, left", [("10000", "1000"), ("0", "1000"), ("50", "50")])
def test_stages_hand_few_texts_to_python_at_a_time(spark, given, left):
    before = spark.conf.get(corpus_pipeline.BATCH)
    spark.conf.set(corpus_pipeline.BATCH, given)
    try:
        docs = spark.createDataFrame([(1, "plain words"), (2, None)], "doc_id long, text string")
        assert sorted(corpus_pipeline.hide_secrets(spark, docs, "").collect()) == [(1, "plain words"), (2, None)]
        assert spark.conf.get(corpus_pipeline.BATCH) == left
    finally:
        spark.conf.set(corpus_pipeline.BATCH, before)
