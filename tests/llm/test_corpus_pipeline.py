"""The whole pipeline on a small corpus."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, data_root):
    tables = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, kept = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, tables), "stage")
        assert docs.columns == columns
        kept.append(docs.count())
    assert kept[0] > kept[1] > kept[2] == kept[3] >= kept[4] > kept[0] / 2
    tokens = corpus_pipeline.tokenize(spark, docs, tables)
    assert tokens.where("n_tokens > 0 and decoded != ''").count() == docs.where("trim(text) != ''").count()


def test_tokens_take_one_python_worker_at_a_time(spark, data_root, capsys):
    tables = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(20)
    corpus_pipeline.tokenize(spark, docs, tables).explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
