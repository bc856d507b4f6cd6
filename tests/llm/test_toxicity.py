"""Held-out accuracy of the toxicity grades and their behaviour on odd rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from cohortlift.llm.toxicity import fit_ordinal, fit_toxicity, grade_toxicity, labelled_texts


def test_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    texts = labelled_texts(docs, labels)
    model = fit_toxicity(texts.where("doc_id % 4 > 0"))
    judged = grade_toxicity(texts.where("doc_id % 4 = 0"), model)
    counts = judged.groupBy((F.col("grade") > 0).alias("label"), "toxic").count().collect()
    count = {(r.label, r.toxic): r["count"] for r in counts}
    assert count[True, True] >= 0.8 * (count[True, True] + count.get((True, False), 0))
    assert count.get((False, True), 0) <= 0.01 * count[False, False]


def test_grades_share_weights_across_rising_thresholds():
    rng = np.random.default_rng(1)
    rows = (rng.random((4000, 3)) < 0.3).astype(float)
    score = rows @ np.array([2.0, 3.0, 0.0]) + rng.logistic(size=4000)
    model = fit_ordinal(rows, (score > 1.5).astype(int) + (score > 4), ["a", "b", "c"])
    assert np.abs(model.weights - [2, 3, 0]).max() < 0.4
    assert np.abs(model.thresholds - [1.5, 4]).max() < 0.4


def test_odd_rows(spark):
    schema = "doc_id long, text string, severity string, grade int"
    # Made-up insults for the test.
    rows = [(k, "quiet words here" if k % 2 else "you nasty brute", "x", 1 - k % 2) for k in range(60)]
    rows += [(90, None, None, None), (91, "", None, 0), (92, None, None, 1)]
    docs = spark.createDataFrame(rows, schema)
    got = {r.doc_id: r.toxic for r in grade_toxicity(docs, fit_toxicity(docs)).collect()}
    assert [got[k] for k in (0, 1, 90, 91)] == [True, False, False, False]
    nothing = fit_toxicity(docs.limit(0))
    assert not any(r.toxic for r in grade_toxicity(docs, nothing).collect())
    assert grade_toxicity(docs.limit(0), nothing).collect() == []
