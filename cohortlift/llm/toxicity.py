"""Grade how toxic a text is, by ordinal regression over word beginnings.

Grades are ordered: 0 is clean, and each further grade is worse. One weight per
word beginning serves all grades, and a rising threshold separates each grade
from the next. The expected grade is a text's severity.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlift.llm.bpe import chunks
from cohortlift.llm.repeats import extended, with_columns
from cohortlift.llm.storage import stored, task_count

#: Labelled documents that the model is fitted on, at most.
FITTED_DOCUMENTS = 20_000
#: Word beginnings of these lengths are features, so inflected forms share one.
BEGINNINGS = (4, 5, 6)
#: Features that a task counts before passing them on.
COUNTED = 100_000
#: Ends a feature that stands for a whole word.
WHOLE = "$"
#: Penalty on squared weights, in documents.
SHRINKAGE = 0.3
#: A beginning counts as a sign of toxicity from this log-likelihood ratio on.
LEAST_EVIDENCE = 20.0
#: Severity from which a document is rejected: more than doubtful.
REJECTED_FROM = 1.0
WORD = regex.compile(r"\p{L}+")


class OrdinalModel(NamedTuple):
    features: list[str]
    weights: np.ndarray
    thresholds: np.ndarray

    def severity(self, score: np.ndarray) -> np.ndarray:
        """Expected grade: the sum of the chances to lie above each threshold."""
        return (1 / (1 + np.exp(self.thresholds - score[:, None]))).sum(axis=1)


def beginnings(text: str) -> set[str]:
    """The distinct words of a text and their beginnings, in lower case."""
    words = set(WORD.findall(text.lower()))
    return {word[:n] for word in words for n in BEGINNINGS if len(word) >= n} | {word + WHOLE for word in words}


def telling_features(labelled: DataFrame) -> list[str]:
    """Word beginnings that toxic texts have far more often than clean ones, the surest first."""

    def told(toxic: Counter, clean: Counter) -> pa.RecordBatch:
        names = list(toxic | clean)
        counts = {"toxic": [toxic[f] for f in names], "clean": [clean[f] for f in names]}
        kinds = {"feature": pa.string(), "toxic": pa.int64(), "clean": pa.int64()}
        return pa.RecordBatch.from_pydict({"feature": names} | counts, pa.schema(kinds))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, clean = Counter(), Counter()
        for batch in batches:
            for text, grade in zip(batch["text"], batch["grade"].to_pylist(), strict=True):
                (toxic if grade else clean).update(beginnings(text.as_py() or ""))
                if len(toxic) + len(clean) > COUNTED:
                    yield told(toxic, clean)
                    toxic, clean = Counter(), Counter()
        yield told(toxic, clean)

    totals = labelled.agg(F.count_if(F.col("grade") > 0), F.count_if(F.col("grade") == 0)).first()
    share = totals[0] / max(1, totals[0] + totals[1])
    if share in (0, 1):
        return []
    counted = (
        labelled.select("text", "grade")
        .mapInArrow(count, "feature string, toxic long, clean long")
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    both = F.col("toxic") + F.col("clean")
    part = lambda n, expected: F.when(n > 0, n * F.log(n / both / F.lit(expected))).otherwise(0.0)
    evidence = 2 * (part(F.col("toxic"), share) + part(F.col("clean"), 1 - share))
    telling = counted.where((2 * F.col("toxic") > (1 + share) * both) & (evidence >= LEAST_EVIDENCE))
    rows = telling.orderBy(evidence.desc(), "feature").collect()
    # A longer beginning in the same texts as the shorter one tells nothing new.
    counts = {row.feature: (row.toxic, row.clean) for row in rows}
    return [feature for feature in counts if counts[feature] != counts.get(feature[:-1])]


def fit_ordinal(rows: np.ndarray, grades: np.ndarray, features: list[str], steps: int = 100) -> OrdinalModel:
    """Cumulative-link regression by Newton steps on the chances to lie above each threshold."""
    n_weights, levels = rows.shape[1], int(grades.max(initial=0)) or 1
    above = (grades[:, None] > np.arange(levels)).astype(float)
    share = (above.sum(axis=0) + 0.5) / (len(grades) + 50)
    weights, thresholds = np.zeros(n_weights), np.log(1 / share - 1)
    penalty = np.append(np.full(n_weights, SHRINKAGE), np.full(levels, 1e-3))
    for _ in range(steps):
        chance = 1 / (1 + np.exp(thresholds - (rows @ weights)[:, None]))
        miss, spread = above - chance, chance * (1 - chance)
        slope = np.append(rows.T @ miss.sum(axis=1) - SHRINKAGE * weights, -miss.sum(axis=0))
        across = -rows.T @ spread
        curve = np.block(
            [[rows.T @ (rows * spread.sum(axis=1)[:, None]), across], [across.T, np.diag(spread.sum(axis=0))]]
        )
        step = np.linalg.solve(curve + np.diag(penalty), slope)
        step /= max(1, np.abs(step).max(initial=0))
        weights, thresholds = weights + step[:n_weights], thresholds + step[n_weights:]
        if np.abs(step).max(initial=0) < 1e-3:
            break
    return OrdinalModel(features, weights, np.maximum.accumulate(thresholds))


def fit_toxicity(labelled: DataFrame, most: int = FITTED_DOCUMENTS) -> OrdinalModel:
    """Fit on at most ``most`` rows of ``text`` and ``grade`` (int from 0), picked by their hash.

    Labels that only tell toxic (1) from clean (0) are refined first: toxic
    texts have grade 2, and clean ones with as many telling words as the least
    telling quarter of toxic texts are doubtful, grade 1. Rows with a null grade
    are left out. With no toxic or no clean rows nothing
    can be learnt, and every text gets the rows' mean grade.
    """
    graded = labelled.where("grade is not null").select("text", "grade")
    sample = stored(graded.orderBy(F.xxhash64("text", "grade")).limit(most).repartition(task_count(labelled)), "labelled")
    features = telling_features(sample)
    found = sample.mapInArrow(_hits(features, sample), "grade int, hits array<int>").collect()
    rows = np.zeros((len(found), len(features)))
    for k, row in enumerate(found):
        rows[k, row.hits] = 1
    grades = np.array([row.grade for row in found], np.int64)
    if grades.max(initial=0) == 1:
        signs = rows.sum(axis=1)
        grades = np.where(grades > 0, 2, signs >= max(1, np.quantile(signs[grades > 0], 0.25)))
    return fit_ordinal(rows, grades, features)


def _finder(features: list[str]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for k, feature in enumerate(features):
        word = feature.removesuffix(WHOLE)
        automaton.add_word(word, [*automaton.get(word, []), (k, len(word), feature != word)])
    automaton.make_automaton()
    return automaton


def _found(automaton: ahocorasick.Automaton, text: str) -> list[int]:
    """Features that some word of the text begins with or equals."""
    text = f" {text.lower()} "
    return sorted(
        {
            k
            for end, features in automaton.iter(text)
            for k, n, whole in features
            if not text[end - n].isalpha() and not (whole and text[end + 1].isalpha())
        }
    )


def _hits(features: list[str], sample: DataFrame):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _finder(features)
        for batch in batches:
            hits = [_found(automaton, text or "") if features else [] for text in batch["text"].to_pylist()]
            columns = {"grade": batch["grade"].cast(pa.int32()), "hits": pa.array(hits, pa.list_(pa.int32()))}
            yield pa.RecordBatch.from_pydict(columns)

    return run


def grade_toxicity(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """Add ``severity`` (double, 0 to the worst grade) and ``toxic`` to every row, from its whole ``text``.

    A null or empty text scores like one without any telling word. Columns of
    these names are replaced; repeated rows score alike.
    """
    schema = extended(docs, severity=T.DoubleType(), toxic=T.BooleanType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _finder(model.features)
        for table in chunks(batches, "text", 4 << 20):
            hits = [_found(automaton, t) if t and model.features else [] for t in table["text"].to_pylist()]
            severity = model.severity(np.array([math.fsum(model.weights[h]) for h in hits]))
            columns = {"severity": pa.array(severity), "toxic": pa.array(severity >= REJECTED_FROM)}
            yield with_columns(table, columns, schema)

    return docs.mapInArrow(run, schema)


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts with a grade: 1 if labelled toxic, else 0; a bounded number of them, picked by hash."""
    picked = labels.select("doc_id", F.col("toxic").cast("int").alias("grade")).where("grade is not null")
    picked = picked.orderBy(F.xxhash64("doc_id")).limit(FITTED_DOCUMENTS)
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")


def trained_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> OrdinalModel:
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return fit_toxicity(labelled_texts(docs, labels))


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severity of every document, and whether it is rejected."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return grade_toxicity(docs.select("doc_id", "text"), trained_model(spark, docs, tables_dir)).drop("text")
