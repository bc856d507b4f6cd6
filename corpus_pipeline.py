"""Turn raw documents into clean training tokens, stage by stage.

Toxic documents go first, then all but one of each group of near copies,
passages that repeat across documents, and documents with benchmark items;
what is left is tokenized. Each stage sees only what the previous one kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlift.llm.bpe import decode_tokens, encode_texts, word_tokenizer
from cohortlift.llm.decontamination import leaked_items
from cohortlift.llm.ngram_join import link_near_copies
from cohortlift.llm.storage import stored
from cohortlift.llm.substring_dedup import remove_repeated_passages
from cohortlift.llm.toxicity import grade_toxicity, trained_model


def _with_own_columns(docs: DataFrame, added: tuple[str, ...], change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``change(docs)`` without the columns that it adds; those that ``docs`` has under these names stay."""
    aside = {name: f"own {name}" for name in added if name in docs.columns}
    changed = change(docs.withColumnsRenamed(aside)).drop(*added)
    return changed.withColumnsRenamed({new: name for name, new in aside.items()}).select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents graded toxic by a model fitted on the labelled ones.

    Null and empty texts stay, as does everything if there are no labels.
    """
    model = trained_model(spark, docs, tables_dir)
    return _with_own_columns(docs, ("severity", "toxic"), lambda d: grade_toxicity(d, model).where(~F.col("toxic")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near copies.

    Null and blank texts are nobody's copies and stay.
    """
    linked = link_near_copies(docs.select("doc_id", "text"))
    copies = stored(linked.where("doc_id != component_id").select("doc_id"), "copies")
    # Hashing the ids saves sorting the texts.
    return docs.join(copies.hint("shuffle_hash"), "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 35 words or more that occur elsewhere too; every document stays, null texts as null."""
    cut = _with_own_columns(docs, ("n_words", "n_removed"), remove_repeated_passages)
    size = F.length("text").cast(docs.schema["n_chars"].dataType)
    return cut.withColumn("n_chars", F.coalesce(size, F.lit(0))).select(docs.columns)


def drop_leaked(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks = leaked_items(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    leaks = stored(leaks.select("doc_id").distinct(), "leaks")
    return docs.join(leaks.hint("shuffle_hash"), "doc_id", "left_anti").select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    tokens = encode_texts(docs.select("doc_id", "lang", "source", "text"), word_tokenizer()).drop("text")
    # Decoded in the same pass, each task would keep two Python workers with a tokenizer in memory.
    tokens = stored(tokens, "token_ids")
    return decode_tokens(tokens, word_tokenizer()).withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_leaked),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored and read by the next stage."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
