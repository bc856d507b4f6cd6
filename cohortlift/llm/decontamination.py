"""Find benchmark items that leaked into training documents.

A document is looked at through windows as long as the item, wherever it has
five words in a row in common with one. A window that is 80% alike lacks at
most a fifth of the item's shingles, so it has one at least of any larger
share. The item's rarest shingles of such a share therefore find every window
alike; pairs found are then compared shingle by shingle. All steps are column
expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlift.llm.storage import stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Benchmark shingles up to this number are sent to every task; more are joined by shuffle.
SENT_SHINGLES = 1_000_000


def plain_words(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def shingle_hashes(words: Column, length: int = SHINGLE_WORDS) -> Column:
    """A hash for each ``length`` words in a row, or for all words if there are fewer; none without words."""
    last = F.greatest(F.size(words) - length + 1, F.lit(1))
    hashes = F.transform(F.sequence(F.lit(1), last), lambda at: F.xxhash64(F.slice(words, at, length)))
    return F.when(F.size(words) > 0, hashes).otherwise(F.array().cast("array<long>"))


def with_telling(items: DataFrame, known: DataFrame) -> DataFrame:
    """Add ``telling``: the item's rarest shingles, one more than a window alike can lack.

    ``known`` has how many ``times`` each shingle occurs in all items.
    """
    lacking = F.floor(F.round(F.size("item_shingles") * (1 - SIMILARITY), 6)).cast("int")
    rarest = F.array_sort(F.collect_list(F.struct("times", "shingle"))).getField("shingle")
    return (
        items.select("*", F.explode("item_shingles").alias("shingle"))
        .join(known.select("shingle", "times"), "shingle")
        .groupBy(items.columns)
        .agg(rarest.alias("rarest"))
        .select(*items.columns, F.array_distinct(F.slice("rarest", F.lit(1), lacking + 1)).alias("telling"))
    )


def likeness(a: Column, b: Column) -> Column:
    """Shingles in common over shingles in either, each weighted by how often it occurs."""
    times = lambda array, x: F.size(F.filter(array, lambda y: y == x))
    common = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda sum_, x: sum_ + F.least(times(a, x), times(b, x)))
    return common / (F.size(a) + F.size(b) - common)


def leaked_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every document and benchmark item it contains: ``doc_id``, ``item_id``, ``first_word``, ``similarity``.

    A document contains an item if some window of the item's number of words is
    at least 80% alike, case and punctuation aside; the most similar window is
    named, the first of equals. Null or empty texts and items match nothing.
    Repeated items are reported once for each ``item_id``. Needs ``doc_id`` and
    ``text``, and ``item_id`` and ``text``; other columns are ignored.
    """
    items = benchmark.select("item_id", plain_words("text").alias("item_words")).where("size(item_words) > 0")
    items = stored(
        items.withColumns(
            {
                "width": F.size("item_words"),
                "item_shingles": shingle_hashes(F.col("item_words")),
            }
        )
        .drop("item_words")
        .distinct(),
        "items",
    )
    known = stored(
        items.select("width", F.posexplode("item_shingles").alias("at", "shingle"))
        .groupBy("shingle")
        .agg(F.collect_set(F.struct("width", "at")).alias("places"), F.count("*").alias("times")),
        "shingles",
    )
    asked = stored(with_telling(items, known), "asked").select("*", F.explode("telling").alias("shingle"))
    known = known.drop("times")
    if known.count() <= SENT_SHINGLES:
        known = F.broadcast(known)
    short = [row.width for row in items.where(F.col("width") < SHINGLE_WORDS).select("width").distinct().collect()]
    words = docs.select("doc_id", plain_words("text").alias("words"))
    shingled = lambda length: words.select(
        "doc_id", F.size("words").alias("n"), F.posexplode(shingle_hashes(F.col("words"), length)).alias("pos", "shingle")
    )
    # Items under five words are one shingle of their own length.
    hits = (
        reduce(DataFrame.unionAll, map(shingled, [SHINGLE_WORDS, *short]))
        .join(known, "shingle")
        .select("doc_id", "n", "pos", F.explode("places").alias("place"))
        .select(
            "doc_id",
            F.col("place.width").alias("width"),
            F.greatest(F.lit(0), F.least(F.col("pos") - F.col("place.at"), F.col("n") - F.col("place.width"))).alias("start"),
        )
        .distinct()
    )
    hits = stored(hits, "windows")
    window = F.slice("words", F.col("start") + 1, F.col("width"))
    windows = stored(
        words.join(hits, "doc_id")
        .select("doc_id", "width", "start", window.alias("window"))
        .select("doc_id", "width", "start", shingle_hashes(F.col("window")).alias("shingles")),
        "shingled",
    )
    # A pair that has several telling shingles in common is compared at the first of them.
    found = (
        windows.select("*", F.explode(F.array_distinct("shingles")).alias("shingle"))
        .join(asked, ["width", "shingle"])
        .where(F.get(F.array_intersect("telling", "shingles"), F.lit(0)) == F.col("shingle"))
        .withColumn("similarity", likeness(F.col("shingles"), F.col("item_shingles")))
        .where(F.col("similarity") >= SIMILARITY)
    )
    best = F.max(F.struct("similarity", (-F.col("start")).alias("before"))).alias("best")
    return (
        found.groupBy("doc_id", "item_id")
        .agg(best)
        .select("doc_id", "item_id", (-F.col("best.before")).alias("first_word"), "best.similarity")
    )


def leak_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All benchmark items found in the documents."""
    read = lambda name: spark.read.parquet(f"{tables_dir}/{name}.parquet")
    return leaked_items(read("documents"), read("benchmark"))
