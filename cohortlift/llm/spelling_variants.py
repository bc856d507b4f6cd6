"""Group words that differ by one letter under the most frequent spelling.

Words are cut into grams of two to four signs, longer where shorter ones are
frequent. One changed, added or missing letter touches only the grams around
it; two words one edit apart share all others. So a word is filed, for every
place where an edit may be, under the rarest grams that the edit leaves alone.
Words that meet there are compared by what lies before and behind that place,
and those that agree by their edit distance.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlift.llm.storage import stored

WORD = re.compile("[a-zÀ-ÿ]+")
#: Distinct words that a task counts before passing them on.
COUNTED = 200_000
LONGEST_GRAM = 4
#: A gram in more words than this is extended by the next sign.
FREQUENT = 200
#: There are never more frequent grams than this; the limit above rises with the vocabulary.
DICTIONARY = 500_000
#: Grams under which a word is filed for each place.
MERGED = 4
#: Words filed under the same grams; where there are more, all of the rest has to agree too.
LONG_LIST = 50


def count_words(docs: DataFrame, shortest: int, fewest: int) -> DataFrame:
    """Words of ``shortest`` letters or more that occur ``fewest`` times or more, with their number ``n``.

    A word is a maximal run of the letters A to Z and U+00C0 to U+00FF; only A to
    Z are lower-cased. Null and empty texts have none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                if text.is_valid:
                    # Lower-casing bytes changes ASCII letters only.
                    count.update(WORD.findall(text.as_py().encode().lower().decode()))
                if len(count) > COUNTED:
                    yield _counted(count, shortest)
                    count.clear()
        yield _counted(count, shortest)

    counted = docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counted.where(F.col("n") >= fewest)


def _counted(count: Counter[str], shortest: int) -> pa.RecordBatch:
    kept = [(word, n) for word, n in count.items() if len(word) >= shortest]
    return pa.RecordBatch.from_pydict(
        {"word": pa.array([w for w, _ in kept], pa.string()), "n": pa.array([n for _, n in kept], pa.int64())}
    )


def frequent_grams(words: DataFrame) -> dict[str, int]:
    """The grams that have to be extended, with the number of places where they occur."""
    marked = F.concat(F.lit("^"), "word", F.lit("$"))
    grams = None
    for size in range(2, LONGEST_GRAM):
        places = F.sequence(F.lit(1), F.length(marked) - size + 1)
        some = words.where(F.length(marked) >= size).select(
            F.explode(F.transform(places, lambda at, size=size: F.substring(marked, at, F.lit(size)))).alias("gram")
        )
        grams = some if grams is None else grams.union(some)
    counts = stored(grams.groupBy("gram").count(), "grams")
    total = counts.agg(F.sum("count")).first()[0] or 0
    often = counts.where(F.col("count") > max(FREQUENT, total // DICTIONARY))
    return {row["gram"]: row["count"] for row in often.toLocalIterator()}


def filed(word: str, frequent: dict[str, int]) -> Iterator[tuple[bool, int, int]]:
    """For each place where ``word`` may be edited: whether a letter stands there, ``grams`` and ``rest``.

    ``grams`` names the rarest grams that don't touch the place, ``rest`` all that
    is before and behind it. Words one edit apart agree in both at that edit.
    """
    text = f"^{word}$"
    size = len(text)
    grams = []
    for begin in range(size - 1):
        end = begin + 2
        while end < size and end - begin < LONGEST_GRAM and text[begin:end] in frequent:
            end += 1
        gram = text[begin:end]
        grams.append((frequent.get(gram[: LONGEST_GRAM - 1], 0), gram, begin, end))
    grams.sort()
    # Grams behind an edit keep their distance from the word's end.
    names = [(b, e, crc32(f"{b}{gram}".encode()), crc32(f"{b - size}{gram}".encode())) for _, gram, b, e in grams]
    signs = [sign.encode() for sign in text]
    before = list(accumulate(signs, lambda crc, sign: crc32(sign, crc), initial=0))
    behind = list(accumulate(reversed(signs), lambda crc, sign: crc32(sign, crc), initial=0))[::-1]
    for at in range(1, size):
        for to in (at, at + 1) if at < size - 1 else (at,):
            key = left = 0
            for begin, end, from_start, from_end in names:
                if end <= at or begin >= to:
                    key = key * 0x9E3779B1 + (from_start if end <= at else from_end) & 0x7FFFFFFFFFFFFFFF
                    left += 1
                    if left == MERGED:
                        break
            yield to > at, key, (before[at] << 31) ^ behind[to]


def _filed_words(words: DataFrame, frequent: dict[str, int]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), 1000):
                part = batch.slice(begin, 1000).to_pydict()
                rows = [(i, *f) for i, word in zip(part["id"], part["word"]) for f in filed(word, frequent)]
                columns = zip(*rows) if rows else [()] * 4
                kinds = (pa.int64(), pa.bool_(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds)], ["id", "letter", "grams", "rest"]
                )

    return words.select("id", "word").mapInArrow(run, "id long, letter boolean, grams long, rest long")


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``id``, ``other`` of ``words`` (``id``, ``word``) exactly one edit apart, in both orders."""
    rows = stored(_filed_words(words, frequent_grams(words)), "filed")
    # Under frequent grams only words whose whole rest agrees may meet: at most one for each letter.
    long = rows.groupBy("grams").count().where(F.col("count") > LONG_LIST).select("grams", F.lit(True).alias("long"))
    under = F.when(F.col("long"), F.xxhash64("grams", "rest")).otherwise(F.col("grams"))
    rows = rows.join(long, "grams", "left").withColumn("under", under)
    one = rows.where("letter").select("under", "rest", "id")
    two = rows.select("under", F.col("rest").alias("other_rest"), F.col("id").alias("other"), "letter")
    met = one.join(two, "under").where("rest = other_rest and id != other and (not letter or id < other)")
    met = met.select(F.least("id", "other").alias("id"), F.greatest("id", "other").alias("other")).distinct()
    texts = words.select("id", "word")
    met = met.join(texts, "id").join(texts.toDF("other", "other_word"), "other")
    near = stored(met.where(F.levenshtein("word", "other_word", 1) == 1).select("id", "other"), "near")
    return near.union(near.select("other", "id"))


def group_variants(words: DataFrame) -> DataFrame:
    """Find each word's more frequent spelling, from the distinct ``word`` and its number ``n``.

    Words are near if one code point is replaced, added or missing. ``n_near``
    counts a word's near words. ``form`` is the most frequent of them (of equals,
    the first in code-point order) if it is at least five times as frequent as
    the word, else null; ``form_n`` is its number. ``root`` is where the forms
    lead in the end, or the word itself. Null words are left out; other columns
    are dropped. An empty table gives an empty one.
    """
    words = words.where("word is not null").select(F.monotonically_increasing_id().alias("id"), "word", "n")
    words = stored(words, "words")
    others = words.select(F.col("id").alias("other"), F.struct((-F.col("n")).alias("less"), "word").alias("best"))
    near = near_words(words).join(others, "other").groupBy("id")
    near = near.agg(F.count("*").alias("n_near"), F.min("best").alias("best"))
    frequent = F.when(-F.col("best.less") >= 5 * F.col("n"), F.col("best"))
    found = words.join(near, "id", "left").withColumn("best", frequent)
    found = found.select(
        "word",
        F.col("best.word").alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        (-F.col("best.less")).alias("form_n"),
    )
    found = stored(found, "forms")
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    # Each step follows twice as many forms as the one before.
    while not roots.join(roots.select(F.col("word").alias("root")), "root", "left_semi").isEmpty():
        onward = roots.join(roots.toDF("root", "further"), "root", "left")
        roots = stored(onward.select("word", F.coalesce("further", "root").alias("root")), "roots")
    found = found.join(roots, "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
