"""Remove passages of many words that occur elsewhere in the corpus.

Every text is parsed by recompression: each round names runs and pairs of
neighbouring symbols by their content alone, so equal passages get equal
symbols except near their ends, wherever they stand. After three rounds the
boundaries between symbols mark the same places in every copy of a passage,
and only these places are compared across the corpus. Where two copies differ
nearby, the windows around are compared one by one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlift.llm.hashing import Rolling, covered, flat, mix, word_names, words
from cohortlift.llm.repeats import Windows, extended, repeated_windows, with_columns

WINDOW_WORDS = 35
#: Rounds of pair naming. Runs of one word count up to two words and longer ones stay
#: whole, so symbols reach 2, 4, 8 and 16 words, and a window's parse depends on what
#: stands outside of it for at most 2 + 2 + 4 + 8 words from either end.
ROUNDS = 3
MARGIN = 16


def boundaries(names: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word of each symbol after the last round, and which words begin a run of three.

    ``names`` are the words' hashes and ``text`` the number of each word's text.
    """
    n = len(names)
    same = np.zeros(n, bool)
    same[1:] = (names[1:] == names[:-1]) & (text[1:] == text[:-1])
    triple = np.zeros(n, bool)
    triple[: max(n - 2, 0)] = same[1:-1] & same[2:]
    at = np.flatnonzero(~same)
    length = np.diff(np.append(at, n))
    symbol = np.where(length == 1, names[at], mix(names[at] + np.minimum(length, 3).astype(np.uint64)))
    whole = length > 2
    for k in range(ROUNDS):
        right = (mix(symbol + np.uint64(k + 1)) >> np.uint64(63)).astype(bool)
        pair = ~right[:-1] & right[1:] & ~whole[:-1] & ~whole[1:] & (text[at[1:]] == text[at[:-1]])
        first = np.append(pair, False)
        joined = symbol.copy()
        joined[first] = mix(symbol[first] * np.uint64(3) + mix(symbol[1:][pair]))
        keep = np.ones(len(at), bool)
        keep[1:] = ~pair
        at, symbol, whole = at[keep], joined[keep], whole[keep]
    return at, triple


def word_windows(table: pa.Table, width: int = WINDOW_WORDS) -> Windows:
    """All windows of ``width`` words, each anchored at the first symbol boundary past its margin."""
    data, offsets = flat(table["text"])
    starts, ends, first = words(data, offsets)
    names = word_names(data, starts, ends)
    n = len(names)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    begin, end = first[text], first[text + 1]
    windows = np.flatnonzero(np.arange(n) + width <= end) if n else np.zeros(0, np.int64)
    if not len(windows):
        none = np.zeros(0, np.uint64)
        return Windows(none, none, windows, windows, none)
    rolling = Rolling(names)
    bounds, triple = boundaries(names, text)
    runs = np.append(0, np.cumsum(triple))
    bounds = bounds[bounds - begin[bounds] >= MARGIN]
    anchor = np.searchsorted(bounds, windows + MARGIN)
    near = rolling.of(bounds - MARGIN, bounds)
    low, high = np.maximum(bounds - 2 * MARGIN, begin[bounds]), np.minimum(bounds - MARGIN + width, end[bounds])
    shape = ((bounds - low) * 4096 + high - bounds).astype(np.uint64)
    wide = mix(rolling.of(low, high) + mix(shape))
    # Runs of a word have no inner boundary, and what lies over a margin away isn't in ``wide``.
    place = np.append(bounds, 2 * n + width)[anchor]
    odd = (runs[windows + width - 2] > runs[windows]) | (place > windows + 2 * MARGIN)
    return Windows(near, wide, windows, np.where(odd, -1, anchor), rolling.windows(width)[windows])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Drop each word that lies in 35 consecutive words which also start anywhere else.

    Words are split at ASCII white space. All passages are judged on the texts
    as given, so every copy goes, the first included, overlapping copies within
    a text too. Returns the rows of ``docs`` with ``text`` replaced by the kept
    words, joined by one space, and ``n_words`` and ``n_removed`` added (or put
    in place of columns of these names). A null text stays null and counts no
    words; a text under 35 words loses only white space. Repeated rows count as
    copies of each other. An empty table gives an empty one.
    """
    schema = extended(docs, text=T.StringType(), n_words=T.LongType(), n_removed=T.LongType())

    def finish(table: pa.Table, repeated: np.ndarray) -> pa.RecordBatch:
        data, offsets = flat(table["text"])
        starts, ends, first = words(data, offsets)
        gone = covered(repeated, WINDOW_WORDS, len(starts))
        before = np.append(0, np.cumsum(gone))
        kept = np.flatnonzero(~gone)
        text = np.searchsorted(first, kept, side="right") - 1
        inner = kept[:-1][text[1:] == text[:-1]]
        steps = np.zeros(len(data) + 2, np.int8)
        steps[starts[kept]] += 1
        steps[ends[kept]] -= 1
        take = np.cumsum(steps, dtype=np.int8)[: len(data)].astype(bool)
        take[ends[inner]] = True
        spaced = data.copy()
        spaced[ends[inner]] = 0x20
        cuts = np.append(0, np.cumsum(take))[offsets]
        left = pa.LargeStringArray.from_buffers(
            len(table), pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(spaced[take])
        )
        nulls = table["text"].combine_chunks().is_null()
        columns = {
            "text": pa.compute.if_else(nulls, pa.scalar(None, pa.large_string()), left),
            "n_words": pa.array(np.diff(first)),
            "n_removed": pa.array(np.diff(before[first])),
        }
        return with_columns(table, columns, schema)

    return repeated_windows(docs, word_windows, finish, schema)


def repeated_passage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words kept and removed in every document, with a digest of the kept text."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )
