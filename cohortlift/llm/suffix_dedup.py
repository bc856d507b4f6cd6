"""Remove long byte strings that occur elsewhere in the corpus.

A string of 200 bytes is anchored at the place whose next eight bytes have the
smallest hash among its first 64 places, which is the same place in every
copy. Only anchors are compared across the corpus; where copies differ
nearby, the strings around are compared one by one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlift.llm.hashing import BYTE_CODES, Rolling, covered, flat, mix
from cohortlift.llm.repeats import Windows, extended, repeated_windows, with_columns

WINDOW_BYTES = 200
GRAM = 8
#: Places of a string among which its anchor is chosen: 2**6.
DOUBLINGS = 6
SPAN = 1 << DOUBLINGS


def byte_windows(table: pa.Table) -> Windows:
    """All strings of 200 bytes inside one text, with their anchors."""
    data, offsets = flat(table["text"])
    n = len(data)
    room = np.maximum(np.diff(offsets) - WINDOW_BYTES + 1, 0)
    if not room.sum():
        none = np.zeros(0, np.uint64)
        return Windows(none, none, none.astype(np.int64), none.astype(np.int64), none)
    rolling = Rolling(BYTE_CODES[data])
    least = rolling.windows(GRAM) & np.uint64(0xFFFFFFFF00000000)
    least |= np.arange(len(least), dtype=np.uint64)
    for k in range(DOUBLINGS):
        least = np.minimum(least[: -(1 << k)], least[1 << k :])
    windows = np.repeat(offsets[:-1] - np.append(0, np.cumsum(room)[:-1]), room) + np.arange(room.sum())
    place = (least[windows] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.ones(len(place), bool)
    new[1:] = place[1:] != place[:-1]
    at = place[new]
    text = np.searchsorted(offsets, at, side="right") - 1
    low, high = np.maximum(at - SPAN + 1, offsets[text]), np.minimum(at + WINDOW_BYTES, offsets[text + 1])
    near = rolling.of(at, at + WINDOW_BYTES - SPAN + 1)
    shape = ((at - low) * 4096 + high - at).astype(np.uint64)
    wide = mix(rolling.of(low, high) + mix(shape))
    return Windows(near, wide, windows, np.cumsum(new) - 1, rolling.windows(WINDOW_BYTES)[windows])


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Drop each byte that lies in a 200-byte string which also starts anywhere else.

    Texts are taken as UTF-8 and strings never cross from one text to the next.
    All are judged on the texts as given, so every copy goes, and overlapping
    copies within a text count. Returns the rows of ``docs`` with the remaining
    bytes as ``kept`` (binary, since a cut may fall inside a character) and
    ``n_bytes``, ``n_removed`` and ``n_spans``, the number of unbroken removed
    stretches; columns of these names are replaced. A null text counts as
    empty. Repeated rows are copies of each other. An empty table gives an
    empty one.
    """
    long = T.LongType()
    schema = extended(docs, kept=T.BinaryType(), n_bytes=long, n_removed=long, n_spans=long)

    def finish(table: pa.Table, repeated: np.ndarray) -> pa.RecordBatch:
        data, offsets = flat(table["text"])
        gone = covered(repeated, WINDOW_BYTES, len(data))
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        inner = offsets[:-1][offsets[:-1] < len(data)]
        begins[inner] = gone[inner]
        removed, spans = np.append(0, np.cumsum(gone))[offsets], np.append(0, np.cumsum(begins))[offsets]
        left = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(table), [None, pa.py_buffer(offsets - removed), pa.py_buffer(data[~gone])]
        )
        columns = {
            "kept": left,
            "n_bytes": pa.array(np.diff(offsets)),
            "n_removed": pa.array(np.diff(removed)),
            "n_spans": pa.array(np.diff(spans)),
        }
        return with_columns(table, columns, schema)

    return repeated_windows(docs, byte_windows, finish, schema)


def repeated_bytes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes kept and removed in every document, with a digest of the kept bytes."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_bytes(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
