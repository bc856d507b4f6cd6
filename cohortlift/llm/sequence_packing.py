"""Pack tokenized documents into rows of equal length for training.

Documents longer than a row are cut into pieces without loss. Within a group
of documents the pieces go in from long to short, each into the row with the
least room that still takes it; a tree over the rows' free room finds that row
without looking at all of them. A row records where its segments end and
restarts positions at each.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cohortlift.llm.bpe import chunks
from cohortlift.llm.repeats import extended, with_columns
from cohortlift.llm.storage import stored

ROW_TOKENS = 2048
#: Tokens packed together. Larger groups leave less room unused and take more memory.
GROUP_TOKENS = 1 << 21

PACKED = (
    "row_id long, token_ids binary, position_ids binary, cu_seqlens array<int>, "
    "doc_ids array<long>, doc_starts array<long>, n_tokens int"
)


#: How byte-level vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def byte_encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file: one token, in base 64, and its rank on each line."""
    tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("packed", pat_str=SPLIT, mergeable_ranks=tokens, special_tokens={})


def byte_tokens(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``token_ids`` of the whole ``text`` of every row; none for a null or empty text."""
    with open(ranks_path, "rb") as file:
        ranks = file.read()
    schema = extended(docs, token_ids=T.ArrayType(T.IntegerType(), False))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = byte_encoding(ranks)
        for table in chunks(batches, "text", 1 << 20):
            rows = [own.encode_to_numpy(text or "", disallowed_special=()) for text in table["text"].to_pylist()]
            ends = np.append(0, np.cumsum([len(row) for row in rows])).astype(np.int32)
            ids = pa.array(np.concatenate(rows).astype(np.int32))
            yield with_columns(table, {"token_ids": pa.ListArray.from_arrays(pa.array(ends), ids)}, schema)

    return docs.mapInArrow(run, schema)


class Room:
    """Rows by free room, as a tree that finds the least room that is enough.

    A leaf counts the open rows with that much room, an inner node those below.
    """

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def put(self, row: int, room: int) -> None:
        self.rows[room].append(row)
        self._add(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return a row with the least room of at least ``need``, and its room."""
        node = need + self.leaves
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.count[2 * node])
        room = node - self.leaves
        self._add(room, -1)
        return self.rows[room].pop(), room


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, int]:
    """The row of each piece, and the number of rows; lengths are 1 to ``capacity``."""
    room, rows = Room(capacity), 0
    row_of = np.empty(len(lengths), np.int64)
    for k in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[k])
        found = room.take(need)
        if found is None:
            found, rows = (rows, capacity), rows + 1
        row_of[k] = found[0]
        if found[1] > need:
            room.put(found[0], found[1] - need)
    return row_of, rows


def _packed(table: pa.Table, capacity: int, first_row: int) -> pa.RecordBatch:
    """One record per row of the group's documents."""
    lists = table["token_ids"].combine_chunks()
    lengths = pa.compute.fill_null(pa.compute.list_value_length(lists), 0).to_numpy().astype(np.int64)
    ids, doc_ids = lists.flatten().to_numpy(), table["doc_id"].to_numpy()
    pieces = -(-lengths // capacity)
    doc = np.repeat(np.arange(len(lengths)), pieces)
    start = (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
    size = np.minimum(lengths[doc] - start, capacity)
    row_of, rows = best_fit(size, capacity)
    order = np.argsort(row_of, kind="stable")
    doc, start, size, row_of = doc[order], start[order], size[order], row_of[order]
    ends = np.cumsum(size)
    inner = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - size, size)
    taken = ids[np.repeat((np.cumsum(lengths) - lengths)[doc] + start, size) + inner].astype(np.int32)
    segment = np.searchsorted(row_of, np.arange(rows + 1))
    token = np.append(0, ends)[segment]
    seams = [np.append(0, ends[a:b] - t).astype(np.int32) for a, b, t in zip(segment, segment[1:], token)]
    cut = lambda values: [values[a:b].tobytes() for a, b in zip(token, token[1:])]
    lists_of = lambda values: [values[a:b] for a, b in zip(segment, segment[1:])]
    return pa.RecordBatch.from_pydict(
        {
            "row_id": pa.array(first_row + np.arange(rows), pa.int64()),
            "token_ids": pa.array(cut(taken), pa.binary()),
            "position_ids": pa.array(cut(inner.astype(np.int32)), pa.binary()),
            "cu_seqlens": pa.array(seams, pa.list_(pa.int32())),
            "doc_ids": pa.array(lists_of(doc_ids[doc]), pa.list_(pa.int64())),
            "doc_starts": pa.array(lists_of(start), pa.list_(pa.int64())),
            "n_tokens": pa.array(np.diff(token), pa.int32()),
        }
    )


def pack_tokens(tokens: DataFrame, capacity: int = ROW_TOKENS) -> DataFrame:
    """Packed rows of at most ``capacity`` tokens from ``doc_id`` (long) and ``token_ids`` (array of int).

    Each row has its ids and positions as little-endian 32-bit integers,
    ``cu_seqlens`` (segment ends, from 0), and each segment's document and first
    token in it, so every document can be put together again. Groups are packed
    where the documents lie, without a shuffle; each task's last group may be
    small. Documents without tokens (null or empty) take no room, repeated rows
    are packed as often as they come, other columns are ignored, and an empty
    table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        held: list[pa.Table] = []
        size = 0
        for batch in batches:
            table = pa.Table.from_batches([batch])
            ends = np.cumsum(pa.compute.fill_null(pa.compute.list_value_length(table["token_ids"]), 0).to_numpy())
            at = 0
            while at < len(table):
                done = int(ends[at - 1]) if at else 0
                to = min(int(np.searchsorted(ends, done + GROUP_TOKENS - size)) + 1, len(table))
                held.append(table.slice(at, to - at))
                size, at = size + int(ends[to - 1]) - done, to
                if size >= GROUP_TOKENS:
                    packed = _packed(pa.concat_tables(held), capacity, row)
                    row, held, size = row + len(packed), [], 0
                    yield packed
        if held:
            yield _packed(pa.concat_tables(held), capacity, row)

    return tokens.select("doc_id", "token_ids").mapInArrow(run, PACKED)


def write_packed(tokens: DataFrame, capacity: int = ROW_TOKENS) -> DataFrame:
    """Pack and write the rows to the shared folder, so that ``row_id`` stays fixed; returns the table."""
    return stored(pack_tokens(tokens, capacity), "packed")


def packed_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as packed rows of 2,048 tokens."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_tokens(byte_tokens(docs, tokenizer))
