"""Find what occurs more than once in a corpus, by comparing packed hashes.

Documents are packed into blocks of about two megabytes. Each block sends its
distinct hashes, cut into ranges, to the tasks that compare them, and gets back
one code per hash. A frequent passage therefore costs one entry per block,
however often it occurs, and no task ever holds all occurrences of anything.

A hash comes as a pair: ``near`` names a short stretch and ``wide`` a longer
one around it. Equal ``near`` with different ``wide`` marks places where a
repeat begins or ends, which the caller then examines closely.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from cohortlift.llm.storage import stored, task_count

BLOCK_BYTES = 2 << 20
#: Codes of a pair: ``near`` occurs once; ``wide`` occurs again; it does, and this copy
#: speaks for it in the closer look; ``near`` occurs again, but ``wide`` doesn't.
ALONE, SHARED, SPEAKER, EDGE = 0, 1, 2, 3

Pairs = tuple[np.ndarray, np.ndarray]


class Windows(NamedTuple):
    """The fixed-width windows of a block and the anchors by which they are found.

    Equal windows have equal ``near`` at their anchors, and equal ``wide``
    means that all windows of the two anchors are equal.
    """

    near: np.ndarray
    wide: np.ndarray
    starts: np.ndarray
    #: Each window's anchor, by its place in ``near``; -1 for windows to compare one by one.
    anchor: np.ndarray
    #: Each window's own hash.
    names: np.ndarray


#: Payloads are compressed already; a second time would only take buffers as large as they are.
PACKED = {"compression": "uncompressed"}


def packed(docs: DataFrame) -> DataFrame:
    """Blocks of whole documents, all columns kept: ``block``, ``payload``. To be stored with the options ``PACKED``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, n = TaskContext.get().partitionId() << 32, 0
        held: list[pa.Table] = []
        size = 0
        for batch in batches:
            table = pa.Table.from_batches([batch])
            sizes = pc.binary_length(table["text"].cast(pa.large_string()))
            ends = np.cumsum(pc.fill_null(sizes, 0).to_numpy())
            at = 0
            while at < len(table):
                done = ends[at - 1] if at else 0
                to = int(np.searchsorted(ends, done + BLOCK_BYTES - size)) + 1
                part = table.slice(at, to - at)
                held.append(part)
                at += len(part)
                size += int(ends[at - 1] - done)
                if size >= BLOCK_BYTES:
                    yield _block(first + n, held)
                    held, size, n = [], 0, n + 1
        if held:
            yield _block(first + n, held)

    return docs.mapInArrow(run, "block long, payload binary")


def _block(number: int, tables: list[pa.Table]) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    table = pa.concat_tables(tables).combine_chunks()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return pa.RecordBatch.from_pydict(
        {"block": pa.array([number], pa.int64()), "payload": pa.array([sink.getvalue().to_pybytes()], pa.binary())}
    )


def unpack(payload: bytes) -> pa.Table:
    return pa.ipc.open_stream(payload).read_all()


def block_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """The rows one by one, so that only one block is copied at a time.

    Python workers outlive their tasks, so what a block's arrays took goes back to the system.
    """
    for at in range(len(batch)):
        yield batch.slice(at, 1).to_pylist()[0]
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()


def _distinct(pairs: Pairs) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs in order, whether each occurs again here, and each input pair's place among them."""
    near, wide = pairs
    order = np.lexsort((wide, near))
    near, wide = near[order], wide[order]
    new = np.ones(len(near), bool)
    new[1:] = (near[1:] != near[:-1]) | (wide[1:] != wide[:-1])
    place = np.empty(len(near), np.int64)
    place[order] = np.cumsum(new) - 1
    return near[new], wide[new], np.bincount(place, minlength=new.sum()) > 1, place


def _cuts(near: np.ndarray, ranges: int) -> np.ndarray:
    """Where each range of hashes begins in the sorted ``near``."""
    bounds = np.array([k * 2**64 // ranges for k in range(1, ranges)], np.uint64)
    return np.concatenate(([0], np.searchsorted(near, bounds), [len(near)])).astype(np.int64)


def compare(blocks: DataFrame, pairs_of: Callable[[dict], Pairs], ranges: int, name: str) -> DataFrame:
    """Codes of every block's pairs: columns ``block``, ``name`` (for ``codes_of``).

    ``pairs_of`` gets a block's row and returns the two arrays of hashes;
    these are compared in ``ranges`` groups.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in block_rows(batch):
                near, wide, again, _ = _distinct(pairs_of(row))
                cuts = _cuts(near, ranges)
                near = (near >> np.uint64(16)).astype(np.uint32)
                full = [k for k in range(ranges) if cuts[k] < cuts[k + 1]]
                packed = [
                    near[a:b].tobytes() + wide[a:b].tobytes() + np.packbits(again[a:b]).tobytes()
                    for a, b in ((cuts[k], cuts[k + 1]) for k in full)
                ]
                yield pa.RecordBatch.from_pydict(
                    {
                        "block": pa.array([row["block"]] * len(full), pa.int64()),
                        "part": pa.array(full, pa.int32()),
                        "size": pa.array([int(cuts[k + 1] - cuts[k]) for k in full], pa.int32()),
                        "pairs": pa.array(packed, pa.binary()),
                    }
                )

    sent = blocks.mapInArrow(send, "block long, part int, size int, pairs binary")
    codes = sent.groupBy("part").applyInArrow(_judge, "block long, part int, codes binary")
    each = codes.groupBy("block").agg(F.collect_list(F.struct("part", "codes")).alias(name))
    return stored(each, name)


def _judge(table: pa.Table) -> pa.Table:
    near, wide, again = [], [], []
    sizes = table["size"].to_numpy()
    for n, packed in zip(sizes.tolist(), table["pairs"].to_pylist(), strict=True):
        near.append(np.frombuffer(packed, np.uint32, n))
        wide.append(np.frombuffer(packed[4 * n : 12 * n], np.uint64))
        again.append(np.unpackbits(np.frombuffer(packed, np.uint8, offset=12 * n), count=n))
    near, wide, again = np.concatenate(near), np.concatenate(wide), np.concatenate(again)
    order = np.lexsort((wide, near))
    near, wide, again = near[order], wide[order], again[order]
    new_near = np.ones(len(near), bool)
    new_near[1:] = near[1:] != near[:-1]
    new_wide = new_near.copy()
    new_wide[1:] |= wide[1:] != wide[:-1]
    by_near, by_wide = np.cumsum(new_near) - 1, np.cumsum(new_wide) - 1
    kinds = np.bincount(by_near, weights=new_wide)[by_near]
    copies = np.bincount(by_wide, weights=1 + again)[by_wide]
    codes = np.where(copies > 1, np.where((kinds > 1) & new_wide, SPEAKER, SHARED), np.where(kinds > 1, EDGE, ALONE))
    back = np.empty(len(near), np.uint8)
    back[order] = codes
    ends = np.cumsum(sizes)
    rows = [back[e - n : e] for n, e in zip(sizes, ends, strict=True)]
    keep = [k for k, row in enumerate(rows) if row.any()]
    bits = [np.packbits(np.stack((rows[k] >> 1, rows[k] & 1))).tobytes() for k in keep]
    return pa.table(
        {
            "block": table["block"].take(pa.array(keep, pa.int64())),
            "part": table["part"].take(pa.array(keep, pa.int64())),
            "codes": pa.array(bits, pa.binary()),
        }
    )


def codes_of(pairs: Pairs, answers: list[dict] | None, ranges: int) -> np.ndarray:
    """The code of each of a block's pairs, from what ``compare`` answered for the block."""
    near, _, _, place = _distinct(pairs)
    cuts = _cuts(near, ranges)
    codes = np.zeros(len(near), np.uint8)
    for answer in answers or []:
        a, b = cuts[answer["part"]], cuts[answer["part"] + 1]
        bits = np.unpackbits(np.frombuffer(answer["codes"], np.uint8), count=2 * (b - a)).reshape(2, -1)
        codes[a:b] = bits[0] * 2 + bits[1]
    return codes[place]


def _split(windows: Windows, coarse: list[dict] | None, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """Which windows are known to repeat by their anchors, and which need a closer look."""
    codes = np.append(codes_of((windows.near, windows.wide), coarse, ranges), np.uint8(EDGE))[windows.anchor]
    return (codes == SHARED) | (codes == SPEAKER), (codes == SPEAKER) | (codes == EDGE)


def repeated_windows(
    docs: DataFrame,
    windows_of: Callable[[pa.Table], Windows],
    finish: Callable[[pa.Table, np.ndarray], pa.RecordBatch],
    schema: T.StructType,
) -> DataFrame:
    """Apply ``finish`` to each block of documents and the starts of its repeated windows.

    Anchors are compared first; only the windows where a repeat begins or ends
    are then compared one by one.
    """
    ranges = 4 * task_count(docs)

    def anchors(row: dict) -> Pairs:
        windows = windows_of(unpack(row["payload"]))
        return windows.near, windows.wide

    def edges(row: dict) -> Pairs:
        windows = windows_of(unpack(row["payload"]))
        _, look = _split(windows, row["coarse"], ranges)
        return windows.names[look], windows.names[look]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in block_rows(batch):
                table = unpack(row["payload"])
                windows = windows_of(table)
                repeated, look = _split(windows, row["coarse"], ranges)
                names = windows.names[look]
                # Only part of ``near`` is compared, so different names can be an EDGE; equal ``wide`` is sure.
                repeated[look] |= np.isin(codes_of((names, names), row["fine"], ranges), (SHARED, SPEAKER))
                yield finish(table, windows.starts[repeated])

    # Hashing the small answers saves sorting the payloads.
    blocks = stored(packed(docs), "blocks", **PACKED)
    blocks = blocks.join(compare(blocks, anchors, ranges, "coarse").hint("shuffle_hash"), "block", "left")
    blocks = blocks.join(compare(blocks, edges, ranges, "fine").hint("shuffle_hash"), "block", "left")
    return blocks.mapInArrow(apply, schema)


def with_columns(table: pa.Table, columns: dict[str, pa.Array], schema: T.StructType) -> pa.RecordBatch:
    """The block's rows with ``columns`` put in place of, or after, their own."""
    own = {name: table[name].combine_chunks() for name in table.column_names}
    arrow = to_arrow_schema(schema)
    return pa.RecordBatch.from_arrays([_one(own | columns, f) for f in arrow], schema=arrow)


def _one(columns: dict, field: pa.Field) -> pa.Array:
    array = columns[field.name]
    array = array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
    return array if array.type == field.type else array.cast(field.type)


def extended(docs: DataFrame, **columns: T.DataType) -> T.StructType:
    """The documents' schema with ``columns`` replaced or added."""
    fields = [f for f in docs.schema if f.name not in columns]
    return T.StructType(fields + [T.StructField(name, kind) for name, kind in columns.items()])
