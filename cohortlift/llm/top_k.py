"""The highest inner products of query vectors with all others, found exactly.

Vectors lie in blocks. Each coordinate of a block is a list sorted by value,
and lists are read from the end that favours the query, a stretch at a time.
What was read bounds every vector's score from below and above. Each query
first meets one block, and its ``k``-th best score there is the bar for all
others: a block whose best conceivable score is lower isn't read, and reading
stops once few vectors can still reach the bar. Only their scores are completed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlift.llm.storage import stored

BLOCK_ROWS = 4096
#: Stretches in which a block's lists are read.
STRETCHES = 4
#: Reading stops at one open vector in so many: completing their scores then costs less than another stretch.
FEW = 16
#: Queries that read a block's lists together.
READERS = 256
SCALE = 256


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector``: each component times 256, rounded down; rows with gaps are left out.

    Left out are null and empty vectors and those with a null, infinite or NaN
    component.
    """
    real = F.col("embedding").cast("array<double>")
    unfit = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    whole = F.transform(real, lambda x: F.floor(x * SCALE).cast("long"))
    return vectors.where(F.size("embedding") > 0).where(~F.exists(real, unfit)).select("vec_id", whole.alias("vector"))


def _blocks(vectors: DataFrame, name: str) -> DataFrame:
    """Vectors of one length in blocks: ``width``, ``block``, ``ids`` and ``rows`` as packed 64-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            widths = pa.compute.list_value_length(batch["vector"]).to_numpy()
            for width in np.unique(widths).tolist():
                own = batch.filter(pa.array(widths == width))
                for at in range(0, len(own), BLOCK_ROWS):
                    part = own.slice(at, BLOCK_ROWS)
                    yield pa.RecordBatch.from_pydict(
                        {
                            "width": pa.array([width], pa.int32()),
                            "block": pa.array([number], pa.int64()),
                            "ids": pa.array([part["vec_id"].to_numpy().astype(np.int64).tobytes()], pa.binary()),
                            "rows": pa.array([part["vector"].flatten().to_numpy().tobytes()], pa.binary()),
                        }
                    )
                    number += 1

    return stored(vectors.mapInArrow(run, "width int, block long, ids binary, rows binary"), name)


class SortedLists:
    """A block of vectors as one sorted list per coordinate."""

    def __init__(self, ids: bytes, rows: bytes) -> None:
        names = np.frombuffer(ids, np.int64)
        order = np.argsort(names, kind="stable")
        self.ids, self.rows = names[order], _matrix(rows, len(names))[order]
        self.lists = np.sort(self.rows, axis=0)

    def candidates(self, names: np.ndarray, queries: np.ndarray, bars: np.ndarray, k: int) -> np.ndarray:
        """Which vectors (columns) can still be among the ``k`` best of which query (rows).

        ``bars`` are scores that a query's best are known to reach.
        """
        n, least, most = len(self.ids), self.lists[0], self.lists[-1]
        gains, losses = np.maximum(queries, 0), np.minimum(queries, 0)
        able = self.ids != names[:, None]
        reading = gains @ most + losses @ least >= bars
        able[~reading] = False
        reading = np.flatnonzero(reading)
        stretch = -(-n // STRETCHES)
        for depth in range(stretch, n, stretch):
            # Lists are read down to `high` for positive weights, and up to `low` for negative ones.
            high, low = self.lists[n - depth], self.lists[depth - 1]
            up, down, open_ = gains[reading], losses[reading], able[reading]
            upper = up @ np.maximum(self.rows, high).T + down @ np.minimum(self.rows, low).T
            lower = up @ np.where(self.rows >= high, self.rows, least).T
            lower += down @ np.where(self.rows <= low, self.rows, most).T
            if n >= k:
                sure = np.partition(np.where(open_, lower, -np.inf), -k, axis=1)[:, -k]
                bars = bars.copy()
                bars[reading] = np.maximum(bars[reading], sure)
            able[reading] = open_ & (upper >= bars[reading, None])
            reading = reading[able[reading].sum(axis=1) * FEW > n]
            if not len(reading):
                break
        return able

    def best(
        self, names: np.ndarray, queries: np.ndarray, bars: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, ids and scores of its ``k`` best vectors at or above its bar; ties go to the smaller id."""
        for at in range(0, len(names), READERS):
            part = slice(at, at + READERS)
            able = self.candidates(names[part], queries[part], bars[part], k)
            for query, bar, own in zip(queries[part], bars[part], able):
                found = np.flatnonzero(own)
                scores = self.rows[found] @ query
                top = np.lexsort((self.ids[found], -scores))[:k]
                top = top[scores[top] >= bar]
                yield self.ids[found[top]], scores[top]


def _matrix(rows: bytes, n: int) -> np.ndarray:
    """Packed whole numbers as doubles, which hold every score exactly and multiply fast."""
    return np.frombuffer(rows, np.int64).reshape(n, -1).astype(np.float64)


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, SortedLists, np.ndarray, np.ndarray]]:
    """Each row with its block's lists, the ids of its queries and their vectors."""
    last, lists = None, None
    for batch in batches:
        for at in range(len(batch)):
            row = batch.slice(at, 1).to_pylist()[0]
            if row["block"] != last:
                last, lists = row["block"], SortedLists(row["ids"], row["rows"])
            names = np.frombuffer(row["query_ids"], np.int64)
            yield row, lists, names, _matrix(row["asked"], len(names))


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best partners of each query: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    Both tables have ``vec_id`` (long) and ``vector`` (array of long, below
    2**20 in size, at most 8192 of them); vectors of different length have no
    product. A query never meets a row with its own id. Equal scores rank by
    the smaller ``vec_id``, repeated vectors count each, and with fewer than
    ``k`` partners all are returned. Queries meet vectors block by block, and
    each block answers only with what can be among the best of all.
    """
    corpus = _blocks(vectors, "vectors")
    asked = _blocks(queries, "queries").select(
        "width", F.col("block").alias("asked_block"), F.col("ids").alias("query_ids"), F.col("rows").alias("asked")
    )
    numbers = corpus.groupBy("width").agg(F.collect_list("block").alias("blocks"))
    rows = corpus.drop("width")

    def first_bars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, lists, names, wanted in _meetings(batches):
            found = lists.best(names, wanted, np.full(len(names), -np.inf), k)
            bars = np.array([scores[-1] if len(scores) == k else -np.inf for _, scores in found])
            columns = {name: [row[name]] for name in ("width", "query_ids", "asked")}
            yield pa.RecordBatch.from_pydict(
                columns | {"bars": [bars.tobytes()]},
                pa.schema({"width": pa.int32(), "query_ids": pa.binary(), "asked": pa.binary(), "bars": pa.binary()}),
            )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, lists, names, wanted in _meetings(batches):
            found = list(lists.best(names, wanted, np.frombuffer(row["bars"]), k))
            yield pa.RecordBatch.from_pydict(
                {
                    "query_id": pa.array(np.repeat(names, [len(ids) for ids, _ in found])),
                    "vec_id": pa.array(np.concatenate([ids for ids, _ in found])),
                    "score": pa.array(np.concatenate([scores for _, scores in found]).astype(np.int64)),
                }
            )

    # Query blocks start at different blocks, so that no block is the first of all.
    start = F.element_at("blocks", (F.pmod(F.xxhash64("asked_block"), F.size("blocks")) + 1).cast("int"))
    barred = (
        asked.join(numbers, "width")
        .withColumn("block", start)
        .drop("blocks")
        .join(rows, "block")
        .mapInArrow(first_bars, "width int, query_ids binary, asked binary, bars binary")
    )
    pairs = stored(barred, "barred").join(numbers, "width").withColumn("block", F.explode("blocks"))
    met = pairs.drop("blocks", "width").join(rows, "block")
    met = met.mapInArrow(run, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best partners, among all vectors, of each vector whose id is divisible by 50."""
    vectors = whole_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    return top_products(vectors, vectors.where("vec_id % 50 = 0"))
