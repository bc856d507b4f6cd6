"""Helpers shared by the streaming jobs: file sources, runs and the refresh that follows them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cohortlift.sources.store import TableStore

#: Size of the files that one micro-batch reads. Each batch has a fixed cost, so many small files share one.
BATCH_BYTES = 1 << 30


def checkpoint_location(store: TableStore, name: str) -> str:
    """Streaming checkpoint of a job, kept with the tables it maintains."""
    return f"{store.root}/_streams/{name}"


def file_stream(spark: SparkSession, schema: T.StructType, path: str, max_files_per_trigger: int | None) -> DataFrame:
    """Stream of Parquet files, in batches of that many files or else of ``BATCH_BYTES``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is None:
        return reader.option("maxBytesPerTrigger", BATCH_BYTES).parquet(path)
    return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)


def run_until_caught_up(writer, name: str) -> None:
    """Start a stream with an available-now trigger and wait for it to finish."""
    query = writer.trigger(availableNow=True).queryName(name).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def refresh_from_parts(store: TableStore, parts: str, refresh: Callable[[int], None]) -> None:
    """Call ``refresh`` with the last part that an earlier refresh saw (-1 if none), if there are newer ones.

    A refresh that was interrupted is repeated by the next run.
    """
    last = store.last_part(parts)
    seen = int(store.last_task(parts) or -1)
    if last is not None and last > seen:
        refresh(seen)
        store.mark_done(parts, str(last))
