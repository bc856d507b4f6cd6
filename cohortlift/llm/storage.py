"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cohortlift.sources.store import workspace_root


#: Bytes that Spark hands to a Python worker at once. Texts are long: by rows alone, a batch could fill its memory.
BATCH_BYTES = 4 << 20


#: A stored table is read from its files, so the shuffles that led to it needn't wait for garbage collection.
SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES),
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


@contextmanager
def _settings(spark: SparkSession) -> Iterator[None]:
    before = {name: spark.conf.get(name, None) for name in SETTINGS}
    for name, value in SETTINGS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _write(df: DataFrame, folder: str, name: str, options: dict[str, str]) -> DataFrame:
    with _settings(df.sparkSession):
        df.write.options(**options).parquet(f"{folder}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")


def _fresh_folder(spark: SparkSession) -> str:
    return f"{workspace_root(spark)}/text-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` as Parquet (with the writer's ``options``) to a fresh shared folder and read it back.

    Cuts the lineage: a lost executor rereads the files instead of repeating
    the work. The folder stays until the shared folder itself is cleaned,
    because results that read it are computed later.
    """
    return _write(df, _fresh_folder(df.sparkSession), name, options)


@contextmanager
def briefly_stored(df: DataFrame, name: str, **options: str) -> Iterator[DataFrame]:
    """Like ``stored``, but the folder goes at the end of the ``with`` block.

    What is made from the table has to be stored or collected within the block.
    """
    spark = df.sparkSession
    folder = _fresh_folder(spark)
    try:
        yield _write(df, folder, name, options)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def task_count(df: DataFrame) -> int:
    """The session's shuffle width, which grows with the data a cluster is set up for."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
