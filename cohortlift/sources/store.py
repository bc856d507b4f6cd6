"""Versioned Parquet table store: the sink of every job.

Stage outputs are replaced whole on each run and some tables are merged by
day. Both must survive a job that dies half way: a reader must never see a
partial write or a table with a second copy of rows. The store gets this from
write-then-commit:

* every write goes to a fresh folder that no reader looks at;
* only after Spark's job commit succeeds is one row appended to the table's
  commit log (``_log``), which names the folder;
* readers follow the latest commit, so an interrupted write is simply never
  seen and the next run writes a new folder instead of appending to it.

Tables merged by day (``merge_days``) keep one commit per day, so a merge
rewrites only the days it touches and readers pick, per day, the latest batch
through a semi join against the (small, day-sized) commit map.

The store lives in a shared folder, by default under the session's
``spark.checkpoint.dir``, so every executor and a restarted driver see it.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterable
from datetime import UTC, date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("layout", T.StringType()),
        T.StructField("schema_json", T.StringType()),
        T.StructField("partition_by", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

_DAY_LOG_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("batch", T.StringType()),
        T.StructField("day_col", T.StringType()),
        T.StructField("schema_json", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

_PART_LOG_SCHEMA = T.StructType(
    [
        T.StructField("part", T.LongType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

_RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_key", T.StringType()),
        T.StructField("task", T.StringType()),
        T.StructField("finished_at", T.TimestampType()),
    ]
)


def workspace_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    It also becomes the context's checkpoint folder, so ``DataFrame.checkpoint``
    writes there. Without the setting the job cannot run on a cluster, and an
    error says so rather than falling back to a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        existing = sc.getCheckpointDir()
        if existing:
            return existing
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def materialized(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder, for results that are read several times."""
    workspace_root(df.sparkSession)
    return df.checkpoint()


def new_id() -> str:
    """Sortable unique id: nanosecond clock then random suffix."""
    return f"{time.time_ns():020d}{uuid.uuid4().hex[:8]}"


def default_store(spark: SparkSession, name: str | None = None) -> TableStore:
    """A store under the shared workspace; a fresh one unless ``name`` is given."""
    return TableStore(spark, f"{workspace_root(spark)}/cohortlift-store/{name or new_id()}")


class TableStore:
    """Named tables under one root folder, each with a commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- paths and logs -------------------------------------------------
    def _log_path(self, name: str) -> str:
        return f"{self.root}/{name}/_log"

    def _day_log_path(self, name: str) -> str:
        return f"{self.root}/{name}/_days"

    def _read_optional(self, path: str, schema: T.StructType) -> DataFrame | None:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                return None
            raise

    def _append_log(self, path: str, rows: list[tuple], schema: T.StructType) -> None:
        self.spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)

    # -- whole-table replace --------------------------------------------
    def replace(
        self,
        name: str,
        df: DataFrame,
        *,
        max_records_per_file: int = 100_000,
        partition_by: Iterable[str] = (),
        skip_if_empty: bool = False,
    ) -> DataFrame | None:
        """Replace table ``name`` by ``df`` and return the stored table.

        Files hold at most ``max_records_per_file`` rows, the batch bound of
        the downstream loaders; 0 sets no bound. With ``skip_if_empty`` an
        empty ``df`` leaves the stored table as it was and ``None`` is
        returned: the rows are written once and committed only if there are any.
        """
        version = new_id()
        parts = list(partition_by)
        writer = df.write.mode("errorifexists").option("maxRecordsPerFile", max_records_per_file)
        if parts:
            writer = writer.partitionBy(*parts)
        writer.parquet(f"{self.root}/{name}/version={version}")
        if skip_if_empty and self._read_version(name, version, df.schema, bool(parts)).isEmpty():
            return None
        self._append_log(
            self._log_path(name),
            [(version, "replace", df.schema.json(), ",".join(parts), datetime.now())],
            _LOG_SCHEMA,
        )
        return self._read_version(name, version, df.schema, bool(parts))

    def has(self, name: str) -> bool:
        log = self._read_optional(self._log_path(name), _LOG_SCHEMA)
        return log is not None and not log.isEmpty()

    def read(self, name: str) -> DataFrame:
        """The latest committed version of a table."""
        log = self._read_optional(self._log_path(name), _LOG_SCHEMA)
        latest = log.orderBy(F.desc("version")).limit(1).collect() if log is not None else []
        if not latest:
            raise KeyError(f"table {name!r} has no committed version in {self.root}")
        row = latest[0]
        schema = T.StructType.fromJson(json.loads(row.schema_json))
        return self._read_version(name, row.version, schema, bool(row.partition_by))

    def _read_version(self, name: str, version: str, schema: T.StructType, partitioned: bool) -> DataFrame:
        path = f"{self.root}/{name}/version={version}"
        reader = self.spark.read.schema(schema)
        if partitioned:
            reader = reader.option("basePath", path)
        return reader.parquet(path).select(*schema.fieldNames())

    # -- day-level merge ------------------------------------------------
    def merge_days(
        self,
        name: str,
        df: DataFrame,
        day_col: str,
        *,
        replace_days: Iterable[date] | None = None,
        max_records_per_file: int = 100_000,
    ) -> DataFrame:
        """Upsert ``df`` into a day-partitioned table by whole days.

        Every stored row whose day is present in ``df`` (or listed in
        ``replace_days``) is replaced by ``df``'s rows of that day; other days
        stay. Rows without a day count as one more day. Merging the same rows
        again leaves the table unchanged.
        """
        batch = "b" + new_id()
        (
            df.withColumn("batch", F.lit(batch))
            .write.mode("append")
            .option("maxRecordsPerFile", max_records_per_file)
            .partitionBy("batch", day_col)
            .parquet(f"{self.root}/{name}/data")
        )
        # The days are those of the written files, so the rows are computed once.
        written = self._read_batches(name, df.schema).filter(F.col("batch") == batch)
        days = {r[0] for r in written.select(day_col).distinct().collect()} | set(replace_days or ())
        if days:
            now = datetime.now()
            self._append_log(
                self._day_log_path(name),
                [(d, batch, day_col, df.schema.json(), now) for d in days],
                _DAY_LOG_SCHEMA,
            )
        return self.read_days(name)

    def _read_batches(self, name: str, schema: T.StructType) -> DataFrame:
        full = T.StructType(schema.fields + [T.StructField("batch", T.StringType())])
        return self.spark.read.schema(full).parquet(f"{self.root}/{name}/data")

    def read_days(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """Current rows of a day-merged table: per day, its latest batch."""
        log = self._read_optional(self._day_log_path(name), _DAY_LOG_SCHEMA)
        if log is None or log.isEmpty():
            if schema is None:
                raise KeyError(f"table {name!r} has no committed day in {self.root}")
            return self.spark.createDataFrame([], schema)
        latest = log.orderBy(F.desc("batch")).limit(1).collect()[0]
        data_schema = T.StructType.fromJson(json.loads(latest.schema_json))
        key = latest.day_col
        data = self._read_batches(name, data_schema)
        # One row per day: bounded by the number of calendar days, so broadcast.
        current = log.groupBy(F.col("day").alias("_day")).agg(F.max("batch").alias("_batch"))
        latest_rows = (F.col("batch") == F.col("_batch")) & F.col(key).eqNullSafe(F.col("_day"))
        return data.join(F.broadcast(current), latest_rows, "left_semi").select(*data_schema.fieldNames())

    # -- append-only parts, idempotent per part -------------------------
    def write_part(self, name: str, part: int, df: DataFrame, partition_by: Iterable[str] = ()) -> None:
        """Add part ``part`` of an append-only table (one per stream micro-batch).

        Each attempt writes a fresh folder and is committed afterwards; a part
        written again (a replayed micro-batch) supersedes its earlier attempt,
        so the table never holds a part twice.
        """
        attempt = new_id()
        writer = df.write.mode("errorifexists")
        parts = list(partition_by)
        if parts:
            writer = writer.partitionBy(*parts)
        writer.parquet(f"{self.root}/{name}/part={part}/attempt={attempt}")
        self._append_log(f"{self.root}/{name}/_parts", [(part, attempt, datetime.now())], _PART_LOG_SCHEMA)

    def last_part(self, name: str) -> int | None:
        """The highest committed part of ``name``."""
        log = self._read_optional(f"{self.root}/{name}/_parts", _PART_LOG_SCHEMA)
        return None if log is None else log.agg(F.max("part")).first()[0]

    def read_parts(
        self, name: str, schema: T.StructType, before: int | None = None, after: int | None = None
    ) -> DataFrame:
        """Rows of the committed parts of ``name`` (those below ``before`` and above ``after`` if given)."""
        log = self._read_optional(f"{self.root}/{name}/_parts", _PART_LOG_SCHEMA)
        if log is None:
            return self.spark.createDataFrame([], schema)
        if before is not None:
            log = log.filter(F.col("part") < before)
        if after is not None:
            log = log.filter(F.col("part") > after)
        # One row per part: it grows with the life of a stream, so the planner
        # (adaptive execution) decides whether to broadcast it.
        current = log.groupBy("part").agg(F.max("attempt").alias("attempt"))
        full = T.StructType(
            [T.StructField("part", T.LongType()), T.StructField("attempt", T.StringType())] + schema.fields
        )
        data = self.spark.read.schema(full).parquet(f"{self.root}/{name}")
        return data.join(current, ["part", "attempt"], "left_semi").select(*schema.fieldNames())

    # -- task bookkeeping for resumable runs ----------------------------
    def mark_done(self, run_key: str, task: str) -> None:
        """Record that ``task`` finished for ``run_key``."""
        self._append_log(f"{self.root}/_runs", [(run_key, task, datetime.now(UTC))], _RUN_LOG_SCHEMA)

    def last_task(self, run_key: str) -> str | None:
        """The task recorded last for ``run_key``."""
        log = self._read_optional(f"{self.root}/_runs", _RUN_LOG_SCHEMA)
        if log is None:
            return None
        return log.filter(F.col("run_key") == run_key).agg(F.max_by("task", "finished_at")).first()[0]

    def reopen(self, run_key: str) -> None:
        """Count every task of ``run_key`` as unfinished from now on."""
        self._append_log(f"{self.root}/_runs", [(run_key, None, datetime.now(UTC))], _RUN_LOG_SCHEMA)

    def finished_tasks(self, run_key: str) -> set[str]:
        """Tasks recorded as finished for ``run_key`` since it was last reopened."""
        log = self._read_optional(f"{self.root}/_runs", _RUN_LOG_SCHEMA)
        if log is None:
            return set()
        # One row per task name, and one without a name if the run was reopened.
        rows = log.filter(F.col("run_key") == run_key).groupBy("task").agg(F.unix_micros(F.max("finished_at"))).collect()
        last = dict(map(tuple, rows))
        reopened = last.pop(None, 0)
        return {task for task, at in last.items() if at > reopened}
