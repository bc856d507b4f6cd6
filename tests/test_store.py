"""The table store's write-then-commit protocol and the ride loader."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from cohortlift.plans import jobs
from cohortlift.sources.tables import SchemaError


def test_replace_read_and_skip_empty(spark, store):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    assert sorted(store.replace("t", df).collect()) == sorted(df.collect())
    assert store.replace("t", df.limit(0), skip_if_empty=True) is None
    assert store.read("t").count() == 2
    store.replace("t", df.filter("id = 1"))
    assert store.read("t").count() == 1


def test_half_written_version_is_never_read(spark, store):
    df = spark.createDataFrame([(1,)], "id long")
    store.replace("t", df)
    spark.range(5).write.parquet(f"{store.root}/t/version=99999999999999999999zzzz")
    assert store.read("t").collect() == df.collect()


def test_files_hold_at_most_the_batch_bound(spark, store):
    df = spark.range(0, 2500).repartition(1)
    stored = store.replace("t", df, max_records_per_file=1000)
    per_file = stored.groupBy(F.input_file_name()).count().collect()
    assert len(per_file) == 3 and max(r["count"] for r in per_file) <= 1000


def test_merge_days_replaces_whole_days_and_is_idempotent(spark, store):
    first = spark.createDataFrame([(date(2024, 1, 1), 1), (date(2024, 1, 2), 2)], "created_date date, v long")
    second = spark.createDataFrame([(date(2024, 1, 2), 20), (date(2024, 1, 3), 30)], "created_date date, v long")
    store.merge_days("m", first, "created_date")
    out = store.merge_days("m", second, "created_date")
    assert sorted((r.created_date.day, r.v) for r in out.collect()) == [(1, 1), (2, 20), (3, 30)]
    again = store.merge_days("m", second, "created_date")
    assert sorted(again.collect()) == sorted(out.collect())


def test_ride_load_keeps_every_row_and_partitions_by_day(spark, data_root, store):
    tables = f"{data_root}/odd"
    loaded = jobs.ride_requests_load(spark, tables, store=store)
    raw = spark.read.parquet(f"{tables}/ride_requests.parquet")
    assert loaded.drop("ride_day").exceptAll(raw.select(*loaded.drop("ride_day").columns)).isEmpty()
    assert raw.exceptAll(loaded.drop("ride_day").select(*raw.columns)).isEmpty()
    assert loaded.filter(F.col("ride_day").isNull()).count() == raw.filter(F.col("created_date").isNull()).count()


def test_ride_load_rejects_a_mistyped_column(spark, tmp_path):
    bad = spark.createDataFrame([(1, "2024-01-01", "DELIVERED", 1)], "customer_request_id long, created_date string, status string, ride long")
    bad.write.parquet(str(tmp_path / "ride_requests.parquet"))
    with pytest.raises(SchemaError):
        jobs.ride_requests_load(spark, str(tmp_path))


def test_merged_rows_without_a_day_are_kept(spark, store):
    rows = spark.createDataFrame([(date(2024, 1, 1), 1), (None, 2)], "day date, id int")
    store.merge_days("m", rows, "day")
    assert {r.id for r in store.merge_days("m", rows.where("day is null"), "day").collect()} == {1, 2}
    assert store.merge_days("m", rows.limit(0), "day").count() == 2
