"""Clean rides and text extracts on small made-up tables."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from cohortlift.sources.cleaning import clean_rides, undated_requests
from cohortlift.sources.tables import RIDE_SCHEMA, SchemaError
from cohortlift.sources.text_extracts import load_text_extracts, read_text_extract

HEADER = " request_id , customer_request_id,created_date,status,ride,service_type ,fare_amount,ingested_at\n"


def test_cleaning_twice_changes_nothing(spark):
    words = [" delivered", "DELIVERED\u200b", "Canceled", "no driver", "NO_DRIVER", "Delivered!x", "", None]
    rides = spark.createDataFrame(
        [(k, f"2024-05-0{k + 1} 10:00:00", word) for k, word in enumerate(words)] * 2 + [(99, None, "pending")] * 2,
        "request_id long, created_date string, status string",
    ).selectExpr("request_id", "cast(created_date as timestamp_ntz) created_date", "status")
    once = clean_rides(rides)
    found = [r.status for r in once.orderBy("request_id").collect()]
    assert found == ["DELIVERED", "DELIVERED", "CANCELLED", "NO_DRIVER", "NO_DRIVER", None, None, None]
    assert sorted(clean_rides(once).collect()) == sorted(once.collect())
    assert [tuple(r) for r in undated_requests(rides).collect()] == [(99, None, "pending")]


def test_text_extracts_keep_every_value(spark, tmp_path):
    may, none = tmp_path / "may.csv", tmp_path / "none.csv"
    may.write_text(HEADER + '1,2,2024-05-01 10:00:00.123456,"a ""b"", \\\nc ",1,"",2.5,2024-05-02 00:00:00\n', newline="")
    none.write_text("ride,request_id,customer_request_id,created_date,status,extra,service_type,fare_amount,ingested_at\n,7,8,, x ,1,,,\n")
    rows = load_text_extracts(spark, {"2024-05": str(may), None: str(none)})
    assert rows.columns == [*RIDE_SCHEMA.names, "source_month"]
    first, second = sorted(rows.collect(), key=lambda r: r.request_id)
    assert (first.status, first.service_type, first.source_month) == ('a "b", \\\nc ', "", "2024-05")
    assert first.created_date.microsecond == 123456
    assert tuple(second) == (7, 8, None, " x ", None, None, None, None, None)
    assert load_text_extracts(spark, {}).count() == 0


@pytest.mark.parametrize("bad", ["12x", "1.5", " 3", '""', "99999999999999999999"])
def test_an_id_that_is_no_whole_number_ends_the_load(spark, tmp_path, bad):
    path = tmp_path / "bad.csv"
    path.write_text(HEADER + f"1,{bad},,,,,,\n")
    with pytest.raises(PySparkException, match="customer_request_id"):
        read_text_extract(spark, str(path)).collect()


def test_a_missing_column_ends_the_load(spark, tmp_path):
    path = tmp_path / "short.csv"
    path.write_text(" request_id ,status\n1,x\n")
    with pytest.raises(SchemaError, match="customer_request_id"):
        read_text_extract(spark, str(path))
