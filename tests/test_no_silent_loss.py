"""Rows and values that do not fit fail a job instead of vanishing. All input is made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from meterflow.feeds import GREEN
from meterflow.functions import casting
from meterflow.plans import rides, warehouse
from meterflow.sources import paged_api
from meterflow.streaming import monthly, rides_stream
from table_folders import tables

RESPONSES = "page_number bigint, fetched_at timestamp_ntz, status_code int, body string"


def _responses(spark, rows):
    return spark.createDataFrame(rows, "page_number bigint, t string, status_code int, body string").select(
        "page_number", F.col("t").cast("timestamp_ntz").alias("fetched_at"), "status_code", "body"
    )


@pytest.mark.parametrize("text", ["1.0000001", " 3 ", "NaN", "1d", "2\n"])
def test_loading_and_checking_refuse_the_same_text(spark, text):
    one = spark.createDataFrame([(text,)], "x string")
    for convert, fits in ((casting.text_to_bigint, casting.integer_text_ok), (casting.text_to_double, casting.double_text_ok)):
        if text == "1.0000001" and fits is casting.double_text_ok:
            continue
        assert not one.select(fits(F.col("x"))).first()[0]
        with pytest.raises(Exception, match="cannot type x"):
            one.select(convert(F.col("x"), "x")).collect()


def test_truncated_page_fails(spark):
    log = _responses(spark, [(1, "2024-01-01 00:00:00", 200, '[{"a": 1}, {"a"')])
    with pytest.raises(Exception, match="not a JSON array"):
        paged_api.records_from_fetch_log(log).collect()


def test_ride_values_are_converted_or_fail(spark):
    record = lambda text: rides.normalize_rides(spark.createDataFrame([(text,)], "record string"))
    good = record('{"Passenger_Count": 2.0, "Fare_Amt": 7, "Tip_Amt": null, "Start": {"Lat": 1.5}}').first()
    assert (good.passenger_count, good.fare_amt, good.tip_amt, good.start__lat) == (2, 7.0, None, 1.5)
    for bad in ('{"Fare_Amt": "seven"}', '{"Trip_Pickup_DateTime": "yesterday"}', '{"Passenger_Count": 1.5}'):
        with pytest.raises(Exception, match="cannot type"):
            record(bad).collect()


def test_pages_after_an_empty_one_are_not_read(spark, scratch):
    for page, body in enumerate(["[1]", "[2]", "[]", "[4]"], 1):
        with open(os.path.join(scratch, f"page-{page}.json"), "w") as file:
            file.write(body)
    got = paged_api.read_paged_json(spark, "file://" + scratch + "/page-{page}.json", 3).collect()
    assert sorted(r.page_number for r in got) == [1, 2]


@pytest.mark.parametrize("batches", [1, 2])
def test_first_good_fetch_of_a_page_counts(spark, scratch, batches):
    body = lambda vendor: f'[{{"vendor_name": "{vendor}"}}]'
    rows = [(1, "2024-01-01 00:00:00", 503, None), (1, "2024-01-01 00:00:01", 200, body("first")), (1, "2024-01-01 00:00:02", 200, body("later"))]
    landing, out, progress = (os.path.join(scratch, d) for d in ("landing", "out", "progress"))
    for number, part in enumerate([rows] if batches == 1 else [rows[:2], rows[2:]]):
        _responses(spark, part).coalesce(1).write.parquet(f"{landing}/{number}")
        rides_stream.ingest_rides(spark, landing, out, progress, files_per_batch=10)
    assert [r.vendor_name for r in rides_stream.read_ingested(spark, out).collect()] == ["first"]


def test_stream_refuses_files_with_reordered_columns(spark, scratch):
    columns = list(GREEN.columns)
    i, j = columns.index("PULocationID"), columns.index("DOLocationID")
    columns[i], columns[j] = columns[j], columns[i]
    trips = spark.read.parquet(os.path.join(tables("sf0.001"), "green_trips.parquet")).select(*columns).limit(5)
    landing, master, progress = (os.path.join(scratch, d) for d in ("landing", "master", "progress"))
    trips.write.option("header", True).option("compression", "gzip").csv(f"{landing}/{GREEN.file_name('2019-10')}")
    with pytest.raises(Exception):
        monthly.incremental_master_load(spark, landing, GREEN, master, progress)


def _yellow_with_later_file(spark, scratch):
    trips = spark.read.parquet(os.path.join(tables("sf0.001"), "yellow_trips.parquet"))
    renamed = trips.withColumn("source_file", F.regexp_replace("source_file", "2024-06", "2024-10"))
    renamed.write.parquet(os.path.join(scratch, "yellow_trips.parquet"))
    return trips.count()


def test_every_yellow_file_is_in_the_warehouse(spark, scratch):
    rows = _yellow_with_later_file(spark, scratch)
    assert warehouse.yellow_row_count(spark, scratch).first()[0] == rows
    assert warehouse.yellow_managed_copy(spark, scratch).count() == rows
    assert warehouse.yellow_day_partitioned_copy(spark, scratch).count() == rows
