import os

import pytest
from pyspark.sql import functions as F

from meterflow.feeds import GREEN, YELLOW
from meterflow.sources.catalog import TripTables
from meterflow.streaming import monthly, rides_stream
from table_folders import tables


def _land(rows, spec, landing, files):
    for f in files:
        part = rows.where(F.col("source_file") == f).select(*spec.columns)
        if spec.file_suffix.endswith(".parquet"):
            part.write.parquet(os.path.join(landing, f))
        else:
            part.write.option("header", True).option("compression", "gzip").csv(os.path.join(landing, f))


def test_master_stream_restart_neither_loses_nor_repeats(spark, scratch):
    rows = TripTables(spark, tables("sf0.001")).raw_trips(GREEN)
    files = sorted(r[0] for r in rows.select("source_file").distinct().collect())
    landing, master, ck = (os.path.join(scratch, d) for d in ("landing", "master", "ck"))
    _land(rows, GREEN, landing, files[:4])
    monthly.incremental_master_load(spark, landing, GREEN, master, ck, files_per_batch=1)
    assert monthly.read_stream_master(spark, master, GREEN).count() == rows.where(F.col("source_file").isin(files[:4])).count()
    _land(rows, GREEN, landing, files[4:])
    monthly.incremental_master_load(spark, landing, GREEN, master, ck, files_per_batch=3)
    monthly.incremental_master_load(spark, landing, GREEN, master, ck)
    got = monthly.read_stream_master(spark, master, GREEN)
    want = TripTables(spark, tables("sf0.001")).green().select(F.col("source_file").alias("file_name"), *GREEN.columns)
    assert got.columns == ["file_name"] + GREEN.columns
    assert got.count() == 700 and got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_daily_counts_stream_matches_batch(spark, scratch):
    rows = TripTables(spark, tables("sf0.001")).raw_trips(YELLOW)
    files = sorted(r[0] for r in rows.select("source_file").distinct().collect())
    landing, out, ck = (os.path.join(scratch, d) for d in ("landing", "out", "ck"))
    _land(rows, YELLOW, landing, files[3:])
    stream = monthly.typed_stream(spark, landing, YELLOW)
    monthly.run_complete_aggregate(monthly.daily_counts_stream(stream, YELLOW.pickup), out, ck)
    _land(rows, YELLOW, landing, files[:3])  # earlier months arriving late still count to their days
    monthly.run_complete_aggregate(monthly.daily_counts_stream(stream, YELLOW.pickup), out, ck)
    got = {(r.day, r.trip_count) for r in monthly.latest_result(spark, out).collect()}
    want = {(r.day, r["count"]) for r in rows.groupBy(F.to_date(YELLOW.pickup).alias("day")).count().collect()}
    assert got == want


def test_rides_stream_skips_repeated_and_failed(spark, scratch):
    # made-up API responses for the test: a failure, a success, a stored repeat
    log = spark.createDataFrame(
        [
            (1, "2025-01-01 00:00:00", 503, None),
            (1, "2025-01-01 00:00:05", 200, '[{"vendor_name":"VTX","Fare_Amt":5.0,"Trip_Pickup_DateTime":"2009-06-01 10:00:00"}]'),
            (1, "2025-01-01 00:00:09", 200, '[{"vendor_name":"VTX","Fare_Amt":5.0,"Trip_Pickup_DateTime":"2009-06-01 10:00:00"}]'),
            (2, "2025-01-01 00:01:00", 200, '[{"vendor_name":"CMT","Fare_Amt":7.5},{"vendor_name":"DDS"}]'),
        ],
        "page_number bigint, fetched_at string, status_code int, body string",
    ).withColumn("fetched_at", F.col("fetched_at").cast("timestamp_ntz"))
    landing, out, ck = (os.path.join(scratch, d) for d in ("landing", "out", "ck"))
    for i, (lo, hi) in enumerate([(0, 1), (1, 2), (2, 4)]):
        log.orderBy("fetched_at").limit(hi).subtract(log.orderBy("fetched_at").limit(lo)).write.parquet(os.path.join(landing, f"a{i}"))
        rides_stream.ingest_rides(spark, landing, out, ck)
    got = sorted((r.page_number, r.vendor_name, r.fare_amt) for r in rides_stream.read_ingested(spark, out).collect())
    assert got == [(1, "VTX", 5.0), (2, "CMT", 7.5), (2, "DDS", None)]
    row = rides_stream.read_ingested(spark, out).where("page_number = 1").first()
    assert str(row.trip_pickup_date_time) == "2009-06-01 10:00:00"


def test_zone_revenue_stream_restart_matches_batch(spark, scratch):
    tables_ = TripTables(spark, tables("sf0.001"))
    rows = tables_.raw_trips(GREEN)
    files = sorted(r[0] for r in rows.select("source_file").distinct().collect())
    landing, out, ck = (os.path.join(scratch, d) for d in ("landing", "out", "ck"))
    _land(rows, GREEN, landing, files[10:])
    agg = monthly.zone_revenue_stream(monthly.typed_stream(spark, landing, GREEN, 4), tables_.zones(), GREEN.pickup)
    monthly.run_complete_aggregate(agg, out, ck)
    _land(rows, GREEN, landing, files[:10])  # earlier months arrive after a restart
    monthly.run_complete_aggregate(agg, out, ck)
    got = {(r.Zone, r.day): (r.trip_count, r.total_amount) for r in monthly.finish_zone_revenue(spark.read.parquet(out)).collect()}
    typed = tables_.green()
    zones = tables_.zones()
    joined = typed.join(zones, typed.PULocationID == zones.LocationID)
    want = {
        (r.Zone, r.day): (r.n, r.total)
        for r in joined.groupBy("Zone", F.to_date(GREEN.pickup).alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), (F.sum(F.round(F.col("total_amount") * 100).cast("bigint")) / 100.0).alias("total"))
        .collect()
    }
    assert got == want


def test_master_stream_fails_on_bad_text(spark, scratch):
    rows = TripTables(spark, tables("sf0.001")).raw_trips(GREEN)
    first = rows.where(F.col("source_file") == "green_tripdata_2019-01.csv.gz")
    # deliberately corrupted value for the test: a fractional passenger count
    bad = first.withColumn("passenger_count", F.lit("1.5"))
    landing = os.path.join(scratch, "landing")
    _land(bad, GREEN, landing, ["green_tripdata_2019-01.csv.gz"])
    with pytest.raises(Exception, match="passenger_count"):
        monthly.incremental_master_load(spark, landing, GREEN, os.path.join(scratch, "m"), os.path.join(scratch, "ck"))
