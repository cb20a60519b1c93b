import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterflow.plans import trip_demand
from oracle import assert_matches_sql
from table_folders import tables


@pytest.mark.parametrize(
    "query, sql",
    [
        (trip_demand.trips_underway_peak, trip_demand.TRIPS_UNDERWAY_PEAK_SQL),
        (trip_demand.zone_demand_vs_usual, trip_demand.ZONE_DEMAND_VS_USUAL_SQL),
    ],
    ids=["underway", "demand"],
)
def test_matches_sql(spark, query, sql):
    assert_matches_sql(query(spark, tables("sf0.001")), tables("sf0.001"), sql)


def test_trips_that_last_over_several_days(spark):
    day = lambda d, h=0: dt.datetime(2024, 1, d, h)
    rows = [(day(1, 23), day(5)), (day(1, 23), day(2, 1)), (day(2, 1), day(2, 2)), (day(7), day(7)), (day(9), day(8))]
    trips = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    found = {r["day"].day: (r["peak_trips"], r["reached_at"]) for r in trip_demand.peak_underway(trips, "a", "b").collect()}
    assert found == {1: (2, day(1, 23)), 2: (2, day(2)), 3: (1, day(3)), 4: (1, day(4))}
    assert trip_demand.peak_underway(trips.limit(0), "a", "b").collect() == []


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_fares_are_estimated_far_better_than_by_the_median(spark, scale):
    trips = spark.read.parquet(tables(scale) + "/yellow_trips.parquet").where("fare_amount > 0")
    latest = trips.agg(F.max("source_file")).first()[0]
    median = trips.where(F.col("source_file") < latest).agg(F.median("fare_amount")).first()[0]
    found = trip_demand.fare_estimates(spark, tables(scale))
    error = lambda estimate: F.avg(F.abs(estimate - F.col("fare_amount")))
    ours, plain, rows, estimates = found.agg(error(F.col("estimated_fare")), error(F.lit(median)), F.count("*"), F.count("estimated_fare")).first()
    assert ours <= plain / 2 and rows == estimates == trips.where(F.col("source_file") == latest).count()


def test_fares_of_trips_with_missing_or_new_values(spark):
    schema = "RatecodeID bigint, trip_distance double, PULocationID bigint, fare_amount double"
    learned = spark.createDataFrame([(1, 2.0, 5, 10.0)] * 30 + [(2, 2.0, 5, 70.0)] * 25 + [(1, 9.0, 6, 40.0)] * 3, schema)
    trips = spark.createDataFrame([(1, 2.0, 5, 1.0), (1, 2.0, None, 1.0), (2, 2.0, 9, 1.0), (None, 2.0, 5, 1.0), (7, None, None, 1.0)], schema)
    price = 10 / (2 + trip_demand.FLAG_MILES)
    found = [r["estimated_fare"] for r in trip_demand.estimate_fares(learned, trips).collect()]
    assert found[:3] == pytest.approx([10, 10, 70]) and found[3:] == pytest.approx([10, price * trip_demand.FLAG_MILES])
    assert trip_demand.estimate_fares(learned.limit(0), trips).where("estimated_fare = 0").count() == 5


def test_changes_count_repeated_rows_and_turn_around(spark):
    make = lambda rows: spark.createDataFrame(rows, "a bigint, b double")
    old, new = make([(1, 0.0), (1, 0.0), (None, None), (2, 5.0)]), make([(1, -0.0), (None, None), (3, 1.0), (3, 1.0)])
    found = {tuple(r) for r in trip_demand.changes_between(old, new).collect()}
    assert found == {("removed", 1, 1, 0.0), ("removed", 1, 2, 5.0), ("added", 2, 3, 1.0)}
    turned = {"added": "removed", "removed": "added"}
    assert {(turned[r[0]], *r[1:]) for r in trip_demand.changes_between(new, old).collect()} == found
    assert trip_demand.changes_between(old, old).collect() == []
