import pytest
from pyspark.sql import functions as F

from meterflow.plans import trip_queries as q
from table_folders import tables
from oracle import assert_matches_sql


@pytest.mark.parametrize(
    "func, sql, ordered",
    [
        (q.green_pickup_extent, q.GREEN_PICKUP_EXTENT_SQL, False),
        (q.zone_list, q.ZONE_LIST_SQL, False),
        (q.green_short_trips_in_month, q.GREEN_SHORT_TRIPS_IN_MONTH_SQL, False),
        (q.green_trips_of_distance, q.GREEN_TRIPS_OF_DISTANCE_SQL, False),
        (q.green_zone_revenue_on_day, q.GREEN_ZONE_REVENUE_ON_DAY_SQL, True),
        (q.zone_revenue_threshold_sorted, q.ZONE_REVENUE_THRESHOLD_SORTED_SQL, True),
        (q.green_zone_pickups_by_tip, q.GREEN_ZONE_PICKUPS_BY_TIP_SQL, False),
        (q.yellow_zero_fare_trips, q.YELLOW_ZERO_FARE_TRIPS_SQL, False),
    ],
)
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_sql(spark, func, sql, ordered, sf):
    assert_matches_sql(func(spark, tables(sf)), tables(sf), sql, ordered=ordered)


def test_preview_counts_and_rows_exist(spark):
    df = q.green_preview_100(spark, tables("sf0.01"))
    rows = df.collect()
    assert len(rows) == 100
    full = q.green_typed(spark, tables("sf0.01"))
    assert df.exceptAll(full).count() == 0


def test_preview_smaller_table_gives_all(spark):
    assert q.green_preview_100(spark, tables("sf0.001"), n=10_000).count() == 700


def test_pickups_by_tip_sorts_null_tips_first(spark):
    rows = q.green_zone_pickups_by_tip(spark, tables("sf0.1")).select("tip_amount").collect()
    tips = [r[0] for r in rows]
    nulls = [t for t in tips if t is None]
    assert tips[: len(nulls)] == nulls
    rest = tips[len(nulls):]
    assert rest == sorted(rest, reverse=True)


def test_revenue_threshold_keeps_equal_sum(spark):
    # made-up trips and zones for the test; two ids share one zone name
    trips = spark.createDataFrame(
        [(1, "2024-03-01 10:00:00", 6000.10), (2, "2024-03-01 11:00:00", 6999.90), (3, "2024-03-01 12:00:00", 5.0)],
        "PULocationID bigint, t string, total_amount double",
    ).withColumn("t", F.col("t").cast("timestamp_ntz"))
    zones = spark.createDataFrame([(1, "A"), (2, "A"), (3, "B")], "LocationID bigint, Zone string")
    out = q.zone_revenue_over_threshold(trips, zones, "t", "2024-03-01", "2024-03-02", 13000.0).collect()
    assert [(r.Zone, r.total_amount) for r in out] == [("A", 13000.0)]


def test_zero_fares_include_negative_zero_in_any_row_group(spark, scratch):
    import os

    from meterflow.operators.filters import equals, is_zero

    path = os.path.join(scratch, "fares")
    # made-up fares for the test: a file whose only row group holds negatives and negative zeros
    spark.createDataFrame([(-5.0,), (-0.0,), (-0.0,)], "fare_amount double").coalesce(1).write.parquet(path)
    df = spark.read.parquet(path)
    assert df.where(is_zero("fare_amount")).count() == 2
    assert df.where(equals("fare_amount", 0.0)).count() == 2
