"""Boundary rows built by the tests, one per edge of each predicate."""

from pyspark.sql import functions as F

from meterflow.operators.filters import band_open_closed, time_closed, time_half_open
from meterflow.plans import trip_queries as q
from table_folders import tables


def _ts(spark, values):
    return spark.createDataFrame([(v,) for v in values], "t string").select(F.col("t").cast("timestamp_ntz").alias("t"))


def test_distance_band_open_below_closed_above(spark):
    df = spark.createDataFrame([(1.0,), (1.01,), (3.0,), (3.01,), (None,)], "d double")
    assert sorted(r.d for r in df.where(band_open_closed("d", 1, 3)).collect()) == [1.01, 3.0]


def test_closed_window_date_only_end_is_midnight(spark):
    df = _ts(spark, ["2024-03-15 00:00:00", "2024-03-15 00:00:01", "2024-03-01 00:00:00", "2024-02-29 23:59:59"])
    got = sorted(str(r.t) for r in df.where(time_closed("t", "2024-03-01", "2024-03-15")).collect())
    assert got == ["2024-03-01 00:00:00", "2024-03-15 00:00:00"]


def test_half_open_window_keeps_lower_drops_upper(spark):
    df = _ts(spark, ["2019-10-01 00:00:00", "2019-11-01 00:00:00", "2019-10-31 23:59:59", None])
    got = sorted(str(r.t) for r in df.where(time_half_open("t", "2019-10-01", "2019-11-01")).collect())
    assert got == ["2019-10-01 00:00:00", "2019-10-31 23:59:59"]


def test_zone_pickups_drop_unknown_ids_and_put_null_tips_first(spark):
    # made-up trips and zones for the test
    zones = spark.createDataFrame([(1, "Alpha"), (2, "Beta"), (3, "Alpha")], "LocationID bigint, Zone string")
    trips = spark.createDataFrame(
        [
            (1, 2, 5.0, "2019-10-02 10:00:00"),
            (3, 2, None, "2019-10-03 10:00:00"),
            (1, 99, 9.0, "2019-10-04 10:00:00"),
            (None, 2, 7.0, "2019-10-05 10:00:00"),
            (1, None, 8.0, "2019-10-06 10:00:00"),
            (2, 1, 6.0, "2019-10-07 10:00:00"),
            (1, 2, 4.0, "2019-11-01 00:00:00"),
        ],
        "PULocationID bigint, DOLocationID bigint, tip_amount double, t string",
    ).withColumn("t", F.col("t").cast("timestamp_ntz"))
    names = spark.createDataFrame([("Alpha",)], "Zone string")
    out = q.zone_pickups_by_tip(trips, zones, ["PULocationID", "tip_amount"], "t", "2019-10-01", "2019-11-01", names).collect()
    assert [(r.PULocationID, r.tip_amount, r.pickup_zone, r.dropoff_zone) for r in out] == [
        (3, None, "Alpha", "Beta"),
        (1, 5.0, "Alpha", "Beta"),
    ]


def test_zone_revenue_broadcasts_the_lookup(spark):
    df = q.green_zone_revenue_on_day(spark, tables("sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
