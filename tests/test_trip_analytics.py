import pytest
from pyspark.sql import functions as F

from meterflow.plans import trip_analytics as a
from table_folders import tables
from oracle import assert_matches_sql

CASES = [
    (a.fhv_base_zone_concentration, a.FHV_BASE_ZONE_CONCENTRATION_SQL),
    (a.yellow_monthly_kpis, a.YELLOW_MONTHLY_KPIS_SQL),
    (a.daily_trip_counts_by_feed, a.DAILY_TRIP_COUNTS_BY_FEED_SQL),
    (a.zone_revenue_by_day, a.ZONE_REVENUE_BY_DAY_SQL),
    (a.borough_monthly_revenue, a.BOROUGH_MONTHLY_REVENUE_SQL),
    (a.tip_rate_by_payment_type, a.TIP_RATE_BY_PAYMENT_TYPE_SQL),
    (a.hourly_pickups_by_zone, a.HOURLY_PICKUPS_BY_ZONE_SQL),
    (a.mean_minutes_by_pickup_zone, a.MEAN_MINUTES_BY_PICKUP_ZONE_SQL),
    (a.top_tipped_trips_per_zone, a.TOP_TIPPED_TRIPS_PER_ZONE_SQL),
    (a.vendor_daily_activity, a.VENDOR_DAILY_ACTIVITY_SQL),
    (a.fhv_base_monthly_trips, a.FHV_BASE_MONTHLY_TRIPS_SQL),
    (a.fhv_zone_coverage_by_month, a.FHV_ZONE_COVERAGE_BY_MONTH_SQL),
    (a.cross_feed_zone_volume, a.CROSS_FEED_ZONE_VOLUME_SQL),
    (a.airport_trip_share, a.AIRPORT_TRIP_SHARE_SQL),
    (a.trip_distance_band_counts, a.TRIP_DISTANCE_BAND_COUNTS_SQL),
    (a.zone_pair_trip_counts, a.ZONE_PAIR_TRIP_COUNTS_SQL),
    (a.service_zone_trip_flows, a.SERVICE_ZONE_TRIP_FLOWS_SQL),
]


@pytest.mark.parametrize("func, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_sql(spark, func, sql, sf):
    assert_matches_sql(func(spark, tables(sf)), tables(sf), sql)


def test_minute_boundaries_edge_cases(spark):
    from meterflow.functions.timeparts import minute_boundaries

    rows = spark.createDataFrame(
        [("2024-01-01 10:00:59", "2024-01-01 10:01:01"), ("2024-01-01 10:01:01", "2024-01-01 10:00:59"),
         ("2024-01-01 10:00:00", "2024-01-01 10:00:59"), ("1969-12-31 23:59:30", "1970-01-01 00:00:10")],
        "a string, b string",
    ).select(minute_boundaries(F.col("a").cast("timestamp_ntz"), F.col("b").cast("timestamp_ntz")).alias("m"))
    assert [r.m for r in rows.collect()] == [1, -1, 0, 1]


def test_distance_bands_edges(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (1.01,), (3.0,), (10.0,), (10.5,), (-1.0,), (None,)], "d double")
    got = [r.b for r in df.select(a.distance_band(F.col("d")).alias("b")).collect()]
    assert got == ["up to 1", "up to 1", "1-3", "1-3", "7-10", "over 10", None, None]


def test_base_cleaning_merges_case_and_blanks(spark):
    # made-up base numbers for the test, differing only in case and blanks
    df = spark.createDataFrame(
        [(" b70412", "fhv_tripdata_2019-05.csv.gz", 1, "B70412 "), ("B70412 ", "fhv_tripdata_2019-05.csv.gz", None, "b99999")],
        "dispatching_base_num string, source_file string, SR_Flag bigint, Affiliated_base_number string",
    )
    rows = a.base_monthly(df).collect()
    assert [(r.base, r.month, r.trip_count, r.shared_rides, r.affiliated_elsewhere) for r in rows] == [
        ("B70412", "2019-05", 2, 1, 1)
    ]


def test_top_tipped_plan_limits_before_shuffle(spark):
    df = a.top_tipped_trips_per_zone(spark, tables("sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_hourly_speed_matches_sql(spark, sf):
    assert_matches_sql(a.hourly_speed_profile(spark, tables(sf)), tables(sf), a.HOURLY_SPEED_PROFILE_SQL)
