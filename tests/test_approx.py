"""Approximate queries checked against brute-force exact answers."""

import bisect

import duckdb
import pytest

from pyspark.sql import functions as F

from meterflow.plans import approx
from table_folders import tables


def _duck(sf, sql):
    con = duckdb.connect()
    for t in ["yellow_trips", "green_trips", "fhv_trips", "taxi_zones"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables(sf)}/{t}.parquet')")
    return con.sql(sql).fetchall()


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1", "odd"])
def test_distinct_trips_by_file_within_two_percent(spark, sf):
    exact = {}
    for t in ["yellow_trips", "green_trips", "fhv_trips"]:
        for f, n, d in _duck(sf, f"SELECT source_file, (SELECT count(*) FROM {t} x WHERE x.source_file = d.source_file), count(*) FROM (SELECT DISTINCT * FROM {t}) d GROUP BY 1"):
            exact[f] = (n, d)
    got = {r.source_file: (r.rows, r.distinct_trips) for r in approx.approx_distinct_trips_by_file(spark, tables(sf)).collect()}
    assert got.keys() == exact.keys()
    for f, (n, d) in exact.items():
        assert got[f][0] == n
        assert abs(got[f][1] - d) <= 0.02 * d, (f, got[f], d)


def test_row_identity_separates_null_positions(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("a", None)], "x string, y string")
    got = df.select(approx.row_identity(df, ["x", "y"]).alias("h")).distinct().count()
    assert got == 2


def _check_quantile(values, q, got, n):
    values = sorted(values)
    assert got in values
    lo = bisect.bisect_left(values, got)
    hi = bisect.bisect_right(values, got)
    target = q * n
    assert lo - 0.01 * n <= target <= hi + 0.01 * n, (q, got, lo, hi, target)


def test_duration_quantiles_ranks(spark):
    rows = approx.approx_trip_duration_quantiles(spark, tables("sf0.01")).collect()
    raw = _duck("sf0.01", "SELECT PULocationID, list(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 60.0) FROM yellow_trips GROUP BY 1")
    by_zone = dict(raw)
    for r in rows:
        vals = by_zone[r.PULocationID]
        assert r.trip_count == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            _check_quantile(vals, q, v, len(vals))


def test_fare_quartiles_ranks(spark):
    rows = approx.approx_fare_percentiles_by_month(spark, tables("odd")).collect()
    raw = dict(_duck("odd", "SELECT regexp_extract(source_file, '(\\d{4}-\\d{2})', 1), list(fare_amount) FROM yellow_trips GROUP BY 1"))
    assert {r.month for r in rows} == set(raw)
    for r in rows:
        vals = [v for v in raw[r.month] if v is not None]
        assert r.rows == len(raw[r.month])
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            _check_quantile(vals, q, v, len(vals))


@pytest.mark.parametrize("share", [0.02, 0.005])
def test_top_pickup_zones_exact(spark, share):
    n = _duck("sf0.01", "SELECT count(*) FROM yellow_trips")[0][0]
    exact = dict(_duck("sf0.01", "SELECT PULocationID, count(*) FROM yellow_trips GROUP BY 1"))
    got = {r.PULocationID: r.trip_count for r in approx.approx_top_pickup_zones(spark, tables("sf0.01"), share).collect()}
    want = {k: v for k, v in exact.items() if v >= share * n}
    assert got == want


def test_bases_per_zone_and_distinct_pickups(spark):
    exact = dict(
        (z, (n, b))
        for z, n, b in _duck(
            "sf0.01",
            "SELECT PUlocationID, count(*), count(DISTINCT upper(regexp_replace(dispatching_base_num, '^\\s+|\\s+$', '', 'g'))) FROM fhv_trips WHERE PUlocationID IS NOT NULL GROUP BY 1",
        )
    )
    got = {r.PUlocationID: (r.trip_count, r.bases) for r in approx.approx_distinct_bases_per_zone(spark, tables("sf0.01")).collect()}
    assert got.keys() == exact.keys()
    for z, (n, b) in exact.items():
        assert got[z][0] == n and abs(got[z][1] - b) <= 0.05 * b
    d = _duck("sf0.01", "SELECT count(DISTINCT PULocationID) FROM yellow_trips")[0][0]
    est = approx.approx_distinct_pickup_locations(spark, tables("sf0.01")).first().distinct_pickups
    assert abs(est - d) <= 0.05 * d


def test_duration_outliers_of_a_zone(spark):
    # made-up trips: minutes 10 to 29 in zone 1 with two extremes, and a zone where all trips take as long
    rows = [(1, m) for m in range(10, 30)] * 5 + [(1, 600), (1, -90)] + [(2, 7)] * 5
    start = F.lit("2024-01-01 00:00:00").cast("timestamp_ntz")
    trips = spark.createDataFrame(rows, "zone bigint, m bigint").select("zone", start.alias("a"), (start + F.make_dt_interval(mins=F.col("m"))).alias("b"))
    found = approx.duration_outliers(trips, "zone", "a", "b", 3.0).collect()
    assert sorted((r.zone, r.minutes) for r in found) == [(1, -90.0), (1, 600.0)]
