"""Approximate answers that stay cheap at any scale.

* Distinct counts use HyperLogLog sketches (``hll_sketch_agg``): each task
  keeps one sketch per group, sparse while a group has few values and at most
  2^lgK registers after, so memory and shuffle do not grow with the number of
  distinct values; sketches from all tasks merge before the estimate.
* Quantiles use Spark's mergeable quantile summaries (``percentile_approx``):
  every returned value is a real value of the group, whose rank is within
  ``1/accuracy`` of the group size of the exact rank.
* Heavy hitters count exactly with a partial aggregation: pickup zone ids form
  a small domain, so each task ships one row per id and the answer is exact,
  which meets any tolerance.

Exact row counts alongside the estimates are plain counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.feeds import FHV, SOURCE_FILE, YELLOW
from meterflow.functions.timeparts import elapsed_minutes, month_of_file
from meterflow.plans.trip_analytics import clean_base
from meterflow.sources.catalog import TripTables

#: log2 of the register count of distinct-count sketches. 2^15 registers give a
#: relative standard error near 0.6%: within 2% with well over 95%
#: probability. Groups with few values stay in the sketch's exact list mode.
SKETCH_LG_K = 15
#: Accuracy of quantile summaries: rank error at most 1/10000 of the group.
QUANTILE_ACCURACY = 10_000


def row_identity(df: DataFrame, columns: list[str]) -> Column:
    """A 64-bit hash identifying a row by all ``columns``, NULL equal to NULL.

    A bit mask of which columns are NULL is hashed with the values, so rows
    differing only in where their NULLs sit hash differently.
    """
    mask = F.lit(0).cast("bigint")
    for i, c in enumerate(columns):
        mask = mask + F.when(F.col(f"`{c}`").isNull(), F.lit(1 << i)).otherwise(F.lit(0)).cast("bigint")
    return F.xxhash64(*[F.col(f"`{c}`") for c in columns], mask)


def distinct_estimate(column: Column, lg_k: int = SKETCH_LG_K) -> Column:
    """Estimated number of different non-NULL values, as bigint."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k)).cast("bigint")


def distinct_rows_per_file(stored: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per file: exact rows and an estimate of the number of different rows."""
    cols = [c for c in stored.columns if c != SOURCE_FILE]
    ident = row_identity(stored, cols)
    return stored.groupBy(SOURCE_FILE).agg(
        F.count(F.lit(1)).alias("rows"), distinct_estimate(ident, lg_k).alias("distinct_trips")
    )


def approx_distinct_trips_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TripTables(spark, tables_dir)
    out = None
    for feed in ("yellow", "green", "fhv"):
        part = distinct_rows_per_file(t.raw_trips(feed))
        out = part if out is None else out.unionByName(part)
    return out


def duration_quantiles(trips: DataFrame, pickup: str, dropoff: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per pickup zone: trips and the 50th, 90th and 99th percentile of minutes."""
    minutes = elapsed_minutes(F.col(pickup), F.col(dropoff))
    q = F.percentile_approx(minutes, [0.5, 0.9, 0.99], accuracy)
    return trips.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("trip_count"), q.alias("q")).select(
        "PULocationID", "trip_count", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def approx_trip_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duration_quantiles(TripTables(spark, tables_dir).yellow(), YELLOW.pickup, YELLOW.dropoff)


def duration_outliers(trips: DataFrame, zone: str, pickup: str, dropoff: str, k: float) -> DataFrame:
    """Trips whose ``minutes`` lie more than ``k`` times the spread of the middle half outside it, in their zone.

    The quartiles come from one mergeable summary for each zone, so a busy zone
    is summarised where its trips are and only summaries are shuffled.
    """
    timed = trips.withColumn("minutes", elapsed_minutes(F.col(pickup), F.col(dropoff)))
    quartiles = F.percentile_approx("minutes", [0.25, 0.75], QUANTILE_ACCURACY)
    q1, q3 = F.col("q")[0], F.col("q")[1]
    bounds = timed.groupBy(zone).agg(quartiles.alias("q")).select(zone, (q1 - k * (q3 - q1)).alias("low"), (q3 + k * (q3 - q1)).alias("high"))
    return timed.join(bounds, zone).where((F.col("minutes") < F.col("low")) | (F.col("minutes") > F.col("high")))


def zone_dwell_outliers(spark: SparkSession, tables_dir: str, k: float = 3.0) -> DataFrame:
    """Yellow trips of unusual duration for their pickup zone, which point to meter errors."""
    found = duration_outliers(TripTables(spark, tables_dir).yellow(), "PULocationID", YELLOW.pickup, YELLOW.dropoff, k)
    return found.select("PULocationID", "VendorID", YELLOW.pickup, YELLOW.dropoff, SOURCE_FILE, "minutes", "low", "high")


def frequent_values(df: DataFrame, key: str, share: float) -> DataFrame:
    """Values of ``key`` holding at least ``share`` of all rows, with their counts.

    The row total is a scalar subquery: Spark computes it in its own small job
    and filters the per-value counts with it, without joining anything.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("trip_count"))
    total = df.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("trip_count") >= F.lit(share) * total)


def approx_top_pickup_zones(spark: SparkSession, tables_dir: str, share: float = 0.02) -> DataFrame:
    """Pickup zones holding at least ``share`` of all yellow trips."""
    yellow = TripTables(spark, tables_dir).yellow().select("PULocationID")
    return frequent_values(yellow, "PULocationID", share)


def fare_quartiles(trips: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per file month: rows and the fare quartiles, reversals and zeros included."""
    q = F.percentile_approx("fare_amount", [0.25, 0.5, 0.75], accuracy)
    return trips.groupBy(month_of_file(F.col(SOURCE_FILE)).alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), q.alias("q")
    ).select("month", "rows", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"))


def approx_fare_percentiles_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fare_quartiles(TripTables(spark, tables_dir).yellow().select(SOURCE_FILE, "fare_amount"))


def bases_per_zone(trips: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per for-hire pickup zone: exact trips and estimated different bases."""
    base = clean_base(F.col("dispatching_base_num"))
    return (
        trips.where(F.col(FHV.pickup_zone).isNotNull())
        .groupBy(FHV.pickup_zone)
        .agg(F.count(F.lit(1)).alias("trip_count"), distinct_estimate(base, lg_k).alias("bases"))
    )


def approx_distinct_bases_per_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bases_per_zone(TripTables(spark, tables_dir).fhv())


def approx_distinct_pickup_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of different non-NULL yellow pickup zone ids."""
    yellow = TripTables(spark, tables_dir).yellow()
    return yellow.agg(distinct_estimate(F.col("PULocationID")).alias("distinct_pickups"))
