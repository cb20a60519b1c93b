"""Grouped trip reports: revenue, volume, tips, durations and zone flows.

Every report is one declarative plan: scan only the needed columns, attach
zone attributes through a bounded broadcast join, aggregate with a partial
aggregation before the one shuffle. Where a report groups by zone *names* or
*service zones*, trips are first aggregated by zone *id*, so the join runs on
a few thousand partial rows rather than on every trip.

Months come from the monthly file's name (``source_file``), not from the
timestamps: a row dated outside its file's month still belongs to that file.
Sums of dollar amounts are exact in cents (``operators.aggregates.money_sum``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.feeds import FHV, GREEN, SOURCE_FILE, YELLOW, FeedSpec
from meterflow.functions.timeparts import calendar_day, minute_boundaries, month_label, month_of_file
from meterflow.operators.aggregates import count_where, money_sum, safe_ratio, top_k_per_group
from meterflow.operators.joins import is_known, lookup
from meterflow.plans.trip_queries import GREEN_TYPED_CTE
from meterflow.sources.catalog import TripTables


def _file_month() -> Column:
    return month_of_file(F.col(SOURCE_FILE))


# --- yellow monthly figures -------------------------------------------------


def monthly_kpis(trips: DataFrame) -> DataFrame:
    """Per file month: trips, passengers, distance, revenue and mean positive fare."""
    return (
        trips.groupBy(_file_month().alias("month"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("passenger_count").cast("bigint").alias("passengers"),
            F.sum("trip_distance").alias("total_distance"),
            money_sum("total_amount").alias("total_amount"),
            F.avg(F.when(F.col("fare_amount") > 0, F.col("fare_amount"))).alias("mean_fare"),
        )
    )


def yellow_monthly_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_kpis(TripTables(spark, tables_dir).yellow())


YELLOW_MONTHLY_KPIS_SQL = """
SELECT regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) AS month,
       count(*) AS trips,
       sum(passenger_count) AS passengers,
       sum(trip_distance) AS total_distance,
       sum(total_amount) AS total_amount,
       avg(fare_amount) FILTER (WHERE fare_amount > 0) AS mean_fare
FROM yellow_trips GROUP BY 1"""


# --- trips per feed and day -------------------------------------------------


def daily_counts(trips: DataFrame, spec: FeedSpec) -> DataFrame:
    """Trips per pickup calendar day for one feed; NULL pickups left out."""
    return (
        trips.where(F.col(spec.pickup).isNotNull())
        .groupBy(calendar_day(F.col(spec.pickup)).alias("day"))
        .agg(F.count(F.lit(1)).alias("trip_count"))
        .select(F.lit(spec.name).alias("feed"), "day", "trip_count")
    )


def daily_trip_counts_by_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per feed and pickup day across yellow, green and for-hire data.

    Each feed is aggregated on its own before the union, so the union carries
    one row per feed and day.
    """
    t = TripTables(spark, tables_dir)
    out = None
    for spec in (YELLOW, GREEN, FHV):
        part = daily_counts(t.trips(spec).select(spec.pickup), spec)
        out = part if out is None else out.unionByName(part)
    return out


DAILY_TRIP_COUNTS_BY_FEED_SQL = f"""WITH {GREEN_TYPED_CTE}
SELECT 'yellow' AS feed, CAST(tpep_pickup_datetime AS DATE) AS day, count(*) AS trip_count
FROM yellow_trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'green', CAST(lpep_pickup_datetime AS DATE), count(*)
FROM green WHERE lpep_pickup_datetime IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'fhv', CAST(pickup_datetime AS DATE), count(*)
FROM fhv_trips WHERE pickup_datetime IS NOT NULL GROUP BY 2"""


# --- zone revenue -------------------------------------------------------------


def zone_revenue_by_day_of(trips: DataFrame, zones: DataFrame, pickup: str) -> DataFrame:
    """Revenue and trips per (zone name, pickup day); unknown zone ids drop out."""
    per_id = trips.groupBy("PULocationID", calendar_day(F.col(pickup)).alias("day")).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum(F.round(F.col("total_amount") * 100).cast("bigint")).alias("cents"),
    )
    named = lookup(per_id, zones, "PULocationID", "LocationID", {"Zone": "Zone"})
    return named.groupBy("Zone", "day").agg(
        F.sum("trip_count").cast("bigint").alias("trip_count"),
        (F.sum("cents") / F.lit(100.0)).alias("total_amount"),
    )


def zone_revenue_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TripTables(spark, tables_dir)
    return zone_revenue_by_day_of(t.yellow(), t.zones(), YELLOW.pickup)


ZONE_REVENUE_BY_DAY_SQL = """
SELECT z.Zone AS Zone, CAST(y.tpep_pickup_datetime AS DATE) AS day, count(*) AS trip_count,
       sum(y.total_amount) AS total_amount
FROM yellow_trips y JOIN taxi_zones z ON y.PULocationID = z.LocationID
GROUP BY 1, 2"""


def borough_revenue(trips: DataFrame, zones: DataFrame, feed: str) -> DataFrame:
    """Per (file month, pickup borough): trips, fares, tips and totals."""
    per_id = trips.groupBy(_file_month().alias("month"), "PULocationID").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum(F.round(F.col("fare_amount") * 100).cast("bigint")).alias("fare_cents"),
        F.sum(F.round(F.col("tip_amount") * 100).cast("bigint")).alias("tip_cents"),
        F.sum(F.round(F.col("total_amount") * 100).cast("bigint")).alias("total_cents"),
    )
    named = lookup(per_id, zones, "PULocationID", "LocationID", {"Borough": "Borough"})
    return named.groupBy("month", "Borough").agg(
        F.sum("trip_count").cast("bigint").alias("trip_count"),
        (F.sum("fare_cents") / F.lit(100.0)).alias("fare_amount"),
        (F.sum("tip_cents") / F.lit(100.0)).alias("tip_amount"),
        (F.sum("total_cents") / F.lit(100.0)).alias("total_amount"),
    ).select(F.lit(feed).alias("feed"), "*")


def borough_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow and green revenue per pickup borough and file month."""
    t = TripTables(spark, tables_dir)
    zones = t.zones()
    return borough_revenue(t.yellow(), zones, "yellow").unionByName(borough_revenue(t.green(), zones, "green"))


BOROUGH_MONTHLY_REVENUE_SQL = f"""WITH {GREEN_TYPED_CTE},
trips AS (
  SELECT 'yellow' AS feed, source_file, PULocationID, fare_amount, tip_amount, total_amount FROM yellow_trips
  UNION ALL
  SELECT 'green', source_file, PULocationID, fare_amount, tip_amount, total_amount FROM green
)
SELECT t.feed, regexp_extract(t.source_file, '(\\d{{4}}-\\d{{2}})', 1) AS month, z.Borough,
       count(*) AS trip_count, sum(t.fare_amount) AS fare_amount, sum(t.tip_amount) AS tip_amount,
       sum(t.total_amount) AS total_amount
FROM trips t JOIN taxi_zones z ON t.PULocationID = z.LocationID
GROUP BY 1, 2, 3"""


def tip_rates(trips: DataFrame) -> DataFrame:
    """Per (file month, payment type): trips, tipped trips, tips over fares."""
    return trips.groupBy(_file_month().alias("month"), "payment_type").agg(
        F.count(F.lit(1)).alias("trip_count"),
        count_where(F.col("tip_amount") > 0).alias("tipped_count"),
        safe_ratio(money_sum("tip_amount"), money_sum("fare_amount")).alias("tip_rate"),
    )


def tip_rate_by_payment_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tip_rates(TripTables(spark, tables_dir).yellow())


TIP_RATE_BY_PAYMENT_TYPE_SQL = """
SELECT regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) AS month, payment_type,
       count(*) AS trip_count, count(*) FILTER (WHERE tip_amount > 0) AS tipped_count,
       CASE WHEN sum(CAST(fare_amount AS DECIMAL(18,2))) <> 0
            THEN CAST(sum(CAST(tip_amount AS DECIMAL(18,2))) AS DOUBLE)
                 / CAST(sum(CAST(fare_amount AS DECIMAL(18,2))) AS DOUBLE) END AS tip_rate
FROM yellow_trips GROUP BY 1, 2"""


# --- per-zone volume and timing ----------------------------------------------


def hourly_pickups(trips: DataFrame, pickup: str) -> DataFrame:
    """Pickups per (zone id, hour of day) and their share of the zone's trips.

    The share's window runs over the aggregated rows (at most 24 per zone),
    never over raw trips.
    """
    counts = trips.groupBy("PULocationID", F.hour(pickup).alias("hour")).agg(F.count(F.lit(1)).alias("trip_count"))
    zone_total = F.sum("trip_count").over(Window.partitionBy("PULocationID"))
    return counts.withColumn("share", F.col("trip_count") / zone_total)


def hourly_pickups_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_pickups(TripTables(spark, tables_dir).yellow(), YELLOW.pickup)


HOURLY_PICKUPS_BY_ZONE_SQL = """
SELECT PULocationID, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, count(*) AS trip_count,
       count(*) / sum(count(*)) OVER (PARTITION BY PULocationID) AS share
FROM yellow_trips GROUP BY 1, 2"""


def mean_minutes_by_zone(trips: DataFrame, pickup: str, dropoff: str) -> DataFrame:
    """Trips and mean minute boundaries crossed, per pickup zone id."""
    return trips.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.avg(minute_boundaries(F.col(pickup), F.col(dropoff))).alias("mean_minutes"),
    )


def mean_minutes_by_pickup_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mean_minutes_by_zone(TripTables(spark, tables_dir).yellow(), YELLOW.pickup, YELLOW.dropoff)


MEAN_MINUTES_BY_PICKUP_ZONE_SQL = """
SELECT PULocationID, count(*) AS trip_count,
       avg(date_diff('minute', tpep_pickup_datetime, tpep_dropoff_datetime)) AS mean_minutes
FROM yellow_trips GROUP BY 1"""


def top_tipped(trips: DataFrame, pickup: str, k: int) -> DataFrame:
    """The ``k`` trips with the highest tip per pickup zone.

    Ties on tip break by higher total, then earlier pickup; rows alike in all
    three take consecutive ranks in any order.
    """
    order = [F.desc_nulls_last("tip_amount"), F.desc_nulls_last("total_amount"), F.asc_nulls_last(pickup)]
    ranked = top_k_per_group(trips.select("PULocationID", "tip_amount", "total_amount", pickup), ["PULocationID"], order, k)
    return ranked.select("PULocationID", F.col("rank").cast("int").alias("rank"), "tip_amount", "total_amount", pickup)


def top_tipped_trips_per_zone(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return top_tipped(TripTables(spark, tables_dir).yellow(), YELLOW.pickup, k)


TOP_TIPPED_TRIPS_PER_ZONE_SQL = """
SELECT PULocationID, rank, tip_amount, total_amount, tpep_pickup_datetime FROM (
  SELECT PULocationID, tip_amount, total_amount, tpep_pickup_datetime,
         CAST(row_number() OVER (PARTITION BY PULocationID
              ORDER BY tip_amount DESC, total_amount DESC, tpep_pickup_datetime ASC) AS INTEGER) AS rank
  FROM yellow_trips) WHERE rank <= 5"""


def vendor_daily(trips: DataFrame, dropoff: str) -> DataFrame:
    """Trips, distance and revenue per (vendor, drop-off day)."""
    return trips.groupBy("VendorID", calendar_day(F.col(dropoff)).alias("day")).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("trip_distance").alias("total_distance"),
        money_sum("total_amount").alias("total_amount"),
    )


def vendor_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vendor_daily(TripTables(spark, tables_dir).yellow(), YELLOW.dropoff)


VENDOR_DAILY_ACTIVITY_SQL = """
SELECT VendorID, CAST(tpep_dropoff_datetime AS DATE) AS day, count(*) AS trip_count,
       sum(trip_distance) AS total_distance, sum(total_amount) AS total_amount
FROM yellow_trips GROUP BY 1, 2"""


# --- for-hire bases and zone coverage ----------------------------------------


def clean_base(c: Column) -> Column:
    """Base licence with surrounding white space removed and letters upper-cased."""
    return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))


def base_monthly(trips: DataFrame) -> DataFrame:
    """For-hire trips, shared rides and trips affiliated elsewhere per (base, file month)."""
    base = clean_base(F.col("dispatching_base_num"))
    affiliated = clean_base(F.col("Affiliated_base_number"))
    return (
        trips.select(base.alias("base"), _file_month().alias("month"), "SR_Flag", affiliated.alias("aff"))
        .groupBy("base", "month")
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            count_where(F.col("SR_Flag") == 1).alias("shared_rides"),
            count_where(F.col("aff").isNotNull() & (F.col("aff") != F.col("base"))).alias("affiliated_elsewhere"),
        )
    )


def fhv_base_monthly_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return base_monthly(TripTables(spark, tables_dir).fhv())


FHV_BASE_MONTHLY_TRIPS_SQL = """
WITH f AS (
  SELECT upper(regexp_replace(dispatching_base_num, '^\\s+|\\s+$', '', 'g')) AS base,
         regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) AS month, SR_Flag,
         upper(regexp_replace(Affiliated_base_number, '^\\s+|\\s+$', '', 'g')) AS aff
  FROM fhv_trips)
SELECT base, month, count(*) AS trip_count, count(*) FILTER (WHERE SR_Flag = 1) AS shared_rides,
       count(*) FILTER (WHERE aff IS NOT NULL AND aff <> base) AS affiliated_elsewhere
FROM f GROUP BY 1, 2"""


def base_zone_concentration(trips: DataFrame) -> DataFrame:
    """For each (base, file month), the pickup zone with most trips and its share of the trips with a known zone.

    Trips are counted by zone before anything is ranked, so a base that
    dispatches a large part of all trips arrives as a few hundred rows.
    """
    base = clean_base(F.col("dispatching_base_num"))
    zones = trips.groupBy(base.alias("base"), _file_month().alias("month"), F.col("PUlocationID").alias("zone")).agg(F.count(F.lit(1)).alias("n"))
    known = F.when(F.col("zone").isNotNull(), F.col("n"))
    top = F.max(F.when(F.col("zone").isNotNull(), F.struct("n", (-F.col("zone")).alias("minus_zone"))))
    found = zones.groupBy("base", "month").agg(F.sum("n").alias("trip_count"), F.coalesce(F.sum(known), F.lit(0)).alias("located_trips"), top.alias("top"))
    return found.select(
        "base", "month", "trip_count", "located_trips", (-F.col("top.minus_zone")).alias("top_zone"),
        F.coalesce("top.n", F.lit(0)).cast("bigint").alias("top_zone_trips"), (F.col("top.n") / F.col("located_trips")).alias("top_zone_share"),
    )


def fhv_base_zone_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each for-hire base serves a single pickup zone, by month."""
    return base_zone_concentration(TripTables(spark, tables_dir).fhv())


FHV_BASE_ZONE_CONCENTRATION_SQL = """
WITH z AS (
  SELECT upper(regexp_replace(dispatching_base_num, '^\\s+|\\s+$', '', 'g')) AS base,
         regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) AS month, PUlocationID AS zone, count(*) AS n
  FROM fhv_trips GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY base, month ORDER BY zone IS NULL, n DESC, zone) AS place FROM z),
t AS (
  SELECT base, month, sum(n)::BIGINT AS trip_count, coalesce(sum(n) FILTER (WHERE zone IS NOT NULL), 0)::BIGINT AS located_trips,
         max(zone) FILTER (WHERE place = 1) AS top_zone,
         coalesce(max(n) FILTER (WHERE place = 1 AND zone IS NOT NULL), 0) AS top_zone_trips
  FROM r GROUP BY 1, 2)
SELECT *, CASE WHEN located_trips > 0 THEN top_zone_trips / located_trips END AS top_zone_share FROM t"""


def zone_coverage(trips: DataFrame, zones: DataFrame, spec: FeedSpec) -> DataFrame:
    """Per file month: rows and how many have known pickup and drop-off zones."""
    flagged = is_known(trips.select(SOURCE_FILE, spec.pickup_zone, spec.dropoff_zone), zones, spec.pickup_zone, "LocationID", "pu_known")
    flagged = is_known(flagged, zones, spec.dropoff_zone, "LocationID", "do_known")
    counts = flagged.groupBy(_file_month().alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        count_where(F.col("pu_known")).alias("pickup_known"),
        count_where(F.col("do_known")).alias("dropoff_known"),
    )
    return counts.withColumn("pickup_share", F.col("pickup_known") / F.col("rows"))


def fhv_zone_coverage_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TripTables(spark, tables_dir)
    return zone_coverage(t.fhv(), t.zones(), FHV)


FHV_ZONE_COVERAGE_BY_MONTH_SQL = """
SELECT regexp_extract(f.source_file, '(\\d{4}-\\d{2})', 1) AS month, count(*) AS rows,
       count(*) FILTER (WHERE f.PUlocationID IN (SELECT LocationID FROM taxi_zones)) AS pickup_known,
       count(*) FILTER (WHERE f.DOlocationID IN (SELECT LocationID FROM taxi_zones)) AS dropoff_known,
       count(*) FILTER (WHERE f.PUlocationID IN (SELECT LocationID FROM taxi_zones)) / count(*) AS pickup_share
FROM fhv_trips f GROUP BY 1"""


def cross_feed_zone_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups per zone in each feed side by side, one row per known zone.

    Each feed is reduced to one row per zone id before the joins, which then
    run on a few hundred rows per feed.
    """
    t = TripTables(spark, tables_dir)
    out = t.zones().select("LocationID", "Zone")
    for spec, name in ((YELLOW, "yellow_count"), (GREEN, "green_count"), (FHV, "fhv_count")):
        counts = (
            t.trips(spec)
            .where(F.col(spec.pickup_zone).isNotNull())
            .groupBy(F.col(spec.pickup_zone).alias("LocationID"))
            .agg(F.count(F.lit(1)).alias(name))
        )
        out = out.join(counts, "LocationID", "left")
    return out.select(
        "LocationID",
        "Zone",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("yellow_count", "green_count", "fhv_count")],
    )


CROSS_FEED_ZONE_VOLUME_SQL = f"""WITH {GREEN_TYPED_CTE}
SELECT z.LocationID, z.Zone,
  (SELECT count(*) FROM yellow_trips y WHERE y.PULocationID = z.LocationID) AS yellow_count,
  (SELECT count(*) FROM green g WHERE g.PULocationID = z.LocationID) AS green_count,
  (SELECT count(*) FROM fhv_trips f WHERE f.PUlocationID = z.LocationID) AS fhv_count
FROM taxi_zones z"""


def airport_share(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Per file month: all trips, airport pickups, their share and revenue."""
    per_id = trips.groupBy(_file_month().alias("month"), "PULocationID").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.round(F.col("total_amount") * 100).cast("bigint")).alias("cents"),
    )
    tagged = lookup(per_id, zones, "PULocationID", "LocationID", {"service_zone": "service_zone"}, how="left")
    airport = F.col("service_zone") == F.lit("Airport")
    out = tagged.groupBy("month").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(airport, F.col("n"))), F.lit(0)).cast("bigint").alias("airport_rows"),
        (F.sum(F.when(airport, F.col("cents"))) / F.lit(100.0)).alias("airport_amount"),
    )
    return out.select("month", "rows", "airport_rows", (F.col("airport_rows") / F.col("rows")).alias("airport_share"), "airport_amount")


def airport_trip_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TripTables(spark, tables_dir)
    return airport_share(t.yellow(), t.zones())


AIRPORT_TRIP_SHARE_SQL = """
WITH a AS (SELECT LocationID FROM taxi_zones WHERE service_zone = 'Airport')
SELECT regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) AS month, count(*) AS rows,
       count(*) FILTER (WHERE PULocationID IN (SELECT LocationID FROM a)) AS airport_rows,
       count(*) FILTER (WHERE PULocationID IN (SELECT LocationID FROM a)) / count(*) AS airport_share,
       sum(total_amount) FILTER (WHERE PULocationID IN (SELECT LocationID FROM a)) AS airport_amount
FROM yellow_trips GROUP BY 1"""


# --- distance bands and zone flows -------------------------------------------

#: Distance bands, open below and closed above; the first includes 0.
DISTANCE_BANDS = [("up to 1", 0.0, 1.0), ("1-3", 1.0, 3.0), ("3-7", 3.0, 7.0), ("7-10", 7.0, 10.0)]
OVER_LAST_BAND = "over 10"


def distance_band(distance: Column) -> Column:
    """Band label of a distance; NULL for negative or NULL distances."""
    expr = F.when(distance.isNull() | (distance < 0), F.lit(None).cast("string"))
    for label, _low, high in DISTANCE_BANDS:
        expr = expr.when(distance <= high, F.lit(label))
    return expr.otherwise(F.lit(OVER_LAST_BAND))


def distance_bands(trips: DataFrame, dropoff: str) -> DataFrame:
    """Trips per (drop-off month, distance band)."""
    banded = trips.select(month_label(F.col(dropoff)).alias("month"), distance_band(F.col("trip_distance")).alias("band"))
    return banded.where(F.col("band").isNotNull()).groupBy("month", "band").agg(F.count(F.lit(1)).alias("trip_count"))


def trip_distance_band_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distance_bands(TripTables(spark, tables_dir).green(), GREEN.dropoff)


TRIP_DISTANCE_BAND_COUNTS_SQL = f"""WITH {GREEN_TYPED_CTE},
b AS (
  SELECT strftime(lpep_dropoff_datetime, '%Y-%m') AS month,
         CASE WHEN trip_distance IS NULL OR trip_distance < 0 THEN NULL
              WHEN trip_distance <= 1 THEN 'up to 1' WHEN trip_distance <= 3 THEN '1-3'
              WHEN trip_distance <= 7 THEN '3-7' WHEN trip_distance <= 10 THEN '7-10'
              ELSE 'over 10' END AS band
  FROM green)
SELECT month, band, count(*) AS trip_count FROM b WHERE band IS NOT NULL GROUP BY 1, 2"""


def pair_counts(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and mean distance per (pickup id, drop-off id) with both zone names."""
    pairs = trips.groupBy("PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("trip_count"), F.avg("trip_distance").alias("mean_distance")
    )
    named = lookup(pairs, zones, "PULocationID", "LocationID", {"Zone": "pickup_zone"})
    named = lookup(named, zones, "DOLocationID", "LocationID", {"Zone": "dropoff_zone"})
    return named.select("PULocationID", "DOLocationID", "pickup_zone", "dropoff_zone", "trip_count", "mean_distance")


def zone_pair_trip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TripTables(spark, tables_dir)
    return pair_counts(t.yellow(), t.zones())


ZONE_PAIR_TRIP_COUNTS_SQL = """
SELECT y.PULocationID, y.DOLocationID, pz.Zone AS pickup_zone, dz.Zone AS dropoff_zone,
       count(*) AS trip_count, avg(y.trip_distance) AS mean_distance
FROM yellow_trips y
JOIN taxi_zones pz ON y.PULocationID = pz.LocationID
JOIN taxi_zones dz ON y.DOLocationID = dz.LocationID
GROUP BY 1, 2, 3, 4"""


def service_zone_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue between pickup and drop-off service zones."""
    pairs = trips.groupBy("PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.round(F.col("total_amount") * 100).cast("bigint")).alias("cents")
    )
    named = lookup(pairs, zones, "PULocationID", "LocationID", {"service_zone": "pickup_service_zone"})
    named = lookup(named, zones, "DOLocationID", "LocationID", {"service_zone": "dropoff_service_zone"})
    return named.groupBy("pickup_service_zone", "dropoff_service_zone").agg(
        F.sum("n").cast("bigint").alias("trip_count"), (F.sum("cents") / F.lit(100.0)).alias("total_amount")
    )


def service_zone_trip_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TripTables(spark, tables_dir)
    return service_zone_flows(t.yellow(), t.zones())


SERVICE_ZONE_TRIP_FLOWS_SQL = """
SELECT pz.service_zone AS pickup_service_zone, dz.service_zone AS dropoff_service_zone,
       count(*) AS trip_count, sum(y.total_amount) AS total_amount
FROM yellow_trips y
JOIN taxi_zones pz ON y.PULocationID = pz.LocationID
JOIN taxi_zones dz ON y.DOLocationID = dz.LocationID
GROUP BY 1, 2"""


# --- speed by hour of day -----------------------------------------------------------


def hourly_speed(trips: DataFrame, pickup: str, dropoff: str) -> DataFrame:
    """Per pickup hour of day: trips with a positive duration and distance, and their speed.

    ``mean_mph`` is total distance over total driving hours (a trip-weighted
    mean would let a few very short trips dominate).
    """
    seconds = F.timestamp_diff("SECOND", F.col(pickup), F.col(dropoff))
    moving = trips.where((seconds > 0) & (F.col("trip_distance") > 0))
    out = moving.groupBy(F.hour(pickup).alias("hour")).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("trip_distance").alias("total_distance"),
        (F.sum(seconds) / F.lit(3600.0)).alias("total_hours"),
    )
    return out.withColumn("mean_mph", F.col("total_distance") / F.col("total_hours"))


def hourly_speed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow trip speed by pickup hour of day, over trips that moved."""
    return hourly_speed(TripTables(spark, tables_dir).yellow(), YELLOW.pickup, YELLOW.dropoff)


HOURLY_SPEED_PROFILE_SQL = """
WITH m AS (
  SELECT hour(tpep_pickup_datetime) AS hour, trip_distance,
         date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) AS s
  FROM yellow_trips)
SELECT CAST(hour AS INTEGER) AS hour, count(*) AS trip_count, sum(trip_distance) AS total_distance,
       sum(s) / 3600.0 AS total_hours, sum(trip_distance) / (sum(s) / 3600.0) AS mean_mph
FROM m WHERE s > 0 AND trip_distance > 0 GROUP BY 1"""
