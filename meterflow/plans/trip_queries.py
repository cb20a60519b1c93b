"""Questions put to the green trips and the zone lookup.

These are the classic questions asked of a freshly loaded trips table: a
preview, the time extent, the zone list, trips in a distance band, trips of
one distance, zones earning most on a day, and one zone's pickups by tip.
Each function takes the tables folder plus the question's parameters and
returns a lazy DataFrame.

The trip table's text fields are typed on read (see ``functions.casting``),
so a malformed value fails the query instead of being skipped.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.feeds import GREEN, YELLOW
from meterflow.operators.aggregates import money_sum
from meterflow.operators.filters import band_open_closed, equals, is_zero, time_half_open
from meterflow.operators.joins import lookup
from meterflow.sources.catalog import TripTables

# DuckDB view typing the text green table the way the loaders do.
GREEN_TYPED_CTE = """green AS (
  SELECT
    CAST(CAST(VendorID AS DECIMAL(38,6)) AS BIGINT) AS VendorID,
    CAST(lpep_pickup_datetime AS TIMESTAMP) AS lpep_pickup_datetime,
    CAST(lpep_dropoff_datetime AS TIMESTAMP) AS lpep_dropoff_datetime,
    store_and_fwd_flag,
    CAST(CAST(RatecodeID AS DECIMAL(38,6)) AS BIGINT) AS RatecodeID,
    CAST(CAST(PULocationID AS DECIMAL(38,6)) AS BIGINT) AS PULocationID,
    CAST(CAST(DOLocationID AS DECIMAL(38,6)) AS BIGINT) AS DOLocationID,
    CAST(CAST(passenger_count AS DECIMAL(38,6)) AS BIGINT) AS passenger_count,
    CAST(trip_distance AS DOUBLE) AS trip_distance,
    CAST(fare_amount AS DOUBLE) AS fare_amount,
    CAST(extra AS DOUBLE) AS extra,
    CAST(mta_tax AS DOUBLE) AS mta_tax,
    CAST(tip_amount AS DOUBLE) AS tip_amount,
    CAST(tolls_amount AS DOUBLE) AS tolls_amount,
    CAST(ehail_fee AS DOUBLE) AS ehail_fee,
    CAST(improvement_surcharge AS DOUBLE) AS improvement_surcharge,
    CAST(total_amount AS DOUBLE) AS total_amount,
    CAST(CAST(payment_type AS DECIMAL(38,6)) AS BIGINT) AS payment_type,
    CAST(CAST(trip_type AS DECIMAL(38,6)) AS BIGINT) AS trip_type,
    CAST(congestion_surcharge AS DOUBLE) AS congestion_surcharge,
    source_file
  FROM green_trips
)"""

GREEN_COLUMNS_SQL = ", ".join(GREEN.columns)


def green_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All green trips typed, without the source file column."""
    return TripTables(spark, tables_dir).green().select(*GREEN.columns)


def preview(trips: DataFrame, n: int = 100) -> DataFrame:
    """Any ``n`` rows (all of them when fewer exist)."""
    return trips.limit(n)


def green_preview_100(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """Preview of any ``n`` typed green trips."""
    return preview(green_typed(spark, tables_dir), n)


def pickup_extent(trips: DataFrame, pickup: str) -> DataFrame:
    """Earliest and latest pickup; NULL pickups are ignored."""
    return trips.agg(F.min(pickup).alias("first_pickup"), F.max(pickup).alias("last_pickup"))


def green_pickup_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last green pickup over every row, out-of-month dates included."""
    return pickup_extent(TripTables(spark, tables_dir).green(), GREEN.pickup)


GREEN_PICKUP_EXTENT_SQL = f"""WITH {GREEN_TYPED_CTE}
SELECT min(lpep_pickup_datetime) AS first_pickup, max(lpep_pickup_datetime) AS last_pickup FROM green"""


def zone_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All zones exactly as stored: 'N/A' stays text, only missing values are NULL."""
    return TripTables(spark, tables_dir).zones().select("LocationID", "Borough", "Zone", "service_zone")


ZONE_LIST_SQL = "SELECT LocationID, Borough, Zone, service_zone FROM taxi_zones"


def count_in_dropoff_window_and_band(
    trips: DataFrame, dropoff: str, start: str, end: str, low: float, high: float, distance: str = "trip_distance"
) -> DataFrame:
    """Trips dropped off in ``[start, end)`` with ``low < distance <= high``."""
    cond = time_half_open(dropoff, start, end) & band_open_closed(distance, low, high)
    return trips.where(cond).agg(F.count(F.lit(1)).alias("trip_count"))


def green_short_trips_in_month(
    spark: SparkSession,
    tables_dir: str,
    start: str = "2019-10-01 00:00:00",
    end: str = "2019-11-01 00:00:00",
    low: float = 1.0,
    high: float = 3.0,
) -> DataFrame:
    """Green trips dropped off in a month with distance in ``(low, high]``."""
    trips = TripTables(spark, tables_dir).green()
    return count_in_dropoff_window_and_band(trips, GREEN.dropoff, start, end, low, high)


GREEN_SHORT_TRIPS_IN_MONTH_SQL = f"""WITH {GREEN_TYPED_CTE}
SELECT count(*) AS trip_count FROM green
WHERE lpep_dropoff_datetime >= TIMESTAMP '2019-10-01 00:00:00'
  AND lpep_dropoff_datetime < TIMESTAMP '2019-11-01 00:00:00'
  AND trip_distance > 1 AND trip_distance <= 3"""


def green_trips_of_distance(spark: SparkSession, tables_dir: str, distance: float = 515.89) -> DataFrame:
    """Every typed green trip whose distance equals ``distance`` exactly."""
    return green_typed(spark, tables_dir).where(equals("trip_distance", float(distance)))


GREEN_TRIPS_OF_DISTANCE_SQL = f"""WITH {GREEN_TYPED_CTE}
SELECT {GREEN_COLUMNS_SQL} FROM green WHERE trip_distance = 515.89"""


def zone_revenue_over_threshold(
    trips: DataFrame, zones: DataFrame, pickup: str, start: str, end: str, threshold: float, zone_key: str = "PULocationID"
) -> DataFrame:
    """Pickup zones whose revenue over ``[start, end)`` reaches ``threshold``.

    Zones join by id, so trips with a NULL or unknown id drop out; groups are
    zone names as stored, so ids sharing a name merge and a NULL name is one
    group. Sums are exact in cents, so a sum equal to the threshold is kept.
    Highest revenue first.
    """
    picked = trips.where(time_half_open(pickup, start, end)).select(zone_key, "total_amount")
    named = lookup(picked, zones, zone_key, "LocationID", {"Zone": "Zone"})
    grouped = named.groupBy("Zone").agg(money_sum("total_amount").alias("total_amount"))
    return grouped.where(F.col("total_amount") >= F.lit(float(threshold))).orderBy(F.desc_nulls_first("total_amount"))


def green_zone_revenue_on_day(
    spark: SparkSession, tables_dir: str, day: str = "2019-10-18", threshold: float = 13000.0
) -> DataFrame:
    """Green pickup zones whose revenue on ``day`` reaches ``threshold``."""
    t = TripTables(spark, tables_dir)
    next_day = (date.fromisoformat(day) + timedelta(days=1)).isoformat()
    return zone_revenue_over_threshold(t.green(), t.zones(), GREEN.pickup, day, next_day, threshold)


GREEN_ZONE_REVENUE_ON_DAY_SQL = f"""WITH {GREEN_TYPED_CTE}
SELECT z.Zone AS Zone, CAST(sum(CAST(g.total_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_amount
FROM green g JOIN taxi_zones z ON g.PULocationID = z.LocationID
WHERE g.lpep_pickup_datetime >= TIMESTAMP '2019-10-18' AND g.lpep_pickup_datetime < TIMESTAMP '2019-10-19'
GROUP BY z.Zone
HAVING sum(CAST(g.total_amount AS DECIMAL(18,2))) >= 13000
ORDER BY total_amount DESC"""


def zone_revenue_threshold_sorted(
    spark: SparkSession,
    tables_dir: str,
    start: str = "2024-03-01",
    end: str = "2024-03-02",
    threshold: float = 13000.0,
) -> DataFrame:
    """Yellow pickup zones whose revenue over ``[start, end)`` reaches ``threshold``."""
    t = TripTables(spark, tables_dir)
    return zone_revenue_over_threshold(t.yellow(), t.zones(), YELLOW.pickup, start, end, threshold)


ZONE_REVENUE_THRESHOLD_SORTED_SQL = """
SELECT z.Zone AS Zone, CAST(sum(CAST(y.total_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_amount
FROM yellow_trips y JOIN taxi_zones z ON y.PULocationID = z.LocationID
WHERE y.tpep_pickup_datetime >= TIMESTAMP '2024-03-01' AND y.tpep_pickup_datetime < TIMESTAMP '2024-03-02'
GROUP BY z.Zone
HAVING sum(CAST(y.total_amount AS DECIMAL(18,2))) >= 13000
ORDER BY total_amount DESC"""


def zone_pickups_by_tip(
    trips: DataFrame,
    zones: DataFrame,
    columns: list[str],
    pickup: str,
    start: str,
    end: str,
    zone_names: DataFrame,
) -> DataFrame:
    """Trips picked up in ``[start, end)`` in the zones named by ``zone_names``.

    ``zone_names`` is a one-column frame (``Zone``) of the wanted names, so the
    name can come from the data itself. Both zone names are attached; a trip
    whose drop-off id is unknown drops out. Ordered by tip, NULL tips first.
    """
    wanted = zone_names.select(F.col("Zone").alias("__wanted")).distinct()
    pick_dim = zones.join(wanted, zones["Zone"] == wanted["__wanted"], "left_semi")
    picked = trips.where(time_half_open(pickup, start, end))
    out = lookup(picked, pick_dim, "PULocationID", "LocationID", {"Zone": "pickup_zone"})
    out = lookup(out, zones, "DOLocationID", "LocationID", {"Zone": "dropoff_zone"})
    # Columns after the tip only break ties, so that a very common tip value
    # (say 0) can be spread over several range partitions of the sort.
    tie_breaks = [F.asc_nulls_last(c) for c in (pickup, "total_amount", "PULocationID", "DOLocationID") if c in out.columns]
    return out.select(*columns, "pickup_zone", "dropoff_zone").orderBy(F.desc_nulls_first("tip_amount"), *tie_breaks)


def green_zone_pickups_by_tip(
    spark: SparkSession,
    tables_dir: str,
    zone: str | None = None,
    zone_id_for_default: int = 74,
    start: str = "2019-10-01",
    end: str = "2019-11-01",
) -> DataFrame:
    """Green pickups of one month in one named zone, highest tip first.

    Without ``zone`` the name is that of zone ``zone_id_for_default``, taken
    from the lookup itself.
    """
    t = TripTables(spark, tables_dir)
    zones = t.zones()
    if zone is None:
        names = zones.where(F.col("LocationID") == zone_id_for_default).select("Zone")
    else:
        names = spark.createDataFrame([(zone,)], "Zone string")
    return zone_pickups_by_tip(t.green(), zones, GREEN.columns, GREEN.pickup, start, end, names)


GREEN_ZONE_PICKUPS_BY_TIP_SQL = f"""WITH {GREEN_TYPED_CTE}
SELECT g.{GREEN_COLUMNS_SQL.replace(', ', ', g.')}, pz.Zone AS pickup_zone, dz.Zone AS dropoff_zone
FROM green g
JOIN taxi_zones pz ON g.PULocationID = pz.LocationID
  AND pz.Zone = (SELECT Zone FROM taxi_zones WHERE LocationID = 74)
JOIN taxi_zones dz ON g.DOLocationID = dz.LocationID
WHERE g.lpep_pickup_datetime >= TIMESTAMP '2019-10-01' AND g.lpep_pickup_datetime < TIMESTAMP '2019-11-01'
ORDER BY g.tip_amount DESC NULLS FIRST"""


def yellow_zero_fare_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every yellow trip whose fare is exactly zero (negative zero included)."""
    yellow = TripTables(spark, tables_dir).yellow()
    return yellow.where(is_zero("fare_amount"))


YELLOW_ZERO_FARE_TRIPS_SQL = "SELECT * FROM yellow_trips WHERE fare_amount = 0"
