"""The paged ride API: load into a dataset, describe it, and query the rides.

Loading replaces the ``rides`` table of a dataset (a catalog database) on
every run, tags rows with a load id, keeps a ``_loads`` bookkeeping table and
returns a report with the rows loaded per table. Ride records are normalized
in one ``select``: snake_case names, nested ``Start``/``End`` positions
flattened with ``__``, timestamps parsed, declared types kept even for fields
that are always NULL.
"""

from __future__ import annotations

import time
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from meterflow.config import work_dir
from meterflow.functions.casting import typed_column
from meterflow.functions.json_flatten import flat_columns
from meterflow.functions.timeparts import minute_boundaries
from meterflow.operators.aggregates import count_where, money_sum
from meterflow.operators.tables import describe_database, quote
from meterflow.sources.catalog import TripTables
from meterflow.sources.paged_api import records_from_fetch_log

#: Ride record fields as the API sends them, with the types the table keeps.
RIDE_RECORD_SCHEMA = (
    "vendor_name string, Trip_Pickup_DateTime string, Trip_Dropoff_DateTime string, "
    "Passenger_Count bigint, Trip_Distance double, Rate_Code string, store_and_forward string, "
    "Payment_Type string, Fare_Amt double, surcharge double, mta_tax double, Tip_Amt double, "
    "Tolls_Amt double, Total_Amt double, Start struct<Lat: double, Lon: double>, "
    "End struct<Lat: double, Lon: double>"
)
#: Normalized columns that hold times, written as ``yyyy-MM-dd HH:mm:ss``.
RIDE_TIMESTAMPS = ["trip_pickup_date_time", "trip_dropoff_date_time"]
RIDES_TABLE = "rides"
LOADS_TABLE = "_loads"
LOAD_ID = "_load_id"


def as_text(schema: StructType) -> StructType:
    """``schema`` with every field as text, so that a value of another type is seen and not read as NULL."""
    text = lambda kind: as_text(kind) if isinstance(kind, StructType) else StringType()
    return StructType([StructField(f.name, text(f.dataType)) for f in schema.fields])


def normalize_rides(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Ride records (JSON text in ``record``) as flat typed columns.

    A missing field or JSON null is NULL; a value that does not fit its column
    fails the job. ``keep`` lists columns of ``records`` (such as
    ``page_number``) to carry in front of the ride columns.
    """
    keep = keep or []
    declared = StructType.fromDDL(RIDE_RECORD_SCHEMA)
    declared = StructType.fromDDL(RIDE_RECORD_SCHEMA)
    parsed = records.select(*keep, F.from_json("record", as_text(declared), {"mode": "FAILFAST"}).alias("r"))
    typed = []
    for path, name in flat_columns(declared):
        kind = reduce(lambda parent, part: parent[part].dataType, path, declared)
        kind = TimestampNTZType() if name in RIDE_TIMESTAMPS else kind
        typed.append(typed_column(F.col(".".join(["r", *path])), StringType(), kind, name).alias(name))
    return parsed.select(*keep, *typed)


def ride_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized rides from the stored fetch log of the ride API."""
    return normalize_rides(records_from_fetch_log(TripTables(spark, tables_dir).ride_pages()))


@dataclass
class LoadReport:
    load_id: str
    dataset: str
    rows: dict[str, int]

    def to_df(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(self.load_id, self.dataset, t, n) for t, n in self.rows.items()],
            "load_id string, dataset string, table_name string, rows_loaded bigint",
        )


def load_dataset(spark: SparkSession, rides: DataFrame, dataset: str, location: str | None = None) -> LoadReport:
    """Replace the dataset's ``rides`` table with ``rides`` and report the load.

    Creates the dataset when absent. The row count comes from an observation
    of the write itself, not from a second pass.
    """
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(dataset)}{loc}")
    load_id = f"{time.time():.6f}"
    obs = Observation(f"load_{load_id.replace('.', '_')}")
    tagged = rides.withColumn(LOAD_ID, F.lit(load_id)).observe(obs, F.count(F.lit(1)).alias("rows"))
    tagged.write.mode("overwrite").format("parquet").saveAsTable(f"{dataset}.{RIDES_TABLE}")
    loaded = int(obs.get["rows"])
    bookkeeping = spark.createDataFrame(
        [(load_id, RIDES_TABLE, loaded)], f"{LOAD_ID} string, table_name string, rows_loaded bigint"
    )
    bookkeeping.write.mode("append").format("parquet").saveAsTable(f"{dataset}.{LOADS_TABLE}")
    return LoadReport(load_id=load_id, dataset=dataset, rows={RIDES_TABLE: loaded})


def read_rides(spark: SparkSession, dataset: str, with_load_id: bool = False) -> DataFrame:
    t = spark.table(f"{dataset}.{RIDES_TABLE}")
    return t if with_load_id else t.drop(LOAD_ID)


def _fresh_dataset(spark: SparkSession, job: str) -> tuple[str, str]:
    root = work_dir(spark, job)
    name = "ny_taxi_" + root.rsplit("-", 1)[-1]
    return name, root + "/dataset"


def api_rides_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all ride records into a fresh dataset's ``rides`` table and return
    the table without its load id."""
    name, loc = _fresh_dataset(spark, "api_rides_to_table")
    load_dataset(spark, ride_records(spark, tables_dir), name, loc)
    return read_rides(spark, name)


def rest_paged_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of the paged API once, with its page number and position."""
    return records_from_fetch_log(TripTables(spark, tables_dir).ride_pages())


def rides_dataset_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tables of the rides dataset after a load, with columns, types and rows."""
    name, loc = _fresh_dataset(spark, "rides_dataset_describe")
    load_dataset(spark, ride_records(spark, tables_dir), name, loc)
    return describe_database(spark, name)


def _loaded_rides(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    name, loc = _fresh_dataset(spark, job)
    load_dataset(spark, ride_records(spark, tables_dir), name, loc)
    return read_rides(spark, name)


def mean_trip_minutes(rides: DataFrame) -> DataFrame:
    """Mean minute boundaries crossed per ride; rides with a NULL time are skipped."""
    m = minute_boundaries(F.col("trip_pickup_date_time"), F.col("trip_dropoff_date_time"))
    return rides.agg(F.avg(m).alias("mean_minutes"))


def rides_mean_trip_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mean_trip_minutes(_loaded_rides(spark, tables_dir, "rides_mean_trip_minutes"))


def by_vendor_payment(rides: DataFrame) -> DataFrame:
    """Rides, fares and tips per vendor and case-folded payment type."""
    payment = F.lower(F.trim(F.col("payment_type")))
    return rides.groupBy("vendor_name", payment.alias("payment")).agg(
        F.count(F.lit(1)).alias("ride_count"),
        money_sum("fare_amt").alias("fare_amt"),
        money_sum("tip_amt").alias("tip_amt"),
        count_where(F.col("tip_amt") > 0).alias("tipped"),
    )


def rides_by_vendor_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return by_vendor_payment(_loaded_rides(spark, tables_dir, "rides_by_vendor_payment"))


def hour_start(ts) -> F.Column:
    """The zone-less timestamp of the start of ``ts``'s hour."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def hourly_counts(rides: DataFrame) -> DataFrame:
    """Rides, passengers and revenue per pickup hour; NULL pickups left out."""
    return (
        rides.where(F.col("trip_pickup_date_time").isNotNull())
        .groupBy(hour_start(F.col("trip_pickup_date_time")).alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("rides"),
            F.sum("passenger_count").cast("bigint").alias("passengers"),
            money_sum("total_amt").alias("total_amt"),
        )
    )


def rides_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_counts(_loaded_rides(spark, tables_dir, "rides_hourly_counts"))


# DuckDB view of the rides: first successful response per page, records unnested.
RIDES_CTE = """ok AS (
  SELECT page_number, arg_min(body, fetched_at) AS body FROM ride_pages WHERE status_code = 200 GROUP BY 1
),
recs AS (
  SELECT page_number, unnest(generate_series(0, CAST(json_array_length(body) AS BIGINT) - 1)) AS position,
         unnest(from_json(body, '["json"]')) AS rec
  FROM ok
),
rides AS (
  SELECT rec->>'vendor_name' AS vendor_name,
         CAST(rec->>'Trip_Pickup_DateTime' AS TIMESTAMP) AS trip_pickup_date_time,
         CAST(rec->>'Trip_Dropoff_DateTime' AS TIMESTAMP) AS trip_dropoff_date_time,
         CAST(rec->>'Passenger_Count' AS BIGINT) AS passenger_count,
         CAST(rec->>'Trip_Distance' AS DOUBLE) AS trip_distance,
         rec->>'Rate_Code' AS rate_code,
         rec->>'store_and_forward' AS store_and_forward,
         rec->>'Payment_Type' AS payment_type,
         CAST(rec->>'Fare_Amt' AS DOUBLE) AS fare_amt,
         CAST(rec->>'surcharge' AS DOUBLE) AS surcharge,
         CAST(rec->>'mta_tax' AS DOUBLE) AS mta_tax,
         CAST(rec->>'Tip_Amt' AS DOUBLE) AS tip_amt,
         CAST(rec->>'Tolls_Amt' AS DOUBLE) AS tolls_amt,
         CAST(rec->>'Total_Amt' AS DOUBLE) AS total_amt,
         CAST(rec->'Start'->>'Lat' AS DOUBLE) AS start__lat,
         CAST(rec->'Start'->>'Lon' AS DOUBLE) AS start__lon,
         CAST(rec->'End'->>'Lat' AS DOUBLE) AS end__lat,
         CAST(rec->'End'->>'Lon' AS DOUBLE) AS end__lon
  FROM recs
)"""

API_RIDES_TO_TABLE_SQL = f"WITH {RIDES_CTE} SELECT * FROM rides"

RIDES_MEAN_TRIP_MINUTES_SQL = f"""WITH {RIDES_CTE}
SELECT avg(date_diff('minute', trip_pickup_date_time, trip_dropoff_date_time)) AS mean_minutes FROM rides"""

RIDES_BY_VENDOR_PAYMENT_SQL = f"""WITH {RIDES_CTE}
SELECT vendor_name, lower(trim(payment_type)) AS payment, count(*) AS ride_count, sum(fare_amt) AS fare_amt,
       sum(tip_amt) AS tip_amt, count(*) FILTER (WHERE tip_amt > 0) AS tipped
FROM rides GROUP BY 1, 2"""

RIDES_HOURLY_COUNTS_SQL = f"""WITH {RIDES_CTE}
SELECT date_trunc('hour', trip_pickup_date_time) AS hour_start, count(*) AS rides,
       sum(passenger_count) AS passengers, sum(total_amt) AS total_amt
FROM rides WHERE trip_pickup_date_time IS NOT NULL GROUP BY 1"""
