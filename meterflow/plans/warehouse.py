"""Warehouse layouts of the yellow trips and the questions put to each.

Three layouts hold the same rows:

* ``external``    -- a table over the published monthly Parquet objects,
                     created or replaced without copying them;
* ``plain``       -- a managed copy of the external table;
* ``partitioned`` -- a managed copy partitioned by drop-off calendar day and
                     clustered (sorted) by vendor within each day.

Time-range questions on the partitioned layout add a predicate on the day
partition column next to the timestamp predicate, so only the touched days'
directories are listed and read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.config import fresh_database, work_dir
from meterflow.feeds import YELLOW
from meterflow.operators.filters import time_closed
from meterflow.operators.tables import (
    closed_range_on_day_table,
    create_external_table,
    read_day_partitioned,
    replace_table,
    write_day_partitioned,
)
from meterflow.plans.lake import LAKE_OBJECT, publish_verified
from meterflow.sources.catalog import TripTables

#: Wildcard over the published yellow objects of the first nine months of 2024.
DEFAULT_PATTERN = "yellow_tripdata_2024-0*"
EVERY_FILE = "*"
#: Default closed drop-off window of the layout questions.
WINDOW = ("2024-03-01 00:00:00", "2024-03-15 00:00:00")


@dataclass
class Warehouse:
    lake_dir: str
    database: str
    columns: list[str]

    @property
    def external(self) -> str:
        return f"{self.database}.yellow_tripdata_external"

    @property
    def plain(self) -> str:
        return f"{self.database}.yellow_tripdata_plain"

    @property
    def partitioned(self) -> str:
        return f"{self.database}.yellow_tripdata_partitioned"


def publish(spark: SparkSession, rows: DataFrame, root: str) -> Warehouse:
    """Publish the monthly files to the lake (verified) and open a warehouse database."""
    lake_dir = f"{root}/lake/raw"
    publish_verified(rows, lake_dir)
    db = fresh_database(spark, "warehouse", f"{root}/warehouse")
    return Warehouse(lake_dir=lake_dir, database=db, columns=list(rows.columns))


def external_table(spark: SparkSession, wh: Warehouse, pattern: str = EVERY_FILE) -> DataFrame:
    """Create or replace the external table over the objects matching ``pattern``, with the columns that the files have."""
    return create_external_table(spark, wh.external, f"{wh.lake_dir}/{LAKE_OBJECT}={pattern}")


def plain_copy(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Materialize the external table as a managed table, replacing an earlier copy."""
    return replace_table(spark.table(wh.external), wh.plain)


def partitioned_copy(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Rewrite the plain copy partitioned by drop-off day and clustered by vendor."""
    return write_day_partitioned(spark.table(wh.plain), wh.partitioned, YELLOW.dropoff, ["VendorID"])


def build(spark: SparkSession, tables_dir: str, job: str, layouts: tuple[str, ...] = ("external", "plain", "partitioned")) -> Warehouse:
    root = work_dir(spark, job)
    wh = publish(spark, TripTables(spark, tables_dir).raw_trips(YELLOW), root)
    external_table(spark, wh)
    if "plain" in layouts or "partitioned" in layouts:
        plain_copy(spark, wh)
    if "partitioned" in layouts:
        partitioned_copy(spark, wh)
    return wh


def window_rows(spark: SparkSession, wh: Warehouse, layout: str, start: str = WINDOW[0], end: str = WINDOW[1]) -> DataFrame:
    """Rows of one layout with a drop-off in the closed range ``[start, end]``."""
    if layout == "partitioned":
        return closed_range_on_day_table(spark, wh.partitioned, wh.columns, YELLOW.dropoff, start, end)
    name = wh.external if layout == "external" else wh.plain
    return spark.table(name).where(time_closed(YELLOW.dropoff, start, end))


def _same_answer(a: DataFrame, b: DataFrame, what: str) -> DataFrame:
    if a.exceptAll(b).limit(1).count() or b.exceptAll(a).limit(1).count():
        raise AssertionError(f"layouts disagree on {what}")
    return a


# --- registered questions ----------------------------------------------------------


def yellow_external_table(spark: SparkSession, tables_dir: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Rows of an external table over the published yellow files matching ``pattern``."""
    wh = build(spark, tables_dir, "yellow_external_table", layouts=())
    return external_table(spark, wh, pattern)


def yellow_managed_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The managed copy of the external yellow table, as read back."""
    wh = build(spark, tables_dir, "yellow_managed_copy", layouts=("plain",))
    return spark.table(wh.plain)


def yellow_day_partitioned_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day-partitioned, vendor-clustered copy read back with the plain schema."""
    wh = build(spark, tables_dir, "yellow_day_partitioned_copy")
    return read_day_partitioned(spark, wh.partitioned, wh.columns)


def yellow_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of the external yellow table over all monthly files."""
    db = fresh_database(spark, "warehouse", work_dir(spark, "yellow_row_count"))
    stored = create_external_table(spark, f"{db}.yellow_tripdata_external", TripTables(spark, tables_dir).path("yellow_trips"))
    return stored.agg(F.count(F.lit(1)).alias("row_count"))


def yellow_distinct_pickup_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct pickup ids, answered from the external and the managed table alike."""
    wh = build(spark, tables_dir, "yellow_distinct_pickups", layouts=("plain",))
    ext = spark.table(wh.external).select("PULocationID").distinct()
    managed = spark.table(wh.plain).select("PULocationID").distinct()
    return _same_answer(managed, ext, "distinct pickup ids")


def yellow_vendors_in_dropoff_window(
    spark: SparkSession, tables_dir: str, start: str = WINDOW[0], end: str = WINDOW[1]
) -> DataFrame:
    """Distinct vendors with a drop-off in ``[start, end]``, from the pruned and the plain table."""
    wh = build(spark, tables_dir, "yellow_vendors_window")
    part = window_rows(spark, wh, "partitioned", start, end).select("VendorID").distinct()
    plain = window_rows(spark, wh, "plain", start, end).select("VendorID").distinct()
    return _same_answer(part, plain, "vendors in the window")


def yellow_dropoff_window_count(
    spark: SparkSession, tables_dir: str, start: str = WINDOW[0], end: str = WINDOW[1]
) -> DataFrame:
    """Trips with a drop-off in ``[start, end]``, equal on the partitioned and plain tables."""
    wh = build(spark, tables_dir, "yellow_window_count")
    part = window_rows(spark, wh, "partitioned", start, end).agg(F.count(F.lit(1)).alias("trip_count"))
    plain = window_rows(spark, wh, "plain", start, end).agg(F.count(F.lit(1)).alias("trip_count"))
    return _same_answer(part, plain, "rows in the window")


def layout_answers(spark: SparkSession, wh: Warehouse, layout: str) -> DataFrame:
    """Row count, distinct pickups and vendors in the window for one layout."""
    if layout == "partitioned":
        table = read_day_partitioned(spark, wh.partitioned, wh.columns)
    else:
        table = spark.table(wh.external if layout == "external" else wh.plain)
    vendors = window_rows(spark, wh, layout).select(F.countDistinct("VendorID")).scalar()
    return table.agg(
        F.lit(layout).alias("layout"),
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("PULocationID").alias("distinct_pickups"),
        vendors.alias("vendors_window"),
    )


def yellow_warehouse_relayout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build all three layouts and answer the same questions from each.

    All three rows must agree; a disagreement raises.
    """
    wh = build(spark, tables_dir, "yellow_warehouse_relayout")
    answers = [layout_answers(spark, wh, layout) for layout in ("external", "plain", "partitioned")]
    out = answers[0].unionByName(answers[1]).unionByName(answers[2])
    rows = out.collect()
    if len({tuple(r)[1:] for r in rows}) != 1:
        raise AssertionError(f"layouts disagree: {rows}")
    return spark.createDataFrame(rows, out.schema)


YELLOW_ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM yellow_trips"
YELLOW_DISTINCT_PICKUP_LOCATIONS_SQL = "SELECT DISTINCT PULocationID FROM yellow_trips"
YELLOW_VENDORS_IN_DROPOFF_WINDOW_SQL = """
SELECT DISTINCT VendorID FROM yellow_trips
WHERE tpep_dropoff_datetime >= TIMESTAMP '2024-03-01 00:00:00' AND tpep_dropoff_datetime <= TIMESTAMP '2024-03-15 00:00:00'"""
YELLOW_DROPOFF_WINDOW_COUNT_SQL = """
SELECT count(*) AS trip_count FROM yellow_trips
WHERE tpep_dropoff_datetime >= TIMESTAMP '2024-03-01 00:00:00' AND tpep_dropoff_datetime <= TIMESTAMP '2024-03-15 00:00:00'"""
YELLOW_EXTERNAL_TABLE_SQL = "SELECT * FROM yellow_trips"
YELLOW_MANAGED_COPY_SQL = "SELECT * FROM yellow_trips"
YELLOW_DAY_PARTITIONED_COPY_SQL = "SELECT * FROM yellow_trips"
YELLOW_WAREHOUSE_RELAYOUT_SQL = """
WITH a AS (
  SELECT count(*) AS row_count, count(DISTINCT PULocationID) AS distinct_pickups,
         (SELECT count(DISTINCT VendorID) FROM yellow_trips
          WHERE tpep_dropoff_datetime BETWEEN TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-03-15 00:00:00') AS vendors_window
  FROM yellow_trips)
SELECT l.layout, a.row_count, a.distinct_pickups, a.vendors_window
FROM (VALUES ('external'), ('plain'), ('partitioned')) l(layout), a"""
