"""Feed specifications: one per trip feed, plus the zone lookup.

A feed spec names the feed, its data columns in master-table order, its
pickup and drop-off columns, how its monthly files are named and the range of
months it is loaded for. Every loader and query takes a spec instead of
hard-coding a feed, so yellow, green and for-hire data share one code path.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
DOUBLE = DoubleType()
STRING = StringType()
TS = TimestampNTZType()

#: Column that names the monthly file a row came from, in raw trip tables.
SOURCE_FILE = "source_file"
#: The same lineage column as the master tables name it (first column).
FILE_NAME = "file_name"


def months_between(first: str, last: str) -> list[str]:
    """``yyyy-MM`` labels from ``first`` to ``last`` inclusive."""
    y, m = (int(x) for x in first.split("-"))
    out = []
    while f"{y:04d}-{m:02d}" <= last:
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


@dataclass(frozen=True)
class FeedSpec:
    name: str
    schema: StructType
    pickup: str
    dropoff: str
    file_prefix: str
    file_suffix: str
    first_month: str
    last_month: str
    pickup_zone: str
    dropoff_zone: str

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def master_schema(self) -> StructType:
        """The master table: ``file_name`` first, then the data columns."""
        return StructType([StructField(FILE_NAME, STRING, True)] + list(self.schema.fields))

    def file_name(self, month: str) -> str:
        """Monthly file name for a ``yyyy-MM`` label."""
        return f"{self.file_prefix}{month}{self.file_suffix}"

    def months(self) -> list[str]:
        """Every ``yyyy-MM`` label of the feed's load range, in order."""
        return months_between(self.first_month, self.last_month)

    def ddl(self) -> str:
        return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)


# Yellow trips, columns in file and master order.
YELLOW = FeedSpec(
    name="yellow",
    schema=_schema(
        ("VendorID", BIGINT),
        ("tpep_pickup_datetime", TS),
        ("tpep_dropoff_datetime", TS),
        ("passenger_count", BIGINT),
        ("trip_distance", DOUBLE),
        ("RatecodeID", BIGINT),
        ("store_and_fwd_flag", STRING),
        ("PULocationID", BIGINT),
        ("DOLocationID", BIGINT),
        ("payment_type", BIGINT),
        ("fare_amount", DOUBLE),
        ("extra", DOUBLE),
        ("mta_tax", DOUBLE),
        ("tip_amount", DOUBLE),
        ("tolls_amount", DOUBLE),
        ("improvement_surcharge", DOUBLE),
        ("total_amount", DOUBLE),
        ("congestion_surcharge", DOUBLE),
    ),
    pickup="tpep_pickup_datetime",
    dropoff="tpep_dropoff_datetime",
    file_prefix="yellow_tripdata_",
    file_suffix=".parquet",
    first_month="2024-01",
    last_month="2024-06",
    pickup_zone="PULocationID",
    dropoff_zone="DOLocationID",
)

# Green trips, columns in file order; green orders them unlike yellow and adds
# ehail_fee and trip_type.
GREEN = FeedSpec(
    name="green",
    schema=_schema(
        ("VendorID", BIGINT),
        ("lpep_pickup_datetime", TS),
        ("lpep_dropoff_datetime", TS),
        ("store_and_fwd_flag", STRING),
        ("RatecodeID", BIGINT),
        ("PULocationID", BIGINT),
        ("DOLocationID", BIGINT),
        ("passenger_count", BIGINT),
        ("trip_distance", DOUBLE),
        ("fare_amount", DOUBLE),
        ("extra", DOUBLE),
        ("mta_tax", DOUBLE),
        ("tip_amount", DOUBLE),
        ("tolls_amount", DOUBLE),
        ("ehail_fee", DOUBLE),
        ("improvement_surcharge", DOUBLE),
        ("total_amount", DOUBLE),
        ("payment_type", BIGINT),
        ("trip_type", BIGINT),
        ("congestion_surcharge", DOUBLE),
    ),
    pickup="lpep_pickup_datetime",
    dropoff="lpep_dropoff_datetime",
    file_prefix="green_tripdata_",
    file_suffix=".csv.gz",
    first_month="2019-01",
    last_month="2021-07",
    pickup_zone="PULocationID",
    dropoff_zone="DOLocationID",
)

# For-hire vehicle trips, columns as spelled in the files.
FHV = FeedSpec(
    name="fhv",
    schema=_schema(
        ("dispatching_base_num", STRING),
        ("pickup_datetime", TS),
        ("dropOff_datetime", TS),
        ("PUlocationID", BIGINT),
        ("DOlocationID", BIGINT),
        ("SR_Flag", BIGINT),
        ("Affiliated_base_number", STRING),
    ),
    pickup="pickup_datetime",
    dropoff="dropOff_datetime",
    file_prefix="fhv_tripdata_",
    file_suffix=".csv.gz",
    first_month="2019-01",
    last_month="2019-12",
    pickup_zone="PUlocationID",
    dropoff_zone="DOlocationID",
)

FEEDS = {spec.name: spec for spec in (YELLOW, GREEN, FHV)}

# The zone lookup: one row per zone id.
ZONES_SCHEMA = _schema(
    ("LocationID", BIGINT),
    ("Borough", STRING),
    ("Zone", STRING),
    ("service_zone", STRING),
)
