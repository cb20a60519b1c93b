"""Access to a folder of trip tables stored as Parquet.

A tables folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``:
``yellow_trips`` (typed), ``green_trips`` (every field as read text),
``fhv_trips`` (typed), ``taxi_zones`` and ``ride_pages`` (the fetch log of the
paged ride API). Trip tables keep the name of each row's monthly file in
``source_file``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.feeds import FEEDS, FHV, GREEN, SOURCE_FILE, YELLOW, FeedSpec
from meterflow.functions.casting import conform

RAW_TABLES = {"yellow": "yellow_trips", "green": "green_trips", "fhv": "fhv_trips"}


class TripTables:
    """Readers for the tables of one folder; every read is lazy."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def raw(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def raw_trips(self, feed: str | FeedSpec) -> DataFrame:
        """A feed's trips as stored (green as text)."""
        name = feed if isinstance(feed, str) else feed.name
        return self.raw(RAW_TABLES[name])

    def trips(self, feed: str | FeedSpec) -> DataFrame:
        """A feed's trips typed as its spec declares, ``source_file`` last."""
        spec = FEEDS[feed] if isinstance(feed, str) else feed
        return typed_trips(self.raw_trips(spec), spec)

    def yellow(self) -> DataFrame:
        return self.trips(YELLOW)

    def green(self) -> DataFrame:
        return self.trips(GREEN)

    def fhv(self) -> DataFrame:
        return self.trips(FHV)

    def zones(self) -> DataFrame:
        return self.raw("taxi_zones")

    def ride_pages(self) -> DataFrame:
        return self.raw("ride_pages")


def typed_trips(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Rows of monthly files typed by ``spec``, binding columns by name.

    Text fields are parsed (and fail the job when they do not fit); already
    typed fields pass through. ``source_file`` is kept as the last column.
    """
    typed = conform(df, spec.schema, keep=[SOURCE_FILE])
    return typed.select(*spec.columns, SOURCE_FILE)
