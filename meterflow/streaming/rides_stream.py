"""Ride API responses arriving as a stream, normalized and appended once per page.

Each arriving response row carries ``page_number``, ``fetched_at``,
``status_code`` and ``body``. Only successful responses count; the stream
keeps the page numbers already seen in its state store and drops any later
copy, so each page's records are appended exactly once, from the first
successful response that arrived. The state holds one key per page, and the
exactly-once Parquet sink plus the checkpoint make restarts add nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterflow.plans.rides import normalize_rides
from meterflow.sources.paged_api import records_of_pages
from meterflow.streaming.monthly import BATCH

#: Schema of stored API responses.
RESPONSE_SCHEMA = "page_number bigint, fetched_at timestamp_ntz, status_code int, body string"
#: Ride columns the stream appends, after ``page_number``.
STREAM_COLUMNS = [
    "vendor_name",
    "trip_pickup_date_time",
    "trip_dropoff_date_time",
    "passenger_count",
    "trip_distance",
    "payment_type",
    "fare_amt",
    "tip_amt",
    "total_amt",
]


def response_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Stored responses landing as Parquet files below ``landing_dir``."""
    return (
        spark.readStream.schema(RESPONSE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{landing_dir.rstrip('/')}/*")
    )


def first_pages(responses: DataFrame, ok_status: int = 200) -> DataFrame:
    """``page_number`` and ``body`` of each page's first successful fetch."""
    ok = responses.where(F.col("status_code") == ok_status)
    return ok.groupBy("page_number").agg(F.min_by("body", "fetched_at").alias("body"))


def ingest_rides(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, files_per_batch: int = 1
) -> StreamingQuery:
    """Append the normalized rides of every newly arrived page, then stop.

    Responses must arrive in the order of their fetches, in any grouping. Each
    batch writes a partition of its own, without the pages that earlier batches
    hold; replayed after a failure, it replaces what it had written.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        pages = first_pages(batch)
        if batch_id:
            earlier = batch.sparkSession.read.parquet(out_dir).where(F.col(BATCH) < batch_id)
            pages = pages.join(earlier.select("page_number").distinct(), "page_number", "left_anti")
        rides = normalize_rides(records_of_pages(pages), keep=["page_number"])
        rides.select("page_number", *STREAM_COLUMNS).write.mode("overwrite").parquet(f"{out_dir}/{BATCH}={batch_id}")

    query = (
        response_stream(spark, landing_dir, files_per_batch)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir).select("page_number", *STREAM_COLUMNS)
