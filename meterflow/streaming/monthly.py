"""Monthly trip files arriving in a landing folder, processed as streams.

The landing folder receives one monthly file after another, either as a plain
file (``green_tripdata_2019-10.csv.gz``) or as a directory of that name holding
part files, the way Spark itself writes "a file". The stream reads every file
below the folder, a bounded number per micro-batch (``maxFilesPerTrigger``) in
arrival order, and takes each row's monthly file name from its path.

Progress lives in a checkpoint folder, so a stopped stream restarts where it
left off: each file is processed once, a rerun with no new files adds nothing.

* ``incremental_master_load`` appends typed rows to a master partitioned by
  ``file_name`` through the exactly-once Parquet file sink.
* ``daily_counts_stream`` and ``zone_revenue_stream`` keep running aggregates
  in the state store (no watermark: a late row still updates its own day) and
  rewrite a small result table after every micro-batch.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterflow.feeds import FILE_NAME, SOURCE_FILE, FeedSpec
from meterflow.functions.casting import conform
from meterflow.functions.timeparts import calendar_day
from meterflow.operators.joins import lookup

#: Default number of files a micro-batch takes.
FILES_PER_BATCH = 1
#: Partition column that numbers the micro-batches of a result.
BATCH = "batch"


def file_name_pattern(spec: FeedSpec) -> str:
    """Regex matching one monthly file name of a feed inside a path."""
    return "(" + re.escape(spec.file_prefix) + r"\d{4}-\d{2}" + re.escape(spec.file_suffix) + ")"


def landing_stream(
    spark: SparkSession, landing_dir: str, spec: FeedSpec, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream of a feed's monthly files as stored, tagged with ``source_file``.

    CSV files are read with a header, every field as text (typing comes next);
    a file whose header names other columns, or in another order, fails the stream.
    Parquet files with the feed's declared schema.
    """
    path = f"{landing_dir.rstrip('/')}/*"
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    if spec.file_suffix.endswith(".parquet"):
        stream = reader.schema(spec.schema).parquet(path)
    else:
        text_schema = ", ".join(f"`{c}` string" for c in spec.columns)
        stream = reader.schema(text_schema).option("header", True).option("enforceSchema", False).option("mode", "FAILFAST").csv(path)
    name = F.regexp_extract(F.col("_metadata.file_path"), file_name_pattern(spec), 1)
    return stream.select(*[F.col(f"`{c}`") for c in spec.columns], name.alias(SOURCE_FILE))


def typed_stream(spark: SparkSession, landing_dir: str, spec: FeedSpec, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The landing stream typed by the feed spec; bad text fails the stream."""
    raw = landing_stream(spark, landing_dir, spec, files_per_batch)
    return conform(raw, spec.schema, keep=[SOURCE_FILE])


def incremental_master_load(
    spark: SparkSession,
    landing_dir: str,
    spec: FeedSpec,
    master_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Load every landed file not yet loaded into the master, then stop.

    The Parquet file sink commits each micro-batch once in its own log, so
    readers of ``master_dir`` never see a half-written batch and a restart
    after a failure neither loses nor repeats rows.
    """
    typed = typed_stream(spark, landing_dir, spec, files_per_batch)
    rows = typed.select(F.col(SOURCE_FILE).alias(FILE_NAME), *spec.columns)
    query = (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .partitionBy(FILE_NAME)
        .trigger(availableNow=True)
        .start(master_dir)
    )
    query.awaitTermination()
    return query


def read_stream_master(spark: SparkSession, master_dir: str, spec: FeedSpec) -> DataFrame:
    """Committed master rows, ``file_name`` first."""
    return spark.read.parquet(master_dir).select(FILE_NAME, *spec.columns)


def run_complete_aggregate(agg: DataFrame, out_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Run a streaming aggregate over all available input; ``latest_result`` reads what it found.

    Complete output mode hands every micro-batch the whole current result (one
    row per group). Each batch writes a partition of its own below ``out_dir``,
    so readers see the result before or after a batch, never half of it, and a
    batch replayed after a failure writes the same rows again.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/{BATCH}={batch_id}")

    query = (
        agg.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def latest_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The result after the last batch that has finished."""
    batches = spark.read.parquet(out_dir)
    return batches.where(F.col(BATCH) == batches.agg(F.max(BATCH)).first()[0]).drop(BATCH)


def daily_counts_stream(stream: DataFrame, pickup: str) -> DataFrame:
    """Trips per pickup calendar day; NULL pickups left out."""
    return (
        stream.where(F.col(pickup).isNotNull())
        .groupBy(calendar_day(F.col(pickup)).alias("day"))
        .agg(F.count(F.lit(1)).alias("trip_count"))
    )


def zone_revenue_stream(stream: DataFrame, zones: DataFrame, pickup: str, zone_key: str = "PULocationID") -> DataFrame:
    """Trips and revenue per (zone name, pickup day) over trips with a known zone.

    The zone lookup is a static, size-checked broadcast joined to each
    micro-batch; revenue is summed in whole cents.
    """
    named = lookup(stream.select(zone_key, pickup, "total_amount"), zones, zone_key, "LocationID", {"Zone": "Zone"})
    agg = named.groupBy("Zone", calendar_day(F.col(pickup)).alias("day")).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum(F.round(F.col("total_amount") * 100).cast("bigint")).alias("cents"),
    )
    return agg


def finish_zone_revenue(result: DataFrame) -> DataFrame:
    """Result table of ``zone_revenue_stream`` with revenue back in dollars."""
    return result.select("Zone", "day", "trip_count", (F.col("cents") / F.lit(100.0)).alias("total_amount"))
