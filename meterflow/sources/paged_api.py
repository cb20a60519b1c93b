"""Paged JSON APIs: pages numbered from 1 with no known total.

Two ways in, with one result shape ``(page_number, position, record)``:

* ``PagedJsonDataSource`` (format ``paged_json``) fetches pages on the
  executors. It first finds a last page with a few fetches and then deals ranges
  of pages to tasks, so that their number follows the number of pages. A task
  that meets an empty page reports it, and ``read_paged_json`` keeps the pages
  before the first empty one of all, as one sequential reader would.
  A failed fetch raises and fails the task; it never ends the scan.
* ``pages_from_fetch_log`` turns a stored log of fetch responses (one row per
  attempt: page, time, status, body) into the same records with DataFrame
  operations: the first successful response of each page counts once, a page
  whose failed fetch was not followed by a success fails the job, and the scan
  ends before the first empty or absent page.

``record`` is each array element's JSON text.
"""

from __future__ import annotations

import json
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from meterflow.operators.tables import reliable_copy

RECORDS_SCHEMA = "page_number bigint, position int, record string"
#: Position of the row that stands for an empty or absent page.
END_OF_PAGES = -1
#: Pages that one task fetches.
PAGES_PER_TASK = 20


# --- executor-side fetching ------------------------------------------------------


class PageRange(InputPartition):
    """The pages from ``first`` up to, but without, ``end``."""

    def __init__(self, first: int, end: int):
        super().__init__((first, end))
        self.first = first
        self.end = end


class PageGone(Exception):
    """The API has no such page: the scan ends here."""


def fetch_page(url_template: str, page: int, timeout: float = 60.0) -> list:
    """GET one page and parse its JSON array.

    A missing page (HTTP 404, or an absent ``file://`` object) raises
    ``PageGone``; any other failure propagates and fails the task.
    """
    url = url_template.format(page=page)
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            payload = json.loads(resp.read().decode("utf-8"))
    except urllib.error.HTTPError as err:
        if err.code == 404:
            raise PageGone(page) from err
        raise
    except urllib.error.URLError as err:
        if isinstance(err.reason, FileNotFoundError):
            raise PageGone(page) from err
        raise
    if not isinstance(payload, list):
        raise ValueError(f"page {page} is not a JSON array")
    return payload


def records_of_page(url_template: str, page: int, timeout: float = 60.0) -> list:
    """The records of one page; an absent page has none."""
    try:
        return fetch_page(url_template, page, timeout)
    except PageGone:
        return []


def page_after_last(has_records: Callable[[int], bool]) -> int:
    """An empty page right after one with records, or 1 if page 1 is empty.

    Doubles the page number until a page is empty and then halves the range in
    between. No page before the first empty one can lie beyond the page found.
    """
    full, empty = 0, 1
    while has_records(empty):
        full, empty = empty, 2 * empty
    while empty - full > 1:
        middle = (full + empty) // 2
        full, empty = (middle, empty) if has_records(middle) else (full, middle)
    return empty


class PagedJsonReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.url = options["url"]
        self.task_pages = int(options.get("taskpages", PAGES_PER_TASK))
        self.timeout = float(options.get("timeout", "60"))

    def partitions(self) -> list[InputPartition]:
        end = page_after_last(lambda page: bool(records_of_page(self.url, page, self.timeout)))
        return [PageRange(first, min(end, first + self.task_pages)) for first in range(1, end, self.task_pages)] or [PageRange(1, 1)]

    def read(self, partition: PageRange) -> Iterator[tuple]:
        for page in range(partition.first, partition.end):
            records = records_of_page(self.url, page, self.timeout)
            if not records:
                yield (page, END_OF_PAGES, None)
                return
            for pos, rec in enumerate(records):
                yield (page, pos, json.dumps(rec, separators=(",", ":")))


class PagedJsonDataSource(DataSource):
    """``spark.read.format("paged_json").option("url", ".../data?page={page}")``.

    Options: ``url`` (a template with ``{page}``), ``taskPages`` (pages that one
    task fetches, default ``PAGES_PER_TASK``) and ``timeout`` in seconds.
    """

    @classmethod
    def name(cls) -> str:
        return "paged_json"

    def schema(self) -> str:
        return RECORDS_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return PagedJsonReader(dict(self.options))


def read_paged_json(spark: SparkSession, url: str, task_pages: int = PAGES_PER_TASK) -> DataFrame:
    """Read the records of a paged JSON API up to its first empty page, fetching pages in parallel.

    The responses are checkpointed, so each page is read once. Pages that the
    API adds after the read has begun are left for the next one.
    """
    spark.dataSource.register(PagedJsonDataSource)
    fetched = reliable_copy(spark.read.format("paged_json").option("url", url).option("taskPages", task_pages).load())
    end = fetched.where(F.col("position") == END_OF_PAGES).agg(F.min("page_number")).first()[0]
    return fetched if end is None else fetched.where(F.col("page_number") < end)


# --- stored fetch responses ---------------------------------------------------------


def pages_from_fetch_log(log: DataFrame, ok_status: int = 200) -> DataFrame:
    """One row per page read, with the body of its first successful fetch.

    ``log`` has ``page_number``, ``fetched_at``, ``status_code`` and ``body``.
    Pages run from 1 upward; the scan stops before the first page that is
    empty (``[]``) or absent from the log. A page before that point whose last
    failed fetch has no later success fails the job when its rows are read.
    """
    ok = F.col("status_code") == ok_status
    per_page = log.groupBy("page_number").agg(
        F.min_by(F.when(ok, F.col("body")), F.when(ok, F.col("fetched_at"))).alias("body"),
        F.max(F.when(ok, F.col("fetched_at"))).alias("last_ok"),
        F.max(F.when(~ok, F.col("fetched_at"))).alias("last_failed"),
    )
    per_page = per_page.withColumn("n_records", F.json_array_length("body"))
    failed = F.col("last_failed").isNotNull() & (F.col("last_ok").isNull() | (F.col("last_ok") < F.col("last_failed")))

    present = per_page.select(F.col("page_number").alias("p"))
    after_gap = present.select((F.col("p") + 1).alias("p")).join(present, "p", "left_anti")
    first_absent = present.sparkSession.range(1).select(F.lit(1).cast("bigint").alias("p")).join(present, "p", "left_anti")
    empties = per_page.where(F.col("n_records") == 0).select(F.col("page_number").alias("p"))
    stop = after_gap.unionByName(first_absent).unionByName(empties).select(F.min("p")).scalar()

    pages = per_page.where(F.col("page_number") < stop)
    checked_body = F.when(
        failed, F.raise_error(F.concat(F.lit("fetch of page "), F.col("page_number").cast("string"), F.lit(" failed")))
    ).otherwise(F.col("body"))
    return pages.select("page_number", checked_body.alias("body"))


def records_of_pages(pages: DataFrame) -> DataFrame:
    """Each record of each page: ``page_number``, 0-based ``position``, JSON text.

    A body that is not a whole JSON array fails the job; its records would be lost.
    """
    broken = F.raise_error(F.concat(F.lit("page "), F.col("page_number").cast("string"), F.lit(" is not a JSON array")))
    records = F.when(F.json_array_length("body").isNull(), broken).otherwise(F.from_json("body", "array<string>"))
    exploded = pages.select("page_number", F.posexplode(records).alias("position", "record"))
    return exploded.select("page_number", F.col("position").cast("int"), "record")


def records_from_fetch_log(log: DataFrame) -> DataFrame:
    return records_of_pages(pages_from_fetch_log(log))
