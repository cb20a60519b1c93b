import json
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from meterflow.functions.json_flatten import snake_case
from meterflow.plans import rides
from meterflow.sources import paged_api
from table_folders import tables
from oracle import assert_matches_sql


@pytest.mark.parametrize(
    "func, sql",
    [
        (rides.api_rides_to_table, rides.API_RIDES_TO_TABLE_SQL),
        (rides.rides_mean_trip_minutes, rides.RIDES_MEAN_TRIP_MINUTES_SQL),
        (rides.rides_by_vendor_payment, rides.RIDES_BY_VENDOR_PAYMENT_SQL),
        (rides.rides_hourly_counts, rides.RIDES_HOURLY_COUNTS_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_sql(spark, func, sql, sf):
    assert_matches_sql(func(spark, tables(sf)), tables(sf), sql)


def test_snake_case_names():
    assert snake_case("Trip_Pickup_DateTime") == "trip_pickup_date_time"
    assert snake_case("Fare_Amt") == "fare_amt"
    assert snake_case("vendor_name") == "vendor_name"
    assert snake_case("store_and_forward") == "store_and_forward"
    assert snake_case("PULocationID") == "pu_location_id"


def test_paged_scan_equals_log_records(spark):
    got = rides.rest_paged_scan(spark, tables("sf0.01")).collect()
    con = duckdb.connect()
    log = con.sql(f"SELECT page_number, arg_min(body, fetched_at) FROM read_parquet('{tables('sf0.01')}/ride_pages.parquet') WHERE status_code = 200 GROUP BY 1").fetchall()
    want = {(p, i): rec for p, body in log for i, rec in enumerate(json.loads(body))}
    assert {(r.page_number, r.position): json.loads(r.record) for r in got} == want


def _log(spark, rows):
    return spark.createDataFrame(rows, "page_number bigint, fetched_at string, status_code int, body string").withColumn(
        "fetched_at", F.col("fetched_at").cast("timestamp_ntz")
    )


def test_fetch_log_rules(spark):
    # made-up fetch log for the test
    rows = [
        (1, "2025-01-01 00:00:00", 503, None),
        (1, "2025-01-01 00:00:05", 200, '[{"a":1},{"a":2}]'),
        (1, "2025-01-01 00:00:09", 200, '[{"a":1},{"a":2}]'),
        (2, "2025-01-01 00:01:00", 200, '[{"a":3}]'),
        (3, "2025-01-01 00:02:00", 200, "[]"),
        (4, "2025-01-01 00:03:00", 200, '[{"a":9}]'),
    ]
    got = sorted((r.page_number, r.position, json.loads(r.record)["a"]) for r in paged_api.records_from_fetch_log(_log(spark, rows)).collect())
    assert got == [(1, 0, 1), (1, 1, 2), (2, 0, 3)]
    gap = [r for r in rows if r[0] != 2]
    got = paged_api.records_from_fetch_log(_log(spark, gap)).collect()
    assert sorted(r.page_number for r in got) == [1, 1]
    empty_first = [(1, "2025-01-01 00:00:00", 200, "[]"), (2, "2025-01-01 00:00:01", 200, '[{"a":1}]')]
    assert paged_api.records_from_fetch_log(_log(spark, empty_first)).count() == 0


def test_fetch_log_failed_page_fails(spark):
    # made-up fetch log for the test
    rows = [(1, "2025-01-01 00:00:00", 200, '[{"a":1}]'), (2, "2025-01-01 00:01:00", 500, None), (3, "2025-01-01 00:02:00", 200, '[{"a":1}]')]
    with pytest.raises(Exception, match="fetch of page 2 failed"):
        paged_api.records_from_fetch_log(_log(spark, rows)).collect()


def _write_pages(folder, pages):
    for i, page in enumerate(pages, start=1):
        with open(os.path.join(folder, f"page-{i}.json"), "w") as fh:
            json.dump(page, fh)


@pytest.mark.parametrize("task_pages", [1, 3])
def test_paged_json_source_reads_all_pages(spark, scratch, task_pages):
    # made-up pages for the test: three full pages, a short last page, then an empty page
    pages = [[{"p": p, "i": i, "Start": {"Lat": 1.5}} for i in range(4)] for p in range(1, 4)] + [[{"p": 4, "i": 0}]] + [[]]
    _write_pages(scratch, pages)
    url = "file://" + scratch + "/page-{page}.json"
    got = paged_api.read_paged_json(spark, url, task_pages).collect()
    assert sorted((r.page_number, r.position) for r in got) == [(p, i) for p in range(1, 4) for i in range(4)] + [(4, 0)]
    assert all(json.loads(r.record)["p"] == r.page_number for r in got)


def test_number_of_tasks_follows_the_pages(scratch):
    """Also where pages after an empty one hold records: none before it is left out."""
    for pages in (0, 1, 5, 64, 65, 200):
        asked = []
        assert paged_api.page_after_last(lambda page: asked.append(page) or page <= pages) == pages + 1
        assert len(asked) <= 2 * (pages + 1).bit_length()
    for gap in range(1, 40):
        assert paged_api.page_after_last(lambda page: page != gap and page <= 30) >= min(gap, 31)
    _write_pages(scratch, [[{"a": 1}]] * 45)
    reader = paged_api.PagedJsonReader({"url": "file://" + scratch + "/page-{page}.json"})
    assert [(p.first, p.end) for p in reader.partitions()] == [(1, 21), (21, 41), (41, 46)]


def test_paged_json_source_stops_without_empty_page_and_on_empty_first(spark, scratch):
    _write_pages(scratch, [[{"a": 1}], [{"a": 2}]])
    url = "file://" + scratch + "/page-{page}.json"
    assert paged_api.read_paged_json(spark, url, 2).count() == 2
    other = os.path.join(scratch, "empty")
    os.makedirs(other)
    _write_pages(other, [[]])
    assert paged_api.read_paged_json(spark, "file://" + other + "/page-{page}.json", 2).count() == 0


def test_paged_json_source_fails_on_bad_page(spark, scratch):
    _write_pages(scratch, [[{"a": 1}], [{"a": 2}]])
    with open(os.path.join(scratch, "page-2.json"), "w") as fh:
        fh.write("{not json")  # deliberately corrupted page for the test
    with pytest.raises(Exception):
        paged_api.read_paged_json(spark, "file://" + scratch + "/page-{page}.json", 2).collect()


def test_describe_lists_rides_columns(spark):
    got = rides.rides_dataset_describe(spark, tables("sf0.01")).where("table_name = 'rides'").collect()
    types = {r.column_name: r.data_type for r in got}
    assert types["trip_pickup_date_time"] == "timestamp_ntz" and types["rate_code"] == "string" and "_load_id" in types
    assert len({r.row_count for r in got}) == 1


def test_second_load_replaces_rides(spark, scratch):
    name = "rides_reload_check"
    recs = rides.ride_records(spark, tables("sf0.01"))
    first = rides.load_dataset(spark, recs, name, os.path.join(scratch, "ds"))
    second = rides.load_dataset(spark, recs, name, os.path.join(scratch, "ds"))
    table = rides.read_rides(spark, name, with_load_id=True)
    assert first.rows == second.rows and table.count() == second.rows["rides"]
    assert {r[0] for r in table.select("_load_id").distinct().collect()} == {second.load_id}
    assert spark.table(f"{name}._loads").count() == 2
    spark.sql(f"DROP DATABASE {name} CASCADE")
