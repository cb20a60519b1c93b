import pytest
from pyspark.sql import functions as F

from meterflow.functions.json_flatten import flatten
from meterflow.operators import aggregates, joins


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_broadcasts_small_dimension(spark):
    facts = spark.range(1000).select((F.col("id") % 7).alias("k"))
    dim = spark.range(5).select(F.col("id").alias("key"), F.lit("x").alias("name"))
    out = joins.lookup(facts, dim, "k", "key", {"name": "name"})
    assert "BroadcastHashJoin" in _plan(out)
    assert out.count() == sum(1 for i in range(1000) if i % 7 < 5)


def test_lookup_is_not_hinted(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        facts = spark.range(1000).select((F.col("id") % 7).alias("k"))
        dim = spark.range(5).select(F.col("id").alias("key"), F.lit("x").alias("name"))
        out = joins.lookup(facts, dim, "k", "key", {"name": "name"})
        assert "BroadcastHashJoin" not in _plan(out)
        assert out.count() == sum(1 for i in range(1000) if i % 7 < 5)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_is_known_never_multiplies_rows(spark):
    facts = spark.createDataFrame([(1,), (2,), (None,)], "k bigint")
    dim = spark.createDataFrame([(1,), (1,), (3,)], "key bigint")
    got = sorted((r.k, r.known) for r in joins.is_known(facts, dim, "k", "key", "known").collect() if r.k is not None)
    assert got == [(1, True), (2, False)]
    assert joins.is_known(facts, dim, "k", "key", "known").count() == 3


def test_money_sum_is_exact(spark):
    # made-up amounts for the test whose double sum carries rounding noise
    df = spark.createDataFrame([(0.1,), (0.2,), (167979.51,), (-0.0,), (None,)], "x double")
    assert df.agg(aggregates.money_sum("x")).first()[0] == 167979.81


def test_top_k_ranks_are_gapless(spark):
    df = spark.createDataFrame([("a", 5.0), ("a", 5.0), ("a", 1.0), ("b", 2.0)], "g string, v double")
    out = aggregates.top_k_per_group(df, ["g"], [F.desc("v")], 2).select("g", "rank", "v").collect()
    assert sorted(tuple(r) for r in out) == [("a", 1, 5.0), ("a", 2, 5.0), ("b", 1, 2.0)]


def test_flatten_nested_and_timestamps(spark):
    df = spark.createDataFrame(
        [({"Lat": 1.5, "Lon": 2.5}, "2009-06-01 10:00:00", "x")],
        "Start struct<Lat: double, Lon: double>, Trip_Pickup_DateTime string, vendor_name string",
    )
    out = flatten(df, {"trip_pickup_date_time": "yyyy-MM-dd HH:mm:ss"})
    assert out.columns == ["start__lat", "start__lon", "trip_pickup_date_time", "vendor_name"]
    assert dict(out.dtypes)["trip_pickup_date_time"] == "timestamp_ntz"


def test_flatten_rejects_colliding_names(spark):
    df = spark.createDataFrame([(1, 2)], "FareAmt int, fare_amt int")
    with pytest.raises(ValueError):
        flatten(df)
