import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from meterflow.feeds import BIGINT, DOUBLE, GREEN, TS
from meterflow.functions.casting import conform


def _typed(spark, values, dtype, name="x"):
    """Type made-up text values for the test with one declared column."""
    df = spark.createDataFrame([(v,) for v in values], f"{name} string")
    return [r[0] for r in conform(df, StructType([StructField(name, dtype)])).collect()]


def test_integer_text(spark):
    assert _typed(spark, ["1", "1.0", None, "-0", "2.00"], BIGINT) == [1, 1, None, 0, 2]


@pytest.mark.parametrize("bad", ["1.5", "abc", "1e400x"])
def test_integer_text_rejects(spark, bad):
    with pytest.raises(Exception, match="cannot type x as bigint"):
        _typed(spark, ["1", bad], BIGINT)


def test_double_text(spark):
    assert _typed(spark, ["0", "70", "-0", "27.15", None], DOUBLE) == [0.0, 70.0, -0.0, 27.15, None]
    assert _typed(spark, [None, None], DOUBLE) == [None, None]
    with pytest.raises(Exception, match="cannot type x as double"):
        _typed(spark, ["1", "twelve"], DOUBLE)


def test_timestamp_text(spark):
    got = _typed(spark, ["2019-10-01 00:00:00", None], TS)
    assert str(got[0]) == "2019-10-01 00:00:00" and got[1] is None
    for bad in ["2019-10-01T00:00:00", "2019-02-30 00:00:00", "yesterday"]:
        with pytest.raises(Exception, match="timestamp"):
            _typed(spark, [bad], TS)


def test_both_timestamps_parsed_in_every_row(spark):
    rows = [("2019-01-01 10:00:00", "2019-01-01 10:05:00")] * 3 + [("2019-01-02 10:00:00", "2019-01-02 10:30:00")]
    df = spark.createDataFrame(rows, "lpep_pickup_datetime string, lpep_dropoff_datetime string")
    schema = StructType([GREEN.schema["lpep_pickup_datetime"], GREEN.schema["lpep_dropoff_datetime"]])
    out = conform(df.repartition(3), schema)
    assert dict(out.dtypes) == {"lpep_pickup_datetime": "timestamp_ntz", "lpep_dropoff_datetime": "timestamp_ntz"}
    assert out.where(F.col("lpep_pickup_datetime").isNull() | F.col("lpep_dropoff_datetime").isNull()).count() == 0


def test_conform_binds_by_name_and_requires_columns(spark):
    df = spark.createDataFrame([("2.0", "3.5")], "fare_amount string, VendorID string")
    schema = StructType([GREEN.schema["VendorID"], GREEN.schema["fare_amount"]])
    with pytest.raises(Exception, match="cannot type VendorID as bigint"):
        conform(df, schema).collect()
    with pytest.raises(ValueError, match="lacks columns"):
        conform(df.drop("VendorID"), schema)


def test_typing_does_not_depend_on_ansi_mode(spark):
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        assert _typed(spark, ["2.0"], BIGINT) == [2]
        with pytest.raises(Exception, match="cannot type x as bigint"):
            _typed(spark, ["2.5"], BIGINT)
        with pytest.raises(Exception):
            _typed(spark, ["2019-13-01 00:00:00"], TS)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
