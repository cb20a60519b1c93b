"""Property checks of time and money arithmetic against plain Python."""

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterflow.functions.timeparts import minute_boundaries
from meterflow.operators.aggregates import money_sum

instants = st.datetimes(min_value=dt.datetime(1960, 1, 1), max_value=dt.datetime(2030, 12, 31))


def _boundaries(a: dt.datetime, b: dt.datetime) -> int:
    def floor(t):
        return t.replace(second=0, microsecond=0)

    return int((floor(b) - floor(a)).total_seconds() // 60)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(instants, instants), min_size=1, max_size=40))
def test_minute_boundaries_match_python(spark, pairs):
    df = spark.createDataFrame(pairs, "a timestamp_ntz, b timestamp_ntz")
    got = [r.m for r in df.select(minute_boundaries(F.col("a"), F.col("b")).alias("m")).collect()]
    assert got == [_boundaries(a, b) for a, b in pairs]


cents = st.integers(min_value=-10**9, max_value=10**9)


@settings(max_examples=25, deadline=None)
@given(st.lists(cents, min_size=1, max_size=60))
def test_money_sum_is_exact_in_cents(spark, amounts):
    values = [c / 100 for c in amounts]
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(4)
    got = df.agg(money_sum("x")).first()[0]
    assert Decimal(str(got)) == sum(Decimal(c) for c in amounts) / 100
