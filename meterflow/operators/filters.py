"""Range and equality predicates on trip columns.

Each helper returns a Column so that Catalyst can push it into the Parquet
scan. A NULL operand fails every predicate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterflow.functions.timeparts import as_timestamp


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def time_half_open(column: str | Column, start: str, end: str) -> Column:
    """``start <= column < end``; bounds are ``yyyy-MM-dd[ HH:mm:ss]`` text."""
    c = _col(column)
    return (c >= as_timestamp(start)) & (c < as_timestamp(end))


def time_closed(column: str | Column, start: str, end: str) -> Column:
    """``start <= column <= end``; a date-only ``end`` means its midnight."""
    c = _col(column)
    return (c >= as_timestamp(start)) & (c <= as_timestamp(end))


def day_span(day_column: str | Column, start: str, end: str) -> Column:
    """Days that a timestamp range ``[start, end]`` touches.

    Added next to a timestamp predicate on a table partitioned by day, this
    predicate on the partition column lets Spark prune whole directories.
    """
    c = _col(day_column)
    return (c >= F.to_date(as_timestamp(start))) & (c <= F.to_date(as_timestamp(end)))


def band_open_closed(column: str | Column, low: float, high: float) -> Column:
    """``low < column <= high``: open below, closed above."""
    c = _col(column)
    return (c > F.lit(low)) & (c <= F.lit(high))


def equals(column: str | Column, value) -> Column:
    """Exact equality, with no tolerance for doubles; zero also matches ``-0.0``."""
    if isinstance(value, float) and value == 0.0:
        return is_zero(column)
    return _col(column) == F.lit(value)


def is_zero(column: str | Column) -> Column:
    """``column`` equals zero, negative zero included.

    Written as ``abs(column) = 0`` so the test runs on every row: pushed down as
    ``column = 0``, Parquet statistics and dictionaries tell ``-0.0`` from
    ``0.0`` and could skip row groups holding only negative zeros.
    """
    return F.abs(_col(column)) == F.lit(0.0)
