"""Time arithmetic and month labels as built-in column expressions.

Trip timestamps carry no time zone, so every helper here works on
``timestamp_ntz`` values without consulting the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_SQL = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_MICROS_PER_MINUTE = 60_000_000

#: A month label inside a monthly file name, e.g. ``green_tripdata_2019-10.csv.gz``.
FILE_MONTH_PATTERN = r"(\d{4}-\d{2})"


def epoch_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a zone-less timestamp."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_SQL), ts)


def minute_boundaries(start: Column, end: Column) -> Column:
    """Signed number of minute boundaries crossed from ``start`` to ``end``.

    Both ends are truncated to the minute before subtracting, so 10:00:59 to
    10:01:01 counts 1, the reverse -1, and 10:00:00 to 10:00:59 counts 0.
    """
    def minute_index(ts: Column) -> Column:
        return F.floor(epoch_micros(ts) / F.lit(_MICROS_PER_MINUTE))

    return (minute_index(end) - minute_index(start)).cast("bigint")


def elapsed_minutes(start: Column, end: Column) -> Column:
    """Elapsed time in fractional minutes, negative when ``end`` precedes ``start``."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(float(_MICROS_PER_MINUTE))


def calendar_day(ts: Column) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(ts)


def month_of_file(file_name: Column) -> Column:
    """``yyyy-MM`` label taken from a monthly file name (NULL when absent)."""
    label = F.regexp_extract(file_name, FILE_MONTH_PATTERN, 1)
    return F.when(label != "", label)


def table_month(file_month: Column) -> Column:
    """``yyyy_MM`` form of a ``yyyy-MM`` label, as used in table names."""
    return F.regexp_replace(file_month, "-", "_")


def month_label(ts: Column) -> Column:
    """``yyyy-MM`` label of a timestamp or date."""
    return F.date_format(ts, "yyyy-MM")


def month_start(file_month: Column) -> Column:
    """First instant of a ``yyyy-MM`` month, as a zone-less timestamp."""
    return F.to_timestamp_ntz(F.concat(file_month, F.lit("-01 00:00:00")), F.lit("yyyy-MM-dd HH:mm:ss"))


def next_month_start(file_month: Column) -> Column:
    """First instant of the month after a ``yyyy-MM`` month."""
    start = F.to_date(F.concat(file_month, F.lit("-01")))
    return F.to_timestamp_ntz(F.add_months(start, 1))


def as_timestamp(value: str) -> Column:
    """A literal zone-less timestamp from ``yyyy-MM-dd[ HH:mm:ss]`` text.

    A date-only value means midnight of that day.
    """
    return F.lit(value).cast("timestamp_ntz")
