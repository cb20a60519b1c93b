"""Column expressions: typing of text, time arithmetic, JSON flattening."""

from meterflow.functions.casting import conform, text_fits, typed_column
from meterflow.functions.json_flatten import flatten, snake_case
from meterflow.functions.timeparts import (
    as_timestamp,
    calendar_day,
    elapsed_minutes,
    minute_boundaries,
    month_label,
    month_of_file,
    table_month,
)

__all__ = [
    "as_timestamp",
    "calendar_day",
    "conform",
    "elapsed_minutes",
    "flatten",
    "minute_boundaries",
    "month_label",
    "month_of_file",
    "snake_case",
    "table_month",
    "text_fits",
    "typed_column",
]
