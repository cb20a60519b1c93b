"""Normalization of JSON records into flat, typed columns.

Records loaded from an API keep their nesting in Spark as structs. Tables want
flat snake_case columns: ``Trip_Pickup_DateTime`` becomes
``trip_pickup_date_time`` and the nested ``Start.Lat`` becomes ``start__lat``.
The renaming is decided once from the schema on the driver; the data itself is
reshaped by a single ``select`` of built-in expressions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Separator between a parent object's name and a nested field's name.
NESTING_SEPARATOR = "__"


def snake_case(name: str) -> str:
    """``Trip_Pickup_DateTime`` -> ``trip_pickup_date_time``; ``Fare_Amt`` -> ``fare_amt``."""
    s = re.sub(r"([A-Z]+)([A-Z][a-z])", r"\1_\2", name)
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", s)
    s = re.sub(r"[^0-9A-Za-z]+", "_", s)
    s = re.sub(r"_+", "_", s).strip("_").lower()
    if s and s[0].isdigit():
        s = "_" + s
    return s


def flat_columns(schema: StructType, prefix: tuple[str, ...] = ()) -> list[tuple[tuple[str, ...], str]]:
    """Paths of all leaf fields with their flattened snake_case names."""
    out: list[tuple[tuple[str, ...], str]] = []
    for field in schema.fields:
        path = prefix + (field.name,)
        if isinstance(field.dataType, StructType):
            out.extend(flat_columns(field.dataType, path))
        else:
            out.append((path, NESTING_SEPARATOR.join(snake_case(p) for p in path)))
    return out


def _path_col(path: tuple[str, ...]) -> Column:
    return F.col(".".join(f"`{p}`" for p in path))


def flatten(df: DataFrame, timestamp_fields: dict[str, str] | None = None) -> DataFrame:
    """Flatten nested structs with ``__`` and snake_case every name.

    ``timestamp_fields`` maps flattened names to a text format; those columns
    are parsed into zone-less timestamps (NULL or unparsable text gives NULL).
    """
    timestamp_fields = timestamp_fields or {}
    cols = []
    seen: set[str] = set()
    for path, name in flat_columns(df.schema):
        if name in seen:
            raise ValueError(f"two fields flatten to the same name {name!r}")
        seen.add(name)
        col = _path_col(path)
        if name in timestamp_fields:
            col = F.try_to_timestamp(col.cast("string"), F.lit(timestamp_fields[name])).cast("timestamp_ntz")
        cols.append(col.alias(name))
    return df.select(*cols)
