"""Typing of text columns into a declared schema.

Monthly CSV files arrive as text. Loading binds each column by name to the
type the master table declares, and fails the job on a value that does not
fit, instead of silently turning it into NULL:

* integer columns accept whole numbers written with or without a fraction of
  zeros (``2`` and ``2.0``); ``1.5`` or ``abc`` fail;
* double columns accept digits with a fraction or exponent (``0``, ``-0``,
  ``27.15``, ``1e3``), but not ``NaN``, ``1d`` or blanks around a number;
* timestamp columns accept ``yyyy-MM-dd HH:mm:ss`` and carry no time zone;
* an empty field (NULL) stays NULL.

All checks are built-in expressions, so they stay inside whole-stage code
generation and behave the same whether or not ANSI mode is on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

#: Text layout of trip timestamps.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
#: Whole numbers, optionally followed by a zero fraction ("2", "-0", "2.0").
INTEGER_PATTERN = r"^[+-]?\d+(\.0+)?\z"
#: Whole numbers with no decimal point at all.
PLAIN_INTEGER_PATTERN = r"^[+-]?\d+\z"
#: Numeric text: digits with an optional fraction and exponent.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def _fail(column: str, kind: str, text: Column) -> Column:
    return F.raise_error(F.concat(F.lit(f"cannot type {column} as {kind}: '"), text, F.lit("'")))


def text_to_bigint(text: Column, column: str) -> Column:
    """Whole-number text to bigint; a fraction other than zero fails the job."""
    value = F.when(text.rlike(INTEGER_PATTERN), F.substring_index(text, ".", 1).try_cast("bigint"))
    return F.when(text.isNull(), F.lit(None).cast("bigint")).otherwise(F.coalesce(value, _fail(column, "bigint", text)))


def text_to_double(text: Column, column: str) -> Column:
    """Numeric text to double; non-numeric text fails the job."""
    value = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    return F.when(text.isNull(), F.lit(None).cast("double")).otherwise(F.coalesce(value, _fail(column, "double", text)))


def text_to_timestamp(text: Column, column: str, fmt: str = TIMESTAMP_FORMAT) -> Column:
    """Timestamp text to a zone-less timestamp; malformed text fails the job."""
    parsed = F.to_timestamp_ntz(text, F.lit(fmt))
    return (
        F.when(text.isNull(), F.lit(None).cast("timestamp_ntz"))
        .when(~text.rlike(TIMESTAMP_PATTERN), _fail(column, "timestamp", text))
        .otherwise(F.coalesce(parsed, _fail(column, "timestamp", text)))
    )


def typed_column(source: Column, source_type: DataType, target: DataType, name: str) -> Column:
    """Expression turning ``source`` into ``target``, failing on bad text."""
    if isinstance(source_type, StringType) and not isinstance(target, StringType):
        if isinstance(target, IntegralType):
            return text_to_bigint(source, name).cast(target)
        if isinstance(target, DoubleType):
            return text_to_double(source, name)
        if isinstance(target, (TimestampNTZType, TimestampType)):
            return text_to_timestamp(source, name).cast(target)
    if source_type == target:
        return source
    if isinstance(target, IntegralType) and not isinstance(source_type, IntegralType):
        # Doubles such as 2.0 read from drifting files: whole values only.
        return F.when(source != F.floor(source), _fail(name, "bigint", source.cast("string"))).otherwise(F.floor(source).cast(target))
    return source.cast(target)


def conform(df: DataFrame, schema: StructType, keep: list[str] | None = None) -> DataFrame:
    """Select ``schema``'s columns from ``df`` by name, typed as declared.

    Columns are bound by name, never by position, so files whose columns are
    ordered differently load correctly. A column missing from ``df`` raises.
    ``keep`` lists extra columns (such as the source file) to carry along in
    front.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in types]
    if missing:
        raise ValueError(f"input lacks columns {missing}; has {sorted(types)}")
    cols = [F.col(k) for k in (keep or [])]
    for field in schema.fields:
        expr = typed_column(F.col(f"`{field.name}`"), types[field.name], field.dataType, field.name)
        cols.append(expr.alias(field.name))
    return df.select(*cols)


def integer_text_ok(text: Column) -> Column:
    return text.rlike(INTEGER_PATTERN)


def double_text_ok(text: Column) -> Column:
    return text.rlike(NUMBER_PATTERN)


def timestamp_text_ok(text: Column, fmt: str = TIMESTAMP_FORMAT) -> Column:
    """True for ``yyyy-MM-dd HH:mm:ss`` text naming a real instant."""
    return text.rlike(TIMESTAMP_PATTERN) & F.try_to_timestamp(text, F.lit(fmt)).isNotNull()


def text_fits(text: Column, target: DataType) -> Column:
    """Strict check that non-NULL ``text`` fits ``target``; blanks fail."""
    if isinstance(target, IntegralType):
        return integer_text_ok(text)
    if isinstance(target, DoubleType):
        return double_text_ok(text)
    if isinstance(target, (TimestampNTZType, TimestampType)):
        return timestamp_text_ok(text)
    return F.lit(True)
