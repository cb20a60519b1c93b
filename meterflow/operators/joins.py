"""Lookup joins of trips against small dimensions such as the zone table.

No join carries a broadcast hint: Spark ships a lookup to every task when its
size in bytes is below ``spark.sql.autoBroadcastJoinThreshold``, as planned or as
measured at run time, and else shuffles both sides and splits skewed keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def lookup(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str | Column,
    dim_key: str,
    columns: dict[str, str],
    how: str = "inner",
    dim_filter: Column | None = None,
) -> DataFrame:
    """Attach dimension columns to each fact row by an equality key.

    ``columns`` maps dimension column names to the names they take in the
    result, so the same dimension can be joined twice (pickup and drop-off)
    without clashing. With ``how="inner"`` facts whose key is NULL or unknown
    drop out; with ``how="left"`` they keep NULL attributes. ``dim_filter``
    restricts the dimension before the join (for example one zone name).
    """
    key_alias = f"__key_{dim_key}_{len(fact.columns)}"
    d = dim
    if dim_filter is not None:
        d = d.where(dim_filter)
    d = d.select(F.col(dim_key).alias(key_alias), *[F.col(src).alias(dst) for src, dst in columns.items()])
    fk = F.col(fact_key) if isinstance(fact_key, str) else fact_key
    return fact.join(d, fk == d[key_alias], how).drop(key_alias)


def is_known(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    flag: str,
) -> DataFrame:
    """Add boolean ``flag``: the fact's key is not NULL and found in ``dim``.

    Facts are never dropped or repeated: the dimension side is reduced to its
    distinct keys first, so duplicate dimension keys cannot multiply rows.
    """
    key_alias = f"__known_{flag}"
    d = dim.select(F.col(dim_key).alias(key_alias)).where(F.col(key_alias).isNotNull()).distinct()
    d = d.withColumn(flag, F.lit(True))
    out = fact.join(d, F.col(fact_key) == d[key_alias], "left").drop(key_alias)
    return out.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
