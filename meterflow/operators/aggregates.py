"""Aggregation helpers shared by the trip queries.

All of them are built-in aggregates, so Spark plans a partial aggregation in
every task before the shuffle: a hot key (one zone holding a third of the
trips) reaches the reducers as one partial row per task, not as its raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_sum(column: str | Column) -> Column:
    """Exact sum of dollar amounts, as a double.

    Amounts are summed in whole cents as bigint, so the result does not depend
    on how rows are split across tasks and carries no rounding noise (a
    threshold such as ``>= 13000`` is met exactly). NULLs are skipped.
    """
    cents = F.round(_col(column) * F.lit(100)).cast("bigint")
    return (F.sum(cents) / F.lit(100.0)).cast("double")


def count_where(condition: Column) -> Column:
    """Number of rows for which ``condition`` is true (NULL counts as false)."""
    return F.count(F.when(condition, F.lit(1)))


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double, NULL when ``den`` is 0 or NULL."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def top_k_per_group(df: DataFrame, keys: list[str], order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group, ranks gapless and never shared.

    The ``rank <= k`` filter over ``row_number`` lets Spark insert a partial
    group limit before the shuffle, so each task forwards at most ``k`` rows
    per group and a hot group never lands whole in one task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)
