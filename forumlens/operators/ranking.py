"""Ordered lists: top-k, bottom-k and explicit ranks.

``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: every task
keeps its own k best rows and only those are merged, so a list costs one pass
over its input and no full sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def order_by_metric(metric: str, ascending: bool, tie_keys: tuple[str, ...] = ("tag",)) -> list[Column]:
    """Metric order with Spark's null placement (first ascending, last descending), ties by keys."""
    first = F.col(metric).asc_nulls_first() if ascending else F.col(metric).desc_nulls_last()
    return [first, *[F.col(k).asc_nulls_first() for k in tie_keys]]


def first_k(df: DataFrame, metric: str, ascending: bool, k: int,
            tie_keys: tuple[str, ...] = ("tag",)) -> DataFrame:
    return df.orderBy(*order_by_metric(metric, ascending, tie_keys)).limit(k)


def with_rank(df: DataFrame, order: list[Column], name: str = "rank",
              partition: list[str] | None = None) -> DataFrame:
    """Add a 1-based row number in ``order`` (within ``partition`` when given)."""
    spec = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(spec).cast("bigint"))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    name: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group with their rank.

    A filter on ``row_number`` lets Spark insert a ``WindowGroupLimit`` that
    trims every group to k rows before the shuffle.
    """
    ranked = with_rank(df, order, name=name, partition=group)
    return ranked.where(F.col(name) <= k)
