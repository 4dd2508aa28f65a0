"""What a changed report would alter: two results compared by key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.plans.quality import FEATURES, QUALITY_DRIVERS_AS_WRITTEN_SQL, QUALITY_DRIVERS_SQL


def changed_rows(released: DataFrame, changed: DataFrame, keys: list[str]) -> DataFrame:
    """Every key whose row was removed, added or altered from ``released`` to ``changed``.

    Both results hold the same columns and one row per key; nulls are equal to
    each other, in keys and in values.  Values of both results follow the keys,
    null where a result lacks the key.  Both are grouped by key in one shuffle.
    """
    values = [c for c in released.columns if c not in keys]
    if sorted(released.columns) != sorted(changed.columns):
        raise ValueError(f"the results differ in columns: {released.columns} and {changed.columns}")
    sides = released.select(*keys, F.struct(*values).alias("_released")).unionByName(
        changed.select(*keys, F.struct(*values).alias("_changed")), allowMissingColumns=True)
    pairs = sides.groupBy(*keys).agg(F.max("_released").alias("_released"), F.max("_changed").alias("_changed"))
    change = F.when(F.col("_changed").isNull(), "removed").when(F.col("_released").isNull(), "added").otherwise("altered")
    return pairs.where(~F.col("_released").eqNullSafe(F.col("_changed"))).select(
        *keys, change.alias("change"), *[F.col(f"_{side}")[v].alias(f"{side}_{v}") for side in ("released", "changed") for v in values])


# DuckDB reference query: the quality drivers as first written against the present ones.

_VALUES = ["total_questions", "avg_answers", "approved_rate_pct"]

REPORT_CHANGE_CHECK_SQL = f"""
WITH r AS (SELECT *, true AS here FROM ({QUALITY_DRIVERS_AS_WRITTEN_SQL})), c AS (SELECT *, true AS here FROM ({QUALITY_DRIVERS_SQL}))
SELECT {", ".join(f"coalesce(r.{k}, c.{k}) AS {k}" for k in FEATURES)},
       CASE WHEN c.here IS NULL THEN 'removed' WHEN r.here IS NULL THEN 'added' ELSE 'altered' END AS change,
       {", ".join(f"r.{v} AS released_{v}" for v in _VALUES)}, {", ".join(f"c.{v} AS changed_{v}" for v in _VALUES)}
FROM r FULL JOIN c ON {" AND ".join(f"r.{k} IS NOT DISTINCT FROM c.{k}" for k in FEATURES)}
WHERE r.here IS DISTINCT FROM c.here OR {" OR ".join(f"r.{v} IS DISTINCT FROM c.{v}" for v in _VALUES)}
"""
