"""Row-level joins that stay balanced when one key owns a large share of rows.

Some checks must keep every row of the many side (each answer dated before
its question, each comment on a missing post), so that side cannot be
reduced per key before the join.  A shuffle join sends all rows of one key
to one task: a question owning a third of all answers would leave one task
with a third of the answers.

``join_splitting_hot_keys`` divides the many side by key weight.  A key is
hot when it holds more than ``share`` of the many side's rows; fewer than
``1 / share`` keys can qualify, which bounds the broadcast list.  Rows of hot keys join the one side's rows of those keys,
broadcast as well and bounded by the same count because the one side has a
single row per key, so they never pass through a shuffle and are processed
wherever they were read.  All other rows take the ordinary shuffle join, in
which no key holds more than ``share`` of the rows.  The two parts are
disjoint and together hold every row, so the result is the plain join's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot above 0.01 % of the rows, so fewer than 10,000 keys are.
DEFAULT_SHARE = 1e-4

HOT_KEY = "_hot_key"


def hot_keys(df: DataFrame, key: str, share: float = DEFAULT_SHARE) -> DataFrame:
    """Non-null values of ``key`` held by more than ``share`` of the rows.

    Fewer than ``1 / share`` values can qualify.  Counts are partial
    aggregates, so a hot key reaches the shuffle as one row per task.  The
    total is summed from the same counts (their shuffle is computed once)
    and travels as a scalar subquery, not through the driver; rows with a
    null key are left out of it, and the bound holds all the same.
    """
    if not 0 < share < 1:
        raise ValueError(f"share must lie strictly between 0 and 1, not {share!r}")
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    total = counts.agg(F.sum("_rows")).scalar()
    return counts.where(F.col("_rows") > total * F.lit(share)).select(F.col(key).alias(HOT_KEY))


def join_splitting_hot_keys(many: DataFrame, one: DataFrame, many_key: str, one_key: str,
                            how: str = "inner", share: float = DEFAULT_SHARE,
                            weigh_on: DataFrame | None = None) -> DataFrame:
    """``many.join(one, many[many_key] == one[one_key], how)``, with hot keys joined by broadcast.

    ``one`` must hold at most one row per ``one_key``.  ``how`` is one of
    ``inner``, ``left``, ``left_semi`` and ``left_anti``: joins that keep or
    drop rows of ``many`` one by one, so each part can be joined on its own.

    Keys are weighed on ``weigh_on`` (a frame with a ``many_key`` column),
    by default ``many`` itself.  When ``many`` is derived from a larger
    table, for example by collapsing copies, weighing the table's key
    column instead avoids computing ``many`` once more for the counts.  The
    choice only decides which keys take the broadcast path; the result and
    the bound on the broadcast lists are the same either way.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    weighed = many if weigh_on is None else weigh_on.select(many_key)
    hot = F.broadcast(hot_keys(weighed, many_key, share))
    many_hot = many.join(hot, many[many_key] == hot[HOT_KEY], "left_semi")
    many_cold = many.join(hot, many[many_key] == hot[HOT_KEY], "left_anti")
    one_hot = F.broadcast(one.join(hot, one[one_key] == hot[HOT_KEY], "left_semi"))
    hot_part = many_hot.join(one_hot, many_hot[many_key] == one_hot[one_key], how)
    cold_part = many_cold.join(one, many_cold[many_key] == one[one_key], how)
    return hot_part.unionByName(cold_part)
