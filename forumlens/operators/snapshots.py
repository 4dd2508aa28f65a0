"""Resolving repeated rows of one key to the current one.

The question export repeats rows exactly and re-exports later snapshots of a
question under the same id.  The current row of an id is the one with the
greatest ``last_activity_date``, then ``score``, ``view_count`` and
``comment_count``, nulls lowest.

The choice is a ``max`` over a struct whose leading fields are those keys and
whose trailing fields are the rest of the row: a declarative aggregate that
Spark evaluates partially in every task.  An id repeated in a third of all
rows therefore still reaches the shuffle as one row per task, unlike a
``row_number`` window, which would sort all its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SNAPSHOT_ORDER = ("last_activity_date", "score", "view_count", "comment_count")


def latest_rows(df: DataFrame, key: str = "id",
                order: tuple[str, ...] = SNAPSHOT_ORDER) -> DataFrame:
    """One row per non-null ``key``: the greatest by ``order``, then by the other columns."""
    rest = [c for c in df.columns if c != key and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    best = (df.where(F.col(key).isNotNull())
              .groupBy(key)
              .agg(F.max(packed).alias("_best")))
    return best.select(key, *[F.col("_best")[c].alias(c) for c in order + tuple(rest)]).select(*df.columns)


def latest_question_fields(questions: DataFrame, fields: list[str]) -> DataFrame:
    """Current row of every question id, reduced to ``id`` and ``fields``.

    Only the ordering keys and the requested fields travel through the
    shuffle, so the wide text columns are never moved.
    """
    cols = ["id", *SNAPSHOT_ORDER, *[f for f in fields if f not in SNAPSHOT_ORDER and f != "id"]]
    return latest_rows(questions.select(*cols)).select("id", *[f for f in fields if f != "id"])


def latest_fields(rows: DataFrame, fields: list[str], key: str = "id", order: tuple[str, ...] = SNAPSHOT_ORDER) -> DataFrame:
    """``latest_rows(rows, key, order)`` reduced to ``key`` and ``fields``, without moving the other columns.

    The keys in ``order`` settle nearly every choice.  Where rows tie in them and
    differ in ``fields``, and only there, whole rows are compared.
    """
    mark = F.xxhash64(*fields, *[F.col(f).isNull() for f in fields])
    keys = [F.col(c).alias(f"_{i}") for i, c in enumerate(order)]
    tops = (rows.where(F.col(key).isNotNull()).groupBy(key)
                .agg(F.max(F.struct(*keys, mark.alias("mark"), *fields)).alias("_top"),
                     F.max(F.struct(*keys, F.bitwise_not(mark).alias("mark"))).alias("_other")))
    alike = F.col("_top.mark") == F.bitwise_not(F.col("_other.mark"))
    tied = latest_rows(rows.join(tops.where(~alike).select(key), key, "left_semi").select(*rows.columns), key, order)
    return tops.where(alike).select(key, *[F.col("_top")[f].alias(f) for f in fields]).unionByName(tied.select(key, *fields))
