"""Every exported state of a question, with the period in which it held.

Exports are kept as versions: the rows of a question with one time of last
activity.  The periods follow from the versions of all exports together, so
exports may be loaded in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlens.operators.snapshots import SNAPSHOT_ORDER
from forumlens.plans.posts import QUESTION, as_posts, resolve_repeated
from forumlens.plans.sqlparts import QUESTION_ORDER
from forumlens.session import path_kind
from forumlens.sources.sinks import assert_not_source

VALUES = ["title", "tags", "accepted_answer_id", "answer_count", "comment_count", "score", "view_count"]
_VERSION = ["id", "last_activity_date"]


def _one_row_per_version(posts: DataFrame) -> DataFrame:
    """Of rows with the same id and activity time, the one that stands for the current row of a question."""
    order = [*SNAPSHOT_ORDER, *[c for c in posts.columns if c not in SNAPSHOT_ORDER]]
    best = posts.groupBy(*_VERSION).agg(F.max(F.struct(*[c for c in order if c not in _VERSION])).alias("_best"))
    return best.select(*_VERSION, "_best.*").select(*posts.columns)


def add_export(questions: DataFrame, table: str) -> None:
    """Add the versions of an export to those stored at ``table``.

    Rows that are stored already are not stored again, so loading an export
    twice leaves the table as it was.
    """
    assert_not_source(questions, table)
    spark = questions.sparkSession
    versions = resolve_repeated(as_posts(questions, QUESTION), _one_row_per_version)
    marked = versions.withColumn("mark", F.xxhash64(*versions.columns, *[F.col(c).isNull() for c in versions.columns]))
    if path_kind(spark, f"{table}/_SUCCESS"):
        stored = spark.read.schema(marked.schema).parquet(table).select("id", "mark")
        marked = marked.join(stored, ["id", "mark"], "left_anti").select(*marked.columns)
    marked.write.mode("append").parquet(table)


def question_history(spark: SparkSession, table: str, target: str) -> DataFrame:
    """Write the history that follows from the stored versions to ``target``, replacing it, and read it back.

    A null activity time is a version of its own, before all others.  A version
    ends where the next of its question begins.
    """
    versions = resolve_repeated(spark.read.parquet(table).drop("mark"), _one_row_per_version)
    in_order = Window.partitionBy("id").orderBy(F.col("last_activity_date").asc_nulls_first())
    history = versions.select("id", F.col("last_activity_date").alias("valid_from"), F.lead("last_activity_date").over(in_order).alias("valid_to"),
                              F.lead(F.lit(True)).over(in_order).isNull().alias("is_current"), *VALUES)
    history.write.mode("overwrite").parquet(target)
    return spark.read.schema(history.schema).parquet(target)


# DuckDB reference query.
QUESTION_HISTORY_SQL = f"""
WITH versions AS (SELECT * FROM posts_questions WHERE id IS NOT NULL
                  QUALIFY row_number() OVER (PARTITION BY id, last_activity_date ORDER BY {QUESTION_ORDER}) = 1)
SELECT id, last_activity_date AS valid_from, lead(last_activity_date) OVER w AS valid_to, lead(id) OVER w IS NULL AS is_current, {", ".join(VALUES)}
FROM versions WINDOW w AS (PARTITION BY id ORDER BY last_activity_date NULLS FIRST)
"""
