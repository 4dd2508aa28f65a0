"""How many different accounts ask questions, from stored daily summaries.

A summary is a sketch of a day's askers (HyperLogLog, at most about 16 KB).
Sketches of any days combine to the number of different accounts in all of
them, so no report reads the questions again.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.functions.time import since
from forumlens.sources.sinks import assert_not_source

#: Size of a sketch as a power of 2; its standard error is below 1 %.
SKETCH_SIZE = 14
SUMMARIES = "day date, version bigint, askers binary"


def daily_summaries(questions: DataFrame) -> DataFrame:
    """One sketch of the askers per UTC day with questions of known accounts."""
    known = questions.where(F.col("owner_user_id").isNotNull() & F.col("creation_date").isNotNull())
    return known.groupBy(F.to_date("creation_date").alias("day")).agg(F.hll_sketch_agg("owner_user_id", SKETCH_SIZE).alias("askers"))


def store_summaries(questions: DataFrame, table: str) -> None:
    """Write the summaries of all days to ``table``, replacing it."""
    assert_not_source(questions, table)
    daily_summaries(questions).select("day", F.lit(0).cast("bigint").alias("version"), "askers").write.mode("overwrite").parquet(table)


def refresh_days(questions: DataFrame, table: str, first: date, last: date) -> None:
    """Replace the summaries of the days from ``first`` to ``last``; all other days stay as they are.

    The new summaries are added to the table with a higher version, so a reader
    never meets a half-written day.  A day without askers now gets an empty one.
    """
    assert_not_source(questions, table)
    spark = questions.sparkSession
    version = (spark.read.schema(SUMMARIES).parquet(table).agg(F.max("version")).first()[0] or 0) + 1
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    found = daily_summaries(questions.where(since("creation_date", first) & ~since("creation_date", last + timedelta(days=1))))
    days.join(found, "day", "left").select("day", F.lit(version).cast("bigint").alias("version"), "askers").write.mode("append").parquet(table)


def read_summaries(spark: SparkSession, table: str) -> DataFrame:
    """The latest summary of every day that has askers."""
    stored = spark.read.schema(SUMMARIES).parquet(table)
    latest = stored.groupBy("day").agg(F.max(F.struct("version", "askers")).alias("latest"))
    return latest.select("day", F.col("latest.askers").alias("askers")).where(F.col("askers").isNotNull())


def _number(sketches: str) -> Column:
    """Different accounts in all the sketches of a group; 0 if there is none."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(sketches)), F.lit(0)).cast("double")


def askers_between(summaries: DataFrame, first: date, last: date) -> DataFrame:
    """One row with the number of different askers from day ``first`` to day ``last``."""
    return summaries.where(F.col("day").between(F.lit(first), F.lit(last))).agg(_number("askers").alias("askers"))


def distinct_askers(summaries: DataFrame) -> DataFrame:
    """Different askers of every month, and of that month with the 11 before it, from the first month to the last."""
    months = summaries.groupBy(F.trunc("day", "month").alias("month")).agg(F.hll_union_agg("askers").alias("askers"))
    span = summaries.agg(F.trunc(F.min("day"), "month").alias("a"), F.trunc(F.max("day"), "month").alias("b")).where(F.col("a").isNotNull())
    every = span.select(F.explode(F.sequence("a", "b", F.expr("interval 1 month"))).alias("month"))
    counted = months.select(F.explode(F.sequence(F.lit(0), F.lit(11))).alias("later"), "month", "askers").select(
        F.add_months("month", F.col("later")).alias("month"), "askers", F.when(F.col("later") == 0, F.col("askers")).alias("own"))
    return every.join(counted, "month", "left").groupBy("month").agg(_number("own").alias("askers_month"), _number("askers").alias("askers_12_months"))


# DuckDB reference query: the exact numbers.

DISTINCT_ASKERS_SQL = """
WITH asked AS (SELECT CAST(date_trunc('month', creation_date AT TIME ZONE 'UTC') AS DATE) AS m, owner_user_id AS u
               FROM posts_questions WHERE owner_user_id IS NOT NULL AND creation_date IS NOT NULL),
months AS (SELECT CAST(unnest(range(min(m), max(m) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE) AS month FROM asked)
SELECT month, CAST(count(DISTINCT CASE WHEN m = month THEN u END) AS DOUBLE) AS askers_month, CAST(count(DISTINCT u) AS DOUBLE) AS askers_12_months
FROM months LEFT JOIN asked ON m <= month AND m > month - INTERVAL 12 MONTH GROUP BY month
"""
