"""Table layout and maintenance: partitioned copies, staging loads, snapshot
resolution and per-year upserts.

Rewrites read the source once and write Parquet partitioned by the UTC
creation day.  Rows are rebalanced by day: small days share a task, and a day
larger than the advisory partition size is split over several tasks whatever
its keys are, so a question exported very often weighs on no single task.  The
clustered rewrite also sorts each task's rows by (day, tags), so row-group
statistics on ``tags`` can skip data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from forumlens.functions.tags import tag_pieces
from forumlens.functions.time import since, utc_year, within, year_range
from forumlens.operators.snapshots import latest_rows
from forumlens.plans.integrity import check_duplicate_keys, check_null_keys, check_tag_format
from forumlens.sources.schemas import POSTS_QUESTIONS
from forumlens.sources.sinks import assert_not_source, write_json

DAY = "creation_day"
REWRITE_SINCE = "2010-01-01 00:00:00"


def with_creation_day(df: DataFrame, ts: str = "creation_date", since_ts=REWRITE_SINCE) -> DataFrame:
    return df.where(since(ts, since_ts)).withColumn(DAY, F.to_date(F.col(ts)))


def partitioned_rewrite(questions: DataFrame, target: str, since_ts=REWRITE_SINCE,
                        ts: str = "creation_date") -> None:
    """Write rows since ``since_ts`` to ``target`` partitioned by creation day, replacing it."""
    assert_not_source(questions, target)
    rows = with_creation_day(questions, ts, since_ts)
    (rows.hint("rebalance", F.col(DAY))
         .write.mode("overwrite").partitionBy(DAY).parquet(target))


def clustered_rewrite(questions: DataFrame, target: str, since_ts=REWRITE_SINCE,
                      ts: str = "creation_date", cluster_by: str = "tags") -> None:
    """The partitioned rewrite, with rows ordered by ``cluster_by`` (nulls first) inside each day."""
    assert_not_source(questions, target)
    rows = with_creation_day(questions, ts, since_ts)
    (rows.hint("rebalance", F.col(DAY))
         .sortWithinPartitions(F.col(DAY), F.col(cluster_by).asc_nulls_first())
         .write.mode("overwrite").partitionBy(DAY).parquet(target))


def read_partitioned(spark: SparkSession, path: str, declared: StructType = POSTS_QUESTIONS) -> DataFrame:
    """A day-partitioned copy of rows with the ``declared`` columns, plus the day; a copy without rows is empty."""
    return spark.read.schema(StructType([*declared.fields, StructField(DAY, DateType())])).parquet(path)


AUDIT_SCHEMA = StructType([StructField(DAY, DateType(), True), StructField("n_rows", LongType(), True)])


def partition_audit(spark: SparkSession, path: str, column: str = DAY) -> DataFrame:
    """Every partition value of the table at ``path`` with its row count.

    Counting reads no data columns, only row counts from the Parquet footers
    of each partition folder.  A table without the partition column yields
    no rows.
    """
    df = spark.read.parquet(path)
    if column not in df.columns:
        return spark.createDataFrame([], AUDIT_SCHEMA)
    return (df.groupBy(F.col(column).cast("date").alias(DAY))
              .agg(F.count(F.lit(1)).alias("n_rows")))


# Staging load with integrity checks recorded beside the table.

CHECK_SCHEMA = StructType([StructField("check_name", StringType(), False),
                           StructField("offending", LongType(), True),
                           StructField("passed", StringType(), True)])


def partition_columns(df: DataFrame, declared: StructType = POSTS_QUESTIONS) -> list[str]:
    """Columns Spark discovered from the folder layout rather than from the files."""
    return [c for c in df.columns if c not in declared.fieldNames()]


def integrity_summary(questions: DataFrame, partitioned_by: list[str] | None = None) -> DataFrame:
    """The four integrity checks as one row each: offending count and pass flag.

    The layout check reports the number of partition columns of the source;
    the source is expected to be unpartitioned, so zero is a pass.
    """
    n_partition_columns = len(partitioned_by or [])
    parts = [
        questions.agg(F.lit("partition_columns").alias("check_name"),
                      F.lit(n_partition_columns).cast("bigint").alias("offending")),
        check_duplicate_keys(questions.select("id")).agg(F.count(F.lit(1)).alias("offending"))
            .select(F.lit("duplicate_keys").alias("check_name"), "offending"),
        check_null_keys(questions).agg(F.count(F.lit(1)).alias("offending"))
            .select(F.lit("null_keys").alias("check_name"), "offending"),
        check_tag_format(questions).select(F.lit("tag_format").alias("check_name"),
                                           F.col("questions_count").alias("offending")),
    ]
    out = reduce(DataFrame.unionByName, parts)
    return out.select("check_name", "offending",
                      F.when(F.col("offending") == 0, "yes").otherwise("no").alias("passed"))


def load_questions(spark: SparkSession, source: str, staging: str) -> DataFrame:
    """Load raw question files with the declared schema into a staging table.

    The integrity checks are written beside it (``<staging>_checks``) as
    JSON; every row is staged unchanged, whatever the checks find.  Returns
    the staging table as read back.
    """
    raw = spark.read.schema(POSTS_QUESTIONS).parquet(source)
    assert_not_source(raw, staging)
    layout = partition_columns(spark.read.parquet(source))
    write_json(integrity_summary(raw, layout).coalesce(1), staging.rstrip("/") + "_checks")
    raw.write.mode("overwrite").parquet(staging)
    return spark.read.schema(POSTS_QUESTIONS).parquet(staging)


def resolve_snapshots(questions: DataFrame, target: str, quarantine: str) -> DataFrame:
    """Write one current row per question id to ``target`` and null-id rows to ``quarantine``."""
    spark = questions.sparkSession
    assert_not_source(questions, target)
    assert_not_source(questions, quarantine)
    questions.where(F.col("id").isNull()).write.mode("overwrite").parquet(quarantine)
    latest_rows(questions).write.mode("overwrite").parquet(target)
    return spark.read.schema(questions.schema).parquet(target)


# Per-year upserts of tag totals.

UPSERT_COLUMNS = ["post_year", "tag", "total_questions", "total_answers", "total_accepted"]


def yearly_tag_totals(questions: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Tag totals per (year, tag) for whole calendar years ``first_year`` to ``last_year``."""
    lo, hi = year_range(first_year, last_year)
    rows = questions.where(within("creation_date", lo, hi))
    exploded = rows.select(utc_year("creation_date").alias("post_year"), "id", "answer_count",
                           "accepted_answer_id", F.explode(tag_pieces("tags")).alias("tag"))
    return exploded.groupBy("post_year", "tag").agg(
        F.count("id").alias("total_questions"), F.sum("answer_count").alias("total_answers"),
        F.count("accepted_answer_id").alias("total_accepted"))


def upsert_years(questions: DataFrame, table: str, first_year: int, last_year: int | None = None) -> None:
    """Replace the stored rows of the given years, leaving other years as they are.

    The table is partitioned by year and written with dynamic partition
    overwrite, so a run replaces exactly the folders of its years.  A year that
    has no rows any more is replaced by one row without counts, which
    :func:`read_upserted` leaves out.
    """
    last_year = first_year if last_year is None else last_year
    assert_not_source(questions, table)
    totals = yearly_tag_totals(questions, first_year, last_year)
    years = questions.sparkSession.range(first_year, last_year + 1).select(F.col("id").cast(totals.schema["post_year"].dataType).alias("post_year"))
    emptied = years.join(totals.select("post_year").distinct(), "post_year", "left_anti")
    (totals.unionByName(emptied, allowMissingColumns=True).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy("post_year").parquet(table))


def read_upserted(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).where("total_questions is not null").select(F.col("post_year").cast("bigint").alias("post_year"),
                                            "tag", "total_questions", "total_answers", "total_accepted")


# DuckDB reference queries.

PARTITIONED_REWRITE_SQL = """
SELECT *, CAST(creation_date AT TIME ZONE 'UTC' AS DATE) AS creation_day FROM posts_questions
WHERE creation_date >= TIMESTAMPTZ '2010-01-01 00:00:00+00'
"""

CLUSTERED_REWRITE_SQL = PARTITIONED_REWRITE_SQL

PARTITION_AUDIT_SQL = """
SELECT CAST(creation_date AT TIME ZONE 'UTC' AS DATE) AS creation_day, CAST(count(*) AS BIGINT) AS n_rows
FROM posts_questions WHERE creation_date >= TIMESTAMPTZ '2010-01-01 00:00:00+00' GROUP BY 1
"""

QUESTIONS_LOAD_SQL = "SELECT * FROM posts_questions"

YEARLY_METRICS_UPSERT_SQL = """
SELECT CAST(year(creation_date AT TIME ZONE 'UTC') AS BIGINT) AS post_year, tag,
       CAST(count(id) AS BIGINT) AS total_questions, CAST(sum(answer_count) AS BIGINT) AS total_answers,
       CAST(count(accepted_answer_id) AS BIGINT) AS total_accepted
FROM (SELECT *, unnest(string_split(tags, '|')) AS tag FROM posts_questions
      WHERE tags IS NOT NULL AND creation_date BETWEEN TIMESTAMPTZ '2008-01-01 00:00:00+00'
                                                   AND TIMESTAMPTZ '2023-12-31 23:59:59.999999+00')
GROUP BY 1, 2
"""
