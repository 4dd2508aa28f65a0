"""One run of the standard analyses, each written as a CSV folder.

The integrity checks run first; defects that they find are written like the
reports and don't stop them.  An error of Spark does, so no run looks complete
that isn't.  Rows are counted while they
are written (an ``Observation`` on the write), so no result is computed
twice; reading the CSV back would miss a row whose only field is null,
which CSV stores as an empty line.
"""

from __future__ import annotations

import logging
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from forumlens.plans import integrity, profiling, quality, tags, trends
from forumlens.plans.layout import partition_columns
from forumlens.session import ensure_utc
from forumlens.sources.schemas import POSTS_QUESTIONS
from forumlens.sources.sinks import write_csv

log = logging.getLogger(__name__)

CHECKS = ("check_duplicate_keys", "check_null_keys", "check_tag_format")
REPORTS = ("length_profile", "tag_report", "tag_yoy_trend", "quality_drivers")


def _results(questions: DataFrame) -> dict[str, DataFrame]:
    return {
        "check_duplicate_keys": integrity.check_duplicate_keys(questions.select("id")),
        "check_null_keys": integrity.check_null_keys(questions),
        "check_tag_format": integrity.check_tag_format(questions),
        "length_profile": profiling.length_profile(questions),
        "tag_report": tags.tag_report(questions),
        "tag_yoy_trend": trends.tag_yoy_trend(questions),
        "quality_drivers": quality.quality_drivers(questions),
    }


def analysis_run(spark: SparkSession, questions_path: str, out_root: str) -> DataFrame:
    """Run checks and reports over the question files at ``questions_path``.

    Each result goes to ``<out_root>/<name>`` (replacing earlier output).
    Returns one row per written result: its name and row count.
    """
    ensure_utc(spark)
    raw = spark.read.parquet(questions_path)
    layout = partition_columns(raw)
    if layout:
        log.warning("question source is partitioned by %s", layout)
    questions = spark.read.schema(POSTS_QUESTIONS).parquet(questions_path)
    results = _results(questions)
    written = []
    for name in CHECKS + REPORTS:
        observation = Observation(name)
        path = f"{out_root.rstrip('/')}/{name}"
        write_csv(results[name].observe(observation, F.count(F.lit(1)).alias("n")), path)
        written.append((name, int(observation.get["n"])))
    return spark.createDataFrame(written, "report_name string, n_rows bigint")


def _analysis_run_sql() -> str:
    from forumlens.plans.integrity import CHECK_DUPLICATE_KEYS_SQL, CHECK_NULL_KEYS_SQL, CHECK_TAG_FORMAT_SQL
    from forumlens.plans.quality import QUALITY_DRIVERS_SQL
    from forumlens.plans.tags import TAG_REPORT_SQL
    from forumlens.plans.trends import TAG_YOY_TREND_SQL
    parts = {"check_duplicate_keys": CHECK_DUPLICATE_KEYS_SQL, "check_null_keys": CHECK_NULL_KEYS_SQL,
             "check_tag_format": CHECK_TAG_FORMAT_SQL, "length_profile": "SELECT 1",
             "tag_report": TAG_REPORT_SQL, "tag_yoy_trend": TAG_YOY_TREND_SQL,
             "quality_drivers": QUALITY_DRIVERS_SQL}
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS report_name, CAST(count(*) AS BIGINT) AS n_rows FROM ({sql})"
        for name, sql in parts.items())


# DuckDB reference query: rows written per result (the length profile is always one row).
ANALYSIS_RUN_SQL = _analysis_run_sql()
