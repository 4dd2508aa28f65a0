"""Site activity over time and by asker."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.functions.numeric import ratio, rounded_pct
from forumlens.functions.time import YEAR_2022, relative_years, utc_month, utc_year, within
from forumlens.operators.ranking import first_k, with_rank
from forumlens.plans.sqlparts import round_pct, utc_year as sql_year, window_2022


def yearly_question_outcomes(questions: DataFrame) -> DataFrame:
    """Yearly volume, unanswered rows, mean answers and approval fraction."""
    rows = questions.where(F.col("creation_date").isNotNull())
    agg = rows.groupBy(utc_year("creation_date").alias("post_year")).agg(
        F.count("id").alias("total_questions"),
        F.count_if(F.col("answer_count") == 0).alias("unanswered"),
        F.avg("answer_count").alias("avg_answers"),
        F.count("accepted_answer_id").alias("_accepted"))
    return agg.select("post_year", "total_questions", "unanswered", "avg_answers",
                      ratio("_accepted", "total_questions").alias("approved_rate"))


def monthly_question_volume(questions: DataFrame) -> DataFrame:
    """Questions, answered rows and approved rows per calendar month."""
    rows = questions.where(F.col("creation_date").isNotNull())
    return rows.groupBy(utc_year("creation_date").alias("post_year"),
                        utc_month("creation_date").alias("post_month")).agg(
        F.count("id").alias("total_questions"),
        F.count_if(F.col("answer_count") > 0).alias("answered"),
        F.count("accepted_answer_id").alias("approved"))


# Reputation bands of askers, by lower bound.
REPUTATION_BANDS = (("1", 1), ("2-99", 2), ("100-999", 100), ("1000-9999", 1000), ("10000+", 10000))


def reputation_band(reputation: str = "reputation"):
    r = F.col(reputation)
    band = F.lit("unknown")
    for label, low in REPUTATION_BANDS:
        band = F.when(r >= low, F.lit(label)).otherwise(band)
    return F.when(r.isNull(), F.lit("unknown")).otherwise(band)


def owner_reputation_outcomes(questions: DataFrame, users: DataFrame, start=YEAR_2022[0],
                              end=YEAR_2022[1]) -> DataFrame:
    """Approval of questions by the reputation band of the asker.

    Questions are first reduced to one row per asker, so a prolific asker
    reaches the join with the users table as one row.
    """
    rows = questions.where(within("creation_date", start, end))
    per_owner = rows.groupBy("owner_user_id").agg(F.count("id").alias("n"),
                                                  F.count("accepted_answer_id").alias("a"))
    u = users.select(F.col("id").alias("uid"), "reputation")
    joined = per_owner.join(u, per_owner["owner_user_id"] == u["uid"], "left")
    agg = joined.groupBy(reputation_band().alias("band")).agg(
        F.sum("n").cast("bigint").alias("total_questions"), F.sum("a").alias("_accepted"))
    return agg.select("band", "total_questions", rounded_pct("_accepted", "total_questions").alias("approved_rate_pct"))


def top_askers(questions: DataFrame, users: DataFrame, k: int = 10, start=YEAR_2022[0],
               end=YEAR_2022[1]) -> DataFrame:
    """The k accounts with the most question rows in the window.

    Only the k winners are joined with the users table.
    """
    rows = questions.where(within("creation_date", start, end) & F.col("owner_user_id").isNotNull())
    per_owner = rows.groupBy("owner_user_id").agg(F.count(F.lit(1)).alias("n_rows"),
                                                  F.countDistinct("id").alias("distinct_questions"))
    top = first_k(per_owner, "n_rows", False, k, tie_keys=("owner_user_id",))
    ranked = with_rank(top, [F.col("n_rows").desc(), F.col("owner_user_id").asc()])
    names = users.select(F.col("id").alias("owner_user_id"), "display_name")
    return (ranked.join(names, "owner_user_id", "left")
                  .select("rank", "owner_user_id", "display_name", "n_rows", "distinct_questions"))


def questions_last_years(questions: DataFrame, as_of: date | None = None, years_back: int = 10) -> DataFrame:
    """Question rows from the as-of year back ``years_back`` calendar years."""
    return questions.where(relative_years("creation_date", as_of, years_back))


# DuckDB reference queries.

YEARLY_QUESTION_OUTCOMES_SQL = f"""
SELECT {sql_year()} AS post_year, CAST(count(id) AS BIGINT) AS total_questions,
       CAST(count(*) FILTER (WHERE answer_count = 0) AS BIGINT) AS unanswered,
       avg(answer_count) AS avg_answers,
       CASE WHEN count(id) = 0 THEN NULL ELSE CAST(count(accepted_answer_id) AS DOUBLE) / count(id) END AS approved_rate
FROM posts_questions WHERE creation_date IS NOT NULL GROUP BY 1
"""

MONTHLY_QUESTION_VOLUME_SQL = f"""
SELECT {sql_year()} AS post_year, CAST(month(creation_date AT TIME ZONE 'UTC') AS BIGINT) AS post_month,
       CAST(count(id) AS BIGINT) AS total_questions,
       CAST(count(*) FILTER (WHERE answer_count > 0) AS BIGINT) AS answered,
       CAST(count(accepted_answer_id) AS BIGINT) AS approved
FROM posts_questions WHERE creation_date IS NOT NULL GROUP BY 1, 2
"""

OWNER_REPUTATION_OUTCOMES_SQL = f"""
SELECT band, CAST(count(q.id) AS BIGINT) AS total_questions,
       {round_pct('count(q.accepted_answer_id)', 'count(q.id)')} AS approved_rate_pct
FROM (SELECT q.*, CASE WHEN u.reputation IS NULL THEN 'unknown' WHEN u.reputation >= 10000 THEN '10000+'
                       WHEN u.reputation >= 1000 THEN '1000-9999' WHEN u.reputation >= 100 THEN '100-999'
                       WHEN u.reputation >= 2 THEN '2-99' WHEN u.reputation >= 1 THEN '1' ELSE 'unknown' END AS band
      FROM posts_questions q LEFT JOIN users u ON u.id = q.owner_user_id WHERE {window_2022('q.creation_date')}) q
GROUP BY band
"""

TOP_ASKERS_SQL = f"""
WITH o AS (SELECT owner_user_id, count(*) AS n_rows, count(DISTINCT id) AS dq FROM posts_questions
           WHERE {window_2022()} AND owner_user_id IS NOT NULL GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY n_rows DESC, owner_user_id ASC) AS rank FROM o)
SELECT CAST(r.rank AS BIGINT) AS rank, r.owner_user_id, u.display_name, CAST(r.n_rows AS BIGINT) AS n_rows,
       CAST(r.dq AS BIGINT) AS distinct_questions
FROM r LEFT JOIN users u ON u.id = r.owner_user_id WHERE r.rank <= 10
"""

QUESTIONS_LAST_YEARS_SQL = """
SELECT * FROM posts_questions
WHERE creation_date BETWEEN make_timestamptz(CAST(year(current_date) AS BIGINT) - 10, 1, 1, 0, 0, 0, 'UTC')
                        AND make_timestamptz(CAST(year(current_date) AS BIGINT), 12, 31, 23, 59, 59.999999, 'UTC')
"""
