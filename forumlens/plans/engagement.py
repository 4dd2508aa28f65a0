"""How answers, comments and tags engage over time.

Answers and comments are reduced per post before they meet the questions,
and per-tag lists are bounded by the calendar years a tag spans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.functions.numeric import ratio, rounded_pct
from forumlens.functions.tags import tag_pieces
from forumlens.functions.time import YEAR_2022, utc_year, within
from forumlens.operators.snapshots import latest_question_fields
from forumlens.plans.sqlparts import round_pct, utc_year as sql_year, window_2022


def answer_score_by_tag(questions: DataFrame, answers: DataFrame, start=YEAR_2022[0],
                        end=YEAR_2022[1]) -> DataFrame:
    """Answer volume and answer scores per tag of the window's current questions.

    Answer rows of one id are copies and count once.  A question counts once
    per tag piece, like the other per-tag reports.
    """
    current = latest_question_fields(questions, ["creation_date", "tags"]).where(
        within("creation_date", start, end))
    per_answer = answers.groupBy("id").agg(F.min("parent_id").alias("parent_id"), F.max("score").alias("score"))
    per_question = per_answer.groupBy("parent_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("score").alias("s"), F.count("score").alias("c"),
        F.max("score").alias("best"))
    joined = current.join(per_question, current["id"] == per_question["parent_id"], "inner")
    exploded = joined.select(F.explode(tag_pieces("tags")).alias("tag"), "n", "s", "c", "best")
    agg = exploded.groupBy("tag").agg(F.count(F.lit(1)).alias("answered_questions"),
                                      F.sum("n").cast("bigint").alias("n_answers"),
                                      F.sum("s").alias("_s"), F.sum("c").alias("_c"),
                                      F.max("best").alias("best_answer_score"))
    return agg.select("tag", "answered_questions", "n_answers", ratio("_s", "_c").alias("avg_answer_score"),
                      "best_answer_score")


def commenter_activity_by_year(comments: DataFrame) -> DataFrame:
    """Comments per year: volume, distinct commenting accounts, anonymous comments, mean score."""
    rows = comments.where(F.col("creation_date").isNotNull())
    return rows.groupBy(utc_year("creation_date").alias("post_year")).agg(
        F.count(F.lit(1)).alias("n_comments"),
        F.countDistinct("user_id").alias("distinct_commenters"),
        F.count_if(F.col("user_id").isNull()).alias("anonymous_comments"),
        F.avg("score").alias("avg_score"))


def tag_retention(questions: DataFrame) -> DataFrame:
    """For tags first used in each year, the share used again the following year.

    A tag's years are collected as a set, at most one entry per calendar
    year of the export.
    """
    rows = questions.where(F.col("creation_date").isNotNull())
    years = rows.select(F.explode(tag_pieces("tags")).alias("tag"), utc_year("creation_date").alias("y"))
    per_tag = years.groupBy("tag").agg(F.min("y").alias("first_year"), F.collect_set("y").alias("ys"))
    kept = per_tag.select("first_year", F.array_contains("ys", F.col("first_year") + 1).alias("kept"))
    agg = kept.groupBy("first_year").agg(F.count(F.lit(1)).alias("new_tags"),
                                         F.count_if("kept").alias("used_next_year"))
    return agg.select("first_year", "new_tags", "used_next_year",
                      rounded_pct("used_next_year", "new_tags").alias("retention_pct"))


# DuckDB reference queries.

_CURRENT_SQL = """(SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_activity_date DESC NULLS LAST,
           score DESC NULLS LAST, view_count DESC NULLS LAST, comment_count DESC NULLS LAST) AS rn
    FROM posts_questions WHERE id IS NOT NULL) WHERE rn = 1)"""

ANSWER_SCORE_BY_TAG_SQL = f"""
WITH a AS (SELECT id, min(parent_id) AS parent_id, max(score) AS score FROM posts_answers GROUP BY id),
p AS (SELECT parent_id, count(*) AS n, sum(score) AS s, count(score) AS c, max(score) AS best FROM a GROUP BY 1),
j AS (SELECT c.tags, p.* FROM {_CURRENT_SQL} c JOIN p ON p.parent_id = c.id WHERE {window_2022('c.creation_date')})
SELECT tag, CAST(count(*) AS BIGINT) AS answered_questions, CAST(sum(n) AS BIGINT) AS n_answers,
       CASE WHEN sum(c) = 0 THEN NULL ELSE CAST(sum(s) AS DOUBLE) / sum(c) END AS avg_answer_score,
       max(best) AS best_answer_score
FROM (SELECT unnest(string_split(tags, '|')) AS tag, n, s, c, best FROM j WHERE tags IS NOT NULL) GROUP BY tag
"""

COMMENTER_ACTIVITY_BY_YEAR_SQL = f"""
SELECT {sql_year()} AS post_year, CAST(count(*) AS BIGINT) AS n_comments,
       CAST(count(DISTINCT user_id) AS BIGINT) AS distinct_commenters,
       CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS anonymous_comments, avg(score) AS avg_score
FROM comments WHERE creation_date IS NOT NULL GROUP BY 1
"""

TAG_RETENTION_SQL = f"""
WITH y AS (SELECT DISTINCT tag, y FROM (SELECT unnest(string_split(tags, '|')) AS tag, {sql_year()} AS y
           FROM posts_questions WHERE creation_date IS NOT NULL AND tags IS NOT NULL)),
f AS (SELECT tag, min(y) AS first_year FROM y GROUP BY tag),
k AS (SELECT f.first_year, EXISTS (SELECT 1 FROM y WHERE y.tag = f.tag AND y.y = f.first_year + 1) AS kept FROM f)
SELECT first_year, CAST(count(*) AS BIGINT) AS new_tags, CAST(count(*) FILTER (WHERE kept) AS BIGINT) AS used_next_year,
       {round_pct('count(*) FILTER (WHERE kept)', 'count(*)')} AS retention_pct
FROM k GROUP BY 1
"""
