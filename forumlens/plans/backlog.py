"""Questions waiting for a first answer, day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlens.plans.posts import current_questions
from forumlens.plans.sqlparts import CURRENT_QUESTIONS


def open_questions_daily(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Questions opened, closed by their first answer, and open at the end of every UTC day from the first to the last event.

    An answer dated before its question closes it when it is asked.  Answers are
    reduced to the first per question, and events to one row per day; the running
    sum then reads no more rows than the export spans days.
    """
    asked = current_questions(questions, ["creation_date"]).where(F.col("creation_date").isNotNull())
    first = answers.groupBy(F.col("parent_id").alias("id")).agg(F.min("creation_date").alias("answered_at"))
    closed_at = F.when(F.col("answered_at").isNotNull(), F.greatest("answered_at", "creation_date"))
    spans = asked.join(first, "id", "left").select(F.to_date("creation_date").alias("opens"), F.to_date(closed_at).alias("closes"))
    moves = F.explode(F.array(F.struct(F.col("opens").alias("day"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
                              F.struct(F.col("closes").alias("day"), F.lit(0).alias("opened"), F.lit(1).alias("closed"))))
    per_day = spans.select(moves.alias("m")).select("m.*").where(F.col("day").isNotNull()).groupBy("day").agg(
        F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    days = per_day.agg(F.min("day").alias("a"), F.max("day").alias("b")).where(F.col("a").isNotNull()).select(F.explode(F.sequence("a", "b")).alias("day"))
    each = days.join(per_day, "day", "left").select("day", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("opened", "closed")])
    return each.withColumn("open_at_end", F.sum(F.col("opened") - F.col("closed")).over(Window.orderBy("day")))


# DuckDB reference query: counts the open questions of every day anew.

OPEN_QUESTIONS_DAILY_SQL = f"""
WITH {CURRENT_QUESTIONS},
spans AS (SELECT CAST(q.creation_date AT TIME ZONE 'UTC' AS DATE) AS opens,
                 CAST(CASE WHEN a.t IS NOT NULL THEN greatest(a.t, q.creation_date) END AT TIME ZONE 'UTC' AS DATE) AS closes
          FROM current q LEFT JOIN (SELECT parent_id, min(creation_date) AS t FROM posts_answers GROUP BY 1) a ON a.parent_id = q.id
          WHERE q.creation_date IS NOT NULL),
days AS (SELECT CAST(unnest(range(min(opens), greatest(max(opens), max(closes)) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS day FROM spans)
SELECT day, count(*) FILTER (WHERE opens = day) AS opened, count(*) FILTER (WHERE closes = day) AS closed,
       count(*) FILTER (WHERE opens <= day AND (closes IS NULL OR closes > day)) AS open_at_end
FROM days, spans GROUP BY day
"""
