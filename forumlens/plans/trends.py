"""Yearly trends of tags.

``yearly_tag_metrics`` and ``tag_yoy_trend`` follow questions whose whole tag
string is exactly one of a few tags (``python`` alone, ``dbt`` alone); the
membership test and the date range both reach the Parquet scan.  Growth is
taken against the previous year that exists for the tag (a ``lag`` over the
tag's years, not ``year - 1``) and from unrounded ratios; rounding comes
last.

The per-tag reports over all tags (growth, top tags per year, shares and
first appearance) explode the tag pieces and aggregate partially before the
shuffle; their windows run over the aggregated (tag, year) rows, whose
number is bounded by the tag vocabulary times the years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlens.functions.numeric import ratio, rounded_growth_pct, rounded_pct, rounded_ratio
from forumlens.functions.tags import tag_pieces
from forumlens.functions.time import YEARS_2012_2022, utc_year, within
from forumlens.operators.ranking import top_k_per_group
from forumlens.plans.sqlparts import round_pct, round_ratio, round_signed, utc_year as sql_year, window_2012_2022

TREND_TAGS = ("python", "dbt")


def _yearly_sums(questions: DataFrame, tags, start, end) -> DataFrame:
    rows = questions.where(within("creation_date", start, end) & F.col("tags").isin(*tags))
    return (rows.groupBy(utc_year("creation_date").alias("post_year"), F.col("tags").alias("tag"))
                .agg(F.count("id").alias("total_questions"),
                     F.sum("answer_count").alias("answers"),
                     F.count("accepted_answer_id").alias("accepted")))


def yearly_tag_metrics(questions: DataFrame, tags=TREND_TAGS, start=YEARS_2012_2022[0],
                       end=YEARS_2012_2022[1]) -> DataFrame:
    """Questions, answers per question and approval fraction per (year, tag), unrounded."""
    sums = _yearly_sums(questions, tags, start, end)
    return sums.select("post_year", "tag", "total_questions",
                       ratio("answers", "total_questions").alias("q_to_a_ratio"),
                       ratio("accepted", "total_questions").alias("approved_rate"))


def tag_yoy_trend(questions: DataFrame, tags=TREND_TAGS, start=YEARS_2012_2022[0],
                  end=YEARS_2012_2022[1]) -> DataFrame:
    """Yearly ratios rounded to two decimals, with growth of the answer ratio.

    Ordered by year descending, then tag.
    """
    sums = _yearly_sums(questions, tags, start, end)
    by_tag = Window.partitionBy("tag").orderBy("post_year")
    prev = sums.select("*",
                       F.lag("answers").over(by_tag).alias("prev_answers"),
                       F.lag("total_questions").over(by_tag).alias("prev_questions"))
    return (prev.select(
                "post_year", "tag", "total_questions",
                rounded_ratio("answers", "total_questions").alias("q_to_a_ratio"),
                rounded_pct("accepted", "total_questions").alias("approved_rate_pct"),
                rounded_growth_pct("answers", "total_questions",
                                   "prev_answers", "prev_questions").alias("ratio_yoy_growth_pct"))
                .orderBy(F.col("post_year").desc(), F.col("tag").asc()))


def approval_yoy_trend(questions: DataFrame, tags=TREND_TAGS, start=YEARS_2012_2022[0],
                       end=YEARS_2012_2022[1]) -> DataFrame:
    """Yearly approval rate in percent and its growth over the tag's previous existing year.

    Growth comes from unrounded rates.  Ordered by year descending, then tag.
    """
    by_tag = Window.partitionBy("tag").orderBy("post_year")
    prev = _yearly_sums(questions, tags, start, end).select(
        "*", F.lag("accepted").over(by_tag).alias("prev_accepted"), F.lag("total_questions").over(by_tag).alias("prev_questions"))
    return (prev.select("post_year", "tag", "total_questions",
                        rounded_pct("accepted", "total_questions").alias("approved_rate_pct"),
                        rounded_growth_pct("accepted", "total_questions", "prev_accepted", "prev_questions").alias("approval_yoy_growth_pct"))
                .orderBy(F.col("post_year").desc(), F.col("tag").asc()))


def _tag_year_counts(questions: DataFrame, window: tuple | None) -> DataFrame:
    rows = questions.where(F.col("creation_date").isNotNull())
    if window is not None:
        rows = questions.where(within("creation_date", *window))
    exploded = rows.select("id", utc_year("creation_date").alias("post_year"),
                           F.explode(tag_pieces("tags")).alias("tag"))
    return exploded.groupBy("tag", "post_year").agg(F.count("id").alias("total_questions"))


def tag_question_growth(questions: DataFrame, start=YEARS_2012_2022[0],
                        end=YEARS_2012_2022[1]) -> DataFrame:
    """Question count per (tag, year) with growth over the tag's previous existing year."""
    counts = _tag_year_counts(questions, (start, end))
    by_tag = Window.partitionBy("tag").orderBy("post_year")
    prev = F.lag("total_questions").over(by_tag)
    diff = F.col("total_questions") - prev
    return counts.select("tag", "post_year", "total_questions",
                         rounded_ratio(diff, prev, factor=100).alias("growth_pct"))


def top_tags_per_year(questions: DataFrame, k: int = 10) -> DataFrame:
    """The k most-asked tags of every year, ties by tag."""
    counts = _tag_year_counts(questions, None)
    order = [F.col("total_questions").desc(), F.col("tag").asc()]
    return (top_k_per_group(counts, ["post_year"], order, k)
            .select("post_year", "rank", "tag", "total_questions"))


def tag_share_by_year(questions: DataFrame) -> DataFrame:
    """Each tag's share of all questions of a year.

    One aggregation yields both the (year, tag) counts and the year totals:
    every row contributes one record per tag piece plus one null-tag record
    that stands for the year.  A window over the aggregated rows then
    attaches the year total without a join.
    """
    rows = questions.where(F.col("creation_date").isNotNull())
    pieces = F.transform(tag_pieces("tags"), lambda t: F.struct(F.lit(False).alias("total"), t.alias("tag")))
    marker = F.array(F.struct(F.lit(True).alias("total"), F.lit(None).cast("string").alias("tag")))
    records = rows.select("id", utc_year("creation_date").alias("post_year"),
                          F.explode(F.concat(marker, F.coalesce(pieces, F.array().cast(pieces_type())))).alias("r"))
    counts = (records.groupBy("post_year", F.col("r.total").alias("total"), F.col("r.tag").alias("tag"))
                     .agg(F.count("id").alias("n")))
    by_year = Window.partitionBy("post_year")
    year_total = F.max(F.when(F.col("total"), F.col("n"))).over(by_year)
    return (counts.select("post_year", "tag", "total",
                          F.col("n").alias("tag_questions"), year_total.alias("year_questions"))
                  .where(~F.col("total"))
                  .select("post_year", "tag", "tag_questions", "year_questions",
                          ratio("tag_questions", "year_questions", 100.0).alias("share_pct")))


def pieces_type() -> str:
    return "array<struct<total:boolean,tag:string>>"


def tag_first_seen(questions: DataFrame) -> DataFrame:
    """First appearance of every tag and its total number of occurrences."""
    exploded = questions.select("creation_date", F.explode(tag_pieces("tags")).alias("tag"))
    return (exploded.groupBy("tag")
                    .agg(F.min("creation_date").alias("first_seen"), F.count(F.lit(1)).alias("total_rows"))
                    .select("tag", "first_seen", utc_year("first_seen").alias("first_year"), "total_rows"))


# DuckDB reference queries.

_YEARLY_SUMS_SQL = f"""
  SELECT {sql_year()} AS post_year, tags AS tag, count(id) AS total_questions,
         sum(answer_count) AS answers, count(accepted_answer_id) AS accepted
  FROM posts_questions
  WHERE {window_2012_2022()} AND tags IN ('python', 'dbt')
  GROUP BY 1, 2"""

YEARLY_TAG_METRICS_SQL = f"""
SELECT post_year, tag, CAST(total_questions AS BIGINT) AS total_questions,
       CASE WHEN total_questions = 0 THEN NULL ELSE CAST(answers AS DOUBLE) / total_questions END AS q_to_a_ratio,
       CASE WHEN total_questions = 0 THEN NULL ELSE CAST(accepted AS DOUBLE) / total_questions END AS approved_rate
FROM ({_YEARLY_SUMS_SQL})
"""

TAG_YOY_TREND_SQL = f"""
WITH s AS ({_YEARLY_SUMS_SQL}),
p AS (SELECT *, lag(answers) OVER (PARTITION BY tag ORDER BY post_year) AS pa,
              lag(total_questions) OVER (PARTITION BY tag ORDER BY post_year) AS pq FROM s)
SELECT post_year, tag, CAST(total_questions AS BIGINT) AS total_questions,
       {round_ratio('answers', 'total_questions')} AS q_to_a_ratio,
       {round_pct('accepted', 'total_questions')} AS approved_rate_pct,
       CASE WHEN pq IS NULL OR pq = 0 OR total_questions = 0 OR pa IS NULL OR pa = 0 THEN NULL
            ELSE {round_signed('100 * (CAST(answers AS HUGEINT) * pq - CAST(pa AS HUGEINT) * total_questions)',
                               'CAST(total_questions AS HUGEINT) * pa')} END AS ratio_yoy_growth_pct
FROM p ORDER BY post_year DESC, tag ASC
"""

APPROVAL_YOY_TREND_SQL = f"""
WITH s AS ({_YEARLY_SUMS_SQL}),
p AS (SELECT *, lag(accepted) OVER w AS pa, lag(total_questions) OVER w AS pq FROM s WINDOW w AS (PARTITION BY tag ORDER BY post_year))
SELECT post_year, tag, CAST(total_questions AS BIGINT) AS total_questions, {round_pct('accepted', 'total_questions')} AS approved_rate_pct,
       CASE WHEN pq > 0 AND total_questions > 0 AND pa > 0
            THEN {round_signed('100 * (CAST(accepted AS HUGEINT) * pq - CAST(pa AS HUGEINT) * total_questions)',
                               'CAST(total_questions AS HUGEINT) * pa')} END AS approval_yoy_growth_pct
FROM p ORDER BY post_year DESC, tag
"""

_TAG_YEAR_SQL = f"""
  SELECT tag, {sql_year()} AS post_year, count(id) AS total_questions
  FROM (SELECT id, creation_date, unnest(string_split(tags, '|')) AS tag FROM posts_questions
        WHERE creation_date IS NOT NULL AND tags IS NOT NULL {{extra}})
  GROUP BY 1, 2"""

TAG_QUESTION_GROWTH_SQL = f"""
WITH c AS ({_TAG_YEAR_SQL.format(extra='AND ' + window_2012_2022())}),
p AS (SELECT *, lag(total_questions) OVER (PARTITION BY tag ORDER BY post_year) AS prev FROM c)
SELECT tag, post_year, CAST(total_questions AS BIGINT) AS total_questions,
       CASE WHEN prev IS NULL OR prev = 0 THEN NULL
            ELSE {round_signed('100 * (total_questions - prev)', 'prev')} END AS growth_pct
FROM p
"""

TOP_TAGS_PER_YEAR_SQL = f"""
SELECT post_year, CAST(rank AS BIGINT) AS rank, tag, CAST(total_questions AS BIGINT) AS total_questions
FROM (SELECT *, row_number() OVER (PARTITION BY post_year ORDER BY total_questions DESC, tag ASC) AS rank
      FROM ({_TAG_YEAR_SQL.format(extra='')}))
WHERE rank <= 10
"""

TAG_SHARE_BY_YEAR_SQL = f"""
WITH y AS (SELECT {sql_year()} AS post_year, count(id) AS year_questions
           FROM posts_questions WHERE creation_date IS NOT NULL GROUP BY 1),
t AS ({_TAG_YEAR_SQL.format(extra='')})
SELECT t.post_year, t.tag, CAST(t.total_questions AS BIGINT) AS tag_questions,
       CAST(y.year_questions AS BIGINT) AS year_questions,
       CASE WHEN y.year_questions = 0 THEN NULL ELSE 100.0 * t.total_questions / y.year_questions END AS share_pct
FROM t JOIN y USING (post_year)
"""

TAG_FIRST_SEEN_SQL = f"""
SELECT tag, min(creation_date) AS first_seen, {sql_year('min(creation_date)')} AS first_year,
       CAST(count(*) AS BIGINT) AS total_rows
FROM (SELECT creation_date, unnest(string_split(tags, '|')) AS tag FROM posts_questions WHERE tags IS NOT NULL)
GROUP BY tag
"""
