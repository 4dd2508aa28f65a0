"""Short queries, one per construct the reports are built from.

Each reads the question table from a data folder and applies one construct
(a filter, an aggregate, a window, a sort, a scalar function) the way the
reports use it, so the construct can be run and checked on its own.  The
DuckDB statement of each result sits beside it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlens.functions.numeric import ratio, rounded_pct, rounded_ratio
from forumlens.functions.tags import SEP, canonical_tags, has_edge_delimiter, is_multi_tag, tag_pieces
from forumlens.functions.text import char_len, is_desperate, lacks_code
from forumlens.functions.time import YEAR_2022, relative_years, since, utc_day_of_week, utc_month, utc_year, within
from forumlens.operators.ranking import first_k
from forumlens.plans.quality import day_type
from forumlens.plans.sqlparts import round_pct, round_ratio, round_signed, window_2022
from forumlens.sources.tables import ForumTables

_YEAR = "CAST(year(creation_date AT TIME ZONE 'UTC') AS BIGINT)"


def _questions(spark: SparkSession, root: str) -> DataFrame:
    return ForumTables(spark, root).questions


def _in_2022(spark: SparkSession, root: str) -> DataFrame:
    return _questions(spark, root).where(within("creation_date", *YEAR_2022))


def _yearly(spark: SparkSession, root: str):
    return (_questions(spark, root).where(F.col("creation_date").isNotNull())
            .groupBy(utc_year("creation_date").alias("post_year")))


# Scans and projections.

def table_scan(spark: SparkSession, root: str) -> DataFrame:
    """The question table read with its declared schema."""
    return _questions(spark, root)


TABLE_SCAN_SQL = "SELECT * FROM posts_questions"


def project_columns(spark: SparkSession, root: str) -> DataFrame:
    """A renamed subset of columns."""
    return _questions(spark, root).select(F.col("id").alias("question_id"), "title", "tags", "creation_date")


PROJECT_COLUMNS_SQL = "SELECT id AS question_id, title, tags, creation_date FROM posts_questions"


def literal_label(spark: SparkSession, root: str) -> DataFrame:
    """A count of 2022 questions under a constant label."""
    return _in_2022(spark, root).agg(F.lit("questions asked in 2022").alias("label"),
                                     F.count("id").alias("n_questions"))


LITERAL_LABEL_SQL = f"""SELECT 'questions asked in 2022' AS label, CAST(count(id) AS BIGINT) AS n_questions
FROM posts_questions WHERE {window_2022()}"""


# Filters and predicates.

def filter_between(spark: SparkSession, root: str) -> DataFrame:
    """Questions inside the closed 2022 window."""
    return _in_2022(spark, root).select("id", "creation_date")


FILTER_BETWEEN_SQL = f"SELECT id, creation_date FROM posts_questions WHERE {window_2022()}"


def filter_since(spark: SparkSession, root: str) -> DataFrame:
    """Questions asked since 2010-01-01."""
    return _questions(spark, root).where(since("creation_date", "2010-01-01")).select("id", "creation_date")


FILTER_SINCE_SQL = ("SELECT id, creation_date FROM posts_questions "
                    "WHERE creation_date >= TIMESTAMPTZ '2010-01-01 00:00:00+00'")


def filter_relative_years(spark: SparkSession, root: str) -> DataFrame:
    """Questions from the current UTC year back ten calendar years."""
    q = _questions(spark, root)
    return q.where(relative_years("creation_date", None, 10)).select("id", "creation_date")


FILTER_RELATIVE_YEARS_SQL = """SELECT id, creation_date FROM posts_questions
WHERE creation_date BETWEEN make_timestamptz(CAST(year(current_date) AS BIGINT) - 10, 1, 1, 0, 0, 0, 'UTC')
                        AND make_timestamptz(CAST(year(current_date) AS BIGINT), 12, 31, 23, 59, 59.999999, 'UTC')"""


def filter_in_list(spark: SparkSession, root: str) -> DataFrame:
    """Questions whose whole tag string is one of a list."""
    return _questions(spark, root).where(F.col("tags").isin("python", "dbt")).select("id", "tags")


FILTER_IN_LIST_SQL = "SELECT id, tags FROM posts_questions WHERE tags IN ('python', 'dbt')"


def filter_equals_and(spark: SparkSession, root: str) -> DataFrame:
    """Python-only questions with no stored answers."""
    q = _questions(spark, root)
    return q.where((F.col("tags") == "python") & (F.col("answer_count") == 0)).select("id", "creation_date")


FILTER_EQUALS_AND_SQL = "SELECT id, creation_date FROM posts_questions WHERE tags = 'python' AND answer_count = 0"


def filter_like_contains(spark: SparkSession, root: str) -> DataFrame:
    """Multi-tag questions of 2022."""
    return _in_2022(spark, root).where(is_multi_tag("tags")).select("id", "tags")


FILTER_LIKE_CONTAINS_SQL = f"SELECT id, tags FROM posts_questions WHERE {window_2022()} AND tags LIKE '%|%'"


def filter_like_edges(spark: SparkSession, root: str) -> DataFrame:
    """Questions whose tag string starts or ends with the delimiter."""
    return _questions(spark, root).where(has_edge_delimiter("tags")).select("id", "tags")


FILTER_LIKE_EDGES_SQL = "SELECT id, tags FROM posts_questions WHERE tags LIKE '|%' OR tags LIKE '%|'"


def filter_null(spark: SparkSession, root: str) -> DataFrame:
    """Questions (with an id) that have no accepted answer."""
    q = _questions(spark, root)
    return q.where(F.col("accepted_answer_id").isNull() & F.col("id").isNotNull()).select("id", "answer_count")


FILTER_NULL_SQL = "SELECT id, answer_count FROM posts_questions WHERE accepted_answer_id IS NULL AND id IS NOT NULL"


def flag_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Length flags kept as columns; a null text gives a null flag."""
    return _in_2022(spark, root).select("id", (char_len("title") < 35).alias("is_short_title"),
                                        (char_len("body") > 5300).alias("is_too_long"))


FLAG_THRESHOLD_SQL = f"""SELECT id, length(title) < 35 AS is_short_title, length(body) > 5300 AS is_too_long
FROM posts_questions WHERE {window_2022()}"""


def flag_not_like(spark: SparkSession, root: str) -> DataFrame:
    """Bodies without a code element; a null body is false."""
    return _in_2022(spark, root).select("id", lacks_code("body").alias("has_no_code_block"))


FLAG_NOT_LIKE_SQL = f"""SELECT id, coalesce(body NOT LIKE '%<code>%', false) AS has_no_code_block
FROM posts_questions WHERE {window_2022()}"""


def flag_negation(spark: SparkSession, root: str) -> DataFrame:
    """Calm titles: the negation of the urgency flag."""
    return _in_2022(spark, root).select("id", (~is_desperate("title")).alias("is_calm_title"))


FLAG_NEGATION_SQL = f"""SELECT id, NOT regexp_matches(lower(title), 'urgent|help|asap|!!!') AS is_calm_title
FROM posts_questions WHERE {window_2022()}"""


def case_when(spark: SparkSession, root: str) -> DataFrame:
    """Weekend or weekday per question."""
    return _in_2022(spark, root).select("id", day_type().alias("day_type"))


CASE_WHEN_SQL = f"""SELECT id, CASE WHEN dayofweek(creation_date AT TIME ZONE 'UTC') IN (0, 6) THEN 'weekend'
ELSE 'weekday' END AS day_type FROM posts_questions WHERE {window_2022()}"""


def shared_subquery(spark: SparkSession, root: str) -> DataFrame:
    """One windowed relation feeding two consumers: tag pieces and multi-tag rows."""
    rows = _in_2022(spark, root).select("id", "tags")
    pieces = rows.select(F.explode(tag_pieces("tags")).alias("t")).agg(
        F.lit("tag_pieces").alias("consumer"), F.count(F.lit(1)).alias("n_rows"))
    multi = rows.where(is_multi_tag("tags")).agg(F.lit("multi_tag_rows").alias("consumer"),
                                                 F.count(F.lit(1)).alias("n_rows"))
    return pieces.unionByName(multi)


SHARED_SUBQUERY_SQL = f"""WITH w AS (SELECT id, tags FROM posts_questions WHERE {window_2022()})
SELECT 'tag_pieces' AS consumer, CAST(count(*) AS BIGINT) AS n_rows
FROM (SELECT unnest(string_split(tags, '|')) FROM w WHERE tags IS NOT NULL)
UNION ALL SELECT 'multi_tag_rows', CAST(count(*) AS BIGINT) FROM w WHERE tags LIKE '%|%'"""


# Tag arrays.

def explode_tags(spark: SparkSession, root: str) -> DataFrame:
    """One row per tag piece of each 2022 question; null tags give none."""
    return _in_2022(spark, root).select("id", F.explode(tag_pieces("tags")).alias("tag"))


EXPLODE_TAGS_SQL = f"""SELECT id, unnest(string_split(tags, '|')) AS tag FROM posts_questions
WHERE {window_2022()} AND tags IS NOT NULL"""


def canonical_tags_query(spark: SparkSession, root: str) -> DataFrame:
    """Multi-tag 2022 questions with their tags in sorted, order-free form."""
    rows = _in_2022(spark, root).where(is_multi_tag("tags"))
    return rows.select("id", "tags", canonical_tags("tags").alias("sorted_tags"))


CANONICAL_TAGS_SQL = f"""SELECT id, tags, array_to_string(list_sort(string_split(tags, '|')), '|') AS sorted_tags
FROM posts_questions WHERE {window_2022()} AND tags LIKE '%|%'"""


# Aggregates.

def group_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Question rows per owner."""
    return _questions(spark, root).groupBy("owner_user_id").agg(F.count(F.lit(1)).alias("n_rows"))


GROUP_BY_KEY_SQL = "SELECT owner_user_id, CAST(count(*) AS BIGINT) AS n_rows FROM posts_questions GROUP BY 1"


def group_by_expression(spark: SparkSession, root: str) -> DataFrame:
    """Questions per year, grouped by a computed value."""
    return _yearly(spark, root).agg(F.count("id").alias("total_questions"))


GROUP_BY_EXPRESSION_SQL = f"""SELECT {_YEAR} AS post_year, CAST(count(id) AS BIGINT) AS total_questions
FROM posts_questions WHERE creation_date IS NOT NULL GROUP BY 1"""


def group_by_many(spark: SparkSession, root: str) -> DataFrame:
    """Questions per observed (year, month, day type)."""
    q = _questions(spark, root).where(F.col("creation_date").isNotNull())
    return (q.groupBy(utc_year("creation_date").alias("post_year"), utc_month("creation_date").alias("post_month"),
                      day_type().alias("day_type"))
             .agg(F.count("id").alias("total_questions")))


GROUP_BY_MANY_SQL = f"""SELECT {_YEAR} AS post_year, CAST(month(creation_date AT TIME ZONE 'UTC') AS BIGINT) AS post_month,
CASE WHEN dayofweek(creation_date AT TIME ZONE 'UTC') IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_type,
CAST(count(id) AS BIGINT) AS total_questions FROM posts_questions WHERE creation_date IS NOT NULL GROUP BY 1, 2, 3"""


def global_aggregate(spark: SparkSession, root: str) -> DataFrame:
    """Whole-table figures in one row."""
    return _questions(spark, root).agg(F.count(F.lit(1)).alias("n_rows"), F.count("id").alias("n_ids"),
                                       F.min("creation_date").alias("first_asked"),
                                       F.max("creation_date").alias("last_asked"))


GLOBAL_AGGREGATE_SQL = """SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(count(id) AS BIGINT) AS n_ids,
min(creation_date) AS first_asked, max(creation_date) AS last_asked FROM posts_questions"""


def count_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the question table."""
    return _questions(spark, root).agg(F.count(F.lit(1)).alias("n_rows"))


COUNT_ROWS_SQL = "SELECT CAST(count(*) AS BIGINT) AS n_rows FROM posts_questions"


def count_non_null(spark: SparkSession, root: str) -> DataFrame:
    """Non-null values of the columns the reports use."""
    cols = ["id", "title", "body", "accepted_answer_id", "answer_count", "creation_date", "tags"]
    return _questions(spark, root).agg(*[F.count(c).alias(f"{c}_values") for c in cols])


COUNT_NON_NULL_SQL = "SELECT " + ", ".join(
    f"CAST(count({c}) AS BIGINT) AS {c}_values"
    for c in ["id", "title", "body", "accepted_answer_id", "answer_count", "creation_date", "tags"]) + " FROM posts_questions"


def count_if(spark: SparkSession, root: str) -> DataFrame:
    """Approved questions per year."""
    return _yearly(spark, root).agg(F.count_if(F.col("accepted_answer_id").isNotNull()).alias("approved"))


COUNT_IF_SQL = f"""SELECT {_YEAR} AS post_year, CAST(count(*) FILTER (WHERE accepted_answer_id IS NOT NULL) AS BIGINT)
AS approved FROM posts_questions WHERE creation_date IS NOT NULL GROUP BY 1"""


def sum_values(spark: SparkSession, root: str) -> DataFrame:
    """Stored answers per year (nulls skipped)."""
    return _yearly(spark, root).agg(F.sum("answer_count").alias("total_answers"))


SUM_VALUES_SQL = f"""SELECT {_YEAR} AS post_year, CAST(sum(answer_count) AS BIGINT) AS total_answers
FROM posts_questions WHERE creation_date IS NOT NULL GROUP BY 1"""


def avg_values(spark: SparkSession, root: str) -> DataFrame:
    """Mean stored answers per year (nulls skipped)."""
    return _yearly(spark, root).agg(F.avg("answer_count").alias("avg_answers"))


AVG_VALUES_SQL = f"""SELECT {_YEAR} AS post_year, avg(answer_count) AS avg_answers
FROM posts_questions WHERE creation_date IS NOT NULL GROUP BY 1"""


def min_max(spark: SparkSession, root: str) -> DataFrame:
    """Shortest and longest title and body."""
    q = _questions(spark, root)
    return q.agg(F.min(char_len("title")).alias("min_title"), F.max(char_len("title")).alias("max_title"),
                 F.min(char_len("body")).alias("min_body"), F.max(char_len("body")).alias("max_body"))


MIN_MAX_SQL = """SELECT CAST(min(length(title)) AS BIGINT) AS min_title, CAST(max(length(title)) AS BIGINT) AS max_title,
CAST(min(length(body)) AS BIGINT) AS min_body, CAST(max(length(body)) AS BIGINT) AS max_body FROM posts_questions"""


def approx_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate body-length percentiles 10, 50 and 90 of 2022 questions, as one array."""
    return _in_2022(spark, root).agg(
        F.percentile_approx(char_len("body"), [0.10, 0.50, 0.90], 10_000).alias("body_length_percentiles"))


def ordered_string_agg(spark: SparkSession, root: str) -> DataFrame:
    """Per year, the distinct single-tag values used, sorted and joined.

    Values are made distinct per year before they are collected, so a
    year's list grows with the tag vocabulary, not with its rows.
    """
    q = _questions(spark, root).where(F.col("creation_date").isNotNull() & ~is_multi_tag("tags"))
    distinct = q.select(utc_year("creation_date").alias("post_year"), "tags").distinct()
    return distinct.groupBy("post_year").agg(
        F.array_join(F.array_sort(F.collect_list("tags")), SEP).alias("single_tags"))


ORDERED_STRING_AGG_SQL = f"""SELECT post_year, string_agg(tags, '|' ORDER BY tags) AS single_tags
FROM (SELECT DISTINCT {_YEAR} AS post_year, tags FROM posts_questions
      WHERE creation_date IS NOT NULL AND tags IS NOT NULL AND tags NOT LIKE '%|%') GROUP BY 1"""


def aggregate_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Approval percentage per year, one aggregate over another."""
    agg = _yearly(spark, root).agg(F.count("accepted_answer_id").alias("a"), F.count("id").alias("n"))
    return agg.select("post_year", ratio("a", "n", 100.0).alias("approved_rate"))


AGGREGATE_RATIO_SQL = f"""SELECT {_YEAR} AS post_year,
CASE WHEN count(id) = 0 THEN NULL ELSE 100.0 * count(accepted_answer_id) / count(id) END AS approved_rate
FROM posts_questions WHERE creation_date IS NOT NULL GROUP BY 1"""


def having_filter(spark: SparkSession, root: str) -> DataFrame:
    """Owners with more than five questions."""
    agg = _questions(spark, root).groupBy("owner_user_id").agg(F.count("id").alias("n_questions"))
    return agg.where(F.col("n_questions") > 5)


HAVING_FILTER_SQL = """SELECT owner_user_id, CAST(count(id) AS BIGINT) AS n_questions FROM posts_questions
GROUP BY 1 HAVING count(id) > 5"""


# Windows.

def _year_counts(spark: SparkSession, root: str) -> DataFrame:
    return _yearly(spark, root).agg(F.count("id").alias("total_questions"))


def window_lag(spark: SparkSession, root: str) -> DataFrame:
    """Questions per year beside the previous existing year's count."""
    w = Window.orderBy("post_year")
    return _year_counts(spark, root).select("post_year", "total_questions",
                                            F.lag("total_questions").over(w).alias("previous_total"))


WINDOW_LAG_SQL = f"""SELECT post_year, total_questions, lag(total_questions) OVER (ORDER BY post_year) AS previous_total
FROM (SELECT {_YEAR} AS post_year, CAST(count(id) AS BIGINT) AS total_questions FROM posts_questions
      WHERE creation_date IS NOT NULL GROUP BY 1)"""


def period_growth(spark: SparkSession, root: str) -> DataFrame:
    """Growth of yearly question volume over the previous existing year, in percent."""
    w = Window.orderBy("post_year")
    prev = F.lag("total_questions").over(w)
    return _year_counts(spark, root).select(
        "post_year", "total_questions",
        rounded_ratio(F.col("total_questions") - prev, prev, factor=100).alias("growth_pct"))


PERIOD_GROWTH_SQL = f"""SELECT post_year, total_questions,
CASE WHEN prev IS NULL OR prev = 0 THEN NULL ELSE {round_signed('100 * (total_questions - prev)', 'prev')} END AS growth_pct
FROM (SELECT *, lag(total_questions) OVER (ORDER BY post_year) AS prev FROM
      (SELECT {_YEAR} AS post_year, CAST(count(id) AS BIGINT) AS total_questions FROM posts_questions
       WHERE creation_date IS NOT NULL GROUP BY 1))"""


# Sorts and lists.

def sort_by_alias(spark: SparkSession, root: str) -> DataFrame:
    """Yearly approval, rounded, sorted by that computed column."""
    agg = _yearly(spark, root).agg(F.count("accepted_answer_id").alias("a"), F.count("id").alias("n"))
    return (agg.select("post_year", rounded_pct("a", "n").alias("approved_rate_pct"))
               .orderBy(F.col("approved_rate_pct").desc_nulls_last(), "post_year"))


SORT_BY_ALIAS_SQL = f"""SELECT {_YEAR} AS post_year, {round_pct('count(accepted_answer_id)', 'count(id)')} AS approved_rate_pct
FROM posts_questions WHERE creation_date IS NOT NULL GROUP BY 1 ORDER BY approved_rate_pct DESC NULLS LAST, post_year"""


def sort_multi_key(spark: SparkSession, root: str) -> DataFrame:
    """Python-only and dbt-only questions per year, newest year first, then tag."""
    q = _questions(spark, root).where(F.col("tags").isin("python", "dbt") & F.col("creation_date").isNotNull())
    agg = q.groupBy(utc_year("creation_date").alias("post_year"), F.col("tags").alias("tag")).agg(
        F.count("id").alias("total_questions"))
    return agg.orderBy(F.col("post_year").desc(), F.col("tag").asc())


SORT_MULTI_KEY_SQL = f"""SELECT {_YEAR} AS post_year, tags AS tag, CAST(count(id) AS BIGINT) AS total_questions
FROM posts_questions WHERE tags IN ('python', 'dbt') AND creation_date IS NOT NULL GROUP BY 1, 2
ORDER BY post_year DESC, tag ASC"""


def sort_hidden_key(spark: SparkSession, root: str) -> DataFrame:
    """Monthly volume labelled 'YYYY-MM', in calendar order of keys that are not returned."""
    q = _questions(spark, root).where(F.col("creation_date").isNotNull())
    agg = q.groupBy(utc_year("creation_date").alias("y"), utc_month("creation_date").alias("m")).agg(
        F.count("id").alias("total_questions"))
    return (agg.orderBy("y", "m")
               .select(F.format_string("%04d-%02d", "y", "m").alias("month"), "total_questions"))


SORT_HIDDEN_KEY_SQL = f"""SELECT printf('%04d-%02d', y, m) AS month, total_questions FROM (
  SELECT {_YEAR} AS y, CAST(month(creation_date AT TIME ZONE 'UTC') AS BIGINT) AS m,
         CAST(count(id) AS BIGINT) AS total_questions
  FROM posts_questions WHERE creation_date IS NOT NULL GROUP BY 1, 2) ORDER BY y, m"""


def _tag_counts_2022(spark: SparkSession, root: str) -> DataFrame:
    exploded = _in_2022(spark, root).select("id", F.explode(tag_pieces("tags")).alias("tag"))
    return exploded.groupBy("tag").agg(F.count("id").alias("total_questions"))


def top_k(spark: SparkSession, root: str) -> DataFrame:
    """The five most-asked tags of 2022, ties by tag."""
    return first_k(_tag_counts_2022(spark, root), "total_questions", False, 5)


def bottom_k(spark: SparkSession, root: str) -> DataFrame:
    """The five least-asked tags of 2022, ties by tag."""
    return first_k(_tag_counts_2022(spark, root), "total_questions", True, 5)


_TAG_COUNTS_SQL = f"""SELECT tag, CAST(count(id) AS BIGINT) AS total_questions FROM (
  SELECT id, unnest(string_split(tags, '|')) AS tag FROM posts_questions WHERE {window_2022()} AND tags IS NOT NULL)
  GROUP BY tag"""
TOP_K_SQL = f"SELECT * FROM ({_TAG_COUNTS_SQL}) ORDER BY total_questions DESC, tag LIMIT 5"
BOTTOM_K_SQL = f"SELECT * FROM ({_TAG_COUNTS_SQL}) ORDER BY total_questions ASC, tag LIMIT 5"


def union_all(spark: SparkSession, root: str) -> DataFrame:
    """Single tags and whole combinations of 2022 in one list, duplicates kept."""
    rows = _in_2022(spark, root)
    singles = _tag_counts_2022(spark, root).select(F.lit("tag").alias("grain"), "tag", "total_questions")
    combos = (rows.where(is_multi_tag("tags")).groupBy(canonical_tags("tags").alias("tag"))
                  .agg(F.count("id").alias("total_questions"))
                  .select(F.lit("combination").alias("grain"), "tag", "total_questions"))
    return reduce(DataFrame.unionByName, [singles, combos])


UNION_ALL_SQL = f"""SELECT 'tag' AS grain, tag, total_questions FROM ({_TAG_COUNTS_SQL})
UNION ALL
SELECT 'combination', array_to_string(list_sort(string_split(tags, '|')), '|'), CAST(count(id) AS BIGINT)
FROM posts_questions WHERE {window_2022()} AND tags LIKE '%|%' GROUP BY 2"""


# Scalar functions.

def string_split(spark: SparkSession, root: str) -> DataFrame:
    """The tag pieces of each 2022 question as an array."""
    return _in_2022(spark, root).select("id", tag_pieces("tags").alias("pieces"))


STRING_SPLIT_SQL = f"SELECT id, string_split(tags, '|') AS pieces FROM posts_questions WHERE {window_2022()}"


def char_length(spark: SparkSession, root: str) -> DataFrame:
    """Title and body lengths in code points, markup included."""
    return _in_2022(spark, root).select("id", char_len("title").alias("title_length"),
                                        char_len("body").alias("body_length"))


CHAR_LENGTH_SQL = f"""SELECT id, CAST(length(title) AS BIGINT) AS title_length, CAST(length(body) AS BIGINT) AS body_length
FROM posts_questions WHERE {window_2022()}"""


def string_lower(spark: SparkSession, root: str) -> DataFrame:
    """Lower-cased tag strings, as compared with the dictionary."""
    return _questions(spark, root).select("id", F.lower("tags").alias("tags_lower"))


STRING_LOWER_SQL = "SELECT id, lower(tags) AS tags_lower FROM posts_questions"


def regexp_contains(spark: SparkSession, root: str) -> DataFrame:
    """Unanchored search of the urgency words in lower-cased titles."""
    return _in_2022(spark, root).select("id", F.lower("title").rlike("urgent|help|asap|!!!").alias("matches"))


REGEXP_CONTAINS_SQL = f"""SELECT id, regexp_matches(lower(title), 'urgent|help|asap|!!!') AS matches
FROM posts_questions WHERE {window_2022()}"""


def extract_year(spark: SparkSession, root: str) -> DataFrame:
    """The UTC year each question was asked."""
    return _questions(spark, root).select("id", utc_year("creation_date").alias("post_year"))


EXTRACT_YEAR_SQL = f"SELECT id, {_YEAR} AS post_year FROM posts_questions"


def extract_dayofweek(spark: SparkSession, root: str) -> DataFrame:
    """Day of week, 1 = Sunday to 7 = Saturday."""
    return _questions(spark, root).select("id", utc_day_of_week("creation_date").alias("day_of_week"))


EXTRACT_DAYOFWEEK_SQL = ("SELECT id, CAST(dayofweek(creation_date AT TIME ZONE 'UTC') + 1 AS BIGINT) AS day_of_week "
                         "FROM posts_questions")


def timestamp_to_date(spark: SparkSession, root: str) -> DataFrame:
    """The UTC calendar day each question was asked."""
    return _questions(spark, root).select("id", F.to_date("creation_date").alias("creation_day"))


TIMESTAMP_TO_DATE_SQL = "SELECT id, CAST(creation_date AT TIME ZONE 'UTC' AS DATE) AS creation_day FROM posts_questions"


def current_date(spark: SparkSession, root: str) -> DataFrame:
    """Questions asked before today, the bound folded from the query's current date."""
    q = _questions(spark, root).where(F.col("creation_date") < F.current_date().cast("timestamp"))
    return q.agg(F.count(F.lit(1)).alias("asked_before_today"))


CURRENT_DATE_SQL = """SELECT CAST(count(*) AS BIGINT) AS asked_before_today FROM posts_questions
WHERE creation_date < CAST(current_date AS TIMESTAMPTZ)"""


def arithmetic(spark: SparkSession, root: str) -> DataFrame:
    """Per year: answers minus questions, answers per question and per hundred questions."""
    agg = _yearly(spark, root).agg(F.sum("answer_count").alias("s"), F.count("id").alias("n"))
    return agg.select("post_year", (F.col("s") - F.col("n")).alias("answers_minus_questions"),
                      ratio("s", "n").alias("answers_per_question"),
                      ratio("s", "n", 100.0).alias("answers_per_hundred"))


ARITHMETIC_SQL = f"""SELECT post_year, s - n AS answers_minus_questions,
CASE WHEN n = 0 THEN NULL ELSE CAST(s AS DOUBLE) / n END AS answers_per_question,
CASE WHEN n = 0 THEN NULL ELSE 100.0 * s / n END AS answers_per_hundred
FROM (SELECT {_YEAR} AS post_year, CAST(sum(answer_count) AS BIGINT) AS s, CAST(count(id) AS BIGINT) AS n
      FROM posts_questions WHERE creation_date IS NOT NULL GROUP BY 1)"""


def round_values(spark: SparkSession, root: str) -> DataFrame:
    """Answers per question per year, rounded half away from zero to two decimals."""
    agg = _yearly(spark, root).agg(F.sum("answer_count").alias("s"), F.count("id").alias("n"))
    return agg.select("post_year", rounded_ratio("s", "n").alias("answers_per_question"))


ROUND_VALUES_SQL = f"""SELECT {_YEAR} AS post_year, {round_ratio('sum(answer_count)', 'count(id)')} AS answers_per_question
FROM posts_questions WHERE creation_date IS NOT NULL GROUP BY 1"""


def null_if(spark: SparkSession, root: str) -> DataFrame:
    """Accepted answers per stored answer per year, guarded by nullif against a zero divisor."""
    agg = _yearly(spark, root).agg(F.count("accepted_answer_id").alias("a"), F.sum("answer_count").alias("s"))
    return agg.select("post_year", (F.col("a") / F.nullif(F.col("s"), F.lit(0))).alias("accepted_per_answer"))


NULL_IF_SQL = f"""SELECT {_YEAR} AS post_year,
CAST(count(accepted_answer_id) AS DOUBLE) / nullif(sum(answer_count), 0) AS accepted_per_answer
FROM posts_questions WHERE creation_date IS NOT NULL GROUP BY 1"""


def array_offset(spark: SparkSession, root: str) -> DataFrame:
    """The first tag piece of each question (zero-based offset 0)."""
    return _questions(spark, root).select("id", F.get(tag_pieces("tags"), 0).alias("first_tag"))


ARRAY_OFFSET_SQL = "SELECT id, string_split(tags, '|')[1] AS first_tag FROM posts_questions"


# Sinks.

def csv_export(spark: SparkSession, root: str) -> DataFrame:
    """The 2022 tag counts saved as CSV with a header and read back with their schema."""
    from forumlens.session import run_folder
    from forumlens.sources.sinks import csv_round_trip
    return csv_round_trip(_tag_counts_2022(spark, root), run_folder(spark, "csv_export") + "/tag_counts")


CSV_EXPORT_SQL = _TAG_COUNTS_SQL


def json_export(spark: SparkSession, root: str) -> DataFrame:
    """Yearly question counts saved as JSON records, one per line, and read back."""
    from forumlens.session import run_folder
    from forumlens.sources.sinks import json_round_trip
    return json_round_trip(_year_counts(spark, root), run_folder(spark, "json_export") + "/year_counts")


JSON_EXPORT_SQL = f"""SELECT {_YEAR} AS post_year, CAST(count(id) AS BIGINT) AS total_questions FROM posts_questions
WHERE creation_date IS NOT NULL GROUP BY 1"""
