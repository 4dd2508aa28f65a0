"""How a question's length, formatting, tone and timing relate to its outcome.

``quality_features`` derives five independent flags and a day type per
question in one projection of the scan; the text columns are read once and
dropped before any shuffle.  ``quality_drivers`` groups by the observed
combinations (at most 3^5 * 2 cells, a null flag being its own value), so the
shuffle carries a handful of partial rows per task.

The thresholds (title shorter than 35, body longer than 5300 or shorter than
200 characters) come from the length profile of the same year.
``calibrated_quality_drivers`` computes them in the same run as exact
percentiles and feeds them back as a scalar subquery.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.functions.numeric import rounded_pct, rounded_ratio
from forumlens.functions.text import char_len, is_desperate, lacks_code
from forumlens.functions.time import YEAR_2022, utc_day_of_week, utc_hour, utc_year, within
from forumlens.plans.sqlparts import round_pct, round_ratio, utc_year as sql_year, window_2022

SHORT_TITLE = 35
LONG_BODY = 5300
SHORT_BODY = 200

FEATURES = ["is_short_title", "is_desperate_title", "has_no_code_block",
            "is_too_long", "is_too_short", "day_type"]
FLAGS = FEATURES[:5]


def day_type(ts: str = "creation_date") -> Column:
    dow = utc_day_of_week(ts)
    return F.when(dow.isin(1, 7), F.lit("weekend")).otherwise(F.lit("weekday"))


def feature_columns(short_title=SHORT_TITLE, long_body=LONG_BODY, short_body=SHORT_BODY,
                    invert_desperate: bool = False) -> list[Column]:
    """The six features; thresholds may be numbers or columns."""
    desperate = is_desperate("title")
    if invert_desperate:
        desperate = ~desperate
    title_len, body_len = char_len("title"), char_len("body")
    return [
        (title_len < short_title).alias("is_short_title"),
        desperate.alias("is_desperate_title"),
        lacks_code("body").alias("has_no_code_block"),
        (body_len > long_body).alias("is_too_long"),
        (body_len < short_body).alias("is_too_short"),
        day_type().alias("day_type"),
    ]


def quality_features(questions: DataFrame, start=YEAR_2022[0], end=YEAR_2022[1],
                     short_title=SHORT_TITLE, long_body=LONG_BODY, short_body=SHORT_BODY,
                     invert_desperate: bool = False) -> DataFrame:
    """One row per question row in the window: its outcome and six features.

    ``invert_desperate=True`` flags titles that do not sound urgent, as the
    original driver script computed it.
    """
    rows = questions.where(within("creation_date", start, end))
    return rows.select("id", "answer_count", "accepted_answer_id",
                       *feature_columns(short_title, long_body, short_body, invert_desperate))


def _outcomes(grouped) -> DataFrame:
    return grouped.agg(F.count("id").alias("total_questions"),
                       F.sum("answer_count").alias("_answers"),
                       F.count("answer_count").alias("_answer_rows"),
                       F.count("accepted_answer_id").alias("_accepted"))


def drivers_from_features(features: DataFrame) -> DataFrame:
    """Outcomes per observed combination, by approval descending."""
    agg = _outcomes(features.groupBy(*FEATURES))
    return (agg.select(*FEATURES, "total_questions",
                       rounded_ratio("_answers", "_answer_rows").alias("avg_answers"),
                       rounded_pct("_accepted", "total_questions").alias("approved_rate_pct"))
               .orderBy(F.col("approved_rate_pct").desc_nulls_last(),
                        *[F.col(c).asc_nulls_first() for c in FEATURES]))


def quality_drivers(questions: DataFrame, start=YEAR_2022[0], end=YEAR_2022[1],
                    short_title=SHORT_TITLE, long_body=LONG_BODY, short_body=SHORT_BODY,
                    invert_desperate: bool = False) -> DataFrame:
    features = quality_features(questions, start, end, short_title, long_body, short_body,
                                invert_desperate)
    return drivers_from_features(features)


def length_thresholds(questions: DataFrame, start=YEAR_2022[0], end=YEAR_2022[1],
                      title_p: float = 0.10, body_p: float = 0.95) -> DataFrame:
    """Exact title and body length percentiles of the window, as one row.

    ``percentile_disc`` returns the smallest length whose cumulative share
    reaches p.  Spark aggregates it as a count per distinct length in every
    task, so memory follows the number of distinct lengths, not of rows.
    """
    rows = questions.where(within("creation_date", start, end)).select(
        char_len("title").alias("t"), char_len("body").alias("b"))
    return rows.agg(
        F.expr(f"percentile_disc({title_p}) WITHIN GROUP (ORDER BY t)").cast("bigint").alias("title_threshold"),
        F.expr(f"percentile_disc({body_p}) WITHIN GROUP (ORDER BY b)").cast("bigint").alias("body_threshold"))


def calibrated_quality_drivers(questions: DataFrame, start=YEAR_2022[0], end=YEAR_2022[1],
                               short_body=SHORT_BODY) -> DataFrame:
    """Quality drivers with the title P10 and body P95 of the window as thresholds."""
    thresholds = length_thresholds(questions, start, end)
    both = thresholds.select(F.struct("title_threshold", "body_threshold")).scalar()
    return quality_drivers(questions, start, end, short_title=both["title_threshold"],
                           long_body=both["body_threshold"], short_body=short_body)


def feature_outcome_correlation(questions: DataFrame, start=YEAR_2022[0], end=YEAR_2022[1]) -> DataFrame:
    """Pearson correlation of every feature with approval and with answer count.

    Correlations are computed in a single global aggregate (``corr`` keeps
    running moments, merged across tasks).  Rows with a null flag are left
    out of that flag's figures.
    """
    features = quality_features(questions, start, end)
    approved = F.col("accepted_answer_id").isNotNull().cast("double")
    answers = F.col("answer_count").cast("double")
    flag_values = {f: F.col(f).cast("double") for f in FLAGS}
    flag_values["is_weekend"] = (F.col("day_type") == "weekend").cast("double")
    aggs = []
    for name, value in flag_values.items():
        aggs += [F.count(value).alias(f"{name}__n"),
                 *_pearson(value, approved, f"{name}__a"),
                 *_pearson(value, answers, f"{name}__c")]
    wide = features.agg(*aggs).select(
        *[F.col(f"{n}__n") for n in flag_values],
        *[_pearson_value(f"{n}__{s}") for n in flag_values for s in "ac"])
    rows = [F.struct(F.lit(name).alias("feature"), F.col(f"{name}__n").alias("n_rows"),
                     F.col(f"{name}__a").alias("corr_approved"),
                     F.col(f"{name}__c").alias("corr_answers"))
            for name in flag_values]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def _pearson(x: Column, y: Column, name: str) -> list[Column]:
    """Population covariance and variances over rows where both values are present.

    Spark merges these moments across tasks with a numerically stable
    update; the correlation is formed from them afterwards so that a zero
    variance yields null instead of a division error.
    """
    both = x.isNotNull() & y.isNotNull()
    return [F.covar_pop(x, y).alias(f"{name}_cov"),
            F.var_pop(F.when(both, x)).alias(f"{name}_vx"),
            F.var_pop(F.when(both, y)).alias(f"{name}_vy")]


def _pearson_value(name: str) -> Column:
    vx, vy = F.col(f"{name}_vx"), F.col(f"{name}_vy")
    return F.when((vx > 0) & (vy > 0), F.col(f"{name}_cov") / F.sqrt(vx * vy)).alias(name)


def single_feature_effects(questions: DataFrame, start=YEAR_2022[0], end=YEAR_2022[1]) -> DataFrame:
    """Outcomes per value of one feature at a time (the margins of the driver table).

    Every row is expanded into one record per feature and aggregated once.
    """
    features = quality_features(questions, start, end)
    pairs = [F.struct(F.lit(f).alias("feature"),
                      (F.col(f).cast("string") if f in FLAGS else F.col(f)).alias("value"))
             for f in FEATURES]
    expanded = features.select("id", "answer_count", "accepted_answer_id",
                               F.explode(F.array(*pairs)).alias("p"))
    agg = _outcomes(expanded.groupBy(F.col("p.feature").alias("feature"), F.col("p.value").alias("value")))
    return agg.select("feature", "value", "total_questions",
                      rounded_ratio("_answers", "_answer_rows").alias("avg_answers"),
                      rounded_pct("_accepted", "total_questions").alias("approved_rate_pct"))


def _window_outcomes(questions: DataFrame, key: Column, name: str, start, end,
                     with_avg: bool) -> DataFrame:
    rows = questions.where(within("creation_date", start, end))
    agg = _outcomes(rows.groupBy(key.alias(name)))
    cols = [name, "total_questions"]
    if with_avg:
        cols.append((F.col("_answers") / F.col("_answer_rows")).alias("avg_answers"))
    cols.append(rounded_pct("_accepted", "total_questions").alias("approved_rate_pct"))
    return agg.select(*cols)


def weekday_outcomes(questions: DataFrame, start=YEAR_2022[0], end=YEAR_2022[1]) -> DataFrame:
    """Answers and approval by day of week (1 = Sunday)."""
    return _window_outcomes(questions, utc_day_of_week("creation_date"), "day_of_week", start, end, True)


def questions_by_hour_of_day(questions: DataFrame, start=YEAR_2022[0], end=YEAR_2022[1]) -> DataFrame:
    """Volume and approval by UTC hour of asking."""
    return _window_outcomes(questions, utc_hour("creation_date"), "hour", start, end, False)


def title_length_buckets(questions: DataFrame, start=YEAR_2022[0], end=YEAR_2022[1],
                         width: int = 10) -> DataFrame:
    """Outcomes by title length in bands of ``width`` characters."""
    band = (F.floor(char_len("title") / width) * width).cast("bigint")
    return _window_outcomes(questions, band, "title_band", start, end, True)


def desperate_title_outcomes_by_year(questions: DataFrame) -> DataFrame:
    """Yearly approval of questions with and without urgent-sounding titles."""
    rows = questions.where(F.col("creation_date").isNotNull())
    agg = _outcomes(rows.groupBy(utc_year("creation_date").alias("post_year"),
                                 is_desperate("title").alias("is_desperate_title")))
    return agg.select("post_year", "is_desperate_title", "total_questions",
                      rounded_pct("_accepted", "total_questions").alias("approved_rate_pct"))


def approval_by_answer_count(questions: DataFrame, start=YEAR_2022[0], end=YEAR_2022[1]) -> DataFrame:
    """Approval by stored number of answers (null is its own group)."""
    return _window_outcomes(questions, F.col("answer_count"), "answer_count", start, end, False)


# DuckDB reference queries.

_DESPERATE_SQL = ("(contains(lower(title), 'urgent') OR contains(lower(title), 'help') "
                  "OR contains(lower(title), 'asap') OR contains(lower(title), '!!!'))")


def _features_sql(t10: str = "35", b95: str = "5300", desperate: str = _DESPERATE_SQL,
                  source: str = "posts_questions") -> str:
    return f"""
  SELECT id, answer_count, accepted_answer_id,
         length(title) < {t10} AS is_short_title,
         {desperate} AS is_desperate_title,
         coalesce(NOT contains(body, '<code>'), false) AS has_no_code_block,
         length(body) > {b95} AS is_too_long,
         length(body) < 200 AS is_too_short,
         CASE WHEN dayofweek(creation_date AT TIME ZONE 'UTC') IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_type
  FROM {source} WHERE {window_2022()}"""


QUALITY_FEATURES_SQL = _features_sql()


def _drivers_sql(features: str) -> str:
    return f"""
SELECT is_short_title, is_desperate_title, has_no_code_block, is_too_long, is_too_short, day_type,
       CAST(count(id) AS BIGINT) AS total_questions,
       {round_ratio('sum(answer_count)', 'count(answer_count)')} AS avg_answers,
       {round_pct('count(accepted_answer_id)', 'count(id)')} AS approved_rate_pct
FROM ({features})
GROUP BY ALL
ORDER BY approved_rate_pct DESC NULLS LAST, is_short_title NULLS FIRST, is_desperate_title NULLS FIRST,
         has_no_code_block NULLS FIRST, is_too_long NULLS FIRST, is_too_short NULLS FIRST, day_type NULLS FIRST
"""


QUALITY_DRIVERS_SQL = _drivers_sql(QUALITY_FEATURES_SQL)
QUALITY_DRIVERS_AS_WRITTEN_SQL = _drivers_sql(_features_sql(desperate=f"(NOT {_DESPERATE_SQL})"))

CALIBRATED_QUALITY_DRIVERS_SQL = "WITH th AS (SELECT quantile_disc(length(title), 0.10) AS t10, " \
    f"quantile_disc(length(body), 0.95) AS b95 FROM posts_questions WHERE {window_2022()})" + \
    _drivers_sql(_features_sql(t10="(SELECT t10 FROM th)", b95="(SELECT b95 FROM th)"))

_OUTCOME_SQL = ("CAST(count(id) AS BIGINT) AS total_questions, {avg}"
                + round_pct("count(accepted_answer_id)", "count(id)") + " AS approved_rate_pct")


def _by_sql(key: str, name: str, with_avg: bool) -> str:
    avg = ("CASE WHEN count(answer_count) = 0 THEN NULL "
           "ELSE CAST(sum(answer_count) AS DOUBLE) / count(answer_count) END AS avg_answers, ") if with_avg else ""
    return (f"SELECT CAST({key} AS BIGINT) AS {name}, {_OUTCOME_SQL.format(avg=avg)} "
            f"FROM posts_questions WHERE {window_2022()} GROUP BY 1")


WEEKDAY_OUTCOMES_SQL = _by_sql("dayofweek(creation_date AT TIME ZONE 'UTC') + 1", "day_of_week", True)
QUESTIONS_BY_HOUR_OF_DAY_SQL = _by_sql("hour(creation_date AT TIME ZONE 'UTC')", "hour", False)
TITLE_LENGTH_BUCKETS_SQL = _by_sql("10 * (length(title) // 10)", "title_band", True)
APPROVAL_BY_ANSWER_COUNT_SQL = _by_sql("answer_count", "answer_count", False)

SINGLE_FEATURE_EFFECTS_SQL = f"""
WITH f AS ({QUALITY_FEATURES_SQL}),
x AS (
  {' UNION ALL '.join(f"SELECT '{c}' AS feature, CAST({c} AS VARCHAR) AS value, id, answer_count, accepted_answer_id FROM f" for c in FEATURES)})
SELECT feature, value, CAST(count(id) AS BIGINT) AS total_questions,
       {round_ratio('sum(answer_count)', 'count(answer_count)')} AS avg_answers,
       {round_pct('count(accepted_answer_id)', 'count(id)')} AS approved_rate_pct
FROM x GROUP BY 1, 2
"""

FEATURE_OUTCOME_CORRELATION_SQL = "WITH f AS (" + QUALITY_FEATURES_SQL + """),
v AS (
  """ + " UNION ALL ".join(
    f"SELECT '{name}' AS feature, CAST({expr} AS DOUBLE) AS x, "
    "CAST(accepted_answer_id IS NOT NULL AS DOUBLE) AS a, CAST(answer_count AS DOUBLE) AS c FROM f"
    for name, expr in [(c, c) for c in FLAGS] + [("is_weekend", "day_type = 'weekend'")]) + """)
SELECT feature, CAST(count(x) AS BIGINT) AS n_rows,
       CASE WHEN count(x) < 2 OR var_pop(x) = 0 OR var_pop(a) = 0 THEN NULL ELSE corr(x, a) END AS corr_approved,
       CASE WHEN count(CASE WHEN c IS NOT NULL THEN x END) < 2
                 OR var_pop(CASE WHEN c IS NOT NULL THEN x END) = 0 OR var_pop(CASE WHEN x IS NOT NULL THEN c END) = 0
            THEN NULL ELSE corr(x, c) END AS corr_answers
FROM v GROUP BY feature
"""

DESPERATE_TITLE_OUTCOMES_BY_YEAR_SQL = f"""
SELECT {sql_year()} AS post_year, {_DESPERATE_SQL} AS is_desperate_title, CAST(count(id) AS BIGINT) AS total_questions,
       {round_pct('count(accepted_answer_id)', 'count(id)')} AS approved_rate_pct
FROM posts_questions WHERE creation_date IS NOT NULL GROUP BY 1, 2
"""
