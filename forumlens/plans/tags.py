"""Tag reports: volume and acceptance per tag and per whole tag combination.

A question counts in full for each of its tags.  Combinations are the whole
sorted tag list of a multi-tag question, so ``b|a`` and ``a|b`` are one
group; pairs and subsets are not groups.  Only frequent groups are kept
(more than ``min_questions`` questions), which also bounds what the ranking
steps see.

The report's seven lists read the two aggregates seven times; Spark plans
the aggregate once and reuses its shuffle output (``ReusedExchange``) for the
other branches, and every list is a ``TakeOrderedAndProject`` that merges
only the per-task top rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.functions.numeric import ratio
from forumlens.functions.tags import canonical_tags, is_multi_tag, tag_pieces
from forumlens.functions.time import YEAR_2022, within
from forumlens.operators.outcomes import outcome_aggregates
from forumlens.operators.ranking import first_k, order_by_metric, with_rank
from forumlens.plans.sqlparts import window_2022

METRIC_COLUMNS = ["tag", "total_questions", "total_answers", "approved_rate"]

# The seven lists of the tag report: label, grain, metric, ascending.
REPORT_LISTS = (
    ("1. individual - most answers", "tag", "total_answers", False),
    ("2. individual - highest approval", "tag", "approved_rate", False),
    ("3. individual - least approval", "tag", "approved_rate", True),
    ("4. combinations - highest approval", "combination", "approved_rate", False),
    ("5. combinations - least approval", "combination", "approved_rate", True),
    ("6. combinations - most answers", "combination", "total_answers", False),
    ("7. combinations - least answers", "combination", "total_answers", True),
)


def _window_rows(questions: DataFrame, start, end) -> DataFrame:
    return (questions.where(within("creation_date", start, end))
                     .select("id", "answer_count", "accepted_answer_id", "tags"))


def _finish(grouped, min_questions: int) -> DataFrame:
    return (grouped.agg(*outcome_aggregates())
                   .where(F.col("total_questions") > min_questions)
                   .select("tag", "total_questions", "total_answers",
                           ratio("accepted", "total_questions", 100.0).alias("approved_rate")))


def tag_metrics(questions: DataFrame, start=YEAR_2022[0], end=YEAR_2022[1],
                min_questions: int = 1000) -> DataFrame:
    """Questions, answers and approval percentage per single tag.

    Tags are split as stored; repeated pieces of one row count each time.
    ``approved_rate`` is a percentage, unrounded.
    """
    rows = _window_rows(questions, start, end)
    exploded = rows.select("id", "answer_count", "accepted_answer_id",
                           F.explode(tag_pieces("tags")).alias("tag"))
    return _finish(exploded.groupBy("tag"), min_questions)


def tag_combination_metrics(questions: DataFrame, start=YEAR_2022[0], end=YEAR_2022[1],
                            min_questions: int = 1000) -> DataFrame:
    """The same metrics per whole, order-free tag combination of multi-tag questions."""
    rows = _window_rows(questions, start, end).where(is_multi_tag("tags"))
    return _finish(rows.groupBy(canonical_tags("tags").alias("tag")), min_questions)


def _grain(questions: DataFrame, grain: str, start, end, min_questions: int) -> DataFrame:
    if grain == "tag":
        return tag_metrics(questions, start, end, min_questions)
    if grain == "combination":
        return tag_combination_metrics(questions, start, end, min_questions)
    raise ValueError(f"grain must be 'tag' or 'combination', not {grain!r}")


def tag_report(questions: DataFrame, start=YEAR_2022[0], end=YEAR_2022[1],
               min_questions: int = 1000, k: int = 5) -> DataFrame:
    """Seven labelled top-k and bottom-k lists of tags and combinations.

    Ties break by tag ascending; null metrics sort first ascending and last
    descending.  Rows come list by list, each list in its order.
    """
    grains = {g: _grain(questions, g, start, end, min_questions) for g in ("tag", "combination")}
    branches = [
        first_k(grains[grain], metric, ascending, k)
        .select(F.lit(label).alias("category"), *METRIC_COLUMNS)
        for label, grain, metric, ascending in REPORT_LISTS
    ]
    return reduce(DataFrame.unionByName, branches)


def tag_leaderboard(questions: DataFrame, grain: str = "tag", metric: str = "total_answers",
                    ascending: bool = False, k: int = 10, start=YEAR_2022[0], end=YEAR_2022[1],
                    min_questions: int = 1000) -> DataFrame:
    """One ranked list of tags or combinations by a chosen metric and direction."""
    if metric not in ("total_questions", "total_answers", "approved_rate"):
        raise ValueError(f"unknown metric {metric!r}")
    order = order_by_metric(metric, ascending)
    top = first_k(_grain(questions, grain, start, end, min_questions), metric, ascending, k)
    return with_rank(top, order).select("rank", *METRIC_COLUMNS)


def _sort_key(metric: str, ascending: bool) -> Column:
    """A (null-placement, value) key that sorts ascending in the list's order."""
    value = F.col(metric).cast("double")
    if ascending:
        return F.struct(F.col(metric).isNotNull().cast("int").alias("n"), value.alias("v"))
    return F.struct(F.col(metric).isNull().cast("int").alias("n"), (-value).alias("v"))


def window_rankings(questions: DataFrame, start=YEAR_2022[0], end=YEAR_2022[1],
                    min_questions: int = 1000, k: int = 5) -> DataFrame:
    """The seven report lists from one ranking pass over all groups.

    Every group is expanded once per list of its grain with a sort key that
    orders ascending in that list's direction; one ``row_number`` window
    partitioned by list then ranks all lists together, and the rank filter
    lets Spark trim each list to k rows per task before the shuffle.
    """
    parts = []
    for grain in ("tag", "combination"):
        lists = [F.struct(F.lit(label).alias("category"), _sort_key(metric, asc).alias("key"))
                 for label, g, metric, asc in REPORT_LISTS if g == grain]
        metrics = _grain(questions, grain, start, end, min_questions)
        parts.append(metrics.select(*METRIC_COLUMNS, F.explode(F.array(*lists)).alias("l")))
    expanded = reduce(DataFrame.unionByName, parts).select(
        F.col("l.category").alias("category"), F.col("l.key").alias("key"), *METRIC_COLUMNS)
    ranked = with_rank(expanded, [F.col("key").asc(), F.col("tag").asc_nulls_first()],
                       partition=["category"])
    return (ranked.where(F.col("rank") <= k)
                  .select("category", "rank", *METRIC_COLUMNS))


# DuckDB reference queries, over views named after the tables.

_TAG_GROUPS_SQL = f"""
  SELECT tag, count(id) AS total_questions, sum(answer_count) AS total_answers,
         count(accepted_answer_id) AS accepted
  FROM (SELECT id, answer_count, accepted_answer_id, unnest(string_split(tags, '|')) AS tag
        FROM posts_questions WHERE {window_2022()} AND tags IS NOT NULL)
  GROUP BY tag HAVING count(id) > 1000"""

_COMBINATION_GROUPS_SQL = f"""
  SELECT array_to_string(list_sort(string_split(tags, '|')), '|') AS tag,
         count(id) AS total_questions, sum(answer_count) AS total_answers,
         count(accepted_answer_id) AS accepted
  FROM posts_questions WHERE {window_2022()} AND tags LIKE '%|%'
  GROUP BY 1 HAVING count(id) > 1000"""

_RATE = ("CASE WHEN total_questions = 0 THEN NULL "
         "ELSE 100.0 * accepted / total_questions END AS approved_rate")

TAG_METRICS_SQL = f"""
SELECT tag, CAST(total_questions AS BIGINT) AS total_questions,
       CAST(total_answers AS BIGINT) AS total_answers, {_RATE}
FROM ({_TAG_GROUPS_SQL})
"""

TAG_COMBINATION_METRICS_SQL = f"""
SELECT tag, CAST(total_questions AS BIGINT) AS total_questions,
       CAST(total_answers AS BIGINT) AS total_answers, {_RATE}
FROM ({_COMBINATION_GROUPS_SQL})
"""


def _list_sql(label: str, source: str, metric: str, ascending: bool, k: int = 5,
              with_rank_col: bool = False) -> str:
    direction = "ASC NULLS FIRST" if ascending else "DESC NULLS LAST"
    rank = f"row_number() OVER (ORDER BY {metric} {direction}, tag ASC) AS rank, " if with_rank_col else ""
    return (f"(SELECT '{label}' AS category, {rank}tag, total_questions, total_answers, approved_rate "
            f"FROM ({source}) ORDER BY {metric} {direction}, tag ASC LIMIT {k})")


def _report_sql(with_rank_col: bool) -> str:
    sources = {"tag": TAG_METRICS_SQL, "combination": TAG_COMBINATION_METRICS_SQL}
    return "\nUNION ALL\n".join(_list_sql(label, sources[g], m, asc, with_rank_col=with_rank_col)
                                for label, g, m, asc in REPORT_LISTS)


TAG_REPORT_SQL = _report_sql(False)
WINDOW_RANKINGS_SQL = f"SELECT category, CAST(rank AS BIGINT) AS rank, tag, total_questions, total_answers, approved_rate FROM ({_report_sql(True)})"

TAG_LEADERBOARD_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_answers DESC NULLS LAST, tag) AS BIGINT) AS rank,
       tag, total_questions, total_answers, approved_rate
FROM ({TAG_METRICS_SQL}) ORDER BY total_answers DESC NULLS LAST, tag LIMIT 10
"""
