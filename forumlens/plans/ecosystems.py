"""Tags that belong together: ecosystems of typically paired tags, and stacks approved more often than their parts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.functions.numeric import ratio
from forumlens.functions.tags import SEP, tag_pieces
from forumlens.operators.components import components
from forumlens.plans.posts import current_questions
from forumlens.plans.sqlparts import CURRENT_QUESTIONS
from forumlens.session import shared_dir

#: Tags in a stack.
SMALLEST_STACK, LARGEST_STACK = 2, 5


def distinct_tags(tags: str = "tags") -> Column:
    """The different pieces of a tag string without empty ones, by code point; null tags give an empty array."""
    return F.array_sort(F.array_distinct(F.filter(F.coalesce(tag_pieces(tags), F.array()), lambda t: t != "")))


def closest_tags(questions: DataFrame) -> DataFrame:
    """For every tag the other tag with the greatest share of common rows among the rows with either, ties to the smallest.

    Counts of tags and of pairs are added up in every task, so what is shuffled
    grows with distinct pairs, not with questions.  ``closest_tag`` is null for a
    tag that never shares a row.
    """
    rows = questions.select(distinct_tags().alias("all"))
    sizes = rows.select(F.explode("all").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    together = (rows.select("all", F.explode("all").alias("a")).select("a", F.explode("all").alias("b")).where("a < b")
                .groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_both")))
    either_way = together.unionByName(together.select(F.col("b").alias("a"), F.col("a").alias("b"), "n_both"))
    scored = (either_way.join(sizes.select(F.col("tag").alias("a"), F.col("n").alias("n_a")), "a")
              .join(sizes.select(F.col("tag").alias("b"), F.col("n").alias("n_b")), "b")
              .select("a", "b", (F.col("n_both") / (F.col("n_a") + F.col("n_b") - F.col("n_both"))).alias("similarity")))
    top = scored.groupBy("a").agg(F.max("similarity").alias("similarity"))
    closest = scored.join(top, ["a", "similarity"]).groupBy("a").agg(F.min("b").alias("closest_tag"))
    return sizes.select("tag").join(closest.withColumnRenamed("a", "tag"), "tag", "left")


def tag_ecosystems(questions: DataFrame) -> DataFrame:
    """Every tag with its closest tag and its ecosystem: all tags that chains of such links connect, named by the smallest."""
    shared_dir(questions.sparkSession)
    closest = closest_tags(questions).checkpoint()
    found = components(closest.select(F.col("tag").alias("a"), F.col("closest_tag").alias("b")))
    grouped = closest.join(found, closest["tag"] == found["node"], "left").select(
        "tag", "closest_tag", F.coalesce("component", "tag").alias("ecosystem"))
    sizes = grouped.groupBy("ecosystem").agg(F.count(F.lit(1)).alias("n_tags"))
    return grouped.join(sizes, "ecosystem").select("tag", "closest_tag", "ecosystem", "n_tags")


def tag_stacks(questions: DataFrame, min_questions: int = 1) -> DataFrame:
    """Approval of every set of 2 to 5 tags used together in more than ``min_questions`` questions, beside its best single tag.

    A question counts for every set of its tags, whatever else it carries.  Sets
    are built per question from its own few tags and counted in every task.
    """
    rows = current_questions(questions, ["tags", "accepted_answer_id"]).select(
        distinct_tags().alias("all"), F.col("accepted_answer_id").isNotNull().cast("bigint").alias("approved"))
    none = F.array(F.array().cast("array<string>"))
    sets = F.aggregate("all", none, lambda found, tag: F.concat(found, F.transform(
        F.filter(found, lambda s: F.size(s) < LARGEST_STACK), lambda s: F.concat(s, F.array(tag)))))
    counts = (rows.select(F.explode(sets).alias("set"), "approved").where(F.size("set") > 0)
              .groupBy("set").agg(F.count(F.lit(1)).alias("n"), F.sum("approved").alias("approved")))
    rates = counts.select("set", "n", ratio("approved", "n", 100).alias("rate"))
    stacks = rates.where((F.size("set") >= SMALLEST_STACK) & (F.col("n") > min_questions))
    single = rates.where(F.size("set") == 1).select(F.col("set")[0].alias("tag"), F.col("rate").alias("tag_rate"))
    best = stacks.select("set", F.explode("set").alias("tag")).join(single, "tag").groupBy("set").agg(F.max("tag_rate").alias("best_tag_rate"))
    return stacks.join(best, "set").select(F.array_join("set", SEP).alias("stack"), F.size("set").cast("bigint").alias("n_tags"),
                                           F.col("n").alias("total_questions"), F.col("rate").alias("approved_rate"), "best_tag_rate")


# DuckDB reference queries.

_LISTS = "list_sort(list_distinct(list_filter(string_split(tags, '|'), lambda t: t <> '')))"

TAG_ECOSYSTEMS_SQL = f"""
WITH RECURSIVE numbered AS (SELECT row_number() OVER () AS r, {_LISTS} AS ts FROM posts_questions WHERE tags IS NOT NULL),
used AS (SELECT r, unnest(ts) AS tag FROM numbered),
sizes AS (SELECT tag, count(*) AS n FROM used GROUP BY tag),
pairs AS (SELECT x.tag AS a, y.tag AS b, count(*) AS n FROM used x JOIN used y ON x.r = y.r AND x.tag <> y.tag GROUP BY 1, 2),
closest AS (SELECT a, b FROM pairs p JOIN sizes s ON s.tag = a JOIN sizes t ON t.tag = b
            QUALIFY row_number() OVER (PARTITION BY a ORDER BY p.n / (s.n + t.n - p.n) DESC, b) = 1),
links AS (SELECT a, b FROM closest UNION SELECT b, a FROM closest),
reached AS (SELECT tag, tag AS other FROM sizes UNION SELECT r.tag, l.b FROM reached r JOIN links l ON l.a = r.other),
named AS (SELECT tag, min(other) AS ecosystem, count(*) AS n_tags FROM reached GROUP BY tag)
SELECT tag, b AS closest_tag, ecosystem, n_tags FROM named LEFT JOIN closest ON a = tag
"""

TAG_STACKS_SQL = f"""
WITH {CURRENT_QUESTIONS},
rows_of AS (SELECT id, accepted_answer_id IS NOT NULL AS ok, {_LISTS} AS ts FROM current WHERE tags IS NOT NULL),
sets AS (SELECT id, ok, list_filter(ts, lambda t, i: (mask >> (i - 1)) & 1 = 1) AS s
         FROM (SELECT *, unnest(range(1, 1 << len(ts))) AS mask FROM rows_of)),
counts AS (SELECT s, count(*) AS n, 100.0::DOUBLE * count(*) FILTER (WHERE ok) / count(*) AS rate FROM sets WHERE len(s) <= 5 GROUP BY s),
best AS (SELECT s, max(one.rate) AS rate FROM (SELECT s, unnest(s) AS tag FROM counts WHERE len(s) > 1 AND n > 1) m
         JOIN (SELECT s[1] AS tag, rate FROM counts WHERE len(s) = 1) one USING (tag) GROUP BY s)
SELECT array_to_string(s, '|') AS stack, len(s) AS n_tags, n AS total_questions, counts.rate AS approved_rate, best.rate AS best_tag_rate
FROM counts JOIN best USING (s)
"""
