"""Per-tag statistics of 2022 questions and tag-list views.

All of them explode tag pieces and aggregate partially before the shuffle.
Lists that must keep every piece of a group (an owner's tag list) are built
from (group, piece, count) rows, so a group's list grows with its distinct
pieces, bounded by the tag vocabulary, and not with its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.functions.numeric import rounded_pct
from forumlens.functions.tags import SEP, canonical_tags, is_multi_tag, tag_pieces
from forumlens.functions.text import has_code
from forumlens.functions.time import YEAR_2022, within
from forumlens.plans.sqlparts import round_pct, window_2022


def _exploded_window(questions: DataFrame, start, end, *cols) -> DataFrame:
    rows = questions.where(within("creation_date", start, end))
    computed = rows.select(*cols, "tags")  # once per question, not once per tag
    return computed.select(*[c for c in computed.columns if c != "tags"], F.explode(tag_pieces("tags")).alias("tag"))


def code_block_rate_by_tag(questions: DataFrame, start=YEAR_2022[0], end=YEAR_2022[1]) -> DataFrame:
    """Share of questions per tag whose body contains a ``<code>`` element."""
    rows = _exploded_window(questions, start, end, "id", has_code("body").alias("code"))
    agg = rows.groupBy("tag").agg(F.count("id").alias("total_questions"),
                                  F.count_if("code").alias("with_code"))
    return agg.select("tag", "total_questions", "with_code",
                      rounded_pct("with_code", "total_questions").alias("code_pct"))


def unanswered_rate_by_tag(questions: DataFrame, start=YEAR_2022[0], end=YEAR_2022[1]) -> DataFrame:
    """Share of questions per tag with a stored answer count of zero."""
    rows = _exploded_window(questions, start, end, "id", "answer_count")
    agg = rows.groupBy("tag").agg(F.count("id").alias("total_questions"),
                                  F.count_if(F.col("answer_count") == 0).alias("unanswered"))
    return agg.select("tag", "total_questions", "unanswered",
                      rounded_pct("unanswered", "total_questions").alias("unanswered_pct"))


def owner_tag_list(questions: DataFrame, start=YEAR_2022[0], end=YEAR_2022[1]) -> DataFrame:
    """Every owner's questions in the window and all their tag pieces, sorted and joined.

    Each row yields one marker record (for the question count) and one
    record per piece; after a (owner, piece) aggregation the owner's list is
    rebuilt from piece counts, so repeats are kept without collecting rows.
    """
    rows = questions.where(within("creation_date", start, end) & F.col("owner_user_id").isNotNull())
    record = "struct<marker:boolean,tag:string>"
    pieces = F.transform(tag_pieces("tags"),
                         lambda t: F.struct(F.lit(False).alias("marker"), t.alias("tag")))
    marker = F.array(F.struct(F.lit(True).alias("marker"), F.lit(None).cast("string").alias("tag")))
    records = rows.select("owner_user_id",
                          F.explode(F.concat(marker, F.coalesce(pieces, F.array().cast(f"array<{record}>")))).alias("r"))
    counts = (records.groupBy("owner_user_id", F.col("r.marker").alias("marker"), F.col("r.tag").alias("tag"))
                     .agg(F.count(F.lit(1)).alias("n")))
    per_owner = counts.groupBy("owner_user_id").agg(
        F.sum(F.when(F.col("marker"), F.col("n"))).cast("bigint").alias("n_questions"),
        F.array_sort(F.collect_list(F.when(~F.col("marker"), F.struct("tag", "n")))).alias("pieces"))
    expanded = F.flatten(F.transform("pieces", lambda p: F.array_repeat(p["tag"], p["n"].cast("int"))))
    return per_owner.select("owner_user_id", "n_questions",
                            F.when(F.size("pieces") > 0, F.array_join(expanded, SEP)).alias("tag_list"))


def tag_pair_cooccurrence(questions: DataFrame, start=YEAR_2022[0], end=YEAR_2022[1]) -> DataFrame:
    """Rows containing each unordered pair of different non-empty pieces.

    Pairs are formed inside each row from its sorted distinct pieces (a
    question carries a handful of tags), never across rows.
    """
    rows = questions.where(within("creation_date", start, end))
    distinct = F.array_sort(F.array_distinct(F.filter(tag_pieces("tags"), lambda p: p != F.lit(""))))
    with_pieces = rows.select(distinct.alias("p")).where(F.size("p") >= 2)
    n = F.size("p")
    pairs = F.flatten(F.transform(
        F.sequence(F.lit(1), n - 1),
        lambda i: F.transform(F.slice("p", i + 1, n),
                              lambda b: F.struct(F.element_at("p", i).alias("tag_a"), b.alias("tag_b")))))
    exploded = with_pieces.select(F.explode(pairs).alias("pair"))
    return (exploded.groupBy(F.col("pair.tag_a").alias("tag_a"), F.col("pair.tag_b").alias("tag_b"))
                    .agg(F.count(F.lit(1)).alias("n_questions")))


def unsorted_combination_rows(questions: DataFrame, start=YEAR_2022[0], end=YEAR_2022[1]) -> DataFrame:
    """Multi-tag values whose written order differs from their sorted form."""
    rows = questions.where(within("creation_date", start, end) & is_multi_tag("tags"))
    counts = rows.groupBy("tags").agg(F.count(F.lit(1)).alias("n_rows"))
    return (counts.select("tags", canonical_tags("tags").alias("sorted_tags"), "n_rows")
                  .where(F.col("tags") != F.col("sorted_tags")))


# DuckDB reference queries.

_EXPLODED_2022 = f"""(SELECT id, body, answer_count, unnest(string_split(tags, '|')) AS tag
    FROM posts_questions WHERE {window_2022()} AND tags IS NOT NULL)"""

CODE_BLOCK_RATE_BY_TAG_SQL = f"""
SELECT tag, CAST(count(id) AS BIGINT) AS total_questions,
       CAST(count(*) FILTER (WHERE contains(body, '<code>')) AS BIGINT) AS with_code,
       {round_pct("count(*) FILTER (WHERE contains(body, '<code>'))", 'count(id)')} AS code_pct
FROM {_EXPLODED_2022} GROUP BY tag
"""

UNANSWERED_RATE_BY_TAG_SQL = f"""
SELECT tag, CAST(count(id) AS BIGINT) AS total_questions,
       CAST(count(*) FILTER (WHERE answer_count = 0) AS BIGINT) AS unanswered,
       {round_pct('count(*) FILTER (WHERE answer_count = 0)', 'count(id)')} AS unanswered_pct
FROM {_EXPLODED_2022} GROUP BY tag
"""

OWNER_TAG_LIST_SQL = f"""
WITH w AS (SELECT owner_user_id, tags FROM posts_questions WHERE {window_2022()} AND owner_user_id IS NOT NULL),
n AS (SELECT owner_user_id, CAST(count(*) AS BIGINT) AS n_questions FROM w GROUP BY 1),
p AS (SELECT owner_user_id, string_agg(tag, '|' ORDER BY tag) AS tag_list
      FROM (SELECT owner_user_id, unnest(string_split(tags, '|')) AS tag FROM w WHERE tags IS NOT NULL) GROUP BY 1)
SELECT n.owner_user_id, n.n_questions, p.tag_list FROM n LEFT JOIN p USING (owner_user_id)
"""

TAG_PAIR_COOCCURRENCE_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS rid, list_distinct(list_filter(string_split(tags, '|'), lambda x: x <> '')) AS p
           FROM posts_questions WHERE {window_2022()} AND tags IS NOT NULL),
e AS (SELECT rid, unnest(p) AS tag FROM r)
SELECT a.tag AS tag_a, b.tag AS tag_b, CAST(count(*) AS BIGINT) AS n_questions
FROM e a JOIN e b ON a.rid = b.rid AND a.tag < b.tag
GROUP BY 1, 2
"""

UNSORTED_COMBINATION_ROWS_SQL = f"""
SELECT tags, array_to_string(list_sort(string_split(tags, '|')), '|') AS sorted_tags, CAST(count(*) AS BIGINT) AS n_rows
FROM posts_questions WHERE {window_2022()} AND contains(tags, '|')
GROUP BY tags HAVING tags <> array_to_string(list_sort(string_split(tags, '|')), '|')
"""
