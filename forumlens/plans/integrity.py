"""Integrity checks of the question export.

The basic checks return offending rows or counts: no rows (or zero) is a
pass.  The tag-format profile goes further and counts every kind of defect
in the stored tag strings; the dictionary checks compare the pieces with the
site's tag dictionary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.functions.tags import has_edge_delimiter, tag_pieces
from forumlens.functions.text import has_white_space


def check_duplicate_keys(df: DataFrame, keys: tuple[str, ...] = ("id",)) -> DataFrame:
    """Key values that occur in more than one row, with their row counts.

    A null key forms one group of its own.
    """
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("counts"))
              .where(F.col("counts") > 1))


def check_null_keys(df: DataFrame, key: str = "id") -> DataFrame:
    """One row per input row whose key is null."""
    return df.where(F.col(key).isNull()).select(key)


def check_tag_format(questions: DataFrame) -> DataFrame:
    """Questions (non-null ids) whose tags start or end with the delimiter."""
    return (questions.where(has_edge_delimiter("tags"))
                     .agg(F.count("id").alias("questions_count")))


TAG_ISSUES = ("empty", "edge_delimiter", "empty_piece", "repeated_tag", "upper_case", "white_space")


def malformed_tag_rows(questions: DataFrame) -> DataFrame:
    """Rows per kind of tag-string defect (a row may have several)."""
    t = F.col("tags")
    non_empty = F.filter(tag_pieces("tags"), lambda p: p != F.lit(""))
    tests = {
        "empty": t == F.lit(""),
        "edge_delimiter": has_edge_delimiter("tags"),
        "empty_piece": t.contains("||"),
        "repeated_tag": F.size(F.array_distinct(non_empty)) < F.size(non_empty),
        "upper_case": F.lower(t) != t,
        "white_space": has_white_space(t),
    }
    wide = questions.where(t.isNotNull()).agg(
        *[F.count_if(cond).alias(name) for name, cond in tests.items()])
    rows = [F.struct(F.lit(name).alias("issue"), F.col(name).cast("bigint").alias("n_rows"))
            for name in TAG_ISSUES]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def _piece_uses(questions: DataFrame) -> DataFrame:
    """Per distinct piece: occurrences over all rows and rows containing it."""
    pieces = tag_pieces("tags")
    per_row = questions.select(pieces.alias("p")).select(
        F.explode(F.array_distinct("p")).alias("tag"), "p")
    counted = per_row.select("tag", F.size(F.filter("p", lambda x: x == F.col("tag"))).alias("uses"))
    return counted.groupBy("tag").agg(F.sum("uses").cast("bigint").alias("n_uses"),
                                      F.count(F.lit(1)).alias("n_rows"))


def tag_dictionary_mismatch(questions: DataFrame, tags: DataFrame) -> DataFrame:
    """Pieces used on questions that match no dictionary tag exactly.

    Pieces are aggregated first, so the anti join sees one row per distinct
    piece; the dictionary is a fixed-size table that Spark broadcasts when
    its measured size is under the broadcast threshold.
    """
    uses = _piece_uses(questions)
    names = tags.select(F.col("tag_name").alias("tag"))
    return uses.join(names, "tag", "left_anti")


def tag_count_drift(tags: DataFrame, questions: DataFrame) -> DataFrame:
    """Each dictionary tag's stored count against the questions carrying it here."""
    carried = (questions.where(F.col("id").isNotNull())
                        .select("id", F.explode(F.array_distinct(tag_pieces("tags"))).alias("tag_name"))
                        .groupBy("tag_name").agg(F.countDistinct("id").alias("observed")))
    joined = tags.select("id", "tag_name", F.col("count").alias("stored_count")).join(
        carried, "tag_name", "left")
    observed = F.coalesce(F.col("observed"), F.lit(0)).cast("bigint")
    return joined.select("id", "tag_name", "stored_count", observed.alias("observed_questions"),
                         (F.col("stored_count") - observed).alias("difference"))


# DuckDB reference queries.

CHECK_DUPLICATE_KEYS_SQL = """
SELECT id, CAST(count(*) AS BIGINT) AS counts FROM posts_questions GROUP BY id HAVING count(*) > 1
"""

CHECK_NULL_KEYS_SQL = "SELECT id FROM posts_questions WHERE id IS NULL"

CHECK_TAG_FORMAT_SQL = """
SELECT CAST(count(id) AS BIGINT) AS questions_count FROM posts_questions
WHERE starts_with(tags, '|') OR ends_with(tags, '|')
"""

_WS = "'[\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]'"

MALFORMED_TAG_ROWS_SQL = f"""
WITH q AS (SELECT tags, list_filter(string_split(tags, '|'), lambda x: x <> '') AS ne
           FROM posts_questions WHERE tags IS NOT NULL),
c AS (SELECT count(*) FILTER (WHERE tags = '') AS empty,
             count(*) FILTER (WHERE starts_with(tags, '|') OR ends_with(tags, '|')) AS edge_delimiter,
             count(*) FILTER (WHERE contains(tags, '||')) AS empty_piece,
             count(*) FILTER (WHERE len(list_distinct(ne)) < len(ne)) AS repeated_tag,
             count(*) FILTER (WHERE lower(tags) <> tags) AS upper_case,
             count(*) FILTER (WHERE regexp_matches(tags, {_WS})) AS white_space
      FROM q)
SELECT issue, CAST(n_rows AS BIGINT) AS n_rows FROM c
UNPIVOT (n_rows FOR issue IN (empty, edge_delimiter, empty_piece, repeated_tag, upper_case, white_space))
"""

_PIECE_USES_SQL = """
  SELECT tag, CAST(count(*) AS BIGINT) AS n_uses, CAST(count(DISTINCT rid) AS BIGINT) AS n_rows
  FROM (SELECT rid, unnest(p) AS tag FROM (SELECT row_number() OVER () AS rid, string_split(tags, '|') AS p
                                            FROM posts_questions WHERE tags IS NOT NULL))
  GROUP BY tag"""

TAG_DICTIONARY_MISMATCH_SQL = f"""
SELECT u.tag, u.n_uses, u.n_rows FROM ({_PIECE_USES_SQL}) u
WHERE NOT EXISTS (SELECT 1 FROM tags d WHERE d.tag_name = u.tag)
"""

TAG_COUNT_DRIFT_SQL = """
WITH o AS (SELECT tag, count(DISTINCT id) AS observed
           FROM (SELECT id, unnest(string_split(tags, '|')) AS tag FROM posts_questions
                 WHERE id IS NOT NULL AND tags IS NOT NULL) GROUP BY tag)
SELECT t.id, t.tag_name, t.count AS stored_count, CAST(coalesce(o.observed, 0) AS BIGINT) AS observed_questions,
       CAST(t.count - coalesce(o.observed, 0) AS BIGINT) AS difference
FROM tags t LEFT JOIN o ON o.tag = t.tag_name
"""
