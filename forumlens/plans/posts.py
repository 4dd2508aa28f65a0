"""Questions and answers as one posts table, as nested threads and as links to the tag dictionary.

A question exported more than once counts as its current row: the one with the
latest activity, then the greatest score, views and comments, then the greatest
remaining columns in the table's order.  All analyses of current questions start
from :func:`current_questions`, which moves only the columns they use.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.functions.tags import tag_pieces
from forumlens.operators.snapshots import latest_fields, latest_rows
from forumlens.plans.sqlparts import CURRENT_QUESTIONS, whole_number as sql_whole_number
from forumlens.sources.schemas import POSTS_QUESTIONS
from forumlens.sources.sinks import assert_not_source

QUESTION, ANSWER = 1, 2
#: Columns of the posts table; numbers that an export holds as text become numbers.
TEXT = {"title", "body", "last_editor_display_name", "owner_display_name", "tags"}
#: Ids that are sent to every task at most; beyond that, rows are shuffled by id.
BROADCAST_IDS = 1_000_000


def whole_number(text: str | Column) -> Column:
    """The number that a text spells with digits and an optional minus sign.

    Null for any other text, also with spaces or a plus sign, and beyond 64 bits.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("bigint"))


def as_posts(rows: DataFrame, post_type: int) -> DataFrame:
    """Rows of either export with the types of the posts table."""
    def column(name: str) -> Column:
        if name == "post_type_id":
            return F.lit(post_type).cast("bigint").alias(name)
        is_text = rows.schema[name].dataType.typeName() == "string" and name not in TEXT
        return whole_number(name).alias(name) if is_text else F.col(name)

    return rows.select(*[column(f.name) for f in POSTS_QUESTIONS.fields])


def current_questions(questions: DataFrame, fields: list[str]) -> DataFrame:
    """The current row of every question id, reduced to ``id`` and ``fields``."""
    return latest_fields(as_posts(questions, QUESTION), fields)


def distinct_answers(answers: DataFrame, fields: list[str]) -> DataFrame:
    """One row per answer id with ``fields``; rows of one id are copies."""
    row = F.max(F.struct(*fields)).alias("_row")
    return answers.where(F.col("id").isNotNull()).groupBy("id").agg(row).select("id", *[F.col("_row")[f].alias(f) for f in fields])


def resolve_repeated(posts: DataFrame, resolve: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``resolve(posts)`` for a function that only changes rows with a repeated id; rows without an id go.

    Where few ids repeat, only their rows are resolved, and no other row is shuffled.
    """
    posts = posts.where(F.col("id").isNotNull())
    repeated = posts.groupBy("id").count().where("count > 1").select("id")
    if repeated.limit(BROADCAST_IDS + 1).count() > BROADCAST_IDS:
        return resolve(posts)
    repeated = F.broadcast(repeated)
    return posts.join(repeated, "id", "left_anti").unionByName(resolve(posts.join(repeated, "id", "left_semi")))


def unified_posts(questions: DataFrame, answers: DataFrame, target: str, quarantine: str) -> DataFrame:
    """Write questions and answers as one table to ``target``, replacing it, one row per id and post type.

    Rows without an id go to ``quarantine/posts_questions`` and
    ``quarantine/posts_answers`` as they are.  Returns the table as read back.
    """
    for source, rows in (("posts_questions", questions), ("posts_answers", answers)):
        assert_not_source(rows, target)
        assert_not_source(rows, quarantine)
        rows.where(F.col("id").isNull()).write.mode("overwrite").parquet(f"{quarantine}/{source}")
    posts = resolve_repeated(as_posts(questions, QUESTION), latest_rows).unionByName(
        resolve_repeated(as_posts(answers, ANSWER), latest_rows))
    posts.write.mode("overwrite").parquet(target)
    return questions.sparkSession.read.schema(posts.schema).parquet(target)


def question_threads(questions: DataFrame, answers: DataFrame, comments: DataFrame) -> DataFrame:
    """Every current question with its answers and all comments as nested lists.

    Comments are gathered per post and answers per question before they meet, so
    no join multiplies rows.  Lists are ordered by time, then id, and empty where
    there is nothing; answers and comments without a question appear nowhere.
    """
    entry = F.struct("creation_date", "id", "text")
    per_post = comments.groupBy("post_id").agg(F.array_sort(F.collect_list(entry)).alias("found")).select(
        "post_id", F.transform("found", lambda c: F.struct(c["id"].alias("id"), c["creation_date"].alias("creation_date"),
                                                           c["text"].alias("text"))).alias("comments"))

    def with_comments(posts: DataFrame) -> DataFrame:
        joined = posts.join(per_post, posts["id"] == per_post["post_id"], "left")
        empty = F.array().cast(per_post.schema["comments"].dataType)
        return joined.select(*posts.columns, F.coalesce("comments", empty).alias("comments"))

    each = with_comments(distinct_answers(answers, ["parent_id", "creation_date", "score", "body"]))
    per_question = each.groupBy("parent_id").agg(
        F.array_sort(F.collect_list(F.struct("creation_date", "id", "score", "body", "comments"))).alias("found"))
    threads = with_comments(current_questions(questions, ["title", "creation_date", "accepted_answer_id"]))
    joined = threads.join(per_question, threads["id"] == per_question["parent_id"], "left")
    nested = F.transform(F.coalesce("found", F.array().cast(per_question.schema["found"].dataType)), lambda a: F.struct(
        a["id"].alias("id"), a["creation_date"].alias("creation_date"), a["score"].alias("score"), a["body"].alias("body"),
        F.coalesce(a["id"] == F.col("accepted_answer_id"), F.lit(False)).alias("is_accepted"), a["comments"].alias("comments")))
    return joined.select("id", "title", "creation_date", "accepted_answer_id", "comments", nested.alias("answers"))


def tidy_tag(tag: str | Column) -> Column:
    """A tag without spaces at its ends and with A-Z in lower case; other characters stay."""
    return F.translate(F.trim(F.col(tag) if isinstance(tag, str) else tag), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def matched_tags(questions: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Every tag piece of the current questions as written, with the dictionary entry that it names, if any.

    Both are tidied before they are compared; of entries that are then equal the
    one with the smallest id is named.  Pieces that are empty then are left out.
    """
    entries = dictionary.where(F.col("tag_name").isNotNull()).groupBy(tidy_tag("tag_name").alias("tidy")).agg(
        F.min(F.struct(F.col("id").alias("tag_id"), "tag_name")).alias("entry"))
    pieces = current_questions(questions, ["tags"]).select(F.col("id").alias("question_id"), F.explode(tag_pieces("tags")).alias("piece")) \
        .withColumn("tidy", tidy_tag("piece")).where("tidy <> ''")
    return pieces.join(entries, "tidy", "left").select("question_id", "piece", "entry.tag_id", "entry.tag_name")


def question_tag_links(questions: DataFrame, dictionary: DataFrame, target: str, quarantine: str) -> DataFrame:
    """Write one row per question and dictionary tag to ``target``, replacing it, and pieces that name no tag to ``quarantine``."""
    for rows, folder in ((questions, target), (questions, quarantine), (dictionary, target), (dictionary, quarantine)):
        assert_not_source(rows, folder)
    matched = matched_tags(questions, dictionary)
    matched.where(F.col("tag_id").isNull()).select("question_id", "piece").write.mode("overwrite").parquet(quarantine)
    links = matched.where(F.col("tag_id").isNotNull()).select("question_id", "tag_id", "tag_name").distinct()
    links.write.mode("overwrite").parquet(target)
    return questions.sparkSession.read.schema(links.schema).parquet(target)


# DuckDB reference queries.

def _sql_columns(question: bool) -> str:
    text = {"parent_id"} if question else {"accepted_answer_id", "answer_count", "favorite_count", "view_count"}
    return ", ".join(f"CAST({QUESTION if question else ANSWER} AS BIGINT) AS post_type_id" if f.name == "post_type_id"
                     else f"{sql_whole_number(f.name)} AS {f.name}" if f.name in text else f.name for f in POSTS_QUESTIONS.fields)


UNIFIED_POSTS_SQL = f"""
WITH {CURRENT_QUESTIONS}
SELECT {_sql_columns(True)} FROM current
UNION ALL
SELECT DISTINCT {_sql_columns(False)} FROM posts_answers WHERE id IS NOT NULL
"""

QUESTION_THREADS_SQL = f"""
WITH {CURRENT_QUESTIONS},
per_post AS (
  SELECT post_id, list({{'id': id, 'creation_date': creation_date, 'text': text}} ORDER BY creation_date, id) AS comments
  FROM comments GROUP BY post_id),
per_question AS (
  SELECT a.parent_id, list({{'id': a.id, 'creation_date': a.creation_date, 'score': a.score, 'body': a.body,
                            'is_accepted': coalesce(a.id = q.accepted_answer_id, false), 'comments': coalesce(p.comments, [])}}
                           ORDER BY a.creation_date, a.id) AS answers
  FROM (SELECT DISTINCT id, parent_id, creation_date, score, body FROM posts_answers) a
  JOIN current q ON q.id = a.parent_id LEFT JOIN per_post p ON p.post_id = a.id GROUP BY a.parent_id)
SELECT q.id, q.title, q.creation_date, q.accepted_answer_id, coalesce(p.comments, []) AS comments, coalesce(a.answers, []) AS answers
FROM current q LEFT JOIN per_post p ON p.post_id = q.id LEFT JOIN per_question a ON a.parent_id = q.id
"""

_TIDY = "translate(trim({}, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

QUESTION_TAG_LINKS_SQL = f"""
WITH {CURRENT_QUESTIONS},
entries AS (SELECT {_TIDY.format("tag_name")} AS tidy, min(id) AS tag_id FROM tags GROUP BY 1),
pieces AS (SELECT id AS question_id, {_TIDY.format("unnest(string_split(tags, '|'))")} AS tidy FROM current WHERE tags IS NOT NULL)
SELECT DISTINCT question_id, tag_id, tag_name FROM pieces JOIN entries USING (tidy) JOIN tags ON tags.id = tag_id WHERE tidy <> ''
"""
