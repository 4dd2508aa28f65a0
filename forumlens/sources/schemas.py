"""Declared schemas of the five forum tables.

Files are read with these schemas instead of inferring them, so a file with
a drifted column type fails at read time rather than silently changing the
meaning of an analysis.  Questions and answers share the twenty post columns
but not all their types: the answer export stores the question-only counters
as strings and ``parent_id`` as a long.
"""

from __future__ import annotations

from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

L, S, T = LongType(), StringType(), TimestampType()


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


def _post_columns(*, question: bool) -> StructType:
    counter = L if question else S
    return _struct(
        ("id", L), ("title", S), ("body", S),
        ("accepted_answer_id", counter), ("answer_count", counter),
        ("comment_count", L), ("community_owned_date", T), ("creation_date", T),
        ("favorite_count", counter), ("last_activity_date", T), ("last_edit_date", T),
        ("last_editor_display_name", S), ("last_editor_user_id", L),
        ("owner_display_name", S), ("owner_user_id", L),
        ("parent_id", S if question else L), ("post_type_id", L), ("score", L),
        ("tags", S), ("view_count", counter),
    )


POSTS_QUESTIONS = _post_columns(question=True)
POSTS_ANSWERS = _post_columns(question=False)

COMMENTS = _struct(
    ("id", L), ("text", S), ("creation_date", T), ("post_id", L),
    ("user_id", L), ("user_display_name", S), ("score", L),
)

USERS = _struct(
    ("id", L), ("display_name", S), ("about_me", S), ("age", S),
    ("creation_date", T), ("last_access_date", T), ("location", S),
    ("reputation", L), ("up_votes", L), ("down_votes", L), ("views", L),
    ("profile_image_url", S), ("website_url", S),
)

TAGS = _struct(
    ("id", L), ("tag_name", S), ("count", L), ("excerpt_post_id", L), ("wiki_post_id", L),
)

SCHEMAS: dict[str, StructType] = {
    "posts_questions": POSTS_QUESTIONS,
    "posts_answers": POSTS_ANSWERS,
    "comments": COMMENTS,
    "users": USERS,
    "tags": TAGS,
}

TABLES: tuple[str, ...] = tuple(SCHEMAS)
