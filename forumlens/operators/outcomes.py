"""Question outcome aggregates.

Most reports measure the same three things per group: questions (non-null
ids), answers (the stored ``answer_count``) and accepted answers (non-null
``accepted_answer_id``).  All are declarative aggregates, so Spark computes
them partially in every task and shuffles one row per group and task; a hot
group such as the ``python`` tag costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.functions.tags import tag_pieces


def outcome_aggregates(answers_mean: bool = False) -> list[Column]:
    aggs = [
        F.count("id").alias("total_questions"),
        F.sum("answer_count").alias("total_answers"),
        F.count("accepted_answer_id").alias("accepted"),
    ]
    if answers_mean:
        aggs.append(F.count("answer_count").alias("answer_rows"))
    return aggs


def explode_tags(df: DataFrame, tags: str = "tags", alias: str = "tag") -> DataFrame:
    """One row per tag piece of each row; rows with null tags produce none."""
    others = [c for c in df.columns if c != tags]
    return df.select(*others, F.explode(tag_pieces(tags)).alias(alias))
