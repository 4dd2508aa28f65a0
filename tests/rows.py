"""Small hand-built forum rows for edge cases (all values are made up for the tests)."""

from datetime import datetime, timezone

from forumlens.sources.schemas import POSTS_ANSWERS, POSTS_QUESTIONS


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def _frame(spark, schema, rows):
    names = schema.fieldNames()
    data = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(data, schema)


def questions(spark, rows):
    """Question rows from dicts; missing columns are null."""
    return _frame(spark, POSTS_QUESTIONS, rows)


def answers(spark, rows):
    return _frame(spark, POSTS_ANSWERS, rows)


def q(id, tags, created="2022-03-01 10:00:00", answers=1, accepted=None, title="A plain title for a question",
      body="<p>text</p>", **extra):
    row = dict(id=id, tags=tags, creation_date=ts(created) if created else None, answer_count=answers,
               accepted_answer_id=accepted, title=title, body=body)
    row.update(extra)
    return row
