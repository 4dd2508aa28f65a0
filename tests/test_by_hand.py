"""Analyses across the forum tables on a few made-up rows, with results worked out by hand."""

from datetime import date
from types import SimpleNamespace

import pytest

from forumlens.plans import activity
from forumlens.sources.schemas import SCHEMAS
from rows import _frame, q, questions, ts


@pytest.fixture(scope="module")
def forum(spark):
    def table(name, columns, rows):
        return _frame(spark, SCHEMAS[name], [dict(zip(columns.split(), r, strict=True)) for r in rows])

    return SimpleNamespace(
        questions=questions(spark, [
            q(1, "a|b", answers=1, owner_user_id=7, last_activity_date=ts("2022-03-02 00:00:00")),
            q(1, "a|b", answers=2, owner_user_id=7, last_activity_date=ts("2022-03-05 00:00:00"), accepted=11),
            q(2, "a||a", created="2022-12-31 00:00:00", answers=None, accepted=99, owner_user_id=8),
            q(3, None, created="2021-05-01 00:00:00", answers=0, accepted=11, owner_user_id=7),
            q(None, "b", created="2022-06-01 00:00:00", answers=0, owner_user_id=7),
            q(4, "A", created="2022-12-31 23:59:59.999999", answers=3)]),
        answers=table("posts_answers", "id parent_id creation_date owner_user_id", [
            (11, 1, ts("2022-03-01 12:30:00"), 8), (11, 1, ts("2022-03-01 12:30:00"), 8),
            (12, 1, ts("2022-03-01 09:59:58.500000"), None),
            (13, 50, ts("2021-12-31 23:59:59"), 8), (14, 4, ts("2023-01-01 00:00:00"), 7)]),
        comments=table("comments", "id post_id creation_date", [
            (21, 1, ts("2022-03-01 09:00:00")), (22, 11, ts("2022-03-01 12:00:00")), (23, 12, ts("2022-03-02 00:00:00")),
            (24, 77, ts("2022-04-01 00:00:00")), (25, 1, ts("2022-03-03 00:00:00"))]),
        users=table("users", "id display_name reputation", [(7, " Ann ", 99)]),
        tags=table("tags", "id tag_name count", [(1, "a", 5), (2, "c", 0)]))


@pytest.mark.parametrize(("as_of", "years_back", "ids"), [
    (date(2022, 7, 1), 0, [1, 1, 2, 4, None]), (date(2022, 1, 1), 1, [1, 1, 2, 3, 4, None]), (date(2023, 1, 1), 0, [])])
def test_last_years_count_from_a_given_day(forum, as_of, years_back, ids):
    found = activity.questions_last_years(forum.questions, as_of, years_back)
    assert sorted((r.id for r in found.select("id").collect()), key=str) == ids
