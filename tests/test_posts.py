"""The posts table, threads, tag links and question history on hand-built rows (all made up for the tests)."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from forumlens.operators.snapshots import latest_fields, latest_rows
from forumlens.plans import history, posts
from forumlens.sources.schemas import COMMENTS, TAGS
from forumlens.sources.tables import ForumTables
from oracle import rows_of
from rows import _frame, answers, q, questions, ts


def a(id, parent, created="2022-03-02 00:00:00", **extra):
    return {"id": id, "parent_id": parent, "creation_date": ts(created), "post_type_id": 2, **extra}


def comments(spark, rows):
    return _frame(spark, COMMENTS, [{"id": i, "post_id": p, "creation_date": ts(t), "text": f"c{i}"} for i, p, t in rows])


def tags(spark, rows):
    return _frame(spark, TAGS, [{"id": i, "tag_name": n, "count": 0} for i, n in rows])


@pytest.mark.parametrize("text,number", [
    ("12", 12), ("-7", -7), ("007", 7), ("-0", 0), ("9223372036854775807", 2 ** 63 - 1), ("-9223372036854775808", -2 ** 63),
    ("9223372036854775808", None), ("1" * 40, None), ("", None), ("-", None), ("+5", None), (" 5", None), ("5\n", None), ("5.0", None), ("1e3", None), ("٣", None), (None, None)])
def test_numbers_held_as_text(spark, text, number):
    frame = spark.createDataFrame([(text,)], "t string").select(posts.whole_number("t").alias("n"))
    assert frame.first().n == number and frame.schema["n"].dataType.simpleString() == "bigint"


def test_unified_posts_keeps_one_row_and_quarantines_null_ids(spark, scratch):
    asked = [q(1, "a", score=1, last_activity_date=ts("2022-05-01 00:00:00")), q(1, "b", score=9, last_activity_date=ts("2022-04-01 00:00:00")),
             q(2, "x", parent_id="33"), q(2, "y", parent_id="33"), q(2, "y", parent_id="4"), q(None, "lost"), q(None, "lost"), q(7, None, post_type_id=9)]
    given = [a(7, 1, view_count="12", answer_count="x"), a(7, 1, view_count="12", answer_count="x"), a(8, 2)]
    table = posts.unified_posts(questions(spark, asked), answers(spark, given), f"{scratch}/t", f"{scratch}/q")
    found = {(r.id, r.post_type_id): r for r in table.collect()}
    assert sorted(found) == [(1, 1), (2, 1), (7, 1), (7, 2), (8, 2)] and table.count() == 5
    assert found[1, 1].tags == "a" and found[7, 2].view_count == 12 and found[7, 2].answer_count is None
    assert (found[2, 1].parent_id, found[2, 1].tags) == (33, "y")  # as a number 33 is above 4
    lost = spark.read.parquet(f"{scratch}/q/posts_questions").collect()
    assert [r.tags for r in lost] == ["lost", "lost"] and spark.read.parquet(f"{scratch}/q/posts_answers").count() == 0


@pytest.mark.parametrize("limit", [0, 1_000_000])
def test_repeating_rows_changes_no_post(spark, odd, scratch, monkeypatch, limit):
    monkeypatch.setattr(posts, "BROADCAST_IDS", limit)
    t = ForumTables(spark, odd)
    once = posts.unified_posts(t.questions, t.answers, f"{scratch}/1", f"{scratch}/q1")
    twice = posts.unified_posts(t.questions.union(t.questions), t.answers.union(t.answers), f"{scratch}/2", f"{scratch}/q2")
    assert Counter(rows_of(once)) == Counter(rows_of(twice))


def test_latest_fields_agree_with_whole_rows(spark, odd):
    rows = ForumTables(spark, odd).questions
    tied = rows.withColumn("title", F.concat("title", F.lit("!"))).withColumn("tags", F.lit("zz")).unionByName(rows)
    for frame in (rows, tied):
        fields = ["tags", "owner_user_id", "creation_date"]
        assert Counter(rows_of(latest_fields(frame, fields))) == Counter(rows_of(latest_rows(frame).select("id", *fields)))


def test_threads_nest_answers_and_comments_in_order(spark):
    asked = questions(spark, [q(1, "a", accepted=12), q(1, "a", accepted=12), q(5, "a"), q(9, "b", accepted=77)])
    given = answers(spark, [a(12, 1, "2022-03-05 00:00:00"), a(11, 1, "2022-03-05 00:00:00"), a(13, 1, "2022-03-04 00:00:00"),
                            a(13, 1, "2022-03-04 00:00:00"), a(5, 1, "2022-03-09 00:00:00"), a(99, 404)])
    said = comments(spark, [(3, 5, "2022-04-01 00:00:00"), (2, 5, "2022-04-01 00:00:00"), (4, 5, "2022-03-01 00:00:00"), (6, 404, "2022-03-01 00:00:00"), (7, 1, "2022-03-01 00:00:00")])
    found = {r.id: r for r in posts.question_threads(asked, given, said).collect()}
    assert sorted(found) == [1, 5, 9]
    assert [(x.id, x.is_accepted, [c.id for c in x.comments]) for x in found[1].answers] == [
        (13, False, []), (11, False, []), (12, True, []), (5, False, [4, 2, 3])]
    assert [c.id for c in found[5].comments] == [4, 2, 3] and found[5].answers == []  # question 5 and answer 5 share an id
    assert [c.text for c in found[1].comments] == ["c7"] and found[9].comments == [] and found[9].answers == []


def test_tag_links_repair_tags_and_keep_unmatched_pieces(spark, scratch):
    asked = questions(spark, [q(1, "|Python|| python |\tdbt|ÉCLAIR|éclair"), q(2, None), q(3, ""), q(4, "dbt|PYTHON"), q(4, "dbt|PYTHON")])
    names = tags(spark, [(9, "python"), (4, "Python "), (5, "dbt"), (6, "éclair"), (7, "unused")])
    links = posts.question_tag_links(asked, names, f"{scratch}/t", f"{scratch}/q")
    assert sorted(map(tuple, links.collect())) == [(1, 4, "Python "), (1, 6, "éclair"), (4, 4, "Python "), (4, 5, "dbt")]
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/q").collect())) == [(1, "\tdbt"), (1, "ÉCLAIR")]


def test_tag_links_ignore_order_case_and_stray_delimiters(spark, scratch):
    names = tags(spark, [(1, "a"), (2, "b-c"), (3, "d")])
    found = [posts.question_tag_links(questions(spark, [q(1, t)]), names, f"{scratch}/{k}", f"{scratch}/{k}q").collect()
             for k, t in enumerate(["a|b-c|d", "D| B-C ||A|", "|d|d|b-c|a"])]
    assert sorted(found[0]) == sorted(found[1]) == sorted(found[2]) and len(found[0]) == 3


def test_history_is_the_same_for_exports_in_any_order(spark, scratch):
    first = [q(1, "a", score=1, last_activity_date=None), q(1, "b", score=2, last_activity_date=ts("2022-01-05 00:00:00")), q(2, "x", last_activity_date=ts("2022-01-01 00:00:00"))]
    second = [q(1, "b", score=3, last_activity_date=ts("2022-01-05 00:00:00")), q(1, "c", score=0, last_activity_date=ts("2022-01-09 00:00:00")), q(None, "lost")]
    results = []
    for k, exports in enumerate([[first, second], [second, first], [first + second], [second, first, second, first]]):
        for export in exports:
            history.add_export(questions(spark, export), f"{scratch}/{k}/versions")
        results.append(sorted(rows_of(history.question_history(spark, f"{scratch}/{k}/versions", f"{scratch}/{k}/history")), key=str))
    assert results[0] == results[1] == results[2] == results[3]
    got = sorted((r[0], r[3], r[5], r[9]) for r in results[0])
    assert got == [(1, False, "a", 1), (1, False, "b", 3), (1, True, "c", 0), (2, True, "x", None)]
    assert spark.read.parquet(f"{scratch}/3/versions").count() == spark.read.parquet(f"{scratch}/0/versions").count()
