from functools import reduce

import pytest
from pyspark.sql import DataFrame, functions as F

from conftest import data_dir
from forumlens.plans import tags
from forumlens.sources.tables import ForumTables
from oracle import assert_matches, duck, rows_of, same_rows
from rows import q, questions


def _with_threshold(sql: str, n: int) -> str:
    return sql.replace("> 1000", f"> {n}")


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("fn,sql", [
    (tags.tag_metrics, tags.TAG_METRICS_SQL),
    (tags.tag_combination_metrics, tags.TAG_COMBINATION_METRICS_SQL),
    (tags.tag_report, tags.TAG_REPORT_SQL),
    (tags.window_rankings, tags.WINDOW_RANKINGS_SQL),
    (tags.tag_leaderboard, tags.TAG_LEADERBOARD_SQL),
])
def test_tag_reports_match_sql_with_small_groups(spark, folder, fn, sql):
    root = data_dir(folder)
    qs = ForumTables(spark, root).questions
    assert_matches(fn(qs, min_questions=1), duck(root), _with_threshold(sql, 1))


def test_default_threshold_keeps_only_large_groups(spark, sf001):
    qs = ForumTables(spark, sf001).questions
    assert tags.tag_metrics(qs).count() == 0
    assert tags.tag_metrics(qs, min_questions=0).count() > 0


EDGE = [
    q(1, "b|a"), q(2, "a|b", accepted=10), q(3, "|x|"), q(4, ""), q(5, None),
    q(6, "a|a"), q(6, "a|a"), q(None, "a"), q(7, "A"), q(8, " a"),
    q(9, "a", created="2022-12-31 00:00:00"), q(10, "a", created="2022-12-31 00:00:01"),
    q(11, "a", created=None), q(12, "a", created="2021-12-31 23:59:59"), q(13, "a|b", answers=None),
]


def test_tag_metrics_edge_rows(spark):
    got = {r.tag: r for r in tags.tag_metrics(questions(spark, EDGE), min_questions=0).collect()}
    # 'a' pieces: ids 1, 2, 6 (twice in each of two rows), the null id, 9 and 13;
    # ' a' and 'A' are other tags, and 10 to 12 fall outside the window.
    assert got["a"].total_questions == 1 + 1 + 4 + 0 + 1 + 1
    # Id 13 has a null answer count, which the sum skips.
    assert got["a"].total_answers == 1 + 1 + 4 + 1 + 1 + 0
    assert got[""].total_questions == 1 + 2        # '' row and both edges of '|x|'
    assert "A" in got and " a" in got
    assert got["b"].approved_rate == pytest.approx(100.0 / 3)


def test_combination_is_order_free_and_keeps_empty_pieces(spark):
    got = {r.tag: r.total_questions for r in
           tags.tag_combination_metrics(questions(spark, EDGE), min_questions=0).collect()}
    assert got["a|b"] == 3
    assert got["||x"] == 1
    assert got["a|a"] == 2
    assert "" not in got


def test_reordering_tags_changes_no_combination(spark, sf001):
    qs = ForumTables(spark, sf001).questions
    reversed_tags = qs.withColumn("tags", F.array_join(F.reverse(F.split("tags", "[|]", -1)), "|"))
    a = rows_of(tags.tag_combination_metrics(qs, min_questions=0))
    b = rows_of(tags.tag_combination_metrics(reversed_tags, min_questions=0))
    assert same_rows(a, b)


def test_window_rankings_equal_report(spark, sf001):
    qs = ForumTables(spark, ForumTables(spark, sf001).root).questions
    report = rows_of(tags.tag_report(qs, min_questions=0))
    ranked = tags.window_rankings(qs, min_questions=0)
    assert same_rows(report, rows_of(ranked.drop("rank")))
    assert {r.category for r in ranked.collect()} == {c[0] for c in tags.REPORT_LISTS}


def test_report_rows_come_list_by_list_in_order(spark, sf001):
    qs = ForumTables(spark, sf001).questions
    rows = tags.tag_report(qs, min_questions=0).collect()
    cats = [r.category for r in rows]
    assert cats == sorted(cats)
    first = [r for r in rows if r.category.startswith("1.")]
    answers = [r.total_answers for r in first]
    assert answers == sorted(answers, reverse=True)


def test_leaderboard_grain_and_direction(spark, sf001):
    qs = ForumTables(spark, sf001).questions
    lb = tags.tag_leaderboard(qs, grain="combination", metric="approved_rate", ascending=True, k=3,
                              min_questions=0).collect()
    assert [r["rank"] for r in lb] == [1, 2, 3]
    rates = [r.approved_rate for r in lb]
    assert rates == sorted(rates)
    with pytest.raises(ValueError):
        tags.tag_leaderboard(qs, grain="pair")


def test_tag_report_plan_reads_no_body_and_reuses_aggregates(spark, sf001):
    qs = ForumTables(spark, sf001).questions
    plan = tags.tag_report(qs)._jdf.queryExecution().executedPlan().toString()
    assert "body" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert "PushedFilters: [IsNotNull(creation_date), GreaterThanOrEqual(creation_date" in plan
    # Two aggregates feed seven lists: two shuffles are planned and reused five times.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        static = tags.tag_report(qs)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert static.count("ReusedExchange") == 5
    assert static.count("FileScan parquet") == 2
