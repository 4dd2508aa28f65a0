import os
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from forumlens.operators.snapshots import latest_rows
from forumlens.plans import layout, trends
from forumlens.sources import sinks
from forumlens.sources.schemas import POSTS_QUESTIONS
from forumlens.sources.tables import ForumTables, table_path
from oracle import rows_of, same_rows
from rows import q, questions, ts


def test_latest_rows_against_brute_force(spark, odd):
    qs = ForumTables(spark, odd).questions
    got = {r.id: r for r in latest_rows(qs).collect()}
    pdf = qs.toPandas()
    pdf = pdf[pdf.id.notna()]
    keys = ["last_activity_date", "score", "view_count", "comment_count"]
    for qid, grp in pdf.groupby("id"):
        ranked = sorted(grp.to_dict("records"),
                        key=lambda r: tuple((0, 0) if pd.isna(r[k]) else (1, r[k]) for k in keys))
        top = ranked[-1]
        row = got[int(qid)]
        for k in keys:
            expected = None if pd.isna(top[k]) else top[k]
            actual = getattr(row, k)
            if k == "last_activity_date" and expected is not None:
                expected = expected.to_pydatetime().replace(tzinfo=None)
                actual = actual.replace(tzinfo=None)
            assert actual == expected
    assert len(got) == pdf.id.nunique()


def test_latest_rows_prefers_later_then_higher_score_and_drops_null_ids(spark):
    rows = [q(1, "a", last_activity_date=ts("2022-01-01 00:00:00"), score=9),
            q(1, "a", last_activity_date=ts("2022-06-01 00:00:00"), score=1),
            q(2, "b", last_activity_date=None, score=5),
            q(2, "b", last_activity_date=None, score=None),
            q(3, "c", score=2), q(3, "c", score=2),
            q(None, "d")]
    got = {r.id: r for r in latest_rows(questions(spark, rows)).collect()}
    assert set(got) == {1, 2, 3}
    assert got[1].score == 1 and got[2].score == 5


def test_partitioned_rewrite_round_trip_and_rerun(spark, sf001, scratch):
    qs = ForumTables(spark, sf001).questions
    target = os.path.join(scratch, "by_day")
    layout.partitioned_rewrite(qs, target)
    layout.partitioned_rewrite(qs, target)
    back = layout.read_partitioned(spark, target)
    assert back.columns == POSTS_QUESTIONS.fieldNames() + ["creation_day"]
    expected = qs.where("creation_date >= timestamp'2010-01-01 00:00:00'").withColumn(
        "creation_day", F.to_date("creation_date"))
    assert same_rows(rows_of(back), rows_of(expected))
    audit = layout.partition_audit(spark, target)
    assert audit.agg(F.sum("n_rows")).first()[0] == expected.count()
    pruned = back.where(F.col("creation_day") == F.lit("2015-03-02").cast("date"))
    assert "PartitionFilters: [isnotnull(creation_day" in pruned._jdf.queryExecution().executedPlan().toString()


def test_clustered_rewrite_orders_tags_within_each_file(spark, sf001, scratch):
    qs = ForumTables(spark, sf001).questions
    target = os.path.join(scratch, "clustered")
    layout.clustered_rewrite(qs, target)
    back = layout.read_partitioned(spark, target)
    assert back.count() == qs.where("creation_date >= timestamp'2010-01-01 00:00:00'").count()
    for day_dir in os.listdir(target)[:40]:
        folder = os.path.join(target, day_dir)
        if not os.path.isdir(folder):
            continue
        for f in os.listdir(folder):
            if f.endswith(".parquet"):
                t = pd.read_parquet(os.path.join(folder, f), columns=["tags"]).tags.tolist()
                nulls = sum(x is None for x in t)
                assert all(x is None for x in t[:nulls])
                assert t[nulls:] == sorted(t[nulls:])


def test_rewrite_refuses_to_write_over_its_source(spark, sf001):
    qs = ForumTables(spark, sf001).questions
    with pytest.raises(ValueError):
        layout.partitioned_rewrite(qs, table_path(sf001, "posts_questions"))
    with pytest.raises(ValueError):
        layout.partitioned_rewrite(qs, sf001)


def test_audit_of_unpartitioned_source_is_empty(spark, sf001):
    assert layout.partition_audit(spark, table_path(sf001, "posts_questions")).count() == 0


def test_yearly_upsert_any_order_with_reruns(spark, sf001, scratch):
    qs = ForumTables(spark, sf001).questions
    table = os.path.join(scratch, "yearly")
    years = list(range(2008, 2024))
    random.Random(7).shuffle(years)
    for y in years + years[:3]:
        layout.upsert_years(qs, table, y)
    once = os.path.join(scratch, "yearly_once")
    layout.upsert_years(qs, once, 2008, 2023)
    assert same_rows(rows_of(layout.read_upserted(spark, table)), rows_of(layout.read_upserted(spark, once)))
    # Rerunning one year leaves the others in place.
    before = layout.read_upserted(spark, table).where("post_year <> 2015").count()
    layout.upsert_years(qs, table, 2015)
    assert layout.read_upserted(spark, table).where("post_year <> 2015").count() == before


def test_csv_round_trip_keeps_nulls_and_two_decimals(spark, sf001, scratch):
    report = trends.tag_yoy_trend(ForumTables(spark, sf001).questions)
    path = os.path.join(scratch, "trend_csv")
    first = rows_of(sinks.csv_round_trip(report, path))
    # Writing again replaces the folder instead of adding to it.
    second = rows_of(sinks.csv_round_trip(report, path))
    assert same_rows(first, rows_of(report)) and same_rows(second, first)
    assert any(r[-1] is None for r in first)
    text = open([os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv")][0]).read()
    assert text.startswith("post_year,tag,")


def test_staging_load_records_checks(spark, odd, scratch):
    staging = os.path.join(scratch, "staging")
    back = layout.load_questions(spark, table_path(odd, "posts_questions"), staging)
    src = ForumTables(spark, odd).questions
    assert same_rows(rows_of(back), rows_of(src))
    checks = {r.check_name: r for r in spark.read.json(staging + "_checks").collect()}
    assert set(checks) == {"partition_columns", "duplicate_keys", "null_keys", "tag_format"}
    assert checks["partition_columns"].passed == "yes"
    assert checks["null_keys"].offending == src.where("id is null").count()


def test_snapshot_resolution_writes_quarantine(spark, odd, scratch):
    qs = ForumTables(spark, odd).questions
    current = layout.resolve_snapshots(qs, os.path.join(scratch, "cur"), os.path.join(scratch, "quar"))
    assert current.count() == qs.where("id is not null").select("id").distinct().count()
    assert spark.read.parquet(os.path.join(scratch, "quar")).count() == qs.where("id is null").count()
