"""CSV round trips, rounding at the half, and years that lose their rows, with hand-computed results."""

from pyspark.sql import functions as F

from forumlens.functions.numeric import rounded_growth_pct, rounded_ratio
from forumlens.plans.layout import read_upserted, upsert_years
from forumlens.sources.sinks import csv_round_trip
from tests.rows import q, questions


def test_csv_keeps_every_string(spark, scratch):
    values = ["", None, " a", "b ", 'say "x"', "two\nlines", "a,b", "back\\slash"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "n int, v string")
    assert [r.v for r in csv_round_trip(df, f"{scratch}/two").orderBy("n").collect()] == values


def test_csv_keeps_rows_whose_only_field_is_null(spark, scratch):
    df = spark.createDataFrame([(None,), (7,)], "id long")
    assert csv_round_trip(df, f"{scratch}/one").count() == 2


def test_growth_is_rounded_once(spark):
    row = spark.sql("select 40007L cn, 40001L cd, 1L pn, 1L pd, 39995L dn").select(
        rounded_growth_pct("cn", "cd", "pn", "pd").alias("up"), rounded_growth_pct("dn", "cd", "pn", "pd").alias("down"),
        rounded_ratio(F.lit(23), F.lit(40)).alias("half"), rounded_ratio(F.lit(1), F.lit(0)).alias("none")).first()
    assert tuple(row) == (0.01, -0.01, 0.58, None)


def test_upsert_empties_a_year_without_rows(spark, scratch):
    both = questions(spark, [q(1, "a", "2014-05-01 00:00:00"), q(2, "b", "2015-05-01 00:00:00")])
    upsert_years(both, f"{scratch}/t", 2014, 2015)
    upsert_years(both.where("id = 2"), f"{scratch}/t", 2014)
    assert [(r.post_year, r.tag) for r in read_upserted(spark, f"{scratch}/t").collect()] == [(2015, "b")]
