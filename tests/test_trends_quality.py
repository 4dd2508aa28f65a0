import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from forumlens.functions.numeric import rounded_growth_pct, rounded_pct, rounded_ratio
from forumlens.plans import quality, trends
from forumlens.sources.tables import ForumTables
from rows import q, questions


def test_rounding_is_half_away_from_zero_on_decimal_value(spark):
    df = spark.createDataFrame([(23, 40), (1, 3), (0, 0), (None, 5), (-23, 40), (5, 8000)], "n long, d long")
    got = [(r.a, r.b) for r in df.select(rounded_ratio("n", "d").alias("a"), rounded_pct("n", "d").alias("b")).collect()]
    assert got == [(0.58, 57.5), (0.33, 33.33), (None, None), (None, None), (-0.58, -57.5), (0.0, 0.06)]


def test_growth_uses_unrounded_ratios_and_previous_existing_year(spark):
    rows = [q(i, "python", created=f"{y}-05-01 00:00:00", answers=a)
            for i, (y, a) in enumerate([(2012, 2), (2012, 1), (2014, 1), (2014, 1), (2014, 1), (2015, 0)])]
    rows += [q(100, "dbt", created="2021-01-01 00:00:00", answers=None)]
    got = {(r.tag, r.post_year): r for r in trends.tag_yoy_trend(questions(spark, rows)).collect()}
    assert got[("python", 2012)].ratio_yoy_growth_pct is None
    # 1.5 -> 1.0 (2013 is missing, so 2014 compares with 2012): -33.33
    assert got[("python", 2014)].ratio_yoy_growth_pct == -33.33
    assert got[("python", 2014)].q_to_a_ratio == 1.0
    # previous ratio 1.0, current 0 -> -100
    assert got[("python", 2015)].ratio_yoy_growth_pct == -100.0
    assert got[("dbt", 2021)].q_to_a_ratio is None


def test_growth_null_when_previous_ratio_is_zero(spark):
    df = spark.createDataFrame([(3, 2, 0, 4), (3, 2, None, 4), (3, 0, 1, 4)], "cn long, cd long, pn long, pd long")
    got = [r.g for r in df.select(rounded_growth_pct("cn", "cd", "pn", "pd").alias("g")).collect()]
    assert got == [None, None, None]


def test_trend_order(spark, sf001):
    rows = trends.tag_yoy_trend(ForumTables(spark, sf001).questions).collect()
    keys = [(-r.post_year, r.tag) for r in rows]
    assert keys == sorted(keys)


FEATURE_ROWS = [
    q(1, "a", title="Need HELP asap", body=None),
    q(2, "a", title=None, body="<p>" + "x" * 6000 + "<code>y</code></p>"),
    q(3, "a", title="Helpful answers about <CODE>", body="<p><CODE>short</CODE></p>", created="2022-01-01 12:00:00"),
    q(4, "a", title="A calm question title that is long enough", body="<p>" + "z" * 300 + "</p>",
      created="2022-01-03 12:00:00"),
]


def test_feature_flags_on_odd_rows(spark):
    got = {r.id: r for r in quality.quality_features(questions(spark, FEATURE_ROWS)).collect()}
    assert got[1].is_desperate_title is True and got[1].has_no_code_block is False
    assert got[1].is_too_long is None and got[1].is_too_short is None
    assert got[2].is_short_title is None and got[2].is_desperate_title is None
    assert got[2].has_no_code_block is False and got[2].is_too_long is True
    assert got[3].is_desperate_title is True and got[3].has_no_code_block is True
    assert got[3].day_type == "weekend" and got[4].day_type == "weekday"
    assert got[4].is_short_title is False and got[4].is_too_short is False


def test_inverted_desperate_flag(spark):
    rows = questions(spark, FEATURE_ROWS)
    plain = {r.id: r.is_desperate_title for r in quality.quality_features(rows).collect()}
    inverted = {r.id: r.is_desperate_title for r in quality.quality_features(rows, invert_desperate=True).collect()}
    assert inverted == {k: (None if v is None else not v) for k, v in plain.items()}


def test_driver_counts_sum_to_window_ids(spark, odd):
    qs = ForumTables(spark, odd).questions
    drivers = quality.quality_drivers(qs)
    total = drivers.agg(F.sum("total_questions")).first()[0]
    window = quality.quality_features(qs).agg(F.count("id")).first()[0]
    assert total == window


def _brute_percentile(values, p):
    s = sorted(values)
    return s[math.ceil(p * len(s)) - 1]


def test_calibrated_thresholds_are_exact(spark, sf001):
    qs = ForumTables(spark, sf001).questions
    th = quality.length_thresholds(qs).first()
    feats = qs.where("creation_date between '2022-01-01' and '2022-12-31'").select(
        F.char_length("title").alias("t"), F.char_length("body").alias("b")).collect()
    assert th.title_threshold == _brute_percentile([r.t for r in feats if r.t is not None], 0.10)
    assert th.body_threshold == _brute_percentile([r.b for r in feats if r.b is not None], 0.95)


def _check_approx(values, p, got):
    values = [v for v in values if v is not None]
    n = len(values)
    assert got in set(values)
    assert sum(v < got for v in values) / n <= p + 0.01
    assert sum(v <= got for v in values) / n >= p - 0.01


def test_correlation_matches_numpy(spark, sf001):
    qs = ForumTables(spark, sf001).questions
    feats = quality.quality_features(qs).toPandas()
    feats["is_weekend"] = feats.day_type == "weekend"
    got = {r.feature: r for r in quality.feature_outcome_correlation(qs).collect()}
    assert set(got) == set(quality.FLAGS) | {"is_weekend"}
    for name, row in got.items():
        sub = feats[feats[name].notna()]
        x = sub[name].astype(float).to_numpy()
        a = sub.accepted_answer_id.notna().astype(float).to_numpy()
        assert row.n_rows == len(sub)
        if len(sub) < 2 or x.std() == 0 or a.std() == 0:
            assert row.corr_approved is None
        else:
            assert row.corr_approved == pytest.approx(np.corrcoef(x, a)[0, 1])
