"""Joins that broadcast hot keys and shuffle the rest equal the plain join."""

import pytest
from pyspark.sql import functions as F

from forumlens.operators.hotkeys import HOT_KEY, hot_keys, join_splitting_hot_keys
from oracle import rows_of, same_rows

N = 9000


def _many(spark):
    # Key 5 holds a third of the rows, key 7 a sixth; some keys are null and
    # some (900-999) have no partner on the one side.
    n = F.col("id")
    key = (F.when(n % 3 == 0, F.lit(5)).when(n % 6 == 1, F.lit(7))
            .when(n % 17 == 0, F.lit(None)).otherwise(n % 1000))
    return spark.range(0, N).select(n.alias("row_id"), key.cast("bigint").alias("k"),
                                    (n % 11).alias("payload"))


def _one(spark):
    # One row per key 0-899, plus a row with a null key that must match nothing.
    keyed = spark.range(0, 900).select(F.col("id").alias("qk"), (F.col("id") * 2).alias("v"))
    null_row = spark.range(1).select(F.lit(None).cast("bigint").alias("qk"), F.lit(-1).cast("bigint").alias("v"))
    return keyed.unionByName(null_row)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("share", [1e-4, 0.05, 0.2, 0.5])
def test_equals_plain_join(spark, how, share):
    many, one = _many(spark), _one(spark)
    got = join_splitting_hot_keys(many, one, "k", "qk", how, share=share)
    want = many.join(one, many["k"] == one["qk"], how)
    assert got.columns == want.columns
    assert same_rows(rows_of(got), rows_of(want))


def test_hot_keys_are_the_heavy_ones(spark):
    many = _many(spark)
    assert {r[HOT_KEY] for r in hot_keys(many, "k", share=0.05).collect()} == {5, 7}
    assert {r[HOT_KEY] for r in hot_keys(many, "k", share=0.2).collect()} == {5}


def test_hot_key_count_is_bounded_by_the_share(spark):
    # Every key holds the same share; none may exceed it, so none is hot.
    even = spark.range(0, 1000).select((F.col("id") % 10).alias("k"))
    assert hot_keys(even, "k", share=0.1).count() == 0
    assert hot_keys(even, "k", share=0.099).count() == 10


def test_hot_rows_are_not_shuffled(spark):
    many, one = _many(spark), _one(spark)
    df = join_splitting_hot_keys(many, one, "k", "qk", "inner", share=0.05)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin [k" in plan and "LeftSemi" in plan and "LeftAnti" in plan, plan


@pytest.mark.parametrize("share", [0.0, 1.0, -0.5])
def test_share_must_be_a_fraction(spark, share):
    with pytest.raises(ValueError):
        hot_keys(_many(spark), "k", share=share)


def test_rejects_joins_that_keep_one_side_rows(spark):
    with pytest.raises(ValueError):
        join_splitting_hot_keys(_many(spark), _one(spark), "k", "qk", "full")


@pytest.mark.parametrize("how", ["inner", "left_anti"])
def test_weighing_keys_on_another_frame_keeps_the_result(spark, how):
    # Each row of many appears three times in the weighed frame, as copies
    # of one row would before they are collapsed.
    many, one = _many(spark), _one(spark)
    copies = many.unionByName(many).unionByName(many)
    got = join_splitting_hot_keys(many, one, "k", "qk", how, share=0.05, weigh_on=copies)
    want = many.join(one, many["k"] == one["qk"], how)
    assert same_rows(rows_of(got), rows_of(want))
