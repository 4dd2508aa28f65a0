"""The language model's strings, sums and their cost.  All texts are made up for the tests."""

import random
import time
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from forumlens.llm import language_model


def least_seconds(work: Callable[[], object]) -> float:
    """Processor time of the fastest of five runs."""
    taken = []
    for _ in range(5):
        begun = time.process_time()
        work()
        taken.append(time.process_time() - begun)
    return min(taken)


@pytest.mark.parametrize("depth", [2, 5])
def test_strings_hold_their_context(depth):
    texts = ["aBc", None, "", "é x" * 4]
    keys, lengths = language_model.byte_strings(pa.array(texts), depth)
    expected = []
    for text in texts:
        data = b"\xff" * depth + (text or "").lower().encode() + b"\xff"
        expected += [int.from_bytes(data[k - depth:k][::-1] + data[k:k + 1], "big") for k in range(depth, len(data))]
    assert keys.tolist() == expected and lengths.tolist() == [4, 1, 1, 17]


def test_sums_of_more_texts_than_sort_at_once():
    draw = np.random.default_rng(1)
    lengths = draw.integers(1, 4, 70_000)
    keys = draw.integers(0, 500, lengths.sum()).astype(np.uint64) << np.uint64(16)
    values = draw.random(500)
    expected = np.add.reduceat(values[(keys >> np.uint64(16)).astype(int)], np.cumsum(lengths) - lengths)
    assert np.allclose(language_model.sum_by_text(keys, lengths, values), expected)


def test_equal_texts_score_alike_in_a_block_of_very_many(spark):
    texts = ["one", "two words", "", "Three of them"]
    docs = spark.range(70_000).select(F.col("id").alias("doc_id"), F.element_at(F.array(*map(F.lit, texts)), (F.col("id") % 4 + 1).cast("int")).alias("text"))
    found = language_model.score_texts(docs, F.col("doc_id") % 3 == 0).groupBy("n_bytes").agg(
        F.count("*").alias("n"), F.min("score").alias("low"), F.max("score").alias("high")).collect()
    assert {(r.n_bytes, r.n) for r in found} == {(len(t), 17_500) for t in texts}
    assert all(r.low == pytest.approx(r.high) and r.high < 0 for r in found)


def test_counting_strings_costs_little_more_than_a_sort():
    draw = random.Random(1)
    texts = [" ".join("".join(draw.choices("abcdefghijklmno", k=draw.randint(2, 7))) for _ in range(400)) for _ in range(450)]
    block = pa.table({"text": texts, "block": pa.array([0] * 450, pa.int32()), "learned": [k % 7 != 2 for k in range(450)]})
    numbers = np.random.default_rng(1).integers(0, 1 << 62, sum(map(len, texts)))
    assert least_seconds(lambda: language_model._ask(block, 4)) < 3 * least_seconds(lambda: np.sort(numbers, kind="stable"))
