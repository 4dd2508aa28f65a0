"""Short licence notices in wordings that the known notices don't hold; all texts are made up for the tests."""

import random

from pyspark.sql import functions as F

from forumlens.llm import licences

SHORT = {"Apache License 2.0": "Apache-2.0", "SPDX-License-Identifier: LGPL-3.0-or-later": "LGPL", "CC BY-SA 3.0": "CC-BY-SA",
         "BSD-3-Clause": "BSD", "LGPL-2.1": "LGPL", "CC0 1.0": "CC0", "Code: MIT license": "MIT"}


def test_short_notices_in_other_wordings(spark):
    known = {line for lines in licences.NOTICES.values() for line in lines}
    assert not known & set(SHORT)
    draw = random.Random(1)
    words = "the of and river garden train stone with letter window house walks slowly under old trees in summer".split()
    plain = [(k, "\n".join(" ".join(draw.choices(words, k=draw.randint(2, 20))) for _ in range(5))) for k in range(100)]
    docs = spark.createDataFrame([*plain, *((1000 + k, line) for k, line in enumerate(SHORT))], "doc_id long, text string")
    found = licences.find_notices(docs, licences.train(docs)).collect()
    assert {r.line: r.family for r in found if r.doc_id >= 1000} == SHORT
    assert sum(r.doc_id < 1000 for r in found) <= 1


def test_every_ordinary_paragraph_trains_or_calibrates(spark):
    notices = spark.createDataFrame([(["the", "of", "the of"],)], "grams array<string>")
    vectors = licences.CountVectorizer(inputCol="grams", outputCol="features", binary=True).fit(notices)
    docs = spark.range(5_000).selectExpr("id as doc_id", "concat('the of garden ', id, '\\n\\nunder trees\\nAll rights reserved') as text")
    found = licences.ordinary_paragraphs(docs, vectors).collect()
    assert sum(r.n for r in found) == 10_000
    assert {tuple(r.grams) for r in found} == {("of", "the", "the of"), ()}


def test_the_threshold_counts_all_held_out_paragraphs(spark):
    """Few paragraphs of a large table look like a notice but name no licence; the threshold rises for all of them."""
    lines = "if(id % 20 = 0, concat('Released under the terms of the project as published by the foundation ', id), concat('green garden ', id))"
    docs = spark.range(8_000).selectExpr("id as doc_id", f"{lines} as text")
    model = licences.train(docs)
    ordinary = licences.ordinary_paragraphs(docs, model.vectors).where("held_out")
    alarms = licences._chances(ordinary, model).where(F.col("chance") >= model.threshold).agg(F.sum("n")).first()[0] or 0
    assert alarms <= licences.FALSE_ALARMS * ordinary.agg(F.sum("n")).first()[0] or model.threshold == 0.95
