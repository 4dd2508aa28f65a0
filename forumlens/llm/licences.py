"""Licence notices in documents, by family.

A multinomial logistic regression over word n-grams learns the families from
known notices and an unknown class from all ordinary paragraphs of the corpus:
half of them train, and the other half calibrates its threshold.  A comparison
with the family's notices confirms each prediction.  All of it runs as DataFrame
operations.
"""

from __future__ import annotations

import json
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Usual wordings of each family's notice.
NOTICES = {
    "MIT": ["Released under the MIT License.", "Licensed under the MIT license", "MIT License",
            "This project is licensed under the terms of the MIT license.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
            "SPDX-License-Identifier: MIT"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Apache License Version 2.0, January 2004",
                   "Released under the Apache 2.0 license.", "http://www.apache.org/licenses/LICENSE-2.0",
                   "SPDX-License-Identifier: Apache-2.0", "Apache-2.0"],
    "GPL": ["This work is licensed under the GNU General Public License, version 3.", "GNU GENERAL PUBLIC LICENSE",
            "under the terms of the GNU General Public License as published by the Free Software Foundation",
            "Licensed under the GPL, version 2 or later.", "Released under the GPLv3 license.",
            "SPDX-License-Identifier: GPL-3.0-or-later", "GPL-2.0-only", "GNU GPL v3", "GPLv2"],
    "LGPL": ["GNU Lesser General Public License", "Licensed under the LGPL, version 2.1.",
             "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
             "SPDX-License-Identifier: LGPL-2.1-or-later", "LGPL-3.0-only", "GNU LGPL v3"],
    "BSD": ["Licensed under the BSD license.", "Released under the BSD 3-Clause License.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted",
            "SPDX-License-Identifier: BSD-3-Clause", "BSD-2-Clause", "BSD License"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "Mozilla Public License Version 2.0", "Licensed under the MPL 2.0.",
                "SPDX-License-Identifier: MPL-2.0", "MPL-2.0"],
    "CC-BY": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License.",
              "SPDX-License-Identifier: CC-BY-4.0", "CC BY 3.0"],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0.", "Text is available under the Creative Commons Attribution-ShareAlike License",
                 "SPDX-License-Identifier: CC-BY-SA-4.0", "CC BY-SA 4.0"],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0.", "Creative Commons Attribution-NonCommercial 4.0 International License",
                 "SPDX-License-Identifier: CC-BY-NC-4.0", "CC BY-NC 4.0"],
    "CC0": ["Released under CC0 1.0, public domain dedication.", "No rights reserved.", "Dedicated to the public domain.",
            "SPDX-License-Identifier: CC0-1.0", "CC0"],
    "proprietary": ["All rights reserved.", "Copyright by the author. All rights reserved.",
                    "No part of this publication may be reproduced without prior written permission of the publisher."],
}
#: Weight of an ordinary paragraph in training, where a notice has 1, and of all of them together at most.
#: The limit keeps the balance of the classes on a large corpus; every paragraph still counts alike.
ORDINARY_WEIGHT, ORDINARY_TOTAL = 0.05, 1_000.0
#: Different paragraphs in each task of a training step, about; steps are many and short.
ROWS_A_TASK = 100_000
#: Paragraphs that match speak of licences or rights, or name a licence.
SPEAKS_OF_RIGHTS = r"licen[sc]|copyright|rights reserved|public domain|\b([al]?gpl|bsd|mpl|cc0|cc[ -]by)"
#: Share of held-out ordinary paragraphs that may be taken for a notice.
FALSE_ALARMS = 0.001
#: Share of a notice's distinct words, or of the paragraph's, that must be common to confirm a family.
TEMPLATE_SHARE = 0.6
_PUNCTUATION = "".join(map(chr, [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127), 9, 11, 12, 13, 0xA9]))


class Model(NamedTuple):
    """The n-grams of the notices, their weights, and the chance that a prediction must reach."""

    vectors: CountVectorizerModel
    weights: LogisticRegressionModel  # a class for each family of NOTICES, and the unknown class as the last
    threshold: float


def words_of(text: Column) -> Column:
    """Lower-case words without punctuation, as an array."""
    return F.filter(F.split(F.translate(F.lower(text), _PUNCTUATION, " " * len(_PUNCTUATION)), " "), lambda w: w != "")


def ngrams(words: Column) -> Column:
    """Distinct runs of one, two and three words."""
    def longer(runs: Column, words_later: int) -> Column:
        rest = F.slice(words, words_later + 1, 1 << 30)
        return F.zip_with(runs, rest, lambda run, word: F.concat(run, F.lit(" "), word))

    pairs = longer(words, 1)
    return F.array_distinct(F.array_compact(F.concat(words, pairs, longer(pairs, 2))))


def _literal_table(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """A small table from constants in the plan."""
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")))


def paragraphs(docs: DataFrame) -> DataFrame:
    """One row for each non-empty line: ``doc_id, paragraph`` (from 0), ``line, words``.

    The words are made inside the outer generator, so that no later filter makes them again.
    """
    lines = F.transform(F.split("text", "\n"), lambda line: F.struct(line.alias("line"), words_of(line).alias("words")))
    return docs.select("doc_id", F.posexplode_outer(lines).alias("paragraph", "at")).select("doc_id", "paragraph", "at.line", "at.words").where(F.size("words") > 0)


def _known_ngrams(words: Column, vectors: CountVectorizerModel) -> Column:
    """Those of :func:`ngrams` that are made of the notices' words, sorted."""
    known = sorted({word for gram in vectors.vocabulary for word in gram.split(" ")})
    masked = F.transform(words, lambda word: F.when(word.isin(known), word))
    return F.sort_array(F.transform(F.array(masked), ngrams)[0])  # the outer call binds the masked words, which ngrams reads six times


def ordinary_paragraphs(docs: DataFrame, vectors: CountVectorizerModel) -> DataFrame:
    """All paragraphs that don't speak of licences or rights, counted: ``grams, held_out, n``.

    Paragraphs with the same n-grams of the notices are one row, as nothing else
    of them enters training.  Half of the different lines are held out.
    """
    return (paragraphs(docs).where(~F.lower("line").rlike(SPEAKS_OF_RIGHTS))
            .groupBy(_known_ngrams(F.col("words"), vectors).alias("grams"), (F.pmod(F.xxhash64("line"), F.lit(2)) == 0).alias("held_out"))
            .agg(F.count(F.lit(1)).alias("n")))


def train(docs: DataFrame) -> Model:
    """Learn the families of :data:`NOTICES` against all ordinary paragraphs of ``docs``.

    The threshold is the least chance, in steps of 0.0001, that no more than
    :data:`FALSE_ALARMS` of the paragraphs held out reach.
    """
    spark, unknown = docs.sparkSession, float(len(NOTICES))
    notices = _literal_table(spark, [{"label": k, "line": t} for k, f in enumerate(NOTICES) for t in NOTICES[f]], "label: double, line: string") \
        .select("label", ngrams(words_of(F.col("line"))).alias("grams"), F.lit(1.0).alias("weight"))
    vectors = CountVectorizer(inputCol="grams", outputCol="features", binary=True).fit(notices)
    ordinary = ordinary_paragraphs(docs, vectors).persist()
    try:
        groups = ordinary.groupBy("held_out").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("rows")).collect()
        counts, different = {r.held_out: r.n for r in groups}, sum(r["rows"] for r in groups)
        weight = min(ORDINARY_WEIGHT, ORDINARY_TOTAL / counts.get(False, 1))
        background = ordinary.where("not held_out").select(F.lit(unknown).alias("label"), "grams", (F.col("n") * weight).alias("weight"))
        empty = notices.limit(1).select(F.lit(unknown).alias("label"), F.array().cast("array<string>").alias("grams"),
                                        F.lit(1e-9).alias("weight"))  # so that there is an unknown class without ordinary paragraphs too
        rows = vectors.transform(notices.unionByName(background).unionByName(empty)).select("label", "features", "weight") \
            .coalesce(different // ROWS_A_TASK + 1)
        model = Model(vectors, LogisticRegression(family="multinomial", weightCol="weight", regParam=0.002, elasticNetParam=0.2, maxIter=60).fit(rows), 0.5)
        alarms = (_chances(ordinary.where("held_out"), model).where("chance >= 0.5")
                  .groupBy(F.floor(F.col("chance") * 10_000).alias("step")).agg(F.sum("n").alias("n")).orderBy(F.desc("step")).collect())
    finally:
        ordinary.unpersist()
    allowed = FALSE_ALARMS * counts.get(True, 0)
    for r in alarms:
        allowed -= r.n
        if allowed < 0:
            return model._replace(threshold=min(0.95, (r.step + 1) / 10_000))
    return model


def _chances(rows: DataFrame, model: Model) -> DataFrame:
    """``rows`` with the likeliest ``family`` for their ``grams`` and its ``chance``."""
    chances = F.slice(vector_to_array("probability"), 1, len(NOTICES))
    best = F.array_max(F.zip_with(chances, F.array(*map(F.lit, NOTICES)), lambda chance, family: F.struct(chance.alias("chance"), family.alias("family"))))
    return model.weights.transform(model.vectors.transform(rows)).select(*rows.columns, F.inline_outer(F.array(best)))


def _may_be_notice(words: Column, model: Model) -> Column:
    """False where no family can be likelier than the unknown class, whatever n-grams the words form.

    Each n-gram's greatest advantage over the unknown class is put on its longest
    word.  Words whose advantages don't make up for the unknown class's start
    can't be a notice, so their paragraphs needn't be weighed.
    """
    intercepts, gains = model.weights.interceptVector.toArray().tolist(), {}
    for gram, weights in zip(model.vectors.vocabulary, model.weights.coefficientMatrix.toArray().T.tolist(), strict=True):
        gain = max(weights[:-1]) - weights[-1]
        if gain > 0:
            word = max(gram.split(), key=len)
            gains[word] = gains.get(word, 0.0) + gain
    start = intercepts[-1] - max(intercepts[:-1])
    if not gains:
        return F.lit(start <= 0)
    worth = F.create_map(*[F.lit(x) for pair in gains.items() for x in pair])
    telling = F.array_distinct(F.filter(words, lambda word: word.isin(list(gains))))
    total = F.aggregate(telling, F.lit(0.0), lambda total, word: total + worth[word])
    return F.exists(words, lambda word: word.isin(list(gains))) & (total >= start)


def find_notices(docs: DataFrame, model: Model) -> DataFrame:
    """Licence notices in ``docs`` (doc_id, text), one row for each paragraph that is one.

    Returns ``doc_id, paragraph`` (line number from 0), ``family, chance,
    template_share`` and ``line``.  Null and empty texts have no notices; rows
    that repeat an id and text give one row.
    """
    rows = paragraphs(docs).where(_may_be_notice(F.col("words"), model)).withColumn("grams", _known_ngrams(F.col("words"), model.vectors))
    templates = _literal_table(docs.sparkSession, [{"family": f, "notices": t} for f, t in NOTICES.items()], "family: string, notices: array<string>")
    shares = F.transform("notices", lambda t: F.size(F.array_intersect(F.col("words"), words_of(t)))
                         / F.greatest(F.least(F.size(F.array_distinct(words_of(t))), F.size(F.array_distinct("words"))), F.lit(1)))
    return (_chances(rows, model).where(F.col("chance") >= model.threshold).join(F.broadcast(templates), "family")
            .withColumn("template_share", F.array_max(shares)).where(F.col("template_share") >= TEMPLATE_SHARE)
            .select("doc_id", "paragraph", "family", "chance", "template_share", "line").distinct())
