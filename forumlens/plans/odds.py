"""The separate effect of every question quality on getting an accepted answer."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.functions.time import YEAR_2022
from forumlens.plans.quality import FLAGS, quality_features

QUALITIES = [*FLAGS, "is_weekend"]


def approval_odds_model(questions: DataFrame, start=YEAR_2022[0], end=YEAR_2022[1], penalty: float = 1.0) -> DataFrame:
    """By what factor each quality multiplies the odds of approval, the other qualities held equal.

    A logistic regression of approval on the six qualities of the questions in the
    window, with half of ``penalty`` times the squared effects added to its loss.
    Questions with a null flag are left out.  Spark counts the at most 64
    combinations of qualities; the fit reads only these counts, so its work doesn't
    grow with the questions.  There are no rows if all questions have one outcome.
    """
    rows = quality_features(questions, start, end).dropna(subset=FLAGS)
    weekend = (F.col("day_type") == "weekend").alias("is_weekend")
    cells = rows.groupBy(*FLAGS, weekend).agg(F.count(F.lit(1)).alias("n"), F.count("accepted_answer_id").alias("approved")).collect()
    total, approved = sum(c.n for c in cells), sum(c.approved for c in cells)
    found = []
    if 0 < approved < total:
        effects = fit_effects(np.array([[c[q] for q in QUALITIES] for c in cells], float), np.array([c.n for c in cells], float),
                              np.array([c.approved for c in cells], float), penalty)[1:]
        found = [(quality, total, float(np.exp(effect))) for quality, effect in zip(QUALITIES, effects, strict=True)]
    return questions.sparkSession.createDataFrame(found, "feature string, n_rows bigint, odds_ratio double")


def fit_effects(features: np.ndarray, n: np.ndarray, approved: np.ndarray, penalty: float) -> np.ndarray:
    """Intercept and effects that minimise the penalised loss over groups of ``n`` rows with equal features, by Newton's method.

    The intercept carries no penalty.  A step that would raise the loss is halved,
    so the method reaches the only minimum from anywhere.
    """
    x = np.column_stack([np.ones(len(n)), features])
    ridge = np.diag([0.0] + [penalty] * features.shape[1])

    def loss(b: np.ndarray) -> float:
        return float(n @ np.logaddexp(0, x @ b) - approved @ (x @ b) + b @ ridge @ b / 2)

    share = approved.sum() / n.sum()
    weights = np.append(np.log(share / (1 - share)), np.zeros(features.shape[1]))
    for _ in range(100):
        chance = 1 / (1 + np.exp(-(x @ weights)))
        slope = x.T @ (n * chance - approved) + ridge @ weights
        step = np.linalg.solve(x.T @ (x * (n * chance * (1 - chance))[:, None]) + ridge, slope)
        while loss(weights - step) > loss(weights) and np.abs(step).max() > 1e-12:
            step = step / 2
        weights = weights - step
        if np.abs(step).max() <= 1e-10:
            break
    return weights
