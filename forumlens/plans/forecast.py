"""Will a question get an accepted answer?  A forecast from its own text and time, learned from earlier years."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.functions.text import char_len, is_desperate, lacks_code
from forumlens.functions.time import utc_year
from forumlens.operators.snapshots import latest_fields
from forumlens.plans.odds import fit_effects
from forumlens.plans.posts import QUESTION, as_posts
from forumlens.plans.quality import LONG_BODY, SHORT_BODY, day_type

#: What a year counts for, compared with the year after it: approval drifts over the years.
FADING = 0.6
SIGNS = ["no_code", "short_body", "long_body", "medium_body", "urgent_title", "weekend"]


def signs_of_a_question() -> dict[str, Column]:
    """What the forecast reads off a question; missing text has none of the signs."""
    length = char_len("body")
    found = [lacks_code("body") & F.col("body").isNotNull(), length < SHORT_BODY, length > LONG_BODY, length > LONG_BODY // 2,
             is_desperate("title"), day_type() == "weekend"]
    return {name: F.coalesce(sign, F.lit(False)) for name, sign in zip(SIGNS, found, strict=True)}


def approval_forecast(questions: DataFrame) -> DataFrame:
    """The chance of approval of every current question after the first year present.

    Each year has a logistic regression of its own, fitted on the years before
    it; later years count more.  Spark counts questions by year and signs (at most
    64 combinations a year), and the fits read only these counts.
    """
    rows = latest_fields(as_posts(questions, QUESTION).withColumns(signs_of_a_question()), ["creation_date", "accepted_answer_id", *SIGNS]) \
        .where(F.col("creation_date").isNotNull()).select("id", utc_year("creation_date").alias("post_year"),
                                                          F.col("accepted_answer_id").isNotNull().alias("is_approved"), *SIGNS)
    cells = rows.groupBy("post_year", *SIGNS).agg(F.count(F.lit(1)).alias("n"), F.count_if("is_approved").alias("approved")).toPandas()
    models = [(int(year), *_fit(cells[cells.post_year < year], year)) for year in sorted(cells.post_year.unique())[1:]]
    effects = [f"_{name}" for name in SIGNS]
    fitted = questions.sparkSession.createDataFrame(models, ", ".join(["post_year bigint", "_start double", *[f"{e} double" for e in effects]]))
    logit = F.col("_start")
    for name, effect in zip(SIGNS, effects, strict=True):
        logit = logit + F.when(F.col(name), F.col(effect)).otherwise(0.0)
    return rows.join(F.broadcast(fitted), "post_year").select("id", "post_year", "is_approved", (1 / (1 + F.exp(-logit))).alias("probability"))


def _fit(cells, year: int) -> list[float]:
    """Intercept and effects for ``year``; one approved and one unapproved question are added, so that both outcomes occur."""
    weight = FADING ** (year - 1 - cells.post_year.to_numpy(float))
    features = np.vstack([cells[SIGNS].to_numpy(float), np.zeros(len(SIGNS))])
    return fit_effects(features, np.append(cells.n * weight, 2.0), np.append(cells.approved * weight, 1.0), 3.0).tolist()
