"""From raw documents to a training mix, in stages that each write their result.

Every stage takes (spark, docs, folder) and returns the documents it keeps,
with the columns of ``docs``; the last returns the mix, one row per copy.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from forumlens.llm import stages
from forumlens.session import run_folder

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("near duplicates", stages.drop_near_duplicates),
    ("repeated passages", stages.cut_repeated_passages),
    ("benchmark decontamination", stages.drop_benchmark_leaks),
    ("source mix", stages.mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` of ``folder``; each result is written as Parquet and read again.

    The results stay under the session's shared folder, so a run that stops can
    be inspected stage by stage.
    """
    out = run_folder(spark, "corpus-pipeline")

    def step(docs: DataFrame, numbered: tuple[int, tuple]) -> DataFrame:
        number, (_, stage) = numbered
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        return spark.read.parquet(f"{out}/{number}")

    return reduce(step, enumerate(STAGES), spark.read.parquet(f"{folder}/documents.parquet"))
