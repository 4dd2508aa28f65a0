"""Stages of the corpus pipeline: each takes (spark, docs, folder) and returns the documents it keeps.

Each stage judges only what its predecessor kept.  All but the last return the
columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.llm import toxicity
from forumlens.llm.decontamination import find_leaks
from forumlens.llm.mixing import mix_sources, mixed_texts
from forumlens.llm.near_duplicates import group_near_duplicates
from forumlens.llm.repeats import remove_repeats


def _aside(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and one column with all others, so that none clashes with an operator's own."""
    return docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`").alias(f"c{k}") for k, c in enumerate(docs.columns) if c != "text"]).alias("aside"))


def _back(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Rows of :func:`_aside` with the columns of ``docs`` again."""
    return rows.select(*[F.col("text" if c == "text" else f"aside.c{k}").alias(c) for k, c in enumerate(docs.columns)])


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a classifier trained on the folder's ``labels`` finds toxic."""
    model = toxicity.train(toxicity.labelled(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    return _back(toxicity.score(_aside(docs), model).where("toxicity < 0.5"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group that shares 80 % of its shingles of five words.

    Of rows that repeat an id, and so a group, one stays.  Rows without an id stay.
    """
    groups = group_near_duplicates(docs)
    gone = groups.where(~F.col("kept")).select("doc_id").distinct()
    repeated = docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id")
    left = docs.join(gone, "doc_id", "left_anti")
    once = left.join(repeated, "doc_id", "left_anti")
    return once.select(*docs.columns).unionByName(left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 words or more that occur elsewhere; documents of which nothing is left go.

    Untouched documents keep their text as it was.
    """
    cut = remove_repeats(_aside(docs), length=50)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    kept = _back(cut.where("n_removed = 0 or n_removed < n_words").withColumn("text", text), docs)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast(docs.schema["n_chars"].dataType))
    return kept


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the folder's ``benchmark``."""
    leaks = find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix: one row for each copy of a document, sources weighed and repeated twice at most."""
    return mixed_texts(mix_sources(docs))
