"""Jobs over a folder of corpus tables: each takes (spark, folder) and returns its full result.

A folder holds ``documents`` (doc_id, text, lang, source), ``pages`` (page_id,
url, html), ``benchmark`` (item_id, text) and ``labels`` (doc_id, quality,
toxic) as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.llm import (fingerprints, licences, mixing, nearest, page_text, ranked_search, repeats, toxicity, url_filter,
                            whitening)
from forumlens.llm.decontamination import find_leaks
from forumlens.llm.language_model import score_texts
from forumlens.llm.near_duplicates import group_near_duplicates

#: Sites with a rule of their own.
SITE_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
              ("net/es/", "block"), ("net/fr/", "block")]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its address."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, SITE_RULES).drop("url")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document enter a training mix of 1.5 times the corpus."""
    docs = table(spark, folder, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "source", "repeats", "extra_words")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words left of every document after passages of 35 words that occur elsewhere are cut."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs).select("doc_id", "n_words", "n_removed", "kept_sha256")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page, without the site's template."""
    texts = page_text.main_texts(table(spark, folder, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def text_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, with their likeness."""
    return fingerprints.edited_texts(table(spark, folder, "documents").select("doc_id", "text"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; one in five is held out from training."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.train(toxicity.labelled(docs, table(spark, folder, "labels").where(~held_out)))
    scored = toxicity.score(docs, model)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80 % of their shingles of four words."""
    return group_near_duplicates(table(spark, folder, "documents"), length=4, similarity=0.8)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a test item, with the item."""
    return find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document; one in seven is held out from training."""
    docs = table(spark, folder, "documents")
    scored = score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 7 != 2)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score", "n_bytes")


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents, with their family."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return licences.find_notices(docs, licences.train(docs))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the eight directions of greatest variance, scaled to variance 1."""
    vectors = table(spark, folder, "embeddings").select("vec_id", "embedding")
    model = whitening.fit(vectors)
    return whitening.whiten(vectors, model).withColumn("identity_error", F.lit(whitening.identity_error(vectors, model)))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings to every fiftieth one."""
    vectors = table(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest.find_nearest(vectors, F.col("vec_id") % 50 == 0, nearest.learn_parts(vectors))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that match each test item best."""
    return ranked_search.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
