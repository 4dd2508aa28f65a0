"""The answer state of every question, kept current while questions and answers arrive as two streams.

Every micro-batch adds its rows to a table of facts, in parts by a hash of the
question's id, and then computes the states of the questions it touched from
all their facts.  Order of arrival, division into batches and repeated rows
therefore don't matter, and no row is ever too late.  Facts and states of a batch
lie in a folder named after it; a batch that runs again after a failure
replaces them, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forumlens.operators.snapshots import latest_fields, latest_rows
from forumlens.plans.posts import ANSWER, QUESTION, as_posts, distinct_answers
from forumlens.plans.sqlparts import CURRENT_QUESTIONS
from forumlens.session import path_kind
from forumlens.sources.schemas import POSTS_ANSWERS, POSTS_QUESTIONS

#: Parts of the facts; a batch reads only those that hold questions it touches.
PARTS = 16
STATES = ["id", "creation_date", "accepted_answer_id", "n_answers", "first_answer_at", "accepted_at"]


def _stream(spark: SparkSession, source: tuple[str, str | None], schema, post_type: int, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    path, glob = source
    for option, value in (("pathGlobFilter", glob), ("maxFilesPerTrigger", max_files)):
        if value:
            reader = reader.option(option, value)
    return as_posts(reader.parquet(path), post_type)


def start_question_states(spark: SparkSession, questions: tuple[str, str | None], answers: tuple[str, str | None], base: str,
                          max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream from two folders, each with an optional file filter; facts, states and checkpoint lie under ``base``."""
    posts = _stream(spark, questions, POSTS_QUESTIONS, QUESTION, max_files).unionByName(_stream(spark, answers, POSTS_ANSWERS, ANSWER, max_files))

    def update(batch: DataFrame, batch_id: int) -> None:
        add_batch(batch, base, batch_id)

    writer = posts.writeStream.option("checkpointLocation", f"{base}/checkpoint").foreachBatch(update)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def add_batch(posts: DataFrame, base: str, batch_id: int) -> None:
    """Store the facts of a batch and the new states of its questions."""
    spark, folder = posts.sparkSession, f"batch={batch_id:012d}"
    question = F.when(F.col("post_type_id") == QUESTION, F.col("id")).otherwise(F.col("parent_id"))
    facts = posts.where(F.col("id").isNotNull()).withColumns({"question": question, "part": F.pmod(F.xxhash64(question), F.lit(PARTS)).cast("int")})
    once = latest_rows(facts.where(F.col("post_type_id") == QUESTION)).unionByName(latest_rows(facts.where(F.col("post_type_id") == ANSWER)))
    once.where(F.col("question").isNotNull()).repartition("part").write.mode("overwrite").partitionBy("part").parquet(f"{base}/facts/{folder}")
    known = spark.read.schema(once.schema).option("basePath", f"{base}/facts").parquet(f"{base}/facts").where(F.col("batch") <= batch_id)
    touched = known.where(F.col("batch") == batch_id).select("part", "question").distinct()
    states(known.join(touched, ["part", "question"], "left_semi")).write.mode("overwrite").parquet(f"{base}/states/{folder}")


def states(facts: DataFrame) -> DataFrame:
    """One row per question in ``facts``: number and time of its answers, and when the accepted one came."""
    posts = facts.select(*POSTS_QUESTIONS.fieldNames())
    asked = latest_fields(posts.where(F.col("post_type_id") == QUESTION), ["creation_date", "accepted_answer_id"])
    given = distinct_answers(posts.where(F.col("post_type_id") == ANSWER), ["parent_id", "creation_date"]).select(
        F.col("id").alias("answer_id"), F.col("parent_id").alias("id"), F.col("creation_date").alias("answered_at"))
    counts = given.groupBy("id").agg(F.count(F.lit(1)).alias("n_answers"), F.min("answered_at").alias("first_answer_at"))
    accepted = given.select("id", F.col("answer_id").alias("accepted_answer_id"), F.col("answered_at").alias("accepted_at"))
    return (asked.join(counts, "id", "left").join(accepted, ["id", "accepted_answer_id"], "left")
            .withColumn("n_answers", F.coalesce("n_answers", F.lit(0))).select(*STATES))


def read_states(spark: SparkSession, base: str) -> DataFrame:
    """The latest state of every question; none before the first batch."""
    schema = states(spark.createDataFrame([], POSTS_QUESTIONS)).schema
    if not path_kind(spark, f"{base}/states"):
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(schema).parquet(f"{base}/states")
    latest = stored.groupBy("id").agg(F.max(F.struct("batch", *STATES[1:])).alias("latest"))
    return latest.select("id", *[F.col("latest")[c].alias(c) for c in STATES[1:]])


# DuckDB reference query: the states once every row has arrived.
QUESTION_STATE_STREAM_SQL = f"""
WITH {CURRENT_QUESTIONS}, given AS (SELECT DISTINCT id, parent_id, creation_date FROM posts_answers WHERE id IS NOT NULL),
counts AS (SELECT parent_id, count(*) AS n, min(creation_date) AS first_at FROM given GROUP BY parent_id)
SELECT q.id, q.creation_date, q.accepted_answer_id, coalesce(n, 0) AS n_answers, first_at AS first_answer_at, a.creation_date AS accepted_at
FROM current q LEFT JOIN counts c ON c.parent_id = q.id LEFT JOIN given a ON a.id = q.accepted_answer_id AND a.parent_id = q.id
"""
