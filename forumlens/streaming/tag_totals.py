"""Running per-tag totals over question files as they arrive.

The stream reads new Parquet files of the question export, explodes tag
pieces and keeps per-tag totals in Spark's state store.  Every micro-batch
emits the complete totals (one row per tag, bounded by the tag vocabulary)
and writes them as a new version of the totals table, named after the batch
id.  A batch replayed after a failure rewrites its own version with the same
content, and the checkpoint holds both the files already read and the
state, so a restart neither loses nor double counts rows.  Late rows count
in full: there is no event-time window or watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forumlens.functions.tags import tag_pieces
from forumlens.session import path_kind
from forumlens.sources.schemas import POSTS_QUESTIONS

TOTAL_COLUMNS = ["tag", "total_questions", "total_answers", "total_accepted"]


def tag_totals(rows: DataFrame) -> DataFrame:
    """Per-tag totals of question rows (batch or streaming)."""
    exploded = rows.select("id", "answer_count", "accepted_answer_id",
                           F.explode(tag_pieces("tags")).alias("tag"))
    return exploded.groupBy("tag").agg(
        F.count("id").alias("total_questions"), F.sum("answer_count").alias("total_answers"),
        F.count("accepted_answer_id").alias("total_accepted"))


def question_stream(spark: SparkSession, source: str, file_glob: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(POSTS_QUESTIONS)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def start_tag_totals(spark: SparkSession, source: str, table: str, checkpoint: str,
                     file_glob: str | None = None, max_files_per_trigger: int | None = None,
                     available_now: bool = True) -> StreamingQuery:
    """Start the stream from ``source`` into versioned totals under ``table``."""
    totals = tag_totals(question_stream(spark, source, file_glob, max_files_per_trigger))

    def write_version(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table.rstrip('/')}/batch={batch_id:012d}")

    writer = (totals.writeStream.outputMode("complete")
                    .option("checkpointLocation", checkpoint)
                    .foreachBatch(write_version))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_totals(spark: SparkSession, table: str) -> DataFrame:
    """The latest committed version of the totals table."""
    versions = spark.read.parquet(table)
    latest = versions.agg(F.max("batch").alias("batch"))
    return versions.join(latest, "batch", "left_semi").select(*TOTAL_COLUMNS)


def stream_source(spark: SparkSession, root: str, table_name: str = "posts_questions") -> tuple[str, str | None]:
    """Folder and file filter that stream the files of one table in ``root``.

    A table stored as a single file is streamed from its folder with a file
    name filter; a table stored as a folder of files is streamed directly.
    """
    path = f"{root.rstrip('/')}/{table_name}.parquet"
    if path_kind(spark, path) == "file":
        return root, f"{table_name}.parquet"
    return path, None


# DuckDB reference query: the totals once every file has arrived.
TAG_TOTALS_STREAM_SQL = """
SELECT tag, CAST(count(id) AS BIGINT) AS total_questions, CAST(sum(answer_count) AS BIGINT) AS total_answers,
       CAST(count(accepted_answer_id) AS BIGINT) AS total_accepted
FROM (SELECT id, answer_count, accepted_answer_id, unnest(string_split(tags, '|')) AS tag
      FROM posts_questions WHERE tags IS NOT NULL)
GROUP BY tag
"""
