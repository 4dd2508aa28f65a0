"""Jobs that keep tables replace, reuse and resume them at the next call."""

import os
import shutil

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from forumlens import jobs
from forumlens.plans import layout
from forumlens.session import job_folder
from forumlens.sources.tables import ForumTables, table_path
from rows import q, questions, ts


def test_stream_job_resumes_and_reads_only_new_files(spark, odd, scratch):
    folder = table_path(scratch, "posts_questions")
    os.makedirs(folder)
    table = pq.read_table(table_path(odd, "posts_questions"))
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), f"{folder}/a.parquet")
    first = jobs.tag_totals_stream(spark, scratch).agg(F.sum("total_questions")).first()[0]
    pq.write_table(table.slice(half), f"{folder}/b.parquet")
    both = jobs.tag_totals_stream(spark, scratch).agg(F.sum("total_questions")).first()[0]
    assert 0 < first < both == jobs.tag_totals_stream(spark, odd).agg(F.sum("total_questions")).first()[0]
    assert len([d for d in os.listdir(_local(job_folder(spark, "tag_totals_stream", scratch)) + "/totals") if "batch=" in d]) == 2


def test_rewrite_is_replaced_and_the_audit_reads_it(spark, odd):
    rows = jobs.partitioned_rewrite(spark, odd).count()
    assert jobs.partitioned_rewrite(spark, odd).count() == rows
    success = _local(job_folder(spark, "partitioned_rewrite", odd)) + "/questions_by_day/_SUCCESS"
    written = os.stat(success).st_mtime_ns
    assert jobs.partition_audit(spark, odd).agg(F.sum("n_rows")).first()[0] == rows
    assert os.stat(success).st_mtime_ns == written


def test_kept_results_follow_a_replaced_table(spark, scratch):
    for n in (3, 5):
        rows = [q(k, "a", creation_date=ts("2022-01-01 00:00:00")) for k in range(n)]
        questions(spark, rows).coalesce(1).write.parquet(f"{scratch}/new-{n}")
        part = next(f for f in os.listdir(f"{scratch}/new-{n}") if f.endswith(".parquet"))
        shutil.copyfile(f"{scratch}/new-{n}/{part}", table_path(scratch, "posts_questions"))
        for _ in range(2):
            assert jobs.partition_audit(spark, scratch).agg(F.sum("n_rows")).first()[0] == n
            assert jobs.tag_totals_stream(spark, scratch).first().total_questions == n


def test_rewrite_without_rows_reads_back_empty(spark, odd, scratch):
    layout.clustered_rewrite(ForumTables(spark, odd).questions.where("false"), scratch + "/none")
    back = layout.read_partitioned(spark, scratch + "/none")
    assert back.count() == 0 and len(back.columns) == 21


def test_one_question_exported_very_often_is_split(spark, scratch):
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        rows = questions(spark, [q(7, "a", creation_date=ts("2022-01-01 00:00:00"))])
        many = rows.withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(40_000)))).repartition(8, "n") \
            .withColumn("body", F.sha2(F.col("n").cast("string"), 256)).drop("n")
        layout.partitioned_rewrite(many, scratch + "/hot")
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    per_file = layout.read_partitioned(spark, scratch + "/hot").groupBy(F.input_file_name()).count()
    assert per_file.agg(F.max("count")).first()[0] <= 10_000


def _local(path: str) -> str:
    return path.removeprefix("file:")
