import os

import pyarrow.parquet as pq
import pytest

from forumlens.plans import runner
from forumlens.streaming import tag_totals as tt
from forumlens.sources.tables import ForumTables, table_path
from oracle import rows_of, same_rows


def _split(src: str, folder: str, parts: int) -> list[str]:
    table = pq.read_table(src)
    n = table.num_rows
    paths = []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        p = os.path.join(folder, f"part-{i:03d}.parquet")
        paths.append((p, table.slice(lo, hi - lo)))
    return paths


def test_stream_restarts_from_checkpoint_without_loss_or_double_count(spark, odd, scratch):
    src = table_path(odd, "posts_questions")
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)
    pieces = _split(src, incoming, 6)
    # Later files arrive first: arrival order must not matter.
    pieces = pieces[3:] + pieces[:3]
    table, checkpoint = os.path.join(scratch, "totals"), os.path.join(scratch, "cp")
    for p, t in pieces[:3]:
        pq.write_table(t, p)
    tt.start_tag_totals(spark, incoming, table, checkpoint, max_files_per_trigger=1).awaitTermination()
    for p, t in pieces[3:]:
        pq.write_table(t, p)
    # A restart on the same checkpoint picks up only the new files.
    tt.start_tag_totals(spark, incoming, table, checkpoint, max_files_per_trigger=2).awaitTermination()
    tt.start_tag_totals(spark, incoming, table, checkpoint).awaitTermination()
    got = tt.read_totals(spark, table)
    expected = tt.tag_totals(ForumTables(spark, odd).questions)
    assert same_rows(rows_of(got), rows_of(expected))


def test_stream_source_for_single_file_table(spark, odd):
    folder, glob = tt.stream_source(spark, odd)
    assert folder == odd and glob == "posts_questions.parquet"


def test_analysis_run_counts_and_rerun(spark, odd, scratch):
    out = os.path.join(scratch, "run")
    first = {r.report_name: r.n_rows for r in runner.analysis_run(spark, table_path(odd, "posts_questions"), out).collect()}
    second = {r.report_name: r.n_rows for r in runner.analysis_run(spark, table_path(odd, "posts_questions"), out).collect()}
    assert first == second
    assert list(first) == list(runner.CHECKS + runner.REPORTS)
    qs = ForumTables(spark, odd).questions
    assert first["check_null_keys"] == qs.where("id is null").count()
    assert first["length_profile"] == 1
    assert sorted(os.listdir(out)) == sorted(first)
