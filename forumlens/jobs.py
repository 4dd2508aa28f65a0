"""Entry points: one function per analysis, taking a session and a data folder.

Each reads the tables it needs from ``root`` (one ``<table>.parquet`` per
table) with their declared schemas and returns the analysis with its
standard parameters as a lazy DataFrame.  Jobs that write tables place them
under the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.plans import (accounts, activity, askers, backlog, changes, ecosystems, engagement, forecast, helpers, history, integrity,
                             layout, odds, posts, profiling, quality, relations, runner, tags, tagstats, trends)
from forumlens.session import file_versions, files_digest, job_folder, path_kind, read_note, save_note
from forumlens.sources import sinks
from forumlens.sources.schemas import TABLES
from forumlens.sources.tables import ForumTables, table_path
from forumlens.streaming import question_states
from forumlens.streaming import tag_totals as tag_totals_streaming


def _t(spark: SparkSession, root: str) -> ForumTables:
    return ForumTables(spark, root)


# Tag reports.

def tag_metrics(spark: SparkSession, root: str) -> DataFrame:
    return tags.tag_metrics(_t(spark, root).questions)


def tag_combination_metrics(spark: SparkSession, root: str) -> DataFrame:
    return tags.tag_combination_metrics(_t(spark, root).questions)


def tag_report(spark: SparkSession, root: str) -> DataFrame:
    """The seven tag lists, saved as one CSV file with a header and read back in order."""
    report = tags.tag_report(_t(spark, root).questions).coalesce(1)
    return sinks.csv_round_trip(report, job_folder(spark, "tag_report", root) + "/tag_report")


def tag_report_since(spark: SparkSession, root: str) -> DataFrame:
    """The seven tag lists over all questions from 2010 to 2022 with at least two questions, saved as CSV and read back."""
    report = tags.tag_report(_t(spark, root).questions, start="2010-01-01 00:00:00", end=tags.YEAR_2022[1], min_questions=1).coalesce(1)
    return sinks.csv_round_trip(report, job_folder(spark, "tag_report_since", root) + "/tag_report_since")


def tag_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return tags.tag_leaderboard(_t(spark, root).questions)


def window_rankings(spark: SparkSession, root: str) -> DataFrame:
    return tags.window_rankings(_t(spark, root).questions)


# Trends.

def yearly_tag_metrics(spark: SparkSession, root: str) -> DataFrame:
    return trends.yearly_tag_metrics(_t(spark, root).questions)


def tag_yoy_trend(spark: SparkSession, root: str) -> DataFrame:
    """The yearly trend, saved as CSV (null as an empty field) and read back, newest year first."""
    trend = trends.tag_yoy_trend(_t(spark, root).questions)
    saved = sinks.csv_round_trip(trend, job_folder(spark, "tag_yoy_trend", root) + "/tag_yoy_trend")
    return saved.orderBy(F.col("post_year").desc(), F.col("tag").asc())


def tag_question_growth(spark: SparkSession, root: str) -> DataFrame:
    return trends.tag_question_growth(_t(spark, root).questions)


def top_tags_per_year(spark: SparkSession, root: str) -> DataFrame:
    return trends.top_tags_per_year(_t(spark, root).questions)


def tag_share_by_year(spark: SparkSession, root: str) -> DataFrame:
    return trends.tag_share_by_year(_t(spark, root).questions)


def tag_first_seen(spark: SparkSession, root: str) -> DataFrame:
    return trends.tag_first_seen(_t(spark, root).questions)


# Quality drivers.

def quality_features(spark: SparkSession, root: str) -> DataFrame:
    return quality.quality_features(_t(spark, root).questions)


def quality_drivers(spark: SparkSession, root: str) -> DataFrame:
    return quality.quality_drivers(_t(spark, root).questions)


def quality_drivers_as_written(spark: SparkSession, root: str) -> DataFrame:
    return quality.quality_drivers(_t(spark, root).questions, invert_desperate=True)


def calibrated_quality_drivers(spark: SparkSession, root: str) -> DataFrame:
    return quality.calibrated_quality_drivers(_t(spark, root).questions)


def feature_outcome_correlation(spark: SparkSession, root: str) -> DataFrame:
    return quality.feature_outcome_correlation(_t(spark, root).questions)


def single_feature_effects(spark: SparkSession, root: str) -> DataFrame:
    return quality.single_feature_effects(_t(spark, root).questions)


def weekday_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return quality.weekday_outcomes(_t(spark, root).questions)


def questions_by_hour_of_day(spark: SparkSession, root: str) -> DataFrame:
    return quality.questions_by_hour_of_day(_t(spark, root).questions)


def title_length_buckets(spark: SparkSession, root: str) -> DataFrame:
    return quality.title_length_buckets(_t(spark, root).questions)


def desperate_title_outcomes_by_year(spark: SparkSession, root: str) -> DataFrame:
    return quality.desperate_title_outcomes_by_year(_t(spark, root).questions)


def approval_by_answer_count(spark: SparkSession, root: str) -> DataFrame:
    return quality.approval_by_answer_count(_t(spark, root).questions)


# Profiles.

def length_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiling.length_profile(_t(spark, root).questions)


def length_profile_by_year(spark: SparkSession, root: str) -> DataFrame:
    return profiling.length_profile_by_year(_t(spark, root).questions)


def column_inventory(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return profiling.column_inventory({name: t.table(name) for name in TABLES})


def table_row_profile(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return profiling.table_row_profile({name: t.table(name) for name in TABLES})


# Integrity checks.

def check_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_duplicate_keys(_t(spark, root).questions.select("id"))


def check_null_keys(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_null_keys(_t(spark, root).questions)


def check_tag_format(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_tag_format(_t(spark, root).questions)


def malformed_tag_rows(spark: SparkSession, root: str) -> DataFrame:
    return integrity.malformed_tag_rows(_t(spark, root).questions)


def tag_dictionary_mismatch(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return integrity.tag_dictionary_mismatch(t.questions, t.tags)


def tag_count_drift(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return integrity.tag_count_drift(t.tags, t.questions)


# Per-tag statistics.

def code_block_rate_by_tag(spark: SparkSession, root: str) -> DataFrame:
    return tagstats.code_block_rate_by_tag(_t(spark, root).questions)


def unanswered_rate_by_tag(spark: SparkSession, root: str) -> DataFrame:
    return tagstats.unanswered_rate_by_tag(_t(spark, root).questions)


def owner_tag_list(spark: SparkSession, root: str) -> DataFrame:
    return tagstats.owner_tag_list(_t(spark, root).questions)


def tag_pair_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    return tagstats.tag_pair_cooccurrence(_t(spark, root).questions)


def unsorted_combination_rows(spark: SparkSession, root: str) -> DataFrame:
    return tagstats.unsorted_combination_rows(_t(spark, root).questions)


# Questions, answers and comments.

def answer_volume_by_year(spark: SparkSession, root: str) -> DataFrame:
    return relations.answer_volume_by_year(_t(spark, root).answers)


def answer_fanout(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return relations.answer_fanout(t.questions, t.answers)


def answer_count_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return relations.answer_count_reconciliation(t.questions, t.answers)


def accepted_answer_integrity(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return relations.accepted_answer_integrity(t.questions, t.answers)


def orphan_answers(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return relations.orphan_answers(t.questions, t.answers)


def answers_before_question(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return relations.answers_before_question(t.questions, t.answers)


def orphan_comments(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return relations.orphan_comments(t.comments, t.questions, t.answers)


def comments_before_post(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return relations.comments_before_post(t.comments, t.questions, t.answers)


def first_answer_delay_by_tag(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return relations.first_answer_delay_by_tag(t.questions, t.answers)


def accepted_answer_delay(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return relations.accepted_answer_delay(t.questions, t.answers)


def comments_per_question_by_tag(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return relations.comments_per_question_by_tag(t.questions, t.comments)


# Activity.

def yearly_question_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return activity.yearly_question_outcomes(_t(spark, root).questions)


def monthly_question_volume(spark: SparkSession, root: str) -> DataFrame:
    return activity.monthly_question_volume(_t(spark, root).questions)


def owner_reputation_outcomes(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return activity.owner_reputation_outcomes(t.questions, t.users)


def top_askers(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return activity.top_askers(t.questions, t.users)


def questions_last_years(spark: SparkSession, root: str) -> DataFrame:
    return activity.questions_last_years(_t(spark, root).questions)


# Layout, loads and exports.  Each job keeps its tables in a folder of its own
# for every data folder, and replaces or extends them when it runs again.

def partitioned_rewrite(spark: SparkSession, root: str) -> DataFrame:
    base = job_folder(spark, "partitioned_rewrite", root)
    target = f"{base}/questions_by_day"
    files = files_digest(file_versions(spark, table_path(root, "posts_questions")))
    layout.partitioned_rewrite(_t(spark, root).questions, target)
    save_note(spark, f"{base}/source.json", {"files": files})
    return layout.read_partitioned(spark, target)


def clustered_rewrite(spark: SparkSession, root: str) -> DataFrame:
    target = job_folder(spark, "clustered_rewrite", root) + "/questions_by_day"
    layout.clustered_rewrite(_t(spark, root).questions, target)
    return layout.read_partitioned(spark, target)


def partition_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows per day of the copy that ``partitioned_rewrite`` keeps, which is written first unless it holds the present files."""
    base = job_folder(spark, "partitioned_rewrite", root)
    target = f"{base}/questions_by_day"
    files = files_digest(file_versions(spark, table_path(root, "posts_questions")))
    if not path_kind(spark, f"{target}/_SUCCESS") or read_note(spark, f"{base}/source.json") != {"files": files}:
        partitioned_rewrite(spark, root)
    return layout.partition_audit(spark, target)


def questions_load(spark: SparkSession, root: str) -> DataFrame:
    staging = job_folder(spark, "questions_load", root) + "/questions_staging"
    return layout.load_questions(spark, table_path(root, "posts_questions"), staging)


def latest_question_snapshots(spark: SparkSession, root: str) -> DataFrame:
    base = job_folder(spark, "latest_question_snapshots", root)
    return layout.resolve_snapshots(_t(spark, root).questions, f"{base}/questions_current",
                                    f"{base}/quarantine_null_id")


def yearly_metrics_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Per-year tag totals for 2008 to 2023, refreshed in one partition-overwriting write."""
    table = job_folder(spark, "yearly_metrics_upsert", root) + "/yearly_tag_totals"
    layout.upsert_years(_t(spark, root).questions, table, 2008, 2023)
    return layout.read_upserted(spark, table)


def report_csv_export(spark: SparkSession, root: str) -> DataFrame:
    path = job_folder(spark, "report_csv_export", root) + "/tag_yoy_trend"
    return sinks.csv_round_trip(trends.tag_yoy_trend(_t(spark, root).questions), path)


def inventory_json_export(spark: SparkSession, root: str) -> DataFrame:
    path = job_folder(spark, "inventory_json_export", root) + "/column_inventory"
    return sinks.json_round_trip(column_inventory(spark, root), path)


def analysis_run(spark: SparkSession, root: str) -> DataFrame:
    out = job_folder(spark, "analysis_run", root)
    return runner.analysis_run(spark, table_path(root, "posts_questions"), out)


def _stream_folder(spark: SparkSession, root: str, name: str, tables: list[str]) -> str:
    """Where stream ``name`` keeps its checkpoint and results for the ``tables`` of ``root``.

    It stays the same while files arrive or are archived.  Where a file read
    before has changed, the stream starts anew in another folder.
    """
    base = job_folder(spark, name, root)
    files = reduce(DataFrame.unionByName, [file_versions(spark, table_path(root, t)) for t in tables])
    note = read_note(spark, f"{base}/source.json") or {"start": 0, "files": None}
    if note["files"]:
        known = spark.read.parquet(f"{base}/{note['files']}")
        changed = known.join(files, "path").where((known["length"] != files["length"]) | (known["changed"] != files["changed"]))
        note["start"] += changed.limit(1).count()
    note["files"] = "files-b" if note["files"] == "files-a" else "files-a"
    files.write.mode("overwrite").parquet(f"{base}/{note['files']}")
    save_note(spark, f"{base}/source.json", note)
    return f"{base}/start-{note['start']}" if note["start"] else base


def tag_totals_stream(spark: SparkSession, root: str) -> DataFrame:
    """Totals over all question files that have arrived; a further run reads only new files."""
    base = _stream_folder(spark, root, "tag_totals_stream", ["posts_questions"])
    source, glob = tag_totals_streaming.stream_source(spark, root)
    query = tag_totals_streaming.start_tag_totals(spark, source, f"{base}/totals", f"{base}/checkpoint",
                                                  file_glob=glob)
    query.awaitTermination()
    return tag_totals_streaming.read_totals(spark, f"{base}/totals")


def question_state_stream(spark: SparkSession, root: str) -> DataFrame:
    """The answer state of every question once all files of questions and answers are read; a further run reads only new ones."""
    base = _stream_folder(spark, root, "question_state_stream", ["posts_questions", "posts_answers"])
    sources = [tag_totals_streaming.stream_source(spark, root, name) for name in ("posts_questions", "posts_answers")]
    question_states.start_question_states(spark, *sources, base).awaitTermination()
    return question_states.read_states(spark, base)


# Engagement.

def answer_score_by_tag(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return engagement.answer_score_by_tag(t.questions, t.answers)


def commenter_activity_by_year(spark: SparkSession, root: str) -> DataFrame:
    return engagement.commenter_activity_by_year(_t(spark, root).comments)


def tag_retention(spark: SparkSession, root: str) -> DataFrame:
    return engagement.tag_retention(_t(spark, root).questions)


# Posts, discussions and links as tables.

def unified_posts(spark: SparkSession, root: str) -> DataFrame:
    t, base = _t(spark, root), job_folder(spark, "unified_posts", root)
    return posts.unified_posts(t.questions, t.answers, f"{base}/posts", f"{base}/quarantine_null_id")


def question_threads(spark: SparkSession, root: str) -> DataFrame:
    """Every question with its answers and comments, written as a table of nested records and read back."""
    t, target = _t(spark, root), job_folder(spark, "question_threads", root) + "/threads"
    threads = posts.question_threads(t.questions, t.answers, t.comments)
    threads.write.mode("overwrite").parquet(target)
    return spark.read.schema(threads.schema).parquet(target)


def question_tag_links(spark: SparkSession, root: str) -> DataFrame:
    t, base = _t(spark, root), job_folder(spark, "question_tag_links", root)
    return posts.question_tag_links(t.questions, t.tags, f"{base}/links", f"{base}/quarantine_unmatched")


def question_history(spark: SparkSession, root: str) -> DataFrame:
    """The history over all exports loaded so far; the present one is added first, once."""
    base = job_folder(spark, "question_history", root)
    history.add_export(_t(spark, root).questions, f"{base}/versions")
    return history.question_history(spark, f"{base}/versions", f"{base}/history")


# Accounts.

def account_engagement(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return accounts.account_engagement(t.users, t.questions, t.answers, t.comments)


def contributor_sessions(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return accounts.contributor_sessions(t.questions, t.answers, t.comments)


def tag_experts(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return accounts.tag_experts(t.questions, t.answers)


def asker_track_record(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return accounts.asker_track_record(t.questions, t.answers)


def helper_rank(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return helpers.helper_rank(t.questions, t.answers)


def distinct_askers(spark: SparkSession, root: str) -> DataFrame:
    """Monthly and yearly askers from the daily summaries, which are stored first."""
    table = job_folder(spark, "distinct_askers", root) + "/askers_by_day"
    askers.store_summaries(_t(spark, root).questions, table)
    return askers.distinct_askers(askers.read_summaries(spark, table))


# Outcomes.

def open_questions_daily(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return backlog.open_questions_daily(t.questions, t.answers)


def approval_odds_model(spark: SparkSession, root: str) -> DataFrame:
    return odds.approval_odds_model(_t(spark, root).questions)


def approval_forecast(spark: SparkSession, root: str) -> DataFrame:
    return forecast.approval_forecast(_t(spark, root).questions)


def approval_yoy_trend(spark: SparkSession, root: str) -> DataFrame:
    return trends.approval_yoy_trend(_t(spark, root).questions)


def tag_ecosystems(spark: SparkSession, root: str) -> DataFrame:
    return ecosystems.tag_ecosystems(_t(spark, root).questions)


def tag_stacks(spark: SparkSession, root: str) -> DataFrame:
    return ecosystems.tag_stacks(_t(spark, root).questions)


def report_change_check(spark: SparkSession, root: str) -> DataFrame:
    """What replacing the quality drivers as first written by the present ones changes."""
    return changes.changed_rows(quality_drivers_as_written(spark, root), quality_drivers(spark, root), quality.FEATURES)
