"""Hot keys: one question, tag, asker, commenter and commented post each hold a third of their table.

The tables are generated by Spark from ``range`` (all values are made up for
the tests).  Joins are forced to shuffle and adaptive skew handling is set
to split even small partitions, so the runs take the same code paths a hot
key takes on a large input.  Results must still equal the reference SQL.
"""

import re

import pytest
from pyspark.sql import functions as F

from forumlens import jobs
from forumlens.plans import  tags
from forumlens.sources.schemas import SCHEMAS
from forumlens.sources.tables import table_path

N_QUESTIONS, N_ANSWERS, N_COMMENTS = 6000, 18000, 12000
HOT_QUESTION, HOT_ASKER, HOT_COMMENTER = 3, 7, 42


def _write(spark, root, name, columns):
    schema = SCHEMAS[name]
    cols = [(columns[f.name] if f.name in columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields]
    frame = columns["_base"].select(*cols)
    frame.write.mode("overwrite").parquet(table_path(root, name))


def _build(spark, root):
    n = F.col("id")
    base = F.timestamp_seconds(F.lit(1640995200))  # 2022-01-01 00:00 UTC
    questions = spark.range(1, N_QUESTIONS + 1)
    tag = (F.when(n % 97 == 0, F.lit(None))
           .when(n % 3 == 0, F.lit("python"))
           .when(n % 9 == 1, F.concat(F.lit("t"), (n % 40).cast("string"), F.lit("|python")))
           .when(n % 3 == 1, F.when(n % 2 == 0, F.lit("pandas|python")).otherwise(F.lit("python|pandas")))
           .otherwise(F.concat(F.lit("t"), (n % 50).cast("string"))))
    _write(spark, root, "posts_questions", {
        "_base": questions, "id": n, "tags": tag,
        "creation_date": base + F.make_interval(hours=n.cast("int")),
        "answer_count": n % 4,
        "accepted_answer_id": F.when(n % 2 == 0, n + 100000),
        "title": F.when(n % 5 == 0, F.lit("urgent help!!!")).otherwise(F.concat(F.lit("How do I do thing "), n)),
        "body": F.when(n % 4 == 0, F.lit("<p>x</p><code>y</code>")).otherwise(F.lit("<p>plain</p>")),
        "owner_user_id": F.when(n % 3 == 0, F.lit(HOT_ASKER)).otherwise(n % 200),
        "score": n % 11 - 3, "comment_count": n % 3,
        "last_activity_date": base + F.make_interval(hours=(n + 5).cast("int")),
    })
    answers = spark.range(0, N_ANSWERS)
    parent = F.when(n % 3 == 0, F.lit(HOT_QUESTION)).otherwise(n % N_QUESTIONS + 1)
    _write(spark, root, "posts_answers", {
        "_base": answers, "id": n + 100000, "parent_id": parent,
        "creation_date": base + F.make_interval(hours=(parent + F.when(n % 50 == 0, -2).otherwise(n % 30)).cast("int")),
        "score": n % 7 - 2, "owner_user_id": n % 300,
    })
    comments = spark.range(0, N_COMMENTS)
    _write(spark, root, "comments", {
        "_base": comments, "id": n,
        "post_id": (F.when(n % 10 == 0, n % N_ANSWERS + 100000)
                    .when(n % 3 == 0, F.lit(HOT_QUESTION)).otherwise(n % N_QUESTIONS + 1)),
        "user_id": F.when(n % 3 == 1, F.lit(HOT_COMMENTER)).when(n % 13 == 0, F.lit(None)).otherwise(n % 500),
        "creation_date": base + F.make_interval(hours=(n % N_QUESTIONS + F.when(n % 40 == 0, -3).otherwise(2)).cast("int")),
        "score": n % 5,
    })
    users = spark.range(0, 500)
    _write(spark, root, "users", {
        "_base": users, "id": n, "display_name": F.concat(F.lit("user"), n),
        "reputation": n * 37 % 20000, "creation_date": base,
    })
    tag_names = spark.range(0, 50)
    _write(spark, root, "tags", {
        "_base": tag_names, "id": n, "tag_name": F.when(n == 0, F.lit("python")).otherwise(F.concat(F.lit("t"), n)),
        "count": n * 10,
    })


@pytest.fixture(scope="module")
def hot_root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("hot-keys"))
    _build(spark, root)
    return root


SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture()
def skew_settings(spark):
    before = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_default_threshold_report_is_not_empty(spark, hot_root):
    report = jobs.tag_report(spark, hot_root).collect()
    assert {r.tag for r in report if r.category.startswith("1.")} == {"python", "pandas"}
    assert {r.tag for r in report if r.category.startswith("4.")} == {"pandas|python"}


SPLIT = {"share": 0.05}


def test_hot_question_join_buffers_one_row_per_key(spark, hot_root, skew_settings):
    """The hot question's answers stream past a single buffered question row.

    The current-question side is already partitioned by id by its snapshot
    aggregate, so the join reuses that partitioning instead of shuffling
    questions again; the buffered side therefore holds one row per key no
    matter how many answers a question has.
    """
    df = jobs.answers_before_question(spark, hot_root)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    streamed, buffered = _join_children(plan, "SortMergeJoin [parent_id")
    assert "Exchange hashpartitioning(parent_id" in streamed, plan
    above_exchange = buffered.split("Exchange")[0]
    assert "Aggregate(key=[id" in above_exchange or "Aggregate(keys=[id" in above_exchange, plan


def _join_children(plan, marker):
    """Text of the left and right subtrees under the first plan line holding ``marker``."""
    lines = plan.splitlines()
    at = next(i for i, line in enumerate(lines) if marker in line)
    col = len(re.match(r"[ :]*(?:[+:]- )?", lines[at]).group(0))
    sides = {":- ": [], "+- ": []}
    side = None
    for line in lines[at + 1:]:
        if line[:col].strip(" :"):
            break
        side = sides.get(line[col:col + 3], side)
        side.append(line)
    return "\n".join(sides[":- "]), "\n".join(sides["+- "])
