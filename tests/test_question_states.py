"""The state stream gives the same states whatever the order and division of the files."""

import os

import pyarrow.parquet as pq
import pytest

from forumlens.streaming import question_states
from oracle import assert_matches, duck


def deal(source, target, parts):
    table = pq.read_table(source)
    step = -(-table.num_rows // parts)
    os.makedirs(target, exist_ok=True)
    return [(table.slice(k * step, step), f"{target}/{k}.parquet") for k in range(parts)]


@pytest.mark.parametrize("answers_first", [True, False])
def test_states_follow_files_in_any_order_and_a_restart(spark, odd, scratch, answers_first):
    lots = [deal(f"{odd}/posts_{name}.parquet", f"{scratch}/{name}", 2) for name in ("questions", "answers")]
    first, later = (lots[::-1] if answers_first else lots)
    sources = (f"{scratch}/questions", None), (f"{scratch}/answers", None)

    def run():
        question_states.start_question_states(spark, *sources, f"{scratch}/base", max_files=2).awaitTermination()

    assert question_states.read_states(spark, f"{scratch}/base").count() == 0
    for table, path in [*first, later[1]]:
        pq.write_table(table, path)
    run()
    for table, path in [later[0], (later[1][0], later[1][1].replace("/1.", "/again."))]:
        pq.write_table(table, path)
    run()
    run()
    assert_matches(question_states.read_states(spark, f"{scratch}/base"), duck(odd), question_states.QUESTION_STATE_STREAM_SQL)


def test_a_batch_that_runs_again_replaces_itself(spark, odd, scratch):
    from forumlens.plans.posts import ANSWER, QUESTION, as_posts
    from forumlens.sources.tables import ForumTables
    t = ForumTables(spark, odd)
    for batch, posts in ((0, as_posts(t.answers, ANSWER)), (0, as_posts(t.answers, ANSWER)), (1, as_posts(t.questions, QUESTION)), (1, as_posts(t.questions, QUESTION))):
        question_states.add_batch(posts, scratch, batch)
    assert_matches(question_states.read_states(spark, scratch), duck(odd), question_states.QUESTION_STATE_STREAM_SQL)
