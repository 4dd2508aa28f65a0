"""Accounts, sessions, ranks, backlog, tag groups and models on hand-built rows (all made up for the tests)."""

from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from forumlens.plans import accounts, askers, backlog, changes, ecosystems, forecast, helpers, odds, posts
from forumlens.sources.schemas import COMMENTS, USERS
from forumlens.sources.tables import ForumTables
from oracle import rows_of
from rows import _frame, answers, q, questions, ts


def asked(id, owner, created, **extra):
    return q(id, extra.pop("tags", "a"), created=created, owner_user_id=owner, **extra)


def given(id, parent, owner, created):
    return {"id": id, "parent_id": parent, "owner_user_id": owner, "creation_date": ts(created)}


def said(spark, rows):
    return _frame(spark, COMMENTS, [{"id": i, "post_id": 1, "user_id": u, "creation_date": ts(t), "text": ""} for i, u, t in rows])


def test_engagement_counts_every_account_and_no_copy(spark):
    users = _frame(spark, USERS, [{"id": u} for u in (1, 2, 3)])
    posts = questions(spark, [asked(10, 1, "2022-01-01 00:00:00", accepted=20), asked(10, 1, "2022-01-01 00:00:00", accepted=20),
                              asked(11, None, "2022-01-01 00:00:00", accepted=22), asked(12, 404, "2022-01-01 00:00:00")])
    replies = answers(spark, [given(20, 10, 1, "2022-01-03 00:00:00"), given(20, 10, 1, "2022-01-03 00:00:00"), given(21, 999, 2, "2021-01-01 00:00:00"),
                              given(22, 10, 2, "2022-01-02 00:00:00")])  # 22 is accepted elsewhere, but answers question 10
    found = {r.user_id: r[1:5] for r in accounts.account_engagement(users, posts, replies, said(spark, [(1, 2, "2022-06-01 00:00:00"), (2, None, "2022-06-01 00:00:00")])).collect()}
    assert found == {1: (1, 1, 1, 0), 2: (0, 2, 0, 1), 3: (0, 0, 0, 0)}


def test_sessions_end_after_more_than_the_pause(spark):
    none = questions(spark, []), answers(spark, [])
    at = ["2022-01-01 00:00:00", "2022-01-08 00:00:00", "2022-01-15 00:00:00.000001", "2022-01-15 00:00:00.000001", "2022-03-01 00:00:00"]
    found = accounts.contributor_sessions(*none, said(spark, [(k, 1, t) for k, t in enumerate(at)] + [(9, None, at[0])]))
    assert sorted(rows_of(found)) == [(1, ts(at[a]).replace(tzinfo=None), ts(at[b]).replace(tzinfo=None), 0, 0, n) for a, b, n in ((0, 1, 2), (2, 3, 2), (4, 4, 1))]
    assert accounts.contributor_sessions(*none, said(spark, [(k, 1, t) for k, t in enumerate(at)]), timedelta(days=60)).count() == 1
    with pytest.raises(ValueError):
        accounts.contributor_sessions(*none, said(spark, []), timedelta(0))


def test_sessions_of_a_short_pause_match_a_plain_walk(spark, odd):
    t, pause = ForumTables(spark, odd), timedelta(hours=31)
    every = accounts.contributions(t.questions, t.answers, t.comments).where("user_id is not null and creation_date is not null")
    last, n = {}, 0
    for user, at in sorted((r[0], r[1]) for r in every.collect()):
        n += user not in last or at - last[user] > pause
        last[user] = at
    found = accounts.contributor_sessions(t.questions, t.answers, t.comments, pause)
    assert found.count() == n and found.agg(F.sum(F.col("n_questions") + F.col("n_answers") + F.col("n_comments"))).first()[0] == every.count()


def test_track_record_sees_only_the_past(spark):
    posts = questions(spark, [asked(1, 5, "2022-01-01 00:00:00", accepted=30), asked(2, 5, "2022-01-01 00:00:00"), asked(3, 5, "2022-01-02 00:00:00"),
                              asked(4, 5, "2022-01-02 10:00:00"), asked(6, 5, "2022-02-01 00:00:00"), asked(7, 6, "2022-02-01 00:00:00"), asked(8, None, "2022-02-01 00:00:00")])
    replies = answers(spark, [given(30, 1, 9, "2022-01-02 05:00:00"), given(31, 404, 5, "2022-01-02 00:00:00")])
    found = {r.id: r[2:] for r in accounts.asker_track_record(posts, replies).collect()}
    assert found == {1: (0, 0, 0, True), 2: (0, 0, 0, False), 3: (2, 0, 0, False), 4: (3, 1, 1, False), 6: (4, 1, 1, False), 7: (0, 0, 0, False)}


def test_experts_are_the_most_accepted(spark):
    posts, replies = [], []
    for k, owner in enumerate([1, 2, 2, 3, 4, 5, 6, 7, None]):
        posts.append(asked(k, 0, "2022-01-01 00:00:00", tags="a|a|b" if k < 2 else "a", accepted=100 + k))
        replies.append(given(100 + k, k, owner, "2022-01-01 00:00:00"))
    found = sorted(rows_of(accounts.tag_experts(questions(spark, posts), answers(spark, replies))))
    assert found == [("a", 1, 2, 2), ("a", 2, 1, 1), ("a", 3, 3, 1), ("a", 4, 4, 1), ("a", 5, 5, 1), ("b", 1, 1, 1), ("b", 2, 2, 1)]


def test_helper_rank_solves_its_equation(spark):
    pairs = [(1, 2), (2, 3), (3, 1), (4, 1), (4, 1), (4, 5), (6, 5), (7, 7), (8, None), (None, 8)]
    posts = questions(spark, [asked(k, a, "2022-01-01 00:00:00", accepted=100 + k) for k, (a, _) in enumerate(pairs)])
    replies = answers(spark, [given(100 + k, k, b, "2022-01-01 00:00:00") for k, (_, b) in enumerate(pairs)])
    found = {r.user_id: r for r in helpers.helper_rank(posts, replies).collect()}
    assert sorted(found) == [1, 2, 3, 4, 5, 6] and (found[4].votes_given, found[1].votes_received) == (3, 3)
    links = np.zeros((6, 6))
    for a, b in pairs[:7]:
        links[b - 1, a - 1] += 1
    links[:, links.sum(axis=0) == 0] = 1
    exact = np.linalg.solve(np.eye(6) - 0.85 * links / links.sum(axis=0), np.full(6, 0.15 / 6))
    assert np.allclose([found[k]["rank"] for k in range(1, 7)], exact, rtol=5e-3)
    assert helpers.helper_rank(posts.where("false"), replies).count() == 0


def test_open_questions_by_day(spark):
    posts = questions(spark, [asked(1, 1, "2022-01-01 23:59:59"), asked(2, 1, "2022-01-01 00:00:00"), asked(3, 1, "2022-01-03 00:00:00"), q(4, "a", created=None)])
    replies = answers(spark, [given(9, 1, 1, "2022-01-05 00:00:00"), given(8, 1, 1, "2022-01-04 00:00:00"), given(7, 3, 1, "2021-01-01 00:00:00"), given(6, 404, 1, "2023-01-01 00:00:00")])
    found = sorted(rows_of(backlog.open_questions_daily(posts, replies)))
    assert found == [(date(2022, 1, 1), 2, 0, 2), (date(2022, 1, 2), 0, 0, 2), (date(2022, 1, 3), 1, 1, 2), (date(2022, 1, 4), 0, 1, 1)]
    assert backlog.open_questions_daily(posts.where("false"), replies).count() == 0


def test_ecosystems_match_a_union_of_sets(spark, odd):
    rows = ForumTables(spark, odd).questions
    sets = [sorted({t for t in r.tags.split("|") if t}) for r in rows.where("tags is not null").select("tags").collect()]
    holds = {t: {k for k, s in enumerate(sets) if t in s} for s in sets for t in s}
    closest = {t: min(((-len(holds[t] & holds[u]) / len(holds[t] | holds[u]), u) for u in holds if u != t and holds[t] & holds[u]), default=(0, None))[1] for t in holds}
    group = {t: {t} for t in holds}
    for t, u in closest.items():
        if u and group[t] is not group[u]:
            group[t] |= group[u]
            for v in group[u]:
                group[v] = group[t]
    found = {r.tag: (r.closest_tag, r.ecosystem, r.n_tags) for r in ecosystems.tag_ecosystems(rows).collect()}
    assert found == {t: (closest[t], min(group[t]), len(group[t])) for t in holds}


def test_ecosystem_ties_and_single_tags(spark):
    found = ecosystems.tag_ecosystems(questions(spark, [q(1, "b|c|b"), q(2, "c|a"), q(3, "z"), q(4, "|"), q(5, None)]))
    assert sorted(rows_of(found)) == [("a", "c", "a", 3), ("b", "c", "a", 3), ("c", "a", "a", 3), ("z", None, "z", 1)]


def test_stacks_count_every_set_of_tags(spark):
    rows = [("a|b|c", 1), ("c|b|a|x", None), ("b|a", 1), ("a", None), (None, 1), ("|", 1)]
    found = {r.stack: (r.total_questions, round(r.approved_rate, 6), round(r.best_tag_rate, 6)) for r in
             ecosystems.tag_stacks(questions(spark, [q(k, t, accepted=x) for k, (t, x) in enumerate(rows)]), 0).collect()}
    assert set(found) == {"|".join(c) for n in (2, 3, 4) for c in combinations("abcx", n)}
    assert found["a|b"] == (3, 66.666667, 66.666667) and found["a|x"] == (1, 0.0, 50.0)


def slow_fit(x, y):
    """The same loss minimised by plain gradient steps."""
    x, b = np.column_stack([np.ones(len(x)), x]), np.zeros(x.shape[1] + 1)
    for _ in range(200_000):
        b -= 0.01 * (x.T @ (1 / (1 + np.exp(-(x @ b))) - y) + np.append(0, b[1:]))
    return np.exp(b[1:])


def test_odds_match_a_slow_solver_and_constant_features_have_none(spark):
    draw = np.random.default_rng(3)
    titles, bodies = ["Short one", "A calm title that is long enough to be one"], ["<p>x</p>", "<p>" + "y" * 300 + "<code>z</code></p>"]
    picks = [(draw.integers(2), draw.integers(2)) for _ in range(60)]
    rows = [q(k, "a", title=titles[t], body=bodies[b], accepted=1 if draw.random() < 0.3 + 0.4 * b else None) for k, (t, b) in enumerate(picks)]
    found = {r.feature: r for r in odds.approval_odds_model(questions(spark, [*rows, q(99, "a", title=None)])).collect()}
    x = np.array([[t == 0, False, b == 0, False, b == 0, False] for t, b in picks], float)
    exact = slow_fit(x, np.array([r["accepted_answer_id"] is not None for r in rows], float))
    assert np.allclose([found[f].odds_ratio for f in odds.QUALITIES], exact, rtol=1e-3)
    assert found["is_weekend"].odds_ratio == pytest.approx(1) and found["is_weekend"].n_rows == 60
    same = questions(spark, [r | {"accepted_answer_id": 1} for r in rows])
    assert odds.approval_odds_model(same).count() == 0 and odds.approval_odds_model(same.where("false")).count() == 0


def test_daily_summaries_combine_and_refresh_single_days(spark, scratch):
    days = {date(2021, 11, 30): range(400), date(2022, 1, 1): range(200, 900), date(2022, 1, 2): range(800, 1_500)}
    rows = [(d, u) for d, users in days.items() for u in users for _ in range(2)]
    posts = spark.createDataFrame(rows, "day date, owner_user_id long").withColumn("creation_date", F.col("day").cast("timestamp"))
    askers.store_summaries(posts, scratch + "/t")
    monthly = [tuple(r) for r in askers.distinct_askers(askers.read_summaries(spark, scratch + "/t")).orderBy("month").collect()]
    exact = [(date(2021, 11, 1), 400, 400), (date(2021, 12, 1), 0, 400), (date(2022, 1, 1), 1_300, 1_500)]
    assert all(a[0] == b[0] and a[1:] == pytest.approx(b[1:], rel=0.05, abs=0) for a, b in zip(monthly, exact, strict=True))
    askers.refresh_days(posts.where("owner_user_id < 850 and day = '2022-01-02'"), scratch + "/t", date(2022, 1, 1), date(2022, 1, 2))
    left = askers.read_summaries(spark, scratch + "/t")
    assert [left.where(F.col("day") == d).count() for d in days] == [1, 0, 1]
    assert askers.askers_between(left, date(2022, 1, 1), date(2022, 1, 9)).first().askers == pytest.approx(50, rel=0.05)
    assert askers.askers_between(left, date(2020, 1, 1), date(2020, 1, 9)).first().askers == 0


def test_changed_rows(spark):
    old = spark.createDataFrame([(1, None, 5.0), (None, "x", None), (2, "b", 1.0), (3, "c", None)], "k int, l string, v double")
    new = spark.createDataFrame([(1, None, 6.0), (None, "x", None), (3, "c", 2.0), (4, "d", None)], "k int, l string, v double")
    found = sorted(rows_of(changes.changed_rows(old, new, ["k", "l"])), key=str)
    assert found == [(1, None, "altered", 5.0, 6.0), (2, "b", "removed", 1.0, None), (3, "c", "altered", None, 2.0), (4, "d", "added", None, None)]
    assert changes.changed_rows(old, old, ["k", "l"]).count() == 0
    back = sorted(rows_of(changes.changed_rows(new, old, ["k", "l"])), key=str)
    swap = {"added": "removed", "removed": "added", "altered": "altered"}
    assert back == [(k, m, swap[c], b, a) for k, m, c, a, b in found]
    with pytest.raises(ValueError):
        changes.changed_rows(old, new.drop("v"), ["k", "l"])


def test_forecast_ranks_later_questions_and_learns_only_from_the_past(spark):
    from conftest import data_dir
    rows = ForumTables(spark, data_dir("sf0.1")).questions.select("*")
    found = forecast.approval_forecast(rows).toPandas().set_index("id").sort_index()
    better = pairs = 0
    for _, year in found.groupby("post_year"):
        yes, no = (year.probability[year.is_approved == known].to_numpy() for known in (True, False))
        better += (yes[:, None] > no).sum() + (yes[:, None] == no).sum() / 2
        pairs += len(yes) * len(no)
    assert better / pairs >= 0.58 and found.index.is_unique and found.probability.between(0, 1).all()
    first = posts.current_questions(rows, ["creation_date", "accepted_answer_id"]).where("creation_date is not null") \
        .groupBy(F.year("creation_date").alias("y")).agg(F.count("*").alias("n"), F.count("accepted_answer_id").alias("k")).toPandas().sort_values("y").set_index("y").cumsum()
    always = found.post_year.map(lambda y: (first.k[y - 1] + 1) / (first.n[y - 1] + 2))
    loss, plain = (-np.log(np.where(found.is_approved, p, 1 - p)).mean() for p in (found.probability, always))
    assert loss <= 0.98 * plain
    changed = forecast.approval_forecast(rows.withColumn("accepted_answer_id", F.when(F.year("creation_date") != 2015, F.col("accepted_answer_id"))))
    moved = (changed.toPandas().set_index("id").sort_index().probability - found.probability).abs()
    assert moved[found.post_year <= 2015].max() < 1e-9 and moved[found.post_year > 2015].max() > 0.01


def test_forecast_of_few_questions(spark):
    rows = questions(spark, [asked(1, 1, "2020-01-01 00:00:00", accepted=3), asked(2, 1, "2022-01-01 00:00:00", title=None, body=None), q(3, "a", created=None)])
    found = forecast.approval_forecast(rows).collect()
    assert [(r.id, r.post_year, r.is_approved) for r in found] == [(2, 2022, False)] and 0 < found[0].probability < 1
    assert forecast.approval_forecast(rows.where("false")).count() == 0
