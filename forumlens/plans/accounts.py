"""What accounts contribute: engagement, sessions, experience before asking, and experts per tag.

Questions, answers and comments of an account are reduced to counts per account,
per pause-long stretch or per day before any join or window, so the busiest
account weighs no more than its distinct stretches or days.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlens.functions.tags import tag_pieces
from forumlens.operators.ranking import top_k_per_group
from forumlens.plans.posts import current_questions, distinct_answers
from forumlens.plans.sqlparts import CURRENT_QUESTIONS

#: A longer pause ends a session.
MAX_PAUSE = timedelta(days=7)
KINDS = ["n_questions", "n_answers", "n_comments"]


def contributions(questions: DataFrame, answers: DataFrame, comments: DataFrame) -> DataFrame:
    """Account, time and kind of every current question, distinct answer and comment: a 1 in one of ``KINDS``, 0 in the others."""
    def entries(rows: DataFrame, account: str, kind: str) -> DataFrame:
        return rows.select(F.col(account).alias("user_id"), "creation_date",
                           *[F.lit(int(k == kind)).cast("bigint").alias(k) for k in KINDS])

    return (entries(current_questions(questions, ["owner_user_id", "creation_date"]), "owner_user_id", "n_questions")
            .unionByName(entries(distinct_answers(answers, ["owner_user_id", "creation_date"]), "owner_user_id", "n_answers"))
            .unionByName(entries(comments, "user_id", "n_comments")))


def accepted_answers(questions: DataFrame, answers: DataFrame, question_fields: list[str]) -> DataFrame:
    """Questions whose accepted answer is in the export and answers them, with the answer's owner and time.

    Both sides hold one row per id, so the join keeps at most one row per question.
    """
    asked = current_questions(questions, ["accepted_answer_id", *question_fields]).where(F.col("accepted_answer_id").isNotNull())
    given = distinct_answers(answers, ["parent_id", "owner_user_id", "creation_date"]).select(
        F.col("id").alias("accepted_answer_id"), F.col("parent_id").alias("id"), F.col("owner_user_id").alias("answerer"),
        F.col("creation_date").alias("accepted_at"))
    return asked.join(given, ["id", "accepted_answer_id"])


def account_engagement(users: DataFrame, questions: DataFrame, answers: DataFrame, comments: DataFrame) -> DataFrame:
    """Counts and first and last time of all contributions per account; accounts without any have zeros.

    Contributions without an account, or of one that ``users`` doesn't hold, count for nobody.
    """
    counted = contributions(questions, answers, comments).withColumn("n_accepted_answers", F.lit(0).cast("bigint"))
    accepted = accepted_answers(questions, answers, []).select(F.col("answerer").alias("user_id"), F.lit(1).cast("bigint").alias("n_accepted_answers"))
    counts = ["n_questions", "n_answers", "n_accepted_answers", "n_comments"]
    per_account = (counted.unionByName(accepted, allowMissingColumns=True).where(F.col("user_id").isNotNull())
                   .groupBy("user_id").agg(*[F.sum(c).alias(c) for c in counts],
                                           F.min("creation_date").alias("first_at"), F.max("creation_date").alias("last_at")))
    return users.select(F.col("id").alias("user_id")).join(per_account, "user_id", "left").select(
        "user_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts], "first_at", "last_at")


def contributor_sessions(questions: DataFrame, answers: DataFrame, comments: DataFrame, max_pause: timedelta = MAX_PAUSE) -> DataFrame:
    """Spells of activity per account: a contribution more than ``max_pause`` after the one before starts a new session.

    Contributions in one stretch of time as long as ``max_pause`` always share a
    session, so they are added up first; the window then sees one row per account
    and stretch, however busy the account is.
    """
    pause = max_pause // timedelta(microseconds=1)
    if pause < 1:
        raise ValueError(f"max_pause must be positive, not {max_pause}")
    at = F.unix_micros("creation_date")
    stretches = (contributions(questions, answers, comments).where(F.col("user_id").isNotNull() & F.col("creation_date").isNotNull())
                 .groupBy("user_id", ((at - F.pmod(at, F.lit(pause))) / pause).cast("bigint").alias("stretch"))
                 .agg(F.min("creation_date").alias("started_at"), F.max("creation_date").alias("ended_at"), *[F.sum(k).alias(k) for k in KINDS]))
    in_order = Window.partitionBy("user_id").orderBy("stretch")
    since_last = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(in_order))
    numbered = (stretches.withColumn("starts", F.coalesce((since_last > pause).cast("int"), F.lit(1)))
                .withColumn("session", F.sum("starts").over(in_order)))
    return numbered.groupBy("user_id", "session").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), *[F.sum(k).alias(k) for k in KINDS]).drop("session")


def tag_experts(questions: DataFrame, answers: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` accounts with most accepted answers in each tag; a tag repeated in a question counts once."""
    accepted = accepted_answers(questions, answers, ["tags"]).where(F.col("answerer").isNotNull())
    counts = (accepted.select(F.explode(F.array_distinct(tag_pieces("tags"))).alias("tag"), F.col("answerer").alias("owner_user_id"))
              .groupBy("tag", "owner_user_id").agg(F.count(F.lit(1)).alias("accepted_answers")))
    best = top_k_per_group(counts, ["tag"], [F.desc("accepted_answers"), F.asc("owner_user_id")], k)
    return best.select("tag", "rank", "owner_user_id", "accepted_answers")


def asker_track_record(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """What the asker of each question had asked, answered and had approved strictly before.

    An earlier question counts as approved once its accepted answer exists too.
    Every day of an account is added up on its own, and the totals of its earlier
    days are added, so an account with very many posts is spread over its days.
    """
    asked = current_questions(questions, ["owner_user_id", "creation_date", "accepted_answer_id"]).where(
        F.col("owner_user_id").isNotNull() & F.col("creation_date").isNotNull())
    approved = accepted_answers(questions, answers, ["owner_user_id", "creation_date"]).where(
        F.col("creation_date").isNotNull() & F.col("accepted_at").isNotNull())
    given = distinct_answers(answers, ["owner_user_id", "creation_date"])
    counts = ["earlier_questions", "earlier_approved", "earlier_answers"]

    def events(rows: DataFrame, at, count: str) -> DataFrame:
        return rows.select("owner_user_id", at.alias("at"), F.lit(1).cast("bigint").alias(count))

    posted = asked.select("id", "owner_user_id", F.col("creation_date").alias("at"), F.lit(1).cast("bigint").alias("earlier_questions"),
                          F.col("accepted_answer_id").isNotNull().alias("is_approved"))
    every = (posted.unionByName(events(approved, F.greatest("creation_date", "accepted_at"), "earlier_approved"), allowMissingColumns=True)
             .unionByName(events(given, F.col("creation_date"), "earlier_answers"), allowMissingColumns=True)
             .where(F.col("owner_user_id").isNotNull() & F.col("at").isNotNull())
             .withColumns({"day": F.to_date("at"), "micros": F.unix_micros("at"), **{c: F.coalesce(c, F.lit(0)) for c in counts}}))
    earlier_days = Window.partitionBy("owner_user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = every.groupBy("owner_user_id", "day").agg(*[F.sum(c).alias(c) for c in counts]).select(
        "owner_user_id", "day", *[F.coalesce(F.sum(c).over(earlier_days), F.lit(0)).alias(f"{c}_before") for c in counts])
    same_day = Window.partitionBy("owner_user_id", "day").orderBy("micros").rangeBetween(Window.unboundedPreceding, -1)
    today = every.select("id", "owner_user_id", "day", "is_approved", *[F.coalesce(F.sum(c).over(same_day), F.lit(0)).alias(c) for c in counts])
    return today.where(F.col("id").isNotNull()).join(before, ["owner_user_id", "day"]).select(
        "id", "owner_user_id", *[(F.col(c) + F.col(f"{c}_before")).alias(c) for c in counts], "is_approved")


# DuckDB reference queries.

_ANSWERS = "given AS (SELECT DISTINCT id, parent_id, owner_user_id, creation_date FROM posts_answers WHERE id IS NOT NULL)"
_ACCEPTED = "accepted AS (SELECT q.*, a.owner_user_id AS answerer, a.creation_date AS accepted_at FROM current q JOIN given a ON a.id = q.accepted_answer_id AND a.parent_id = q.id)"

_EVERYTHING = """everything AS (
  SELECT owner_user_id AS user_id, creation_date, 1 AS q, 0 AS a, 0 AS c FROM current
  UNION ALL SELECT owner_user_id, creation_date, 0, 1, 0 FROM given
  UNION ALL SELECT user_id, creation_date, 0, 0, 1 FROM comments)"""

ACCOUNT_ENGAGEMENT_SQL = f"""
WITH {CURRENT_QUESTIONS}, {_ANSWERS}, {_ACCEPTED}, {_EVERYTHING},
totals AS (SELECT user_id, sum(q) AS q, sum(a) AS a, sum(c) AS c, min(creation_date) AS first_at, max(creation_date) AS last_at
           FROM everything GROUP BY user_id),
approved AS (SELECT answerer, count(*) AS n FROM accepted GROUP BY answerer)
SELECT u.id AS user_id, CAST(coalesce(q, 0) AS BIGINT) AS n_questions, CAST(coalesce(a, 0) AS BIGINT) AS n_answers,
       CAST(coalesce(n, 0) AS BIGINT) AS n_accepted_answers, CAST(coalesce(c, 0) AS BIGINT) AS n_comments, first_at, last_at
FROM users u LEFT JOIN totals t ON t.user_id = u.id LEFT JOIN approved ON answerer = u.id
"""

CONTRIBUTOR_SESSIONS_SQL = f"""
WITH {CURRENT_QUESTIONS}, {_ANSWERS}, {_EVERYTHING},
marked AS (SELECT *, coalesce(epoch_us(creation_date) - epoch_us(lag(creation_date) OVER w) > 7 * 86400000000, true) AS starts
           FROM everything WHERE user_id IS NOT NULL AND creation_date IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY creation_date)),
numbered AS (SELECT *, sum(CAST(starts AS INT)) OVER (PARTITION BY user_id ORDER BY creation_date, starts DESC ROWS UNBOUNDED PRECEDING) AS n FROM marked)
SELECT user_id, min(creation_date) AS started_at, max(creation_date) AS ended_at, CAST(sum(q) AS BIGINT) AS n_questions,
       CAST(sum(a) AS BIGINT) AS n_answers, CAST(sum(c) AS BIGINT) AS n_comments
FROM numbered GROUP BY user_id, n
"""

TAG_EXPERTS_SQL = f"""
WITH {CURRENT_QUESTIONS}, {_ANSWERS}, {_ACCEPTED},
counts AS (SELECT tag, answerer AS owner_user_id, count(*) AS accepted_answers
           FROM (SELECT answerer, unnest(list_distinct(string_split(tags, '|'))) AS tag FROM accepted WHERE answerer IS NOT NULL AND tags IS NOT NULL)
           GROUP BY 1, 2)
SELECT tag, row_number() OVER (PARTITION BY tag ORDER BY accepted_answers DESC, owner_user_id) AS rank, owner_user_id, accepted_answers
FROM counts QUALIFY rank <= 5
"""

ASKER_TRACK_RECORD_SQL = f"""
WITH {CURRENT_QUESTIONS}, {_ANSWERS}, {_ACCEPTED}
SELECT id, owner_user_id,
       (SELECT count(*) FROM current e WHERE e.owner_user_id = q.owner_user_id AND e.creation_date < q.creation_date) AS earlier_questions,
       (SELECT count(*) FROM accepted e WHERE e.owner_user_id = q.owner_user_id AND e.creation_date < q.creation_date
                                          AND e.accepted_at < q.creation_date) AS earlier_approved,
       (SELECT count(*) FROM given e WHERE e.owner_user_id = q.owner_user_id AND e.creation_date < q.creation_date) AS earlier_answers,
       accepted_answer_id IS NOT NULL AS is_approved
FROM current q WHERE owner_user_id IS NOT NULL AND creation_date IS NOT NULL
"""
