"""Accounts ranked by whom they helped: a vote by a respected helper counts more."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.plans.accounts import accepted_answers
from forumlens.session import shared_dir

#: Share of its rank that an account passes on, and the relative change below which ranks stand.
PASSED_ON, SETTLED = 0.85, 5e-4
#: Turns between two checkpoints.
TURNS = 4


def votes(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """How often each account accepted an answer of each other account."""
    accepted = accepted_answers(questions, answers, ["owner_user_id"]).where("answerer is not null and owner_user_id <> answerer")
    return accepted.groupBy(F.col("owner_user_id").alias("giver"), F.col("answerer").alias("receiver")).agg(F.count(F.lit(1)).alias("n"))


def helper_rank(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Votes given and received by every account, and its rank; the ranks add up to 1.

    An account passes on 85 % of its rank in proportion to its votes; what accounts
    without votes would pass on, and the rest, is spread evenly.  Turns are repeated
    until no rank moves by more than 0.05 %, each over one row per pair of accounts.
    """
    shared_dir(questions.sparkSession)
    cast = votes(questions, answers).checkpoint()
    given = cast.groupBy(F.col("giver").alias("user_id")).agg(F.sum("n").alias("votes_given"))
    received = cast.groupBy(F.col("receiver").alias("user_id")).agg(F.sum("n").alias("votes_received"))
    accounts = given.join(received, "user_id", "full").select(
        "user_id", F.coalesce("votes_given", F.lit(0)).alias("votes_given"), F.coalesce("votes_received", F.lit(0)).alias("votes_received")).checkpoint()
    total = accounts.count()
    ranks, moved = accounts.withColumns({"rank": F.lit(1.0 / max(total, 1)), "before": F.lit(0.0)}), 1.0
    while total and moved > SETTLED:
        for _ in range(TURNS):
            passed = (cast.join(ranks, cast["giver"] == ranks["user_id"]).groupBy(F.col("receiver").alias("user_id"))
                      .agg(F.sum(F.col("rank") * F.col("n") / F.col("votes_given")).alias("passed")))
            idle = ranks.where("votes_given = 0").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
            even = (1 - PASSED_ON) / total + PASSED_ON * idle / total
            ranks = ranks.join(passed, "user_id", "left").select(
                "user_id", "votes_given", "votes_received", (even + PASSED_ON * F.coalesce("passed", F.lit(0.0))).alias("rank"), F.col("rank").alias("before"))
        ranks = ranks.checkpoint()
        moved = ranks.agg(F.max(F.abs(F.col("rank") - F.col("before")) / F.col("rank"))).first()[0]
    return ranks.select("user_id", "votes_given", "votes_received", "rank")
