"""Fragments shared by the DuckDB reference queries.

DuckDB differs from Spark in a few places the reference queries must bridge:
it rounds binary doubles rather than their decimal form, its day-of-week
starts at 0, and it divides by zero without an error.  Rounded figures are
therefore computed there in exact integer arithmetic.
"""

from __future__ import annotations


def window_2022(col: str = "creation_date") -> str:
    return (f"{col} BETWEEN TIMESTAMPTZ '2022-01-01 00:00:00+00' "
            f"AND TIMESTAMPTZ '2022-12-31 00:00:00+00'")


def window_2012_2022(col: str = "creation_date") -> str:
    return (f"{col} BETWEEN TIMESTAMPTZ '2012-01-01 00:00:00+00' "
            f"AND TIMESTAMPTZ '2022-12-31 00:00:00+00'")


def utc_year(col: str = "creation_date") -> str:
    return f"CAST(year({col} AT TIME ZONE 'UTC') AS BIGINT)"


def round_pct(num: str, den: str) -> str:
    """``100 * num / den`` (both non-negative integers) rounded half up to 2 decimals."""
    n, d = f"CAST({num} AS HUGEINT)", f"CAST({den} AS HUGEINT)"
    return (f"CASE WHEN {d} = 0 OR {d} IS NULL OR {n} IS NULL THEN NULL "
            f"ELSE CAST((({n}) * 20000 + ({d})) // (2 * ({d})) AS DOUBLE) / 100.0 END")


def round_ratio(num: str, den: str) -> str:
    """``num / den`` (both non-negative integers) rounded half up to 2 decimals."""
    n, d = f"CAST({num} AS HUGEINT)", f"CAST({den} AS HUGEINT)"
    return (f"CASE WHEN {d} = 0 OR {d} IS NULL OR {n} IS NULL THEN NULL "
            f"ELSE CAST((({n}) * 200 + ({d})) // (2 * ({d})) AS DOUBLE) / 100.0 END")


def round_signed(num: str, den: str) -> str:
    """``num / den`` for integers with ``den > 0``, rounded half away from zero to 2 decimals."""
    n, d = f"CAST({num} AS HUGEINT)", f"CAST({den} AS HUGEINT)"
    return (f"CASE WHEN {d} IS NULL OR {d} = 0 OR {n} IS NULL THEN NULL "
            f"ELSE sign({n}) * CAST((abs({n}) * 200 + ({d})) // (2 * ({d})) AS DOUBLE) / 100.0 END")


def whole_number(col: str) -> str:
    """The number that a text spells with digits and an optional minus sign; null for other text and beyond 64 bits."""
    return f"CASE WHEN regexp_full_match({col}, '-?[0-9]+') THEN TRY_CAST({col} AS BIGINT) END"


#: Which row of a question id comes first.
QUESTION_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in (
    "last_activity_date", "score", "view_count", "comment_count", "title", "body", "accepted_answer_id", "answer_count",
    "community_owned_date", "creation_date", "favorite_count", "last_edit_date", "last_editor_display_name",
    "last_editor_user_id", "owner_display_name", "owner_user_id", whole_number("parent_id"), "tags"))

#: Common table expression ``current``: the row that stands for each question id.
CURRENT_QUESTIONS = f"""
current AS (SELECT * FROM posts_questions WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY {QUESTION_ORDER}) = 1)"""
