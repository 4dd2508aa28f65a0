"""The trend rebuilt from the totals of a saved report.

The saved report's dbt rows follow from these yearly totals (questions,
answers, accepted): 2020 31/43/13, 2021 58/66/15, 2022 79/84/22.  The
question rows below are made up to carry exactly those totals.
"""

from forumlens.plans import trends
from rows import q, questions

TOTALS = {2020: (31, 43, 13), 2021: (58, 66, 15), 2022: (79, 84, 22)}
SAVED = {
    2022: (79, 1.06, 27.85, -6.56),
    2021: (58, 1.14, 25.86, -17.96),
    2020: (31, 1.39, 41.94, None),
}


def _rows():
    rows, next_id = [], 1
    for year, (n, answers, accepted) in TOTALS.items():
        for i in range(n):
            a = answers // n + (1 if i < answers % n else 0)
            rows.append(q(next_id, "dbt", created=f"{year}-06-15 12:00:00", answers=a,
                          accepted=next_id + 10_000_000 if i < accepted else None))
            next_id += 1
    # Rows that must not count: other tag strings, and the end of 31 December 2022.
    rows += [q(next_id, "dbt|python", created="2021-03-01 00:00:00"),
             q(next_id + 1, "DBT", created="2021-03-01 00:00:00"),
             q(next_id + 2, "dbt", created="2022-12-31 00:00:01")]
    return rows


def test_saved_dbt_rows_are_reproduced(spark):
    got = trends.tag_yoy_trend(questions(spark, _rows())).collect()
    assert [(r.post_year, r.tag) for r in got] == [(2022, "dbt"), (2021, "dbt"), (2020, "dbt")]
    for r in got:
        assert (r.total_questions, r.q_to_a_ratio, r.approved_rate_pct, r.ratio_yoy_growth_pct) == SAVED[r.post_year]
