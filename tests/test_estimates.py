"""Compare sketch-based estimates with exact results."""

import numpy as np
import pytest

from rosterspark.plans import volunteers
from tests.support import run_sql

ACTIVE_PEOPLE_SQL = """
    WITH active AS (
        SELECT DISTINCT team_id, person, date_trunc('month', service_date)::DATE AS month
        FROM survey_answers WHERE person <> '' AND service_date IS NOT NULL
    )
    SELECT m.month, count(DISTINCT team_id) FILTER (a.month = m.month) AS n_teams,
        count(DISTINCT (team_id, person)) FILTER (a.month = m.month) AS n_month,
        count(DISTINCT (team_id, person)) FILTER (a.month >= m.month - INTERVAL 2 MONTH)
            AS n_3_months,
        count(DISTINCT (team_id, person)) AS n_to_date
    FROM (SELECT DISTINCT month FROM active) m JOIN active a ON a.month <= m.month
    GROUP BY ALL ORDER BY ALL
"""
LEAD_TIMES_SQL = """
    SELECT date_trunc('month', service_date)::DATE AS month,
        list(epoch(service_date - answered_at) / 3600) AS hours
    FROM (SELECT DISTINCT * FROM survey_answers WHERE service_date IS NOT NULL)
    GROUP BY ALL ORDER BY month
"""
ONE_SECOND_IN_HOURS = 1 / 3600


@pytest.fixture(params=["messy_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_active_volunteers_within_five_percent(spark, data_dir):
    rows = (
        volunteers.approx_active_volunteers(spark, data_dir).orderBy("month").collect()
    )
    for row, exact in zip(
        rows, run_sql(data_dir, ACTIVE_PEOPLE_SQL).to_pylist(), strict=True
    ):
        assert (row.month, row.n_teams) == (exact["month"], exact["n_teams"])
        for column in ("n_month", "n_3_months", "n_to_date"):
            assert row[column] == pytest.approx(exact[column], rel=0.05)


def test_lead_time_quantile_rank_error_within_one_percent(spark, data_dir):
    rows = (
        volunteers.approx_answer_lead_times(spark, data_dir).orderBy("month").collect()
    )
    for row, exact in zip(
        rows, run_sql(data_dir, LEAD_TIMES_SQL).to_pylist(), strict=True
    ):
        hours = np.array(exact["hours"])
        assert (row.month, row.n_answers) == (exact["month"], len(hours))
        for quantile, estimate in (
            (0.1, row.p10_hours),
            (0.5, row.p50_hours),
            (0.9, row.p90_hours),
        ):
            assert (hours < estimate - ONE_SECOND_IN_HOURS).mean() <= quantile + 0.01
            assert (hours <= estimate + ONE_SECOND_IN_HOURS).mean() >= quantile - 0.01
