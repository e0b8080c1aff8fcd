"""Tests for query plan properties that affect performance at scale."""

from datetime import date

from rosterspark.operators.replacements import cover_options
from rosterspark.plans import staffing
from rosterspark.session import with_settings
from tests.support import get_physical_plan, count_shuffled_rows, table


def test_availability_lookup_shuffles_answers_once(spark, messy_dir):
    assert (
        get_physical_plan(staffing.unavailable_assignments(spark, messy_dir)).count(
            "Exchange"
        )
        == 2
    )


def test_cover_options_does_not_shuffle_shift_standby_pairs(spark):
    service_fields = {
        "service_id": 1,
        "team_id": "team",
        "service_date": date(2026, 5, 3),
    }
    shifts = [
        {"entry_id": n, "role": f"R{n}", "person": f"P{n}", **service_fields}
        for n in range(20)
    ]
    options_df = cover_options(
        table(spark, "shift_entries", shifts),
        table(
            spark,
            "draft_services",
            [{"standby": [f"S{n}" for n in range(50)], **service_fields}],
        ),
        table(
            spark, "restrictions", [{"team_id": "team", "person": "S0", "role": "R0"}]
        ),
    )
    with with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert count_shuffled_rows(spark, options_df.collect) < 200
    assert options_df.count() == 20 * 50 - 1
