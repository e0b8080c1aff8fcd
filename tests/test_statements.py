"""Compare each query's output with its reference SQL statement."""

import pytest

from rosterspark.catalog import QUERIES
from rosterspark.statements import has_statement
from tests.support import assert_same_rows, run_statement

# Queries with a free-form column, mapped to the reference SQL for their remaining columns.
PARTIAL_STATEMENTS = {
    "publish_monthly_reports": "published_report_values",
    "release_site": "release_site_values",
    "release_redesign": "redesigned_page_values",
    "locate_save_errors": "save_error_paths",
    "nest_schedules": "nested_schedule_lists",
    "service_cards": "service_card_values",
    "note_blocks": "note_block_values",
    "load_blocks": "load_block_values",
    "monthly_reports": "monthly_report_values",
    "fill_vacancies": "fillable_vacancies",
}
STATEMENTS = {
    name: name for name in QUERIES if has_statement(name)
} | PARTIAL_STATEMENTS


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, messy_dir, name):
    result = QUERIES[name](spark, messy_dir)
    expected = run_statement(messy_dir, STATEMENTS[name])
    assert expected.num_rows > 0
    assert result.columns[: expected.num_columns] == expected.column_names
    assert_same_rows(result, expected)
