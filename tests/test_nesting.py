from rosterspark.model import SECTIONS
from rosterspark.operators import flatten, nesting
from tests.support import to_multiset, get_physical_plan

FLAT_TABLES = (
    flatten.period_headers,
    flatten.service_days,
    flatten.role_slots,
    flatten.standby_lists,
    flatten.period_notes,
    flatten.declared_loads,
)


def flatten_and_renest(documents, id_column):
    tables = (flatten_fn(documents) for flatten_fn in FLAT_TABLES)
    return nesting.nest_flat_tables(*tables, key=[id_column, "team_id", "period"])


def test_flatten_then_nest_round_trips(messy):
    services_with_crew = nesting.with_crew(
        messy["draft_services"], messy["shift_entries"]
    )
    documents = nesting.nest_drafts(messy["roster_drafts"], services_with_crew)
    assert documents.columns[3:] == list(SECTIONS)
    assert sorted(flatten_and_renest(documents, "draft_id").collect()) == sorted(
        documents.collect()
    )


def test_nest_then_flatten_round_trips_with_missing_array_elements(messy):
    archive = messy["schedule_archive"]
    for flatten_fn in FLAT_TABLES[2:]:
        assert to_multiset(
            flatten_fn(flatten_and_renest(archive, "doc_id"))
        ) == to_multiset(flatten_fn(archive))


def test_flatten_prunes_unused_sections_and_avoids_shuffles(messy):
    plans = {fn: get_physical_plan(fn(messy["schedule_archive"])) for fn in FLAT_TABLES}
    assert not any("Exchange" in plan for plan in plans.values())
    assert [fn for fn, plan in plans.items() if "notas" in plan] == [
        flatten.period_notes
    ]
