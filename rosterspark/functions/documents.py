"""Column expressions for monthly document sections. Documents are small, so no shuffle is needed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    col,
    expr,
    flatten,
    lit,
    sort_array,
    transform,
    try_element_at,
    when,
)

from rosterspark.functions.lists import (
    size_or_zero,
    elements,
    first_matching_name,
    count_occurrences,
    named_struct,
)
from rosterspark.functions.text import is_named, name_or_null
from rosterspark.model import SECTIONS, SUNDAY, THURSDAY, Role


def get_id_columns(documents: DataFrame) -> list[str]:
    """Return the columns other than the four sections. Document operators pass these through."""
    return [name for name in documents.columns if name not in SECTIONS]


def role_keys(roles: Sequence[Role]) -> list[str]:
    return [role.key for role in roles]


def title() -> Column:
    """Return the raw month name and the year, separated by a space."""
    return expr("concat(meta.mes, ' ', CAST(meta.anio AS STRING))")


def is_sunday(service: Column) -> Column:
    """Check for an exact match on the Sunday type. Any other value is displayed as Thursday."""
    return service["tipo"].eqNullSafe(SUNDAY.key)


def day_label(on_sunday: Column) -> Column:
    return when(on_sunday, SUNDAY.label).otherwise(THURSDAY.label)


def start_time(on_sunday: Column) -> Column:
    return when(on_sunday, col("meta.horario_domingo")).otherwise(
        col("meta.horario_jueves")
    )


def holder(service: Column, role_key: Column) -> Column:
    """Return the assignee of a role in a service, or null if the name is missing, null or empty."""
    return name_or_null(try_element_at(service["asignados"], role_key))


def slot_names(roles: Sequence[Role]) -> Column:
    """Return the raw name in every slot of the document, in service order and then role order."""
    keys = lit(role_keys(roles))

    def get_service_names(assignments: Column) -> Column:
        return transform(keys, lambda key: try_element_at(assignments, key))

    return flatten(transform(elements("dias.asignados"), get_service_names))


def assigned_names(roles: Sequence[Role]) -> Column:
    """Return one name per filled slot in the document."""
    return F.filter(slot_names(roles), is_named)


def compute_totals(assignees: Column, roles: Sequence[Role]) -> dict[str, Column]:
    """Count services, people, roles and shifts from the services and their ``assigned_names``."""
    n_services = size_or_zero("dias.asignados")
    totals = {
        "n_services": n_services,
        "n_people": array_size(array_distinct(assignees)),
        "n_roles": when(n_services > 0, len(roles)).otherwise(0),
        "n_shifts": array_size(assignees),
    }
    return {name: total.cast("bigint") for name, total in totals.items()}


def workload_tier(shifts: Column, min_shifts: Column, max_shifts: Column) -> Column:
    """Label the maximum count ``high`` and the minimum ``low``; empty in between or if all tie."""
    is_uneven = max_shifts > min_shifts
    return first_matching_name(
        high=is_uneven & (shifts == max_shifts),
        low=is_uneven & (shifts == min_shifts),
        otherwise="",
    )


def rank_by_shift_count(assignees: Column) -> Column:
    """Return ``(rank, person, shifts)`` per person, sorted by shifts descending, then by name."""

    def build_workload(person: Column) -> Column:
        shifts = count_occurrences(assignees, person).cast("bigint")
        return named_struct(rank=-shifts, person=person, shifts=shifts)

    return sort_array(transform(array_distinct(assignees), build_workload))
