"""Array column helpers. A null array is treated as having no elements."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    array_size,
    coalesce,
    get,
    lit,
    struct,
    when,
    zip_with,
)


def elements(items: Column | str) -> Column:
    return coalesce(items, array())


def size_or_zero(items: Column | str) -> Column:
    return coalesce(array_size(items), lit(0))


def count_occurrences(items: Column | str, value: Column) -> Column:
    return array_size(items) - array_size(array_remove(items, value))


def named_struct(**fields: Column) -> Column:
    """Build a struct with the given field names."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def consecutive_runs(
    sorted_items: Column | str, is_adjacent: Callable[[Column, Column], Column]
) -> Column:
    """Return ``(first, last)`` for each maximal run of adjacent elements in an ascending array."""

    def is_gap(left: Column, right: Column) -> Column:
        return ~is_adjacent(left, right).eqNullSafe(True)

    starts = F.filter(
        sorted_items, lambda item, i: is_gap(get(sorted_items, i - 1), item)
    )
    ends = F.filter(
        sorted_items, lambda item, i: is_gap(item, get(sorted_items, i + 1))
    )
    return zip_with(
        starts, ends, lambda first, last: named_struct(first=first, last=last)
    )


def all_matching_names(**conditions: Column) -> Column:
    """Return the names of all true conditions, in argument order."""
    return array_compact(
        array(*(when(cond, name) for name, cond in conditions.items()))
    )


def first_matching_name(otherwise: str | None = None, **conditions: Column) -> Column:
    """Return the name of the first true condition, or ``otherwise`` if there is none."""
    return coalesce(
        *(when(cond, name) for name, cond in conditions.items()), lit(otherwise)
    )
