"""Field-level diffs between two versions of a document, ignoring formatting."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    concat,
    concat_ws,
    flatten,
    format_string,
    inline,
    lit,
    map_keys,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from rosterspark.functions.lists import elements, named_struct
from rosterspark.model import DOCUMENT, SAVE_ORDER, TEAM_MONTH
from rosterspark.operators import ordered
from rosterspark.operators.parsing import valid_saves
from rosterspark.session import checkpoint


def _diff_values(old: Column, new: Column, data_type: DataType, path: Column) -> Column:
    if isinstance(data_type, StructType):
        return concat(
            *(
                _diff_values(
                    old[f.name], new[f.name], f.dataType, _child_path(path, lit(f.name))
                )
                for f in data_type
            )
        )
    if isinstance(data_type, MapType):

        def diff_map_entry(key: Column) -> Column:
            values = (try_element_at(side, key) for side in (old, new))
            return _diff_values(*values, data_type.valueType, _child_path(path, key))

        keys = array_union(*(elements(map_keys(side)) for side in (old, new)))
        return flatten(transform(keys, diff_map_entry))
    if isinstance(data_type, ArrayType):

        def diff_array_element(pair: Column, index: Column) -> Column:
            element_path = concat(path, format_string("[%d]", index))
            return _diff_values(
                pair["old"], pair["new"], data_type.elementType, element_path
            )

        pairs = zip_with(
            elements(old), elements(new), lambda a, b: named_struct(old=a, new=b)
        )
        return flatten(transform(pairs, diff_array_element))
    change = named_struct(
        path=path, old_value=old.cast("string"), new_value=new.cast("string")
    )
    return when(old.eqNullSafe(new), array()).otherwise(array(change))


def _child_path(path: Column, name: Column) -> Column:
    return concat_ws(".", path, name)


@cache
def _diff_documents() -> Column:
    return _diff_values(col("old"), col("new"), DOCUMENT, lit(None).cast("string"))


def with_changes(versions: DataFrame) -> DataFrame:
    """Replace the parsed document columns ``old`` and ``new`` with a ``changes`` array.

    Each change has the ``path`` of a scalar field and its ``old_value`` and ``new_value`` as
    strings, or null where absent. Arrays are compared by position. Unknown keys are ignored.
    """
    typed = versions.withColumns(
        {side: col(side).cast(DOCUMENT) for side in ("old", "new")}
    )
    return typed.withColumn("changes", _diff_documents()).drop("old", "new")


def document_changes(parsed: DataFrame) -> DataFrame:
    """Return one row per field changed between consecutive valid saves of a team and month."""
    saves = valid_saves(parsed).select(*TEAM_MONTH, *SAVE_ORDER, "document")
    with_previous = ordered.with_window_columns(
        ordered.split_large_groups(checkpoint(saves), TEAM_MONTH, SAVE_ORDER),
        TEAM_MONTH,
        SAVE_ORDER,
        before=ordered.last_preceding(struct("save_id", "document")),
    )
    # Skip redelivered saves, which have the same save_id as the previous row.
    versions = with_previous.filter("before.save_id != save_id").selectExpr(
        *TEAM_MONTH,
        "save_id",
        "before.save_id AS previous_save_id",
        "before.document AS old",
        "document AS new",
    )
    return with_changes(versions).select("*", inline("changes")).drop("changes")
