"""Document validation. Errors reject a document; warnings do not."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    col,
    concat,
    count,
    flatten,
    format_string,
    inline,
    isnotnull,
    lit,
    map_keys,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from rosterspark.functions.dates import (
    parse_day_in_month,
    is_plausible_year,
    month_number,
)
from rosterspark.functions.documents import get_id_columns, role_keys
from rosterspark.functions.lists import elements, named_struct
from rosterspark.model import (
    DOCUMENT,
    OPTIONAL_FIELDS,
    ROLES,
    SUNDAY,
    TEAM_MONTH,
    THURSDAY,
    Role,
)
from rosterspark.operators.keyed import join_on, aggregate_by_key


def _finding_struct(path: Column, code: str, severity: str) -> Column:
    return named_struct(path=path, code=lit(code), severity=lit(severity))


def _null_paths(value: Column, data_type: DataType, path: Column) -> Column:
    """Return the paths of the outermost required values that are null, at or below ``value``."""
    nested_paths = array()
    if isinstance(data_type, StructType):
        nested_paths = concat(
            *(
                _null_paths(value[f.name], f.dataType, concat(path, lit(f".{f.name}")))
                for f in data_type
                if f.name not in OPTIONAL_FIELDS
            )
        )
    elif isinstance(data_type, ArrayType):

        def check_element(element: Column, index: Column) -> Column:
            element_path = concat(path, format_string("[%d]", index))
            return _null_paths(element, data_type.elementType, element_path)

        nested_paths = flatten(transform(value, check_element))
    return when(value.isNull(), array(path)).otherwise(nested_paths)


@cache
def _field_errors() -> Column:
    nulls = concat(
        *(_null_paths(col(f.name), f.dataType, lit(f.name)) for f in DOCUMENT)
    )
    month = col("meta.mes")
    year = col("meta.anio")
    checks = (
        (
            "meta.mes",
            "invalid_period",
            month.isNotNull() & month_number(month).isNull(),
        ),
        ("meta.anio", "invalid_period", ~is_plausible_year(year)),
    )
    errors = (
        when(cond, _finding_struct(lit(path), code, "error"))
        for path, code, cond in checks
    )
    return concat(
        transform(nulls, lambda path: _finding_struct(path, "required_field", "error")),
        array_compact(array(*errors)),
    )


def _warnings(roles: Sequence[Role]) -> Column:
    def check_service(service: Column, index: Column) -> Column:
        def warn(code: str, *field: Column) -> Column:
            return _finding_struct(
                concat(format_string("dias[%d].", index), *field), code, "warning"
            )

        unknown_type = ~service["tipo"].isin(SUNDAY.key, THURSDAY.key)
        invalid_date = (
            service["fecha"].isNotNull()
            & parse_day_in_month("period", service["fecha"]).isNull()
        )
        unknown_roles = array_except(
            map_keys(service["asignados"]), lit(role_keys(roles))
        )
        return concat(
            array(
                when(unknown_type, warn("unknown_day_type", lit("tipo"))),
                when(invalid_date, warn("invalid_date", lit("fecha"))),
            ),
            transform(
                elements(unknown_roles),
                lambda key: warn("unknown_role", lit("asignados."), key),
            ),
        )

    return array_compact(flatten(transform(elements("dias"), check_service)))


def with_errors(documents: DataFrame) -> DataFrame:
    """Add ``errors``: an array of ``(path, code, severity)`` that is empty for a valid document.

    The codes are ``required_field``, ``invalid_period`` and, on every document that shares its team
    and month with another, ``duplicate_period``.
    """
    duplicates = aggregate_by_key(documents, TEAM_MONTH, _n_filed=count("*")).filter(
        "_n_filed > 1"
    )
    flagged = join_on(documents, duplicates, TEAM_MONTH, "left")
    duplicate_error = when(
        isnotnull("_n_filed"),
        _finding_struct(lit("period"), "duplicate_period", "error"),
    )
    errors = concat(_field_errors(), array_compact(array(duplicate_error)))
    return flagged.withColumn("errors", errors).drop("_n_filed")


def find_warnings(documents: DataFrame, roles: Sequence[Role] = ROLES) -> DataFrame:
    """Return only the ``validation_findings`` warnings, for documents known to have no errors."""
    return documents.select(*get_id_columns(documents), inline(_warnings(roles)))


def valid_documents(documents: DataFrame) -> DataFrame:
    """Return the documents without validation errors."""
    return with_errors(documents).filter("size(errors) = 0").drop("errors")


def validation_findings(
    validated: DataFrame, roles: Sequence[Role] = ROLES
) -> DataFrame:
    """Return one row per error or warning, with its field path, given ``with_errors`` output.

    The warning codes are ``unknown_day_type``, ``invalid_date`` and ``unknown_role``.
    """
    findings = concat("errors", _warnings(roles))
    return validated.select(*get_id_columns(validated.drop("errors")), inline(findings))
