"""Locate the syntax and validation errors in rejected files."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    concat,
    inline,
    isnull,
    lit,
    transform,
    try_variant_get,
    when,
)

from rosterspark.functions import strict_json
from rosterspark.functions.dates import is_plausible_year, month_number
from rosterspark.functions.json_syntax import find_syntax_error
from rosterspark.functions.lists import named_struct
from rosterspark.model import (
    DOCUMENT,
    FIRST_YEAR,
    LAST_YEAR,
    MONTH_NAMES,
    OPTIONAL_FIELDS,
)

# JSON path reported for file-level errors.
ROOT_PATH = "$"


def _error_struct(
    path: Column | str,
    code: Column | str,
    detail: Column | str,
    location: Column | None = None,
) -> Column:
    line, col = (
        lit(None if location is None else location[n]).cast("int")
        for n in ("line", "col")
    )
    return named_struct(
        path=lit(path), code=lit(code), line=line, col=col, detail=lit(detail)
    )


def _period_errors(document: Column) -> list[Column]:
    def get_meta_field(name: str, cast_type: str) -> Column:
        value = try_variant_get(document, f"$.meta.{name}", "variant")
        has_valid_type = strict_json.matches_type(
            value, DOCUMENT["meta"].dataType[name].dataType
        )
        return when(has_valid_type, value.try_cast(cast_type))

    month = get_meta_field("mes", "string")
    year = get_meta_field("anio", "bigint")
    checks = (
        ("meta.mes", month.isNotNull() & month_number(month).isNull(), MONTH_NAMES),
        ("meta.anio", ~is_plausible_year(year), (FIRST_YEAR, LAST_YEAR)),
    )
    return [
        when(
            is_invalid,
            _error_struct(
                path, "invalid_period", f"expected {allowed[0]} to {allowed[-1]}"
            ),
        )
        for path, is_invalid, allowed in checks
    ]


@cache
def _all_errors() -> Column:
    body = F.col("body")
    document = F.col("_document")
    syntax_error = F.col("_syntax_fault")
    file_error = (
        when(
            body.isNull(),
            _error_struct(ROOT_PATH, "unreadable", "the file could not be read"),
        )
        .when(
            syntax_error.isNotNull(),
            _error_struct(
                ROOT_PATH, "malformed_json", syntax_error["detail"], syntax_error
            ),
        )
        .when(
            document.isNull(),
            _error_struct(ROOT_PATH, "malformed_json", "too large or deep to parse"),
        )
    )
    no_team_error = when(
        isnull("team_id"), _error_struct(ROOT_PATH, "no_team", "in no team's folder")
    )
    field_errors = transform(
        strict_json.field_errors(document, DOCUMENT, OPTIONAL_FIELDS),
        lambda error: _error_struct(error["path"], error["code"], error["detail"]),
    )
    return concat(
        array_compact(array(no_team_error, file_error, *_period_errors(document))),
        when(document.isNotNull(), field_errors).otherwise(array()),
    )


def locate_errors(saves: DataFrame) -> DataFrame:
    """Return one ``(path, code, line, col, detail)`` row per error, given ``team_id`` and ``body``.

    A body that is not exactly one strict JSON object gets a file-level ``malformed_json`` error with
    a line and column. Otherwise, every ``required_field``, ``wrong_type`` or ``invalid_period``
    error is reported by field path, such as ``dias[0].asignados.cam1``. Errors nested inside an
    invalid value are omitted; apart from that, no error masks another. A file may also be reported
    as ``unreadable`` or ``no_team``. Valid saves produce no rows, but it is cheaper to filter them
    out beforehand.
    """
    strict_json.allow_duplicate_json_keys(saves.sparkSession)
    body = F.col("body")
    return (
        saves.withColumn("_sealed", strict_json.parse_with_checksum(body))
        .withColumn(
            "_document", strict_json.extract_single_object(F.col("_sealed"), body)
        )
        .withColumn("_syntax_fault", when(isnull("_document"), find_syntax_error(body)))
        .select(*saves.drop("body").columns, inline(_all_errors()))
    )
