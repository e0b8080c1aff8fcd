"""Parse the raw JSON of saved files into typed monthly documents."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, isnull, lit, try_variant_get

from rosterspark.functions import strict_json
from rosterspark.functions.dates import parse_period
from rosterspark.functions.lists import first_matching_name
from rosterspark.model import DOCUMENT, OPTIONAL_FIELDS, SAVE_ORDER, TEAM_MONTH
from rosterspark.operators.keyed import latest_by_key


@cache
def _parse_steps(with_team: bool) -> dict[str, Column]:
    """Return the column expressions that parse and validate ``body``, in dependency order."""
    body, document = col("body"), col("_document")
    matches_schema = strict_json.conforms_to_schema(
        col("_outline"), DOCUMENT, OPTIONAL_FIELDS
    )
    return {
        "_sealed": strict_json.parse_with_checksum(body),
        "_document": strict_json.extract_single_object(col("_sealed"), body),
        "_outline": document.try_cast(strict_json.variant_cast_type(DOCUMENT)),
        "_period": parse_period(
            try_variant_get(document, "$.meta.mes", "string"),
            try_variant_get(document, "$.meta.anio", "int"),
        ),
        # Use a generator so the error code is evaluated once per row. With a plain column, the
        # optimizer would inline the whole parse into a downstream filter, once per validated field.
        "error_code": explode(
            array(
                first_matching_name(
                    no_team=isnull("team_id") if with_team else lit(False),
                    unreadable=body.isNull(),
                    malformed_json=document.isNull(),
                    required_field=~matches_schema.eqNullSafe(True),
                    invalid_period=col("_period").isNull(),
                )
            )
        ),
    }


def parse_saves(saves: DataFrame) -> DataFrame:
    """Add ``error_code``, ``period`` and the parsed ``document`` to rows that have a JSON ``body``.

    For invalid rows, the other new columns are null and ``error_code`` is the first that applies:

    * ``no_team``: the ``team_id`` column exists and is null, e.g. for a file outside any team's
      folder.
    * ``unreadable``: the body is null, e.g. for a file that could not be opened.
    * ``malformed_json``: the body is not exactly one strict JSON object.
    * ``required_field``: a required field is missing or null, or a known field has the wrong type.
    * ``invalid_period``: the month name is unknown or the year is out of range.

    Duplicate keys keep their last value and unknown keys are ignored. Integer fields accept quoted
    digits, and string fields accept unquoted integers.
    """
    strict_json.allow_duplicate_json_keys(saves.sparkSession)
    parsed = saves
    for name, expr in _parse_steps("team_id" in saves.columns).items():
        parsed = parsed.withColumn(name, expr)
    return parsed.selectExpr(
        *saves.columns,
        "error_code",
        "if(error_code IS NULL, _period, NULL) AS period",
        "if(error_code IS NULL, _document, NULL) AS document",
    )


def with_sections(parsed: DataFrame) -> DataFrame:
    """Replace ``document`` with its four sections, cast to the declared schema.

    ``document`` is a compact binary variant that is cheap to cache and shuffle, so call this last,
    after superseded saves have been dropped.
    """
    sections = (
        f"variant_get(document, '$.{f.name}', '{f.dataType.simpleString()}') AS {f.name}"
        for f in DOCUMENT
    )
    return parsed.selectExpr("* EXCEPT (document)", *sections)


def valid_saves(parsed: DataFrame) -> DataFrame:
    return parsed.filter("error_code IS NULL")


def rejected_saves(parsed: DataFrame) -> DataFrame:
    """Return the distinct invalid saves with their body and error code."""
    rejected = parsed.filter("error_code IS NOT NULL")
    return rejected.select(
        "save_id", "team_id", "source_file", "saved_at", "error_code", "body"
    ).distinct()


def current_saves(parsed: DataFrame) -> DataFrame:
    """Return the latest valid save for each team and month, with its ``document``."""
    saves = valid_saves(parsed).select(*TEAM_MONTH, *SAVE_ORDER, "document")
    return latest_by_key(saves, TEAM_MONTH, SAVE_ORDER)
