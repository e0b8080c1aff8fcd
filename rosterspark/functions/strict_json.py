"""Strict JSON parsing and schema validation using Spark's variant type.

``from_json`` is too permissive for hand-edited files: it ignores text after the closing brace and
accepts any value for a string field. A variant preserves each value's JSON type, so it can be
validated against a declared schema before casting.
"""

import operator
from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    concat,
    flatten,
    forall,
    format_string,
    is_variant_null,
    lit,
    map_entries,
    map_values,
    schema_of_variant,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from rosterspark.functions.lists import named_struct

# Variant types of an unquoted integer. Beyond 64 bits it parses as a decimal of 19 or more digits.
_INTEGER_TYPE_PATTERN = r"^(BIGINT|DECIMAL\((19|[23]\d),0\))$"


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Make the session's variant parser keep a duplicate key's last value instead of failing."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _checksum(text: Column) -> Column:
    return xxhash64(text).cast("string")


def parse_with_checksum(text: Column) -> Column:
    """Parse ``[text, "checksum of text"]`` as a variant, or return null if it is invalid JSON.

    The parser stops after the first value. Wrapping the text in an array forces it to parse any
    trailing content before reaching the checksum, which the text itself cannot forge.
    """
    return try_parse_json(concat(lit("["), text, lit(',"'), _checksum(text), lit('"]')))


def extract_single_object(parsed: Column, text: Column) -> Column:
    """Unwrap ``parse_with_checksum(text)``; null unless ``text`` is exactly one JSON object."""
    is_complete = try_variant_get(parsed, "$[1]", "string") == _checksum(text)
    return when(
        is_complete & text.rlike(r"\A\s*\{"), try_variant_get(parsed, "$[0]", "variant")
    )


def variant_cast_type(data_type: DataType) -> str:
    """Return the cast type for ``conforms_to_schema``: structs are expanded, leaves stay variant."""
    if isinstance(data_type, StructType):
        return f"struct<{', '.join(f'{f.name}: {variant_cast_type(f.dataType)}' for f in data_type)}>"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, StructType
    ):
        return f"array<{variant_cast_type(data_type.elementType)}>"
    if isinstance(data_type, MapType):
        return "map<string, variant>"
    return "variant"


def conforms_to_schema(
    value: Column, data_type: DataType, optional: Collection[str] = ()
) -> Column:
    """Return true if a value cast to ``variant_cast_type`` matches the schema, else false or null.

    Fields not listed in ``optional`` must be present and non-null, as must structs in an array.
    Map values and the elements of scalar arrays may be null.
    """
    if isinstance(data_type, StructType):
        checks = (
            (
                _is_null_or_type(value[field.name], field.dataType)
                if field.name in optional
                else conforms_to_schema(value[field.name], field.dataType, optional)
            )
            for field in data_type
        )
        return reduce(operator.and_, checks)
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, StructType
    ):
        return forall(
            value,
            lambda element: conforms_to_schema(
                element, data_type.elementType, optional
            ),
        )
    if isinstance(data_type, MapType):
        return forall(
            map_values(value),
            lambda entry: _is_null_or_type(entry, data_type.valueType),
        )
    return matches_type(value, data_type)


def _is_null_or_type(variant: Column, data_type: DataType) -> Column:
    return variant.isNull() | matches_type(variant, data_type, "VOID")


def matches_type(variant: Column, data_type: DataType, *extra_types: str) -> Column:
    """Check that a variant is readable as a string, integer or array, trying the exact type first."""
    actual_type = schema_of_variant(variant)
    if isinstance(data_type, ArrayType):
        expected_type = data_type.simpleString().upper()
        items = variant.try_cast("array<variant>")
        is_coercible = forall(
            items, lambda item: _is_null_or_type(item, data_type.elementType)
        )
    elif isinstance(data_type, StringType):
        expected_type = "STRING"
        is_coercible = actual_type.rlike(_INTEGER_TYPE_PATTERN)
    else:
        is_digit_string = (actual_type == "STRING") & variant.try_cast("string").rlike(
            r"\A[0-9]+\z"
        )
        expected_type = "BIGINT"
        is_coercible = is_digit_string & variant.try_cast("bigint").isNotNull()
    return actual_type.isin(expected_type, *extra_types) | is_coercible


def field_errors(
    variant: Column,
    schema: StructType,
    optional: Collection[str] = (),
    prefix: Column | str = "",
) -> Column:
    """Return a ``(path, code, detail)`` for each reason an object fails ``conforms_to_schema``.

    The code is ``required_field`` or ``wrong_type``. Children of an invalid value are not checked.
    """
    return concat(
        *(
            _collect_errors(
                try_variant_get(variant, f"$.{field.name}", "variant"),
                field.dataType,
                optional,
                concat(lit(prefix), lit(field.name)),
                is_required=field.name not in optional,
            )
            for field in schema
        )
    )


def _collect_errors(
    variant: Column,
    data_type: DataType,
    optional: Collection[str],
    path: Column,
    is_required: bool,
) -> Column:
    prefix = concat(path, lit("."))

    def validate_item(item: Column, index: Column) -> Column:
        item_path = concat(path, format_string("[%d]", index))
        item_type = data_type.elementType
        return _collect_errors(
            item, item_type, optional, item_path, isinstance(item_type, StructType)
        )

    def validate_entry(entry: Column) -> Column:
        entry_path = concat(prefix, entry["key"])
        return _collect_errors(
            entry["value"], data_type.valueType, optional, entry_path, is_required=False
        )

    items = variant.try_cast("array<variant>")
    entries = variant.try_cast("map<string, variant>")
    if isinstance(data_type, StructType):
        is_valid_type, expected = entries.isNotNull(), "an object"
        nested_errors = field_errors(variant, data_type, optional, prefix)
    elif isinstance(data_type, MapType):
        is_valid_type, expected = entries.isNotNull(), "an object"
        nested_errors = flatten(transform(map_entries(entries), validate_entry))
    elif isinstance(data_type, ArrayType):
        is_valid_type, expected, nested_errors = (
            items.isNotNull(),
            "a list",
            flatten(transform(items, validate_item)),
        )
    else:
        expected = "a text" if isinstance(data_type, StringType) else "a whole number"
        is_valid_type = matches_type(variant, data_type)
        nested_errors = array()

    def build_error(code: str) -> Column:
        return array(
            named_struct(path=path, code=lit(code), detail=lit(f"expected {expected}"))
        )

    is_missing = variant.isNull() | is_variant_null(variant)
    return (
        when(is_missing, build_error("required_field") if is_required else array())
        .when(is_valid_type, nested_errors)
        .otherwise(build_error("wrong_type"))
    )
