"""String expressions for name handling, HTML escaping and template rendering."""

import string
from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    replace,
    transform,
    translate,
    when,
)

# HTML special characters and their entities. The ampersand must be first to avoid double escaping.
_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#x27;"}


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def is_named(name: Column | str) -> Column:
    """Check that a name is neither null nor empty. Space-only names pass. Never returns null."""
    name = as_column(name)
    return name.isNotNull() & (name != "")


def name_or_null(name: Column | str) -> Column:
    return nullif(name, lit(""))


def or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def lower_case(text: Column) -> Column:
    """Lowercase a string. ASCII input bypasses the Unicode tables, which take seconds to load."""
    ascii_lower = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), ascii_lower).otherwise(lower(text))


def normalise_name(name: Column | str) -> Column:
    """Strip accents from a name, lowercase it and trim spaces so that spelling variants match.

    Spark has no Unicode normalisation, so this runs as a Python UDF on Arrow batches.
    """

    @arrow_udf("string")
    def normalise_batch(names: pa.Array) -> pa.Array:
        unaccented = pc.replace_substring_regex(
            pc.utf8_normalize(names, "NFKD"), r"\p{M}", ""
        )
        normalised = [
            text and text.lower().strip(" ") for text in unaccented.to_pylist()
        ]
        return pa.array(normalised, pa.string())

    return normalise_batch(name)


def escape_html(text: Column) -> Column:
    for character, entity in _ENTITIES.items():
        text = replace(text, lit(character), lit(entity))
    return text


def unescape_html(text: Column) -> Column:
    """Reverse ``escape_html``."""
    for character, entity in reversed(_ENTITIES.items()):
        text = replace(text, lit(entity), lit(character))
    return text


def placeholders(template: str) -> list[str]:
    """Return the names of a template's ``{name}`` placeholders."""
    return [
        name for _, name, _, _ in string.Formatter().parse(template) if name is not None
    ]


def fill(template: str, **values: Column) -> Column:
    """Substitute ``values`` into a template's ``{name}`` placeholders.

    The template is parsed once, so braces and percent signs in the values are treated as literals.
    """
    parts, buffer = [], ""
    for literal, name, _, _ in string.Formatter().parse(template):
        buffer += literal
        if name is None:
            continue
        if name not in values:
            raise ValueError(
                f"Unknown placeholder {{{name}}}; choose from {sorted(values)}"
            )
        parts += [lit(buffer), values[name]]
        buffer = ""
    return concat(*parts, lit(buffer))


def render_and_join(
    items: Column | str, render: Callable[[Column], Column], sep: str = ""
) -> Column:
    """Render each array element and join the results in order. Returns '' for a null array."""
    return concat_ws(sep, transform(items, render))
