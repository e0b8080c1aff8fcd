"""Normalize prompt, instruction and message records with mixed layouts into canonical turns.

A record's nested field paths are hashed into fingerprints, which select the declarative mapping
used to parse it. Each layout's fingerprint covers only its required paths, so extra fields do not
affect it. If several layouts match, the one with the most non-null values is chosen. Records
are ``VARIANT`` values: use ``try_parse_json`` on JSON text or ``to_variant_object`` on columns.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    is_variant_null,
    lit,
    map_entries,
    regexp_replace,
    size,
    transform,
    try_variant_get,
    when,
    xxhash64,
)

from rosterspark.functions.lists import elements, named_struct
from rosterspark.llm.expressions import optimizer_barrier, let, text_or_empty


@dataclass(frozen=True)
class TurnSpec:
    """Maps record fields to turns. In a path, ``a.b`` is a field of ``a`` and ``a[]`` is an array.

    Produces one turn per object at ``each``, or one for the whole record if ``each`` is unset. The
    text is the first non-null value among the ``text`` paths, followed by those at ``appendices``,
    each after a blank line. The role is either the constant ``role`` or read from ``role_at``, and
    is mapped through ``aliases``. An ``optional`` turn is dropped if its text is empty.
    """

    text: tuple[str, ...]
    role: str | None = None
    role_at: str | None = None
    each: str | None = None
    appendices: tuple[str, ...] = ()
    aliases: Mapping[str, str] = field(default_factory=dict)
    optional: bool = False


@dataclass(frozen=True)
class Layout:
    """A record schema: its required paths, optional paths and turn mappings.

    If a conversation spans multiple records, ``position_at`` is the path of their sort key.
    """

    name: str
    required: tuple[str, ...]
    optional: tuple[str, ...]
    turns: tuple[TurnSpec, ...]
    position_at: str | None = None

    def fingerprint(self, paths: Column | None = None) -> Column:
        """Hash the layout's required paths, intersected with a record's ``paths`` if given."""
        required = lit(list(self.required))
        return xxhash64(required if paths is None else array_intersect(required, paths))


_SYSTEM_TURN = TurnSpec(("system",), role="system", optional=True)
_ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}

LAYOUTS = (
    Layout(
        name="turn_row",
        required=("role", "text"),
        optional=("turn",),
        turns=(TurnSpec(("text",), role_at="role"),),
        position_at="turn",
    ),
    Layout(
        name="messages",
        required=("messages[].role", "messages[].content"),
        optional=("messages[].content[].text", "system", "prompt"),
        turns=(
            _SYSTEM_TURN,
            TurnSpec(("content[].text", "content"), role_at="role", each="messages[]"),
        ),
    ),
    Layout(
        name="speaker_list",
        required=("conversations[].from", "conversations[].value"),
        optional=("system",),
        turns=(
            _SYSTEM_TURN,
            TurnSpec(
                ("value",),
                role_at="from",
                each="conversations[]",
                aliases=_ROLE_ALIASES,
            ),
        ),
    ),
    Layout(
        name="content_parts",
        required=("contents[].role", "contents[].parts[].text"),
        optional=(),
        turns=(
            TurnSpec(
                ("parts[].text",),
                role_at="role",
                each="contents[]",
                aliases=_ROLE_ALIASES,
            ),
        ),
    ),
    Layout(
        name="instruction",
        required=("instruction", "output"),
        optional=("input", "system"),
        turns=(
            _SYSTEM_TURN,
            TurnSpec(("instruction",), role="user", appendices=("input",)),
            TurnSpec(("output",), role="assistant"),
        ),
    ),
    *(
        Layout(
            name=f"{prompt_field}_{response_field}",
            required=(prompt_field, response_field),
            optional=("system", "input", "context"),
            turns=(
                _SYSTEM_TURN,
                TurnSpec((prompt_field,), role="user", appendices=("input", "context")),
                TurnSpec((response_field,), role="assistant"),
            ),
        )
        for prompt_field, response_field in (
            ("prompt", "completion"),
            ("prompt", "response"),
            ("instruction", "response"),
            ("question", "answer"),
        )
    ),
)


def field_paths(node: Column, depth: int) -> Column:
    """Recursively list an object's field paths up to ``depth``, including null-valued fields."""

    def get_entry_paths(entry: Column) -> Column:
        def get_nested_paths(items: Column) -> Column:
            children = coalesce(items, array(entry["value"]))
            subpaths = flatten(
                transform(children, lambda child: field_paths(child, depth - 1))
            )
            prefix = concat(entry["key"], when(items.isNull(), ".").otherwise("[]."))
            return transform(
                array_distinct(subpaths), lambda path: concat(prefix, path)
            )

        if depth == 1:
            return array(entry["key"])
        as_array = try_variant_get(entry["value"], "$", "array<variant>")
        return concat(array(entry["key"]), let(as_array, get_nested_paths))

    entries = map_entries(try_variant_get(node, "$", "map<string, variant>"))
    return elements(flatten(transform(entries, get_entry_paths)))


def _match_layout(node: Column, layouts: Sequence[Layout]) -> Column:
    """Return the matching ``layout`` and ``fingerprint`` with the most non-null values, or null."""

    def count_non_null(layout: Layout) -> Column:
        fields = (
            re.match(r"[^.\[]+", path)[0] for path in layout.required + layout.optional
        )
        values = (try_variant_get(node, f"$.{name}", "variant") for name in fields)
        return sum(
            (value.isNotNull() & ~is_variant_null(value)).cast("int")
            for value in values
        )

    def score_layouts(paths: Column) -> Column:
        def score_layout(index: int, layout: Layout) -> Column:
            id_fields = {
                "layout": lit(layout.name),
                "fingerprint": layout.fingerprint(),
            }
            candidate = named_struct(
                n_values=count_non_null(layout), earliness=lit(-index), **id_fields
            )
            may_match = array_contains(paths, layout.required[0])
            return when(
                may_match & (layout.fingerprint(paths) == layout.fingerprint()),
                candidate,
            )

        return array(
            *(score_layout(*indexed_layout) for indexed_layout in enumerate(layouts))
        )

    depth = max(path.count(".") for layout in layouts for path in layout.required) + 1
    return array_max(let(field_paths(node, depth), score_layouts))


def _values_at(node: Column, path: str, data_type: str) -> Column:
    """Return an array of the non-null values at ``path``."""
    head, array_marker, rest = path.partition("[]")
    if not array_marker:
        return array_compact(array(try_variant_get(node, f"$.{head}", data_type)))
    items = elements(try_variant_get(node, f"$.{head}", "array<variant>"))
    return (
        flatten(transform(items, lambda item: _values_at(item, rest[1:], data_type)))
        if rest
        else items
    )


def _text_at(node: Column, path: str) -> Column:
    """Join the strings at ``path`` with newlines, or return null if there are none."""
    return let(
        _values_at(node, path, "string"),
        lambda v: when(size(v) > 0, array_join(v, "\n")),
    )


def _read_turns(root: Column, spec: TurnSpec) -> Column:
    def extract_turn(node: Column) -> Column:
        text = coalesce(*(_text_at(node, path) for path in spec.text), lit(""))
        for path in spec.appendices:
            appendix = regexp_replace(_text_at(node, path), r"(?s)\A(?=.)", "\n\n")
            text = concat_ws("", text, appendix)
        role = (
            lit(spec.role) if spec.role else text_or_empty(_text_at(node, spec.role_at))
        )
        return named_struct(role=let(role, normalize_role), text=text)

    def normalize_role(role: Column) -> Column:
        return coalesce(
            *(when(role == old, new) for old, new in spec.aliases.items()), role
        )

    turns = transform(
        _values_at(root, spec.each, "variant") if spec.each else array(root),
        extract_turn,
    )
    return F.filter(turns, lambda turn: turn["text"] != "") if spec.optional else turns


def canonical_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Parse each ``(conv_id, record)`` row to ``(conv_id, fingerprint, layout, position, turns)``.

    ``turns`` is an array of ``(role, text)``, with null roles and texts as empty strings. Null or
    unmatched records get a null ``layout`` and no turns. Ties are broken by order in ``layouts``.
    """
    root = col("record")
    matched_layout = col("layout")
    turns = (
        when(
            matched_layout == layout.name,
            concat(*(_read_turns(root, spec) for spec in layout.turns)),
        )
        for layout in layouts
    )
    positions = (
        when(
            matched_layout == layout.name,
            try_variant_get(root, f"$.{layout.position_at}", "bigint"),
        )
        for layout in layouts
        if layout.position_at
    )
    return (
        records.select(
            "conv_id",
            "record",
            optimizer_barrier(_match_layout(root, layouts)).alias("fit"),
        )
        .select("conv_id", "record", "fit.fingerprint", "fit.layout")
        .withColumn("position", coalesce(*positions, lit(None).cast("bigint")))
        .withColumn("turns", coalesce(*turns, array()))
        .drop("record")
    )
