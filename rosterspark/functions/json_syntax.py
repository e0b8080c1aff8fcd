"""Find the line and column of the first syntax error in text that must be one strict JSON object.

Spark's parsers only report that the input is malformed. This module tokenises as much of the input
as possible, then checks the tokens against the JSON grammar up to the first unexpected one. The
whole check is a single column expression.
"""

from string import ascii_lowercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    element_at,
    left,
    length,
    lit,
    map_from_arrays,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    substr,
    substring,
    try_element_at,
    when,
)

from rosterspark.functions.lists import named_struct

_SPACE = r"[ \t\n\r]*+"
_STRING = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
# Matches the next token and its trailing whitespace.
_TOKEN = rf"\G(?:[\[\]{{}}:,]|{_STRING}|{_NUMBER}|true|false|null){_SPACE}"

# Parser states. Each value describes the expected input and is used in the error message.
_DOCUMENT, _END = "'{'", "the end of the file"
_FIRST_KEY = "a quoted key or '}'"
_KEY = "a quoted key"
_COLON = "':'"
_VALUE, _AFTER_VALUE = "a value", "',' or '}'"
_FIRST_ITEM = "a list item or ']'"
_ITEM = "a list item"
_AFTER_ITEM = "',' or ']'"


def _value_transitions(next_state: str) -> dict[str, list[str]]:
    scalar_transitions = dict.fromkeys('"-0123456789tfn', [next_state])
    return scalar_transitions | {
        "{": [_FIRST_KEY, next_state],
        "[": [_FIRST_ITEM, next_state],
    }


# Transition table: state -> first character of a valid token -> states that replace it on the stack.
_GRAMMAR = {
    _DOCUMENT: {"{": [_FIRST_KEY, _END]},
    _END: {},
    _FIRST_KEY: {'"': [_COLON], "}": []},
    _KEY: {'"': [_COLON]},
    _COLON: {":": [_VALUE]},
    _VALUE: _value_transitions(_AFTER_VALUE),
    _AFTER_VALUE: {",": [_KEY], "}": []},
    _FIRST_ITEM: _value_transitions(_AFTER_ITEM) | {"]": []},
    _ITEM: _value_transitions(_AFTER_ITEM),
    _AFTER_ITEM: {",": [_ITEM], "]": []},
}
# The parser stack is encoded as a string with one letter per state, top of the stack first.
_STATE_CODES = dict(zip(_GRAMMAR, ascii_lowercase))


def _map_lookup(mapping: dict[str, str], key: Column) -> Column:
    return try_element_at(
        map_from_arrays(lit(list(mapping)), lit([*mapping.values()])), key
    )


def _consume_token(state: Column, token: Column) -> Column:
    transitions = {
        _STATE_CODES[expected] + first_char: "".join(map(_STATE_CODES.get, next_states))
        for expected, rules in _GRAMMAR.items()
        for first_char, next_states in rules.items()
    }
    lookup_key = concat(substring(state["awaited"], 1, 1), substring(token, 1, 1))
    new_state = named_struct(
        awaited=concat(
            _map_lookup(transitions, lookup_key), substr(state["awaited"], lit(2))
        ),
        last_token_at=state["read_to"],
        read_to=state["read_to"] + length(token),
        misfit=lit(""),
    )
    return (
        when(state["misfit"] != "", state)
        .when(lookup_key.isin(list(transitions)), new_state)
        .otherwise(state.withField("misfit", lookup_key))
    )


def find_syntax_error(text: Column) -> Column:
    """Return the first error as ``(line, col, detail)``, or null for exactly one JSON object.

    The error is reported just after the longest prefix of complete tokens and whitespace that could
    start an object, so a malformed string is reported at its opening quote. A trailing comma is
    reported at the comma. Line and column are 1-based, and ``col`` counts code points. LF, CRLF and
    CR are all treated as line endings.
    """

    def build_error(state: Column) -> Column:
        stack_top = substring(state["awaited"], 1, 1)
        is_trailing_comma = state["misfit"].isin(
            _STATE_CODES[_KEY] + "}", _STATE_CODES[_ITEM] + "]"
        )
        offset = when(is_trailing_comma, state["last_token_at"]).otherwise(
            state["read_to"]
        )
        lines = split(left(text, offset), r"\r\n?|\n")
        messages = {
            code: f"expected {expected}" for expected, code in _STATE_CODES.items()
        }
        error = named_struct(
            line=size(lines),
            col=length(element_at(lines, -1)) + 1,
            detail=when(is_trailing_comma, "trailing comma").otherwise(
                _map_lookup(messages, stack_top)
            ),
        )
        return when(
            (stack_top != _STATE_CODES[_END]) | (state["read_to"] < length(text)), error
        )

    start_offset = length(regexp_extract(text, rf"\A{_SPACE}", 0))
    tokens = regexp_extract_all(substr(text, start_offset + 1), lit(_TOKEN), 0)
    initial_state = named_struct(
        awaited=lit(_STATE_CODES[_DOCUMENT]),
        last_token_at=start_offset,
        read_to=start_offset,
        misfit=lit(""),
    )
    return aggregate(tokens, initial_state, _consume_token, build_error)
