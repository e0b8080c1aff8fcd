"""Tests for locating errors in rejected files. The invalid documents are synthetic."""

import json
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.types import ArrayType, MapType, StructType

from rosterspark.model import DOCUMENT, MONTH_NAMES, OPTIONAL_FIELDS
from rosterspark.operators.parsing import parse_saves
from rosterspark.operators.save_errors import locate_errors
from tests.support import document, get_physical_plan, save, table
from tests.test_parsing import CASES, apply_schema, make_document_with_service

# Each case is (input text, error line, error column, error message).
SYNTAX_ERROR_CASES = [
    ("", 1, 1, "expected '{'"),
    (" \r\n\r\t\n ", 4, 2, "expected '{'"),
    ("\ufeff{}", 1, 1, "expected '{'"),
    ("  [{}]", 1, 3, "expected '{'"),
    ("{} x", 1, 4, "expected the end of the file"),
    ("{},", 1, 3, "expected the end of the file"),
    ('{"a": 1,\n}', 1, 8, "trailing comma"),
    ('{"a": [1 , ]}', 1, 10, "trailing comma"),
    ('{"a": 1, ', 1, 10, "expected a quoted key"),
    ('{"a": [,]}', 1, 8, "expected a list item or ']'"),
    ('{"😀é": 1 "b": 2}', 1, 10, "expected ',' or '}'"),
    ('{\r\n  "a": "cut of', 2, 8, "expected a value"),
    ('{"a": "two\nlines"}', 1, 7, "expected a value"),
    ('{"a": "\\x"}', 1, 7, "expected a value"),
    ('{"a": 007}', 1, 8, "expected ',' or '}'"),
    ('{"a": 1.}', 1, 8, "expected ',' or '}'"),
    ('{"a": tru}', 1, 7, "expected a value"),
    ('{"a" 1}', 1, 6, "expected ':'"),
    ('{"a": [1}', 1, 9, "expected ',' or ']'"),
    ("{'a': 1}", 1, 2, "expected a quoted key or '}'"),
    ('{"a": "' + "\\n" * 200_000 + '" // note\n}', 1, 400_010, "expected ',' or '}'"),
    ('{"a": ' + "[" * 20_000, 1, 20_007, "expected a list item or ']'"),
]


def make_saves_df(spark, bodies: list):
    return table(
        spark, "schedule_files", [save(n, body) for n, body in enumerate(bodies)]
    )


def collect_errors(spark, bodies: list, *columns: str) -> list[set[tuple]]:
    errors_by_save = defaultdict(list)
    for row in (
        locate_errors(make_saves_df(spark, bodies))
        .select("save_id", *columns)
        .collect()
    ):
        errors_by_save[row.save_id].append(row[1:])
    assert all(len(rows) == len(set(rows)) for rows in errors_by_save.values())
    return [set(errors_by_save[n]) for n in range(len(bodies))]


def test_syntax_errors_include_line_and_column(spark):
    actual = collect_errors(
        spark,
        [text for text, *_ in SYNTAX_ERROR_CASES],
        "path",
        "code",
        "line",
        "col",
        "detail",
    )
    assert actual == [
        {("$", "malformed_json", *expected)} for _, *expected in SYNTAX_ERROR_CASES
    ]


def test_reports_all_invalid_fields_without_recursing_into_them(spark):
    multi_error_doc = make_document_with_service(
        asignados={"obs": ["Ana"], "a.b": 1.5, "cam1": None}, disponibles="A, B"
    )
    multi_error_doc["meta"] |= {"verso": None, "mes": "Smarch", "anio": "1800"}
    multi_error_doc["meta"]["stats"]["turnos"] = 2.5
    multi_error_doc["dias"] += [
        None,
        "03",
        {"tipo": "jueves", "asignados": {}, "disponibles": [None, {}]},
    ]
    nested_error_doc = document(meta=[{"mes": None}], notas={"label": None})
    del nested_error_doc["dias"]
    assert collect_errors(
        spark,
        [multi_error_doc, nested_error_doc, document(mes=True, anio=1.5)],
        "path",
        "code",
    ) == [
        {
            ("meta.mes", "invalid_period"),
            ("meta.anio", "invalid_period"),
            ("meta.verso", "required_field"),
            ("meta.stats.turnos", "wrong_type"),
            ("dias[0].asignados.obs", "wrong_type"),
            ("dias[0].asignados.a.b", "wrong_type"),
            ("dias[0].disponibles", "wrong_type"),
            ("dias[1]", "required_field"),
            ("dias[2]", "wrong_type"),
            ("dias[3].fecha", "required_field"),
            ("dias[3].disponibles[1]", "wrong_type"),
        },
        {("meta", "wrong_type"), ("dias", "required_field"), ("notas", "wrong_type")},
        {("meta.mes", "wrong_type"), ("meta.anio", "wrong_type")},
    ]


@pytest.mark.parametrize("code", CASES)
def test_reports_errors_if_and_only_if_save_is_invalid(spark, code):
    actual = collect_errors(spark, list(CASES[code].values()), "path")
    assert {bool(errors) for errors in actual} == {code is not None}


def reference_schema_errors(
    value, data_type, path: str, required: bool = True
) -> set[tuple]:
    match data_type, value:
        case _, None:
            return {(path, "required_field")} if required else set()
        case StructType(), dict():
            children = [
                (
                    value.get(f.name),
                    f.dataType,
                    f"{path}.{f.name}",
                    f.name not in OPTIONAL_FIELDS,
                )
                for f in data_type
            ]
        case MapType(), dict():
            children = [
                (item, data_type.valueType, f"{path}.{k}", False)
                for k, item in value.items()
            ]
        case ArrayType(elementType=element_type), list():
            element_required = isinstance(element_type, StructType)
            children = [
                (item, element_type, f"{path}[{i}]", element_required)
                for i, item in enumerate(value)
            ]
        case _:
            try:
                parsed = apply_schema(value, data_type)
            except TypeError:
                return {(path, "wrong_type")}
            invalid_month = path == ".meta.mes" and parsed.lower() not in MONTH_NAMES
            invalid_year = path == ".meta.anio" and not 1900 <= parsed <= 2999
            return (
                {(path, "invalid_period")} if invalid_month or invalid_year else set()
            )
    return {error for child in children for error in reference_schema_errors(*child)}


def reference_errors(body: str) -> set[tuple]:
    """Compute expected errors with Python's JSON parser, moving errors inside a string to its start."""
    offset = len(body) - len(body.lstrip())
    if body[offset:].startswith("{"):
        try:
            schema_errors = reference_schema_errors(json.loads(body), DOCUMENT, "")
            return {(path[1:], code, None, None) for path, code in schema_errors}
        except json.JSONDecodeError as error:
            offset = error.pos
            if error.msg.startswith("Invalid"):
                offset = re.match(r'(?:[^"]|"(?:[^"\\]|\\.)*")*', body[:offset]).end()
    lines = body[:offset].split("\n")
    return {("$", "malformed_json", len(lines), len(lines[-1]) + 1)}


def test_errors_match_reference_parser_on_fuzzed_input(spark):
    rng = random.Random(3)
    tokens = re.findall(
        r'"[^"]*"|\d+|\s+|\S', json.dumps(document(), indent=1, ensure_ascii=False)
    )
    replacements = [
        "null",
        "true",
        "1.0",
        "-3",
        '"12"',
        "[]",
        "{}",
        "7",
        '["x", null]',
        '{"obs": 1e3}',
    ]
    value_indices = [i + 2 for i, token in enumerate(tokens) if token == ":"]
    bodies = []
    for n in range(2_000):
        mutated = list(tokens)
        for index in rng.sample(value_indices, 2):
            mutated[index] = rng.choice(replacements)
        if n % 2:
            mutated[rng.randrange(len(mutated))] = rng.choice(
                [*tokens, "\\", '"', "", ",", "01"]
            )
        bodies.append("".join(mutated))
    actual = collect_errors(spark, bodies, "path", "code", "line", "col")
    error_codes = dict(
        parse_saves(make_saves_df(spark, bodies))
        .select("save_id", "error_code")
        .collect()
    )
    for n, body in enumerate(bodies):
        assert actual[n] == reference_errors(body), body
        assert bool(actual[n]) == bool(error_codes[n])
    assert len({code for errors in actual for _, code, *_ in errors}) == 4


def test_locate_errors_parses_once_without_shuffle_or_python_udf(messy):
    plan = get_physical_plan(locate_errors(messy["schedule_files"]))
    assert plan.count("parseJson") == 1
    assert "Python" not in plan and "Exchange" not in plan
