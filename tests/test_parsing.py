"""Tests for parsing JSON saves. The malformed documents are synthetic."""

import json
import random
import re
from datetime import date

import pytest
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from rosterspark.model import DOCUMENT, MONTH_NAMES, OPTIONAL_FIELDS, SECTIONS
from rosterspark.operators.parsing import parse_saves, valid_saves, with_sections
from tests.support import document, get_physical_plan, save, table

VALID_JSON = json.dumps(document())


def make_document_with_service(**fields) -> dict:
    return document(dias=[document()["dias"][0] | fields])


MALFORMED_JSON_CASES = {
    "empty": "",
    "blank": " \n",
    "cut off": VALID_JSON[:-1],
    "byte-order mark": "\ufeff" + VALID_JSON,
    "in an array": f"[{VALID_JSON}]",
    "a string": json.dumps(VALID_JSON),
    "null": "null",
    "trailing text": VALID_JSON + " done",
    "trailing brace": VALID_JSON + "}",
    "trailing bracket": VALID_JSON + "]",
    "trailing comma": VALID_JSON + ",",
    "closes an array of its own": VALID_JSON + ',"0"]',
    "twice": VALID_JSON + VALID_JSON,
    "twice with a comma": f"{VALID_JSON},{VALID_JSON}",
    "stray comma": VALID_JSON[:-1] + ",}",
    "comment": "{/* note */" + VALID_JSON[1:],
    "single quotes": VALID_JSON.replace('"meta"', "'meta'"),
    "raw line break": VALID_JSON.replace("En el", "En\nel"),
    "not a number": VALID_JSON.replace("2026", "NaN"),
    "leading zero": VALID_JSON.replace("2026", "02026"),
    "no-break space around it": VALID_JSON + "\xa0",
}
INVALID_SCHEMA_CASES = {
    "empty object": {},
    "null text": document(verso=None),
    "boolean text": document(verso=True),
    "fraction as text": document(verso=1.5),
    "object as text": document(verso={}),
    "fraction as year": document(anio=2026.0),
    "padded year": document(anio=" 2026"),
    "signed year": document(anio="+2026"),
    "text as list": document(notas="none"),
    "object as list": document(dias={}),
    "null in a list": document(notas=[None]),
    "list as crew": make_document_with_service(asignados=[]),
    "list as name": make_document_with_service(asignados={"obs": ["Ana"]}),
    "text as standby list": make_document_with_service(disponibles="Ana"),
    "boolean on standby": make_document_with_service(disponibles=["Ana", False]),
    "mistyped and in a bad month": document(mes="Smarch", verso=None),
    "last of two values": VALID_JSON[:-1] + ', "dias": 5}',
}
INVALID_PERIOD_CASES = {
    "unknown month": document(mes="Smarch"),
    "padded month": document(mes="Mayo "),
    "month number": document(mes=5),
    "too early": document(anio=1899),
    "too late": document(anio=3000),
    "beyond an int": document(anio=10**12),
}
VALID_CASES = {
    "plain": VALID_JSON,
    "white space around it": f"\r\n\t {VALID_JSON} \n",
    "capitals": document(mes="MAYO"),
    "quoted year": document(anio="2026"),
    "unknown keys": document(extra={"x": [1.5, True]}, META=None),
    "first of two values": '{"dias": 5, ' + VALID_JSON[1:],
    "null standby list": make_document_with_service(disponibles=None),
    "numbers and nulls on standby": make_document_with_service(
        disponibles=[7, None, "Ana"]
    ),
    "empty sections": document(dias=[], notas=[], turnos_por_persona=[]),
    "huge integer as text": document(verso=10**25),
    "repeated role": VALID_JSON.replace('"cam1"', '"obs"'),
}
CASES = {
    "malformed_json": MALFORMED_JSON_CASES,
    "required_field": INVALID_SCHEMA_CASES,
    "invalid_period": INVALID_PERIOD_CASES,
    None: VALID_CASES,
}


def parse(spark, bodies: list) -> list[dict]:
    saves = table(
        spark, "schedule_files", [save(n, body) for n, body in enumerate(bodies)]
    )
    rows = with_sections(parse_saves(saves)).collect()
    return [
        row.asDict(recursive=True) for row in sorted(rows, key=lambda row: row.save_id)
    ]


@pytest.fixture(scope="module")
def parsed(spark):
    bodies = {name: body for cases in CASES.values() for name, body in cases.items()}
    return dict(zip(bodies, parse(spark, list(bodies.values()))))


@pytest.mark.parametrize(
    "name, code", [(n, code) for code, cases in CASES.items() for n in cases]
)
def test_assigns_expected_error_code(parsed, name, code):
    assert parsed[name]["error_code"] == code
    assert parsed[name]["period"] == (None if code else date(2026, 5, 1))
    assert (parsed[name]["meta"] is None) == bool(code)


def test_values_are_cast_to_schema_types(parsed):
    assert {name: parsed["plain"][name] for name in SECTIONS} == document()
    assert parsed["quoted year"]["meta"]["anio"] == 2026
    assert parsed["huge integer as text"]["meta"]["verso"] == str(10**25)
    assert parsed["repeated role"]["dias"][0]["asignados"] == {"obs": "Beto"}
    assert parsed["numbers and nulls on standby"]["dias"][0]["disponibles"] == [
        "7",
        None,
        "Ana",
    ]


def apply_schema(value, data_type, required=True):
    """Validate a value and cast it to the given Spark type in pure Python."""
    if value is None and not required:
        return None
    match data_type, value:
        case StructType(), dict():
            return {
                f.name: apply_schema(
                    value.get(f.name), f.dataType, f.name not in OPTIONAL_FIELDS
                )
                for f in data_type
            }
        case MapType(), dict():
            return {
                key: apply_schema(item, StringType(), False)
                for key, item in value.items()
            }
        case ArrayType(elementType=item_type), list():
            return [
                apply_schema(item, item_type, isinstance(item_type, StructType))
                for item in value
            ]
        case (StructType() | MapType() | ArrayType(), _) | (_, bool()):
            raise TypeError(value)
        case StringType(), str() | int():
            return str(value)
    if isinstance(value, int) or (
        isinstance(value, str) and re.fullmatch("[0-9]+", value)
    ):
        return int(value)
    raise TypeError(value)


def reference_parse(body: str) -> tuple[str | None, dict | None]:
    try:
        value = json.loads(body)
        if not isinstance(value, dict):
            return "malformed_json", None
        sections = apply_schema(value, DOCUMENT)
    except ValueError:
        return "malformed_json", None
    except TypeError:
        return "required_field", None
    meta = sections["meta"]
    if meta["mes"].lower() not in MONTH_NAMES or not 1900 <= meta["anio"] <= 2999:
        return "invalid_period", None
    return None, sections


def test_matches_reference_parser_on_fuzzed_json(spark):
    rng = random.Random(7)
    tokens = re.findall(r'"[^"]*"|\d+|\S', VALID_JSON)
    fuzz_tokens = [
        *tokens,
        "null",
        "true",
        "1.0",
        "-3",
        '"12"',
        "[]",
        "{}",
        "\\",
        '"',
        "",
    ] + 9 * ["7"]
    bodies = []
    for _ in range(3_000):
        mutated = list(tokens)
        for _ in range(rng.choice([1, 1, 2])):
            mutated[rng.randrange(len(mutated))] = rng.choice(fuzz_tokens)
        bodies.append("".join(mutated))
    rows = parse(spark, bodies)
    for body, row in zip(bodies, rows):
        sections = None if row["error_code"] else {name: row[name] for name in SECTIONS}
        assert (row["error_code"], sections) == reference_parse(body), body
    assert {row["error_code"] for row in rows} == set(CASES)


def test_body_is_parsed_once_without_python_udfs_or_shuffles(messy):
    plan = get_physical_plan(
        with_sections(valid_saves(parse_saves(messy["schedule_files"])))
    )
    assert plan.count("parseJson") == 1
    assert "Python" not in plan and "Exchange" not in plan
