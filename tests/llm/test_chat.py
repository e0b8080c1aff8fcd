"""Tests for chat layout detection and formatting. All chat turns here are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import try_parse_json

from rosterspark.llm import queries
from rosterspark.llm.chat_format import (
    ChatTemplate,
    format_conversations,
    round_trip_digests,
    turns_to_records,
)
from rosterspark.llm.chat_layouts import canonical_turns
from rosterspark.llm.tables import read_table
from tests.llm.support import digest, table
from tests.support import get_physical_plan, read_rows

EXCHANGE = [("user", "Hi"), ("assistant", "Hello")]


def test_detects_each_layout_from_its_fields(spark):
    def build_messages(role_key, text_key, turns):
        return [{role_key: role, text_key: text} for role, text in turns]

    parts = [{"type": "text", "text": "Hi"}, {"type": "text", "text": "there"}]
    cases = [
        (
            {
                "id": 7,
                "meta": {"tags": [{"a": 1}]},
                "messages": build_messages("role", "content", EXCHANGE),
            },
            "messages",
            EXCHANGE,
        ),
        (
            {
                "messages": build_messages(
                    "role", "content", [("user", parts), ("assistant", None)]
                )
            },
            "messages",
            [("user", "Hi\nthere"), ("assistant", "")],
        ),
        (
            {
                "conversations": build_messages(
                    "from", "value", [("human", "Hi"), ("gpt", "Hello")]
                )
            },
            "speaker_list",
            EXCHANGE,
        ),
        (
            {"contents": build_messages("role", "parts", [("model", parts)])},
            "content_parts",
            [("assistant", "Hi\nthere")],
        ),
        (
            {"instruction": "Hi", "input": "", "output": "Hello"},
            "instruction",
            EXCHANGE,
        ),
        (
            {"output": "3", "input": "1 2", "instruction": "Add"},
            "instruction",
            [("user", "Add\n\n1 2"), ("assistant", "3")],
        ),
        (
            {"system": "Be brief", "prompt": "Hi", "completion": "Hello"},
            "prompt_completion",
            [("system", "Be brief"), *EXCHANGE],
        ),
        ({"question": "Hi", "answer": "Hello"}, "question_answer", EXCHANGE),
        (
            {"instruction": "Add", "input": "1 2", "response": "3"},
            "instruction_response",
            [("user", "Add\n\n1 2"), ("assistant", "3")],
        ),
        (
            {"prompt": "Hi", "completion": "Hello", "text": "Hi"},
            "prompt_completion",
            EXCHANGE,
        ),
        (
            {"messages": build_messages("role", "content", EXCHANGE), "text": "Hi"},
            "messages",
            EXCHANGE,
        ),
        (
            {"question": "Hi", "answer": "Hello", "role": "quiz"},
            "question_answer",
            EXCHANGE,
        ),
        (
            {
                "role": None,
                "text": None,
                "turn": None,
                "prompt": "Hi",
                "response": "Hello",
            },
            "prompt_response",
            EXCHANGE,
        ),
        ({"prompt": "Hi"}, None, []),
        ([1, 2], None, []),
    ]
    bodies = [json.dumps(record) for record, _, _ in cases] + ["{", None]
    records = spark.createDataFrame(list(enumerate(bodies)), "conv_id INT, body STRING")
    result = canonical_turns(
        records.withColumn("record", try_parse_json("body"))
    ).collect()
    actual = [(row.layout, list(map(tuple, row.turns))) for row in result]
    assert actual == [case[1:] for case in cases] + [(None, [])] * 2


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[role]", "[says]", "[end.]")]
)
def test_arbitrary_text_round_trips_and_loss_mask_covers_only_assistant_turns(
    spark, template
):
    rng = random.Random(12)
    fragments = [
        *template.markers,
        "<\\turn>",
        "### Assistant: ",
        "\\",
        "\\\\",
        "<",
        "[",
        "\n",
        "$1",
        "ok",
        "😀",
    ]
    roles = ["user", "assistant", "assistant", "system", None, template.closing]
    rows = [
        (
            rng.randrange(60),
            rng.choice([0, 1, 2, 3, None]),
            rng.choice(roles),
            "".join(rng.choices(fragments, k=n % 7)),
        )
        for n in range(400)
    ]
    rows += [
        *rows[:20],
        (1, 9, "assistant", None),
        (None, 0, "user", "a"),
        (99, 0, "assistant", "é\\" * 200_000),
    ]
    rows += [(98, turn, "assistant", f"turn {turn}") for turn in range(3000)]
    formatted = format_conversations(
        turns_to_records(table(spark, "conversations", rows)), template
    ).cache()
    result = round_trip_digests(formatted, template).collect()

    assert {row.conv_id for row in result} == {row[0] for row in rows}
    for row in result:
        sortable_turns = [
            (turn is None, turn or 0, role or "", text or "")
            for conv_id, turn, role, text in rows
            if conv_id == row.conv_id
        ]
        turns = [turn[2:] for turn in sorted(sortable_turns)]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assert row[1:5] == (
            len(turns),
            digest(transcript),
            len(loss_text),
            digest(loss_text),
        )
    assert sum(row.text.count(template.closing) for row in formatted.collect()) == len(
        rows
    )
    formatted.unpersist()


def test_renders_default_template_and_handles_empty_input(spark):
    turns_df = table(
        spark, "conversations", [(1, n, *turn) for n, turn in enumerate(EXCHANGE)]
    )
    formatted = format_conversations(turns_to_records(turns_df))
    [(_, text, [span], n_unread)] = formatted.collect()
    assert text == "<turn>user<text>Hi</turn>\n<turn>assistant<text>Hello</turn>\n"
    assert (text[span.start : span.end], n_unread) == ("Hello", 0)
    assert format_conversations(turns_to_records(turns_df.limit(0))).isEmpty()


def test_rejects_markers_vulnerable_to_injection():
    with pytest.raises(ValueError, match="inside a marker"):
        ChatTemplate(opening="###")


def test_sample_conversations_round_trip_without_python_udfs(spark, medium_dir):
    transcripts = {}
    for row in sorted(
        read_rows(medium_dir, "conversations"), key=lambda row: row["turn"]
    ):
        transcripts[row["conv_id"]] = (
            transcripts.get(row["conv_id"], "") + f"{row['role']}\n{row['text']}\n"
        )
    result = queries.compute_chat_digests(
        read_table(spark, medium_dir, "conversations")
    )
    assert not any(
        node in get_physical_plan(result) for node in ("Python", "Arrow", "RDD")
    )
    assert {
        row.conv_id: (row.turns_sha256, row.n_unread_records)
        for row in result.collect()
    } == {conv_id: (digest(text), 0) for conv_id, text in transcripts.items()}
