"""Format conversations as training text with a loss mask, and parse them back into turns."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    flatten,
    isnull,
    length,
    lit,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    to_variant_object,
    transform,
    when,
    zip_with,
)

from rosterspark.functions.lists import named_struct
from rosterspark.llm.chat_layouts import LAYOUTS, Layout, canonical_turns
from rosterspark.llm.expressions import optimizer_barrier, let, prefix_sums, substrings


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as ``opening``, role, ``separator``, text, ``closing`` and a newline.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character
    of each marker. This prevents content from injecting a turn, and unescaping is lossless.
    """

    opening: str = "<turn>"
    separator: str = "<text>"
    closing: str = "</turn>"
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if len(set(self.markers)) < 3 or any(
            len(m) < 2 or set(m) & {"\\", "\n"} for m in self.markers
        ):
            raise ValueError(
                "Markers must differ, have two characters, and no backslash or line break"
            )
        suffixes = [
            marker[start:] for marker in self.markers for start in range(1, len(marker))
        ]
        if any(
            m.startswith(s) or s.startswith(m) for m in self.markers for s in suffixes
        ):
            raise ValueError("No marker may begin inside a marker")

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.opening, self.separator, self.closing

    def escape(self, content: Column) -> Column:
        escaped = replace(content, lit("\\"), lit("\\\\"))
        for marker in self.markers:
            escaped = replace(escaped, lit(marker), lit(f"{marker[0]}\\{marker[1:]}"))
        return escaped

    def unescape(self, escaped: Column) -> Column:
        return regexp_replace(escaped, r"(?s)\\(.)", "$1")

    def write(self, turns: Column) -> Column:
        """Render turns as ``(text, loss_spans)``. Spans cover the text of ``loss_roles`` turns."""
        terminator = self.closing + "\n"

        def render_turn(turn: Column) -> Column:
            header = concat(
                lit(self.opening), self.escape(turn["role"]), lit(self.separator)
            )
            is_loss_role = turn["role"].isin(*self.loss_roles)
            return named_struct(
                head=header, body=self.escape(turn["text"]), learnt=is_loss_role
            )

        def compute_loss_span(part: Column, part_end: Column) -> Column:
            end = part_end - len(terminator)
            return when(
                part["learnt"], named_struct(start=end - length(part["body"]), end=end)
            )

        def concat_parts(parts: Column) -> Column:
            texts = transform(
                parts, lambda part: concat(part["head"], part["body"], lit(terminator))
            )
            end_offsets = prefix_sums(transform(texts, lambda text: length(text)))
            spans = array_compact(zip_with(parts, end_offsets, compute_loss_span))
            return named_struct(text=array_join(texts, ""), loss_spans=spans)

        return let(transform(turns, render_turn), concat_parts)

    def read(self, text: Column) -> Column:
        """Parse formatted text back into ``(role, text)`` turns."""

        def parse_turn(part: Column) -> Column:
            role = substr(
                substring_index(part, self.separator, 1), lit(len(self.opening) + 1)
            )
            body = substring_index(part, self.separator, -1)
            return named_struct(role=self.unescape(role), text=self.unescape(body))

        parts = split(text, re.escape(self.closing) + "\n")
        return transform(array_remove(parts, ""), parse_turn)

    def read_loss_text(self, text: Column, loss_spans: Column) -> Column:
        """Return the text covered by the loss spans, concatenated in order and unescaped."""
        return self.unescape(array_join(substrings(text, loss_spans), ""))


def turns_to_records(turns_df: DataFrame) -> DataFrame:
    """Convert each ``(conv_id, turn, role, text)`` row to ``conv_id`` and a variant ``record``."""
    return turns_df.select(
        "conv_id", to_variant_object(struct("turn", "role", "text")).alias("record")
    )


def format_conversations(
    records: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """Return one ``(conv_id, text, loss_spans, n_unread_records)`` row per conversation.

    ``records`` must have ``conv_id`` and ``record``; other columns are ignored. Records are sorted
    by position (nulls last), then by role and text; duplicates are kept. Null roles and texts
    become empty strings. Records matching no layout are counted in ``n_unread_records``. Rows with
    a null ``conv_id`` form one conversation, and empty input returns no rows. A conversation's text
    is a single value, so each conversation must fit in a task's memory.
    """
    sort_struct = struct(isnull("position"), "position", "turns")
    conversations = (
        canonical_turns(records, layouts)
        .groupBy("conv_id")
        .agg(
            flatten(sort_array(collect_list(sort_struct))["turns"]).alias("turns"),
            count_if(isnull("layout")).alias("n_unread_records"),
        )
    )
    formatted = conversations.withColumn(
        "written", optimizer_barrier(template.write(col("turns")))
    )
    return formatted.select("conv_id", "written.*", "n_unread_records")


def round_trip_digests(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted output and return counts and SHA-256 digests of its turns and loss text."""
    parsed = formatted.select(
        "conv_id",
        template.read(col("text")).alias("turns"),
        template.read_loss_text(col("text"), col("loss_spans")).alias("loss"),
        length("text").cast("long").alias("formatted_chars"),
        "n_unread_records",
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_unread_records",
    )
