"""Column expressions for text offsets that scale to many offsets per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    explode,
    get,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    substring,
    transform,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_PAGE_CHARS = 1024


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it in a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def optimizer_barrier(value: Column) -> Column:
    """Wrap a top-level column so the optimizer cannot inline it into downstream expressions.

    Without this, a downstream filter would recompute the value and a Python UDF would fail on it,
    because Spark cannot plan a UDF whose argument contains nested lambdas.
    """
    return explode(array(value))


def text_or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def all_matches(text: Column | str, pattern: str) -> Column:
    """Return all non-overlapping matches of ``pattern``, from left to right."""
    return regexp_extract_all(text, lit(pattern), 0)


def prefix_sums(numbers: Column) -> Column:
    """Compute the inclusive prefix sums of an integer array in a logarithmic number of passes."""

    def add_shifted(sums: Column, step: Column) -> Column:
        offset = call_function("shiftleft", lit(1), step)
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - offset), lit(0)))

    def scan(values: Column) -> Column:
        steps = sequence(lit(0), log2(size(values) + 1).cast("int"))
        return aggregate(steps, values, add_shifted)

    return let(numbers.cast("array<int>"), scan)


def substrings(text: Column, spans: Column) -> Column:
    """Extract each ``(start, end)`` span, given as zero-based, end-exclusive code point offsets.

    Locating a code point in UTF-8 requires a linear scan, so the text is first split into pages.
    """

    def extract_span(pages: Column, span: Column) -> Column:
        first_page, last_page = (
            (span[field] / _PAGE_CHARS).cast("int") for field in ("start", "end")
        )
        page_text = array_join(
            F.slice(pages, first_page + 1, last_page - first_page + 1), ""
        )
        return substring(
            page_text, span["start"] % _PAGE_CHARS + 1, span["end"] - span["start"]
        )

    text_pages = all_matches(text, f"(?s).{{1,{_PAGE_CHARS}}}+")
    return let(
        text_pages,
        lambda pages: transform(spans, lambda span: extract_span(pages, span)),
    )
