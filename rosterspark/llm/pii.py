"""Detect and redact PII using regex matching, validation and context-based scoring.

All logic runs as row-level Spark expressions, with no shuffles or Python UDFs. Rows are processed
independently: duplicate rows get the same spans, null ids and other columns pass through, and empty
input gives empty output. Null text has no spans and stays null. Offsets are zero-based code point
positions with an exclusive end. No pattern backtracks over a run of characters, so matching takes
linear time even on very long texts.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    flatten,
    forall,
    get,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    reverse,
    size,
    sort_array,
    split,
    transform,
    upper,
    when,
    zip_with,
)

from rosterspark.functions.lists import named_struct
from rosterspark.llm.expressions import (
    all_matches,
    optimizer_barrier,
    let,
    prefix_sums,
    substrings,
)

CONTEXT_BEFORE, CONTEXT_AFTER = 40, 20
CONTEXT_WEIGHT = 0.3

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, score: double>>"


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def passes_luhn(match: Column) -> Column:
    """Check that a match has 13 to 19 digits and a valid Luhn check digit."""

    def checksum(digits: Column) -> Column:
        reversed_digits = split(reverse(digits), "").cast("array<int>")
        weighted_digits = transform(
            reversed_digits, lambda digit, i: digit * (1 + i % 2)
        )
        return aggregate(
            weighted_digits, lit(0), lambda acc, n: acc + n - 9 * (n > 9).cast("int")
        )

    return let(
        _extract_digits(match),
        lambda d: when(length(d).between(13, 19), checksum(d) % 10 == 0),
    )


def passes_mod_97(match: Column) -> Column:
    """Check that a match is an IBAN with valid mod-97 check digits."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    rotated = regexp_replace(replace(match, lit(" ")), "^(.{4})(.*)", "$2$1")
    remainder = aggregate(split(rotated, ""), lit(0), update_remainder)
    return length(rotated).between(15, 34) & (remainder == 1)


def _has_valid_octets(match: Column) -> Column:
    return forall(split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_ipv6(match: Column) -> Column:
    """Check that a match contains a digit and has either eight groups or a single ``::``."""
    return match.rlike(r"^(?=.*[0-9])(?:(?:\w+:){7}\w+|(?:\w+:)+(?::\w+)+)$")


def _has_phone_length(match: Column) -> Column:
    return length(_extract_digits(match)).between(9, 15)


def _is_issuable_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000")


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one kind of PII.

    ``hint`` is a prefilter in regex character class syntax: the pattern can only match text that
    contains one of these characters. Matches that fail the ``confirm`` validator are dropped. The
    rest start at ``score``, which is raised by a nearby ``supporting`` keyword and lowered by a
    ``contrary`` one. If ``certain`` is set, spans are kept regardless of score.
    """

    kind: str
    pattern: str
    hint: str
    score: float
    supporting: str
    contrary: str = "dummy|fake|placeholder|sample"
    confirm: Callable[[Column], Column] = isnotnull
    certain: bool = False


_MAILBOX = "[A-Za-z0-9._%+-]"
_CARD_WORDS = "card|credit|debit|visa|mastercard|amex|carte|karte|tarjeta"
_NUMBER_WORDS = "isbn|order|serial|tracking"
_PHONE_WORDS = "phone|telephone|tel|call|mobile|cell|fax|téléphone|telefon|teléfono"

# Country codes by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FO|GL|NL",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST",
    26: "IS|TR",
    27: "FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|PL|SV",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU",
    31: "MT|SC",
    32: "LC",
}
# Match the exact length where known, so a trailing word or amount is not captured. Other countries
# fall back to matching groups of four characters.
_IBAN_ACCOUNT = "|".join(
    [
        f"(?<=(?:{codes})..)(?: ?[A-Z0-9]){{{n - 4}}}"
        for n, codes in _IBAN_COUNTRIES.items()
    ]
    + ["(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"]
)

# A card number with standard digit grouping, optionally followed by expiry date and security code.
_GROUPED_CARD = r"[3-6](?<!\d\d)\d{3}(?:(?:[ -]?\d{4}){3}|[ -]?\d{6}[ -]?\d{5})(?!\d)"
_BESIDE_DIGITS = r"(?:(?=[ -]\d)|(?<=\d[ -][\d -]{19}|\d[ -]\d{16}))"
_CARD_DETAILS = r"(?: \d\d/\d{2,4}\b)?(?: \d{3,4}\b(?![ -]\d{4}))?"

RECOGNIZERS = (
    Recognizer(
        kind="email",
        pattern=rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        score=0.7,
        supporting="e-?mail|contact|write|courriel|correo",
        certain=True,
    ),
    Recognizer(
        kind="ip",
        pattern=r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        hint="0-9",
        score=0.6,
        supporting="ip|address|host|server|client|login",
        contrary="version|release|build|section",
        confirm=_has_valid_octets,
        certain=True,
    ),
    Recognizer(
        kind="card",
        pattern=r"[0-9](?:[\x20-]?[0-9])++",
        hint="0-9",
        score=0.7,
        supporting=_CARD_WORDS,
        contrary=_NUMBER_WORDS,
        confirm=passes_luhn,
        certain=True,
    ),
    Recognizer(
        kind="phone",
        pattern=r"\+[0-9][\x20().0-9-]+[0-9]",
        hint="+",
        score=0.6,
        supporting=_PHONE_WORDS,
        confirm=_has_phone_length,
        certain=True,
    ),
    # The "card" recognizer misses cards next to other digits, as it matches them all as one number.
    Recognizer(
        kind="card_details",
        pattern=_GROUPED_CARD + _BESIDE_DIGITS + _CARD_DETAILS,
        hint="0-9",
        score=0.5,
        supporting=_CARD_WORDS,
        contrary=_NUMBER_WORDS,
        confirm=lambda match: passes_luhn(regexp_extract(match, _GROUPED_CARD, 0)),
    ),
    Recognizer(
        kind="iban",
        pattern=rf"[A-Z](?<!\w\w)[A-Z][0-9]{{2}}(?:{_IBAN_ACCOUNT})\b",
        hint="0-9",
        score=0.8,
        supporting="iban|account|bank|transfer|compte|konto|cuenta",
        confirm=passes_mod_97,
    ),
    Recognizer(
        kind="ipv6",
        pattern=r"\p{XDigit}(?<![\w:].)\p{XDigit}{0,3}+(?:::?\p{XDigit}{1,4}+){2,7}+(?!:?\w)",
        hint=":",
        score=0.6,
        supporting="ip|ipv6|address|host|server|client|login",
        contrary="checksum|fingerprint|serial",
        confirm=_is_ipv6,
    ),
    Recognizer(
        kind="ssn",
        pattern=r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        hint="0-9",
        score=0.3,
        supporting="ssn|social security|taxpayer",
        confirm=_is_issuable_ssn,
    ),
    Recognizer(
        kind="local_phone",
        pattern=r"(?=[(0-9])(?<![\w+]|\d[ .-])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}\b",
        hint="0-9",
        score=0.3,
        supporting=_PHONE_WORDS,
    ),
    Recognizer(
        kind="access_key",
        pattern=r"A(?<!\w\w)[KS]IA[A-Z0-9]{16}\b",
        hint="KS",
        score=0.8,
        supporting="key|access|credentials?",
    ),
    Recognizer(
        kind="credentials",
        pattern=r"B(?:earer|asic) [\w~+/-]{8}(?:\.?[\w~+/-])*+=*+",
        hint="B",
        score=0.3,
        supporting="authorization|auth|bearer",
        confirm=lambda match: match.rlike(" .+[0-9A-Z]"),
    ),
    Recognizer(
        kind="secret",
        pattern=r"""(?<=[=:] ?["']?)[A-Za-z0-9][\w+/!@#$%^&*-]{7,}+""",
        hint="=:",
        score=0.3,
        supporting="password|passwd|pwd|secret|token|api.?key|bearer",
        confirm=lambda match: match.rlike("[0-9]"),
    ),
)


def _find_validated_matches(text: Column, recognizer: Recognizer) -> Column:
    """Return ``(start, end)`` for each validated match, computed from match and gap lengths."""

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, recognizer.pattern), 1, size(matches))
        end_offsets = prefix_sums(
            zip_with(gaps, matches, lambda a, b: length(a) + length(b))
        )
        return when(
            size(matches) > 0, array_compact(zip_with(matches, end_offsets, to_span))
        )

    def to_span(match: Column, end: Column) -> Column:
        return when(
            recognizer.confirm(match), named_struct(start=end - length(match), end=end)
        )

    return let(all_matches(text, recognizer.pattern), locate_matches)


def _score_matches(text: Column, recognizer: Recognizer, min_score: float) -> Column:
    """Return the scored spans for one recognizer, or null if its pattern has no matches."""

    def get_context_bounds(span: Column) -> Column:
        start = greatest(span["start"] - CONTEXT_BEFORE, lit(0))
        return named_struct(start=start, end=span["end"] + CONTEXT_AFTER)

    def score_span(span: Column, context: Column) -> Column:
        supported, contradicted = (
            context.rlike(rf"(?iu)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})").cast("int")
            for keywords in (recognizer.supporting, recognizer.contrary)
        )
        score = F.round(
            recognizer.score + CONTEXT_WEIGHT * (supported - contradicted), 2
        )
        score = greatest(least(score, lit(1.0)), lit(0.0))
        return named_struct(
            kind=lit(recognizer.kind), start=span["start"], end=span["end"], score=score
        )

    def score_spans(spans: Column) -> Column:
        contexts = substrings(text, transform(spans, get_context_bounds))
        return when(spans.isNotNull(), zip_with(spans, contexts, score_span))

    spans = let(_find_validated_matches(text, recognizer), score_spans)
    return (
        spans
        if recognizer.certain
        else F.filter(spans, lambda span: span["score"] >= min_score)
    )


def detect_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> Column:
    """Return the ``(kind, start, end, score)`` PII spans, ordered by recognizer and then start."""
    hints = sorted({recognizer.hint for recognizer in recognizers})

    def find_spans(bound_text: Column) -> Column:
        def run_recognizers(has_hint: Column) -> Column:
            span_arrays = (
                when(
                    has_hint[hints.index(recognizer.hint)],
                    _score_matches(bound_text, recognizer, min_score),
                )
                for recognizer in recognizers
            )
            return flatten(array_compact(array(*span_arrays)))

        return let(
            array(*(bound_text.rlike(f"[{hint}]") for hint in hints)), run_recognizers
        )

    return let(text, find_spans).cast(_SPANS_TYPE)


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with ``[KIND]``. Overlapping spans merge and take the first span's kind."""

    def to_boundaries(span: Column) -> Column:
        longest_first = span["start"] - span["end"]
        return array(
            named_struct(
                at=span["start"], change=lit(1), tie=longest_first, kind=span["kind"]
            ),
            named_struct(
                at=span["end"], change=lit(-1), tie=longest_first, kind=span["kind"]
            ),
        )

    def find_gaps(boundaries: Column) -> Column:
        def get_preceding_gap(depth: Column, i: Column) -> Column:
            boundary = get(boundaries, i)
            gap = named_struct(
                start=coalesce(get(boundaries, i - 1)["at"], lit(0)),
                end=coalesce(boundary["at"], length(text)),
                then=concat(lit("["), upper(boundary["kind"]), lit("]")),
            )
            return when(depth == 0, gap)

        overlap_depths = prefix_sums(concat(array(lit(0)), boundaries["change"]))
        return array_compact(transform(overlap_depths, get_preceding_gap))

    def join_with_placeholders(gaps: Column) -> Column:
        parts = zip_with(
            substrings(text, gaps), gaps["then"], lambda a, b: concat_ws("", a, b)
        )
        return array_join(parts, "")

    def redact(bound_spans: Column) -> Column:
        gaps = let(
            sort_array(flatten(transform(bound_spans, to_boundaries))), find_gaps
        )
        return when(size(bound_spans) > 0, let(gaps, join_with_placeholders)).otherwise(
            text
        )

    return let(spans, redact)


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add a ``spans`` column of the PII found in ``text``, replacing any existing one."""
    return docs.withColumn(
        "spans",
        optimizer_barrier(detect_pii_spans(col("text"), recognizers, min_score)),
    )


def redact_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Replace PII in the ``text`` column with placeholders."""
    spans = detect_pii_spans(col("text"), recognizers, min_score)
    return docs.withColumn("text", optimizer_barrier(redact_spans(col("text"), spans)))
