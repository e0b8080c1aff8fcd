"""Detect licences by sentence matching (German, Manabe and Inoue, 2010).

Each text is normalised, and the words after every possible sentence boundary are compared with the
known sentences. The longest prefix match determines the sentence ID, so line wrapping and trailing
words do not matter. The sequence of IDs is then matched against ordered rules. A text that only
mentions a licence contains none of its sentences and does not match. Detection runs per row,
entirely in Spark expressions.
"""

import re
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    concat,
    element_at,
    exists,
    flatten,
    get,
    lit,
    lower,
    ltrim,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    transform,
    translate,
    when,
    zeroifnull,
)

from rosterspark.functions.lists import elements, named_struct
from rosterspark.llm.expressions import all_matches, optimizer_barrier, let
from rosterspark.llm.license_rules import CATEGORIES, RULES, SENTENCES, Rule

# Maximum number of unmatched words, such as a name, allowed between the sentences of a rule.
MAX_GAP = 25

_SPDX_TAG = "spdx-license-identifier:"

# Applied in order to lower-case text. They reduce it to words, separated by a newline at possible
# sentence boundaries and a space elsewhere. The patterns behave the same in Java and Python.
WORD_RULES = (
    (r"[.!?;:,]\s|\s[-–—]\s|[()]", "\n"),
    (r"[^a-z0-9à-öø-ÿ \n]+", " "),
    ("licenc", "licens"),
    ("gplv?(?=[0-9])", "gpl "),
    (r"(?<!\S)(?:(?:the|an?|version|v)(?!\S)|v(?=[0-9]))", ""),
    ("  +", " "),
    (r" ?\n\s*", "\n"),
    (r"(?<=[0-9]) 0(?!\S)", ""),
    (r" (?=all\srights\sreserved)", "\n"),
)
_NOTICE_PATTERN = (
    "(?:(?:[a-z0-9]+ ){1,5}?(?:is|are) )??(?:dual )?"
    "(?:licensed|released|distributed|published|available) under(?: terms of)? "
)
# Applied in order to each candidate sentence to give all notices the same prefix.
SENTENCE_RULES = (
    (f"^(?:{_NOTICE_PATTERN}|license )", "licensed under "),
    (" licenses?(?![^ ])", ""),
)

_OPERATOR_PATTERN = "<(?:or|and|with)>"


def normalise_wording(
    wording: str, rules: Sequence[tuple[str, str]] = SENTENCE_RULES
) -> str:
    """Normalise a known sentence to the form it takes in a normalised text."""
    wording = wording.lower()
    for pattern, replacement in (*WORD_RULES, (r"\n", " "), ("^ | $", ""), *rules):
        wording = re.sub(pattern, replacement, wording)
    return wording


def _apply_rewrite_rules(text: Column, rules: Sequence[tuple[str, str]]) -> Column:
    for pattern, replacement in rules:
        text = regexp_replace(text, pattern, replacement)
    return text


def _normalise_text(lowered: Column) -> Column:
    """Normalise lower-case text, expanding each SPDX operator and operand into a sentence."""
    operand_pattern = rf"(?:{_SPDX_TAG}|\G(?!\A)[ )]+(or|and|with)\b)[ \t(]*([\w.+-]+)"
    expanded = regexp_replace(
        lowered, operand_pattern, "\nspdx $1\nlicensed under $2\n"
    )
    words = _apply_rewrite_rules(
        when(lowered.contains(_SPDX_TAG), expanded).otherwise(lowered), WORD_RULES
    )
    return concat(lit("\n"), ltrim(words))


def _prefilter_keywords(wordings: Collection[str]) -> list[str]:
    """Return a few keywords such that any lower-case text containing a wording has at least one."""
    keywords = ["under", "licen"]
    for wording in wordings:
        if not any(keyword in wording for keyword in keywords):
            keywords.append(max(wording.split(), key=len))
    return keywords


def _sentence_start_pattern(wordings: Collection[str]) -> str:
    """Build a regex that matches the newline before each candidate sentence.

    Its lookahead captures enough words to cover the longest wording.
    """
    prefixes = sorted({" ".join(wording.split()[:2]) for wording in wordings})
    prefix_pattern = "|".join([*prefixes, _NOTICE_PATTERN, "license "]).replace(
        " ", r"\s"
    )
    max_words = max(len(wording.split()) for wording in wordings)
    return rf"\n(?<!\snot\n)(?=((?:{prefix_pattern})\S*+(?:\s\S++){{0,{max_words}}}+))"


def _array_literal(values: Sequence[str]) -> Column:
    """Build a large array by splitting one literal, much faster than passing a list from Python."""
    return split(lit("|".join(values)), r"\|")


def sentence_sequence(
    text: Column, sentences: Mapping[str, Sequence[str]] = SENTENCES
) -> Column:
    """Encode a text's known sentences as ``<id><id> <id>``. Spaces mark gaps over ``MAX_GAP``."""
    pairs = [
        (wording, name) for name, wordings in sentences.items() for wording in wordings
    ]
    base_wordings = [normalise_wording(wording, rules=()) for wording, _ in pairs]
    lookup = {f"{normalise_wording(wording)} ": name for wording, name in pairs}
    longest_first = sorted(lookup, key=len, reverse=True)
    wordings = _array_literal(longest_first)
    names = _array_literal([lookup[w] for w in longest_first])

    def count_words(words: Column) -> Column:
        return regexp_count(words, lit(r"\S+"))

    def match_sentence(candidate: Column, index: Column) -> Column:
        def find_longest_prefix(words: Column) -> Column:
            return get(F.filter(wordings, lambda wording: words.startswith(wording)), 0)

        words = _apply_rewrite_rules(translate(candidate, "\n", " "), SENTENCE_RULES)
        return named_struct(
            at=index, wording=let(concat(words, lit(" ")), find_longest_prefix)
        )

    def encode_matches(matches: Column, segments: Column) -> Column:
        def to_token(match: Column, i: Column) -> Column:
            prev = get(matches, i - 1)
            span = array_join(
                F.slice(segments, prev["at"] + 2, match["at"] - prev["at"]), " "
            )
            gap = zeroifnull(count_words(span) - count_words(prev["wording"]))
            name = element_at(
                names, array_position(wordings, match["wording"]).cast("int")
            )
            return concat(when(gap > MAX_GAP, " <").otherwise("<"), name, lit(">"))

        # Collapse consecutive duplicates: a notice matches at every possible start of its subject.
        return regexp_replace(
            array_join(transform(matches, to_token), ""), r"(<[^>]+>)\1++", "$1"
        )

    def scan(words: Column) -> Column:
        pattern = _sentence_start_pattern(base_wordings)
        candidates = transform(
            regexp_extract_all(words, lit(pattern), 1), match_sentence
        )
        matches = F.filter(
            candidates, lambda candidate: candidate["wording"].isNotNull()
        )
        scan_result = named_struct(known=matches, pieces=split(words, pattern))
        return let(
            scan_result,
            lambda result: encode_matches(result["known"], result["pieces"]),
        )

    def prefilter_and_scan(lowered: Column) -> Column:
        has_keyword = exists(
            lit(_prefilter_keywords(base_wordings)), lambda kw: lowered.contains(kw)
        )
        return when(has_keyword, let(_normalise_text(lowered), scan)).otherwise("")

    return let(lower(text), prefilter_and_scan)


def rule_pattern(rule: Rule) -> str:
    """Convert a rule to a regular expression over sentence ID sequences."""

    def to_pattern(name: str) -> str:
        gap = " ?" * name.startswith("...")
        optional = "?" * name.endswith("?")
        return f"(?:{gap}<{re.escape(name.removeprefix('...').removesuffix('?'))}>){optional}"

    return "".join(map(to_pattern, rule.sentences.split()))


def _verdict(sequence: Column, rules: Sequence[Rule]) -> Column:
    """Return a struct of all matched ``licenses``, the effective ``license`` and ``category``."""
    any_rule = "|".join(map(rule_pattern, rules))

    def classify(match: Column) -> Column:
        rule_index = coalesce(
            *(when(match.rlike(f"^{rule_pattern(r)}$"), i) for i, r in enumerate(rules))
        )
        category = _array_literal([rule.category for rule in rules])[rule_index]
        return named_struct(
            rank=array_position(lit(list(CATEGORIES)), category),
            license=_array_literal([rule.license for rule in rules])[rule_index],
            category=category,
        )

    def parse_grant(grant: Column) -> Column:
        is_choice = grant.contains("<or>") & ~grant.contains("<and>")
        return named_struct(
            is_choice=is_choice, found=transform(all_matches(grant, any_rule), classify)
        )

    def get_effective_license(grant: Column) -> Column:
        matches = grant["found"]
        return when(grant["is_choice"], array_max(matches)).otherwise(
            array_min(matches)
        )

    def summarise_grants(grants: Column) -> Column:
        strictest = array_min(transform(grants, get_effective_license))
        matches = sort_array(array_distinct(flatten(grants["found"])))
        return named_struct(
            license=strictest["license"],
            category=strictest["category"],
            licenses=matches["license"],
        )

    grant_pattern = f"(?:{any_rule})(?:(?:{_OPERATOR_PATTERN})++(?:{any_rule}))*+"
    grants = when(
        sequence != "", transform(all_matches(sequence, grant_pattern), parse_grant)
    )
    return let(elements(grants), summarise_grants)


def scan_licenses(
    docs: DataFrame,
    sentences: Mapping[str, Sequence[str]] = SENTENCES,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Add the ``licenses`` detected anywhere in each ``text``, most restrictive first.

    ``license`` and ``category`` describe the most restrictive licence a user must comply with. For
    an SPDX expression with ``OR`` and no ``AND``, only the least restrictive option counts.
    ``sentences`` holds the IDs of the matched sentences.

    Null or empty texts get no licences and a null ``license`` and ``category``. Runtime is linear
    in text length. Rows are processed independently, so duplicates get the same result and empty
    input gives empty output. Existing columns with any of the four output names are overwritten;
    all others pass through unchanged, including nulls.
    """
    scanned = docs.withColumn(
        "sentences", optimizer_barrier(sentence_sequence(col("text"), sentences))
    )
    classified = scanned.withColumn(
        "licenses", optimizer_barrier(_verdict(col("sentences"), rules))
    )
    return classified.withColumns(
        {n: col("licenses")[n] for n in ("licenses", "license", "category")}
    )
