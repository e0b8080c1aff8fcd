"""Segment a web page into flat text blocks and extract features of each block and its context.

No classification happens here. Hints from tags and class names are treated as ordinary features
and are weighted against the text that the element actually contains.
"""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        |(script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1[^>]*>|\Z)
        |(?P<closes>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?
        |[!?/][^>]*>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")

_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section
    summary table td th tr ul""".split()
)
_CONTAINER_TAGS = frozenset("article aside div footer form header main nav".split())
_BARE_TAGS = _CONTAINER_TAGS | {"", "body"}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_CLOSED_BY_SIBLING = frozenset("dd dt li td th tr".split())
_IGNORED_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTROLS = frozenset("button input select".split())
# How strongly a tag or name indicates boilerplate. The decision tree learns how to use each score.
_TAG_BOILERPLATE_SCORES = dict.fromkeys("aside dialog footer menu nav".split(), 1.0) | {
    "form": 0.8
}
_WHOLE_NAME_CLAIM, _PARTIAL_NAME_CLAIM = 0.9, 0.3
# Tokens in class names, ids and roles: boilerplate indicators, main content indicators, generic
# tokens that occur with either, and qualifiers that make a name describe something else.
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies discussion footer masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo related replies reply responses share
    sidebar social sponsor sponsored subscribe widget""".split()
)
_CONTENT_NAMES = frozenset("article content entry main post story".split())
_GENERIC_NAMES = _CONTENT_NAMES | frozenset(
    """area bar block body bottom box container inner item left links list page panel right section
    site slot text top wrap wrapper""".split()
)
_QUALIFIERS = frozenset("category has no tag with".split())


class Block(NamedTuple):
    """A text block and its features. Shares count non-link words, weighted by ``1 - suspicion``."""

    text: str
    n_words: int
    link_density: float
    is_heading: bool
    # Whether the text is directly inside a container rather than a paragraph, list item, etc.
    is_bare: bool
    is_outside_containers: bool
    # Siblings are blocks with the same ``is_bare`` value in containers of the same kind.
    sibling_words: float
    sibling_link_density: float
    sibling_share: float
    # The maximum ``sibling_share`` of the blocks directly inside any ancestor container.
    enclosing_share: float
    # The share of the page with the same ``is_bare`` value as this block.
    likeness: float
    # 1 if the block's container directly contains a headline, -1 if only other containers do.
    container_headline: int
    # The highest boilerplate score of any enclosing element, from 0 to 1. ``suspicion`` is the
    # same, but discounts each score by the element's share of the page's headlines and words.
    furniture_claim: float
    suspicion: float
    controls_per_word: float
    # The share of the page in main content elements, and the fraction of that in the nearest one.
    all_columns_share: float
    column_share: float
    # 1 if the nearest main content element contains a headline, -1 if only another one does.
    column_headline: int


class _Element(NamedTuple):
    """An element's inherited state and the properties derived from its own tag and names."""

    tag: str = ""
    block_tag: str = ""
    is_link: bool = False
    is_unread: bool = False
    in_column: bool = False
    is_column: bool = False
    claim: float = 0.0
    names: frozenset[str] = frozenset()


@dataclass(eq=False, slots=True)
class _Box:
    """A container, boilerplate or main content element, with aggregate stats for its contents."""

    parent: "_Box | None" = None
    element: _Element = _Element()
    # Boxes share a kind if they and all their ancestor boxes have the same tags and names.
    kind: int = 0
    n_words: int = 0
    n_headlines: int = 0
    n_controls: int = 0
    trusted_words: float = 0.0
    claim: float = 0.0
    suspicion: float = 0.0
    column: "_Box | None" = None


class _Text(NamedTuple):
    text: str
    n_words: int
    n_linked: int
    tag: str
    box: _Box


def _boilerplate_score(name: list[str]) -> float:
    """Score a name as a full ("cookie-bar") or partial ("social-impact") boilerplate match."""
    if _BOILERPLATE_NAMES.isdisjoint(name) or name[0] in _QUALIFIERS:
        return 0.0
    is_full_match = set(name) - _GENERIC_NAMES <= _BOILERPLATE_NAMES
    return _WHOLE_NAME_CLAIM if is_full_match else _PARTIAL_NAME_CLAIM


@lru_cache(maxsize=1024)
def _make_child_element(parent: _Element, tag: str, attributes: str) -> _Element:
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    raw_names = (
        []
        if tag in ("html", "body")
        else [attrs.get(key, "") for key in ("class", "id", "role")]
    )
    names = [
        [*map(str.lower, _NAME_PART.findall(name))]
        for name in " ".join(raw_names).split()
    ]
    tokens = frozenset(token for name in names for token in name)
    is_main_content = tag in ("article", "main") or any(
        _GENERIC_NAMES.issuperset(name) and _CONTENT_NAMES.intersection(name)
        for name in names
    )
    is_page_header = (tag == "header" or "header" in tokens) and not (
        parent.in_column or tokens & _CONTENT_NAMES
    )
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    return _Element(
        tag=tag,
        block_tag=tag if tag in _BLOCK_TAGS else parent.block_tag,
        is_link=parent.is_link or (tag == "a" and "href" in attrs),
        is_unread=parent.is_unread or is_hidden or tag in _IGNORED_TAGS,
        in_column=parent.in_column or is_main_content,
        is_column=is_main_content,
        claim=max(
            _TAG_BOILERPLATE_SCORES.get(tag, 0.0),
            float(is_page_header),
            *map(_boilerplate_score, names),
        ),
        names=tokens,
    )


class _PageParser:
    """Collect a page's text blocks and boxes during parsing, tolerating missing end tags."""

    def __init__(self):
        self.texts, self.boxes = [], [_Box()]
        self._pieces, self._kinds = [], {}
        self._open = [(_Element(), self.boxes[0])]
        self._n_open = Counter()

    def add_text(self, raw: str) -> None:
        element, box = self._open[-1]
        if raw and not element.is_unread:
            decoded = unescape(
                _OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", raw)
            )
            self._pieces.append((decoded, element, box))

    def end_block(self) -> None:
        fragments, self._pieces = self._pieces, []
        if fragments and (
            words := "".join(fragment[0] for fragment in fragments).split()
        ):
            n_linked = sum(
                len(text.split()) for text, element, _ in fragments if element.is_link
            )
            _, dominant_element, box = max(
                fragments, key=lambda fragment: len(fragment[0].strip())
            )
            counts = (len(words), min(n_linked, len(words)))
            self.texts.append(
                _Text(" ".join(words), *counts, dominant_element.block_tag, box)
            )

    def open(self, tag: str, attributes: str) -> None:
        if tag in _CONTROLS and "hidden" not in attributes:
            self._open[-1][1].n_controls += 1
        if tag in _VOID_TAGS or (tag == "svg" and attributes.endswith("/")):
            return
        if tag in _BLOCK_TAGS:
            self.close("p")
        if tag == "a" or (
            tag in _CLOSED_BY_SIBLING and self._open[-1][0].block_tag == tag
        ):
            self.close(tag)
        parent, box = self._open[-1]
        element = _make_child_element(parent, tag, attributes)
        if tag in _CONTAINER_TAGS or element.claim or element.is_column:
            kind = self._kinds.setdefault(
                (box.kind, tag, element.names), len(self._kinds) + 1
            )
            box = _Box(box, element, kind)
            self.boxes.append(box)
        self._open.append((element, box))
        self._n_open[tag] += 1

    def close(self, tag: str) -> None:
        n_before = self._n_open.get(tag, 0)
        while n_before and self._n_open[tag] == n_before:
            self._n_open[self._open.pop()[0].tag] -= 1


def _propagate_box_stats(
    texts: list[_Text], root: _Box, descendants: list[_Box]
) -> None:
    """Aggregate box totals bottom-up and propagate inherited values top-down."""
    for text in texts:
        text.box.n_words += text.n_words - text.n_linked
        text.box.n_headlines += text.tag == "h1"
    for box in reversed(descendants):
        box.parent.n_words += box.n_words
        box.parent.n_headlines += box.n_headlines
    for box in descendants:
        headline_share = box.n_headlines / root.n_headlines if root.n_headlines else 1.0
        content_share = headline_share * box.n_words / max(root.n_words, 1)
        box.claim = max(box.parent.claim, box.element.claim)
        box.suspicion = max(
            box.parent.suspicion, box.element.claim * (1 - content_share)
        )
        box.column = box if box.element.is_column else box.parent.column
    for text in texts:
        text.box.trusted_words += (text.n_words - text.n_linked) * (
            1 - text.box.suspicion
        )
    for box in reversed(descendants):
        box.parent.trusted_words += box.trusted_words


def _build_blocks(texts: list[_Text], boxes: list[_Box]) -> list[Block]:
    root, *descendants = boxes
    _propagate_box_stats(texts, root, descendants)
    groups = [(text.box.kind, text.tag in _BARE_TAGS) for text in texts]
    n_words = Counter()
    n_linked = Counter()
    weighted_words = Counter()
    for text, group in zip(texts, groups):
        n_words[group] += text.n_words
        n_linked[group] += text.n_linked
        weighted_words[group] += (text.n_words - text.n_linked) * (
            1 - text.box.suspicion
        )
    max_group_words = max([*weighted_words.values(), 1])
    total_words = max(root.trusted_words, 1)
    direct_max, ancestor_max = Counter(), Counter()
    for text, group in zip(texts, groups):
        direct_max[text.box] = max(direct_max[text.box], weighted_words[group])
    for box in descendants:
        ancestor_max[box] = max(ancestor_max[box.parent], direct_max[box.parent])
    bare_share = (
        sum(n for (_, is_bare), n in weighted_words.items() if is_bare) / total_words
    )
    content_boxes = [box for box in descendants if box.column and not box.parent.column]
    content_words = sum(box.trusted_words for box in content_boxes)
    headline_boxes = {
        text.box for text in texts if text.tag == "h1" and text.box.suspicion < 0.5
    }
    has_content_headline = any(box.n_headlines for box in content_boxes)
    return [
        Block(
            text=text,
            n_words=word_count,
            link_density=link_word_count / word_count,
            is_heading=tag in _HEADINGS,
            is_bare=group[1],
            is_outside_containers=box is root,
            sibling_words=weighted_words[group],
            sibling_link_density=n_linked[group] / n_words[group],
            sibling_share=weighted_words[group] / max_group_words,
            enclosing_share=ancestor_max[box] / max_group_words,
            likeness=bare_share if group[1] else 1 - bare_share,
            container_headline=1 if box in headline_boxes else -bool(headline_boxes),
            furniture_claim=box.claim,
            suspicion=box.suspicion,
            controls_per_word=box.n_controls / max(box.n_words, 1),
            column_share=(
                box.column.trusted_words / (content_words or 1) if box.column else 0.0
            ),
            all_columns_share=content_words / total_words,
            column_headline=(
                1 if box.column and box.column.n_headlines else -has_content_headline
            ),
        )
        for (text, word_count, link_word_count, tag, box), group in zip(texts, groups)
    ]


def text_blocks(html: str) -> list[Block]:
    """Split visible text at block-level tags, decoding entities and collapsing whitespace."""
    parser, offset = _PageParser(), 0
    for markup in _MARKUP.finditer(html):
        parser.add_text(html[offset : markup.start()])
        offset = markup.end()
        if tag := (markup["tag"] or "").lower():
            if tag in _BLOCK_TAGS:
                parser.end_block()
            if markup["closes"]:
                parser.close(tag)
            else:
                parser.open(tag, markup["attributes"])
    parser.add_text(html[offset:])
    parser.end_block()
    return _build_blocks(parser.texts, parser.boxes)
