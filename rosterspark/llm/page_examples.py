"""Generate synthetic web pages with labelled main content, for training.

Each page is assembled from the labelled templates below and filled with text of random length. Tags
and attributes are semantic on some pages, generic on some and misleading on others, which forces a
decision tree to use word counts and link densities as well.
"""

import math
import random
import re

# Every main content block starts with this marker.
CONTENT_MARK = "¶"

# Minimum and maximum word count for each placeholder, such as $line.
_LENGTH_RANGES = {
    "label": (1, 3),
    "line": (3, 14),
    "text": (10, 50),
    "long": (25, 200),
    "any": (1, 200),
}

# Article templates. Entries are repeated to set their sampling weights.
_HEADLINES = (
    *["<h1>¶$line</h1>"] * 5,
    *["<h1>¶$label</h1>", ""] * 2,
    "<h2>¶$line</h2>",
    "<h1><a href=x>¶$line</a></h1>",
)
_PASSAGES = (
    *["<p>¶$any</p>", "<p>¶$long</p>"] * 6,
    "<p>¶$label</p>",
    "<p>¶$any<br>¶$any</p>",
    "<p>¶$line <a href=x>$label</a> $any</p>",
    "<h2>¶$label</h2><p>¶$long</p>",
    "<section><h2>¶$line</h2><p>¶$text</p><p>¶$any</p></section>",
    "<ul><li>¶$label<li>¶$line<li>¶$line <a href=x>$label</a></ul>",
    "<blockquote>¶$text</blockquote>",
    "<table><tr><th>¶$label<th>¶$label<tr><td>¶$line<td>¶$label</table>",
)
# Articles so short that only the headline distinguishes them from the surrounding boilerplate.
_SHORT_ARTICLES = ("<h1>¶$line</h1><p>¶$line</p>", "<h1>¶$label</h1><p>¶$any</p>")
# Passages that are main content despite having their own container or a misleading id or class.
_BOXED_PASSAGES = (
    "<div class=callout><p>¶$text</p></div>",
    "<div><h3>¶$label</h3><p>¶$text</p><p>¶$any</p></div>",
    "<div class=quote>¶$long</div>",
)
_MISLEADING_MARKUP_PASSAGES = (
    "<section id=market-share><h2>¶$label</h2><p>¶$long</p><p>¶$any</p></section>",
    "<section id=related-work><h2>¶$line</h2><p>¶$text</p></section>",
    "<section class=tasting-menu><p>¶$line $any</p></section>",
)

# Each boilerplate type is a pair of (semantic start tags, content templates).
_MENU = (
    (
        "nav",
        "div class=menu",
        "div role=navigation",
        "div class=related",
        "div id=nav-primary",
    ),
    (
        "<ul>" + "<li><a href=x>$label</a>" * 5 + "</ul>",
        "<ul><li><a href=x>$label</a><li>$label<li><a href=x>$label</a></ul>",
        "<h3>$label</h3><ul><li><a href=x>$text</a><li><a href=x>$line</a></ul>",
        "<a href=x>$label</a> | <a href=x>$label</a> | <a href=x>$line</a>",
        "<p><a href=x>$label</a><p>$label<p>$label<p><a href=x>$label</a></p>",
        "<p><a href=x>$line</a></p>",
        "$label",
    ),
)
_ADVERT = (
    (
        "div class=ad",
        "div class=promo",
        "aside",
        "div id=ad-slot",
        "div class=ad-leaderboard",
    ),
    (
        "$label",
        "$label",
        "$line",
        "$line",
        "<p>$label</p>",
        "$line <a href=x>$label</a>",
    ),
)
_FORM = (
    ("form", "div class=newsletter"),
    ("<p>$line</p><input><button>$label</button>", "<label>$label</label><input>"),
)
_HEADER = (
    ("header", "div id=header", "div class=masthead"),
    ("<h1>$label</h1><p>$line</p>", "<a href=x>$label</a>", "<p>$line</p>", "$line"),
)
_NOTICE = (
    (
        "footer",
        "div class=cookie-notice",
        "dialog",
        "div class=site-footer",
        "div id=gdpr-banner",
    ),
    (
        "$line",
        "$text",
        "<p>$text</p><p><a href=x>$label</a></p>",
        "$text<button>$label</button>",
    ),
)
_SIDEBAR = (
    ("aside", "div class=sidebar", "div class=widget", "form", "header"),
    ("<h3>$label</h3><p>$text</p>", "<p>$text</p>", "<p>$line</p><p>$line</p>"),
)
_COMMENTS = (
    (
        "section id=comments",
        "div class=comment-list",
        "div class=replies",
        "div id=user-comments",
    ),
    (
        "<div class=c><b>$label</b><p>$text</p></div>",
        "<h2>$label</h2>" + "<article><p>$text</p></article>" * 2,
        "<div class=c><a href=x>$label</a><p>$line</p><a href=x>$label</a></div>" * 3,
    ),
)
_LOGIN = "<form><h1>$label</h1><p>$line</p><input><input><button></button></form>"
_INLINE_BOILERPLATE = (_MENU, _ADVERT, _ADVERT, _FORM)
_PAGE_BOILERPLATE = (
    _MENU,
    _MENU,
    _ADVERT,
    _FORM,
    _HEADER,
    _NOTICE,
    _NOTICE,
    _SIDEBAR,
    _COMMENTS,
)
# Prose distinguishable from main content only by semantic markup, either its own or the article's.
_LONG_BOILERPLATE = (
    "$long",
    "<p>$long</p>" * 3,
    "<h1>$label</h1><p>$long</p><p>$any</p>",
)

# Boilerplate marked up as main content, and whole-page wrappers marked up as boilerplate.
_DECOYS = (
    "<article>$line</article>",
    "<article><p>$line</p></article>",
    "<article><h3>$line</h3></article>",
    "<article><h2><a href=x>$line</a></h2><p>$line</p></article>" * 2,
    "<a class=main-content href=x>$label</a>",
    "<div class=content>$line</div>",
    "<span class=skip>$label</span><br>",
    "<article><p>$line $line</p></article>",
    "<section><article><p>$text</p></article></section>",
)
_WRAPPERS = (
    "form",
    "form",
    "div class=sidebar-layout",
    "div class=modal",
    "div id=comments-open",
)

_STYLES = (
    *["whole"] * 6,
    *["in parts"] * 2,
    "in halves",
    "without paragraphs",
    "nested",
    "loose",
)
_CONTENT_CONTAINERS = ("article", "article", "main", "div class=post", "div id=content")
_PLAIN_TAGS = (
    "div",
    "div",
    "div class=wide",
    "div class=row",
    "div id=cell",
    "div class=grey",
)
_SIDE_TAGS = ("div", *(f"div class={letter}" for letter in "abcdefg"))


def _wrap_in_tag(start_tag: str, inner_html: str) -> str:
    return f"<{start_tag}>{inner_html}</{start_tag.split()[0]}>"


def _generate_boilerplate(
    rng: random.Random, boilerplate_types: tuple, semantic_prob: float
) -> str:
    """Generate a boilerplate element, using semantic markup with probability ``semantic_prob``."""
    start_tags, templates = rng.choice(boilerplate_types)
    if rng.random() >= semantic_prob:
        inner_html = rng.choice(templates)
        skip_wrapper = inner_html.startswith("<ul>") and rng.random() < 0.3
        return (
            inner_html
            if skip_wrapper
            else _wrap_in_tag(rng.choice(_SIDE_TAGS), inner_html)
        )
    if rng.random() < 0.15:
        return _wrap_in_tag(rng.choice(start_tags[:2]), rng.choice(_LONG_BOILERPLATE))
    return _wrap_in_tag(rng.choice(start_tags), rng.choice(templates))


def _generate_article(
    rng: random.Random, has_content_tag: bool, semantic_prob: float, allow_short: bool
) -> str:
    passages = rng.choices(_PASSAGES, k=rng.choice((0, 1, 2, 4, 8)))
    required_text = (
        rng.choice(("$label", "$line", "$any")) if allow_short else "$long $long"
    )
    passages.append(f"<p>¶{required_text}</p>")
    for templates, probability in (
        (_BOXED_PASSAGES, 0.2 * has_content_tag),
        (_MISLEADING_MARKUP_PASSAGES, 0.15),
    ):
        if rng.random() < probability:
            passages.append(rng.choice(templates))
    boilerplate = [
        _generate_boilerplate(rng, _INLINE_BOILERPLATE, semantic_prob / 2)
        for _ in range(rng.choice((0, 0, 1, 4)))
    ]
    headline = rng.choice(_HEADLINES)
    container_tag = rng.choice(_PLAIN_TAGS)

    style = rng.choice(_STYLES)
    if style == "in halves" and not has_content_tag:
        section_tags = rng.sample(_PLAIN_TAGS[2:], 2)
        return "".join(
            _wrap_in_tag(tag, "<p>¶$text $text</p>" * rng.randint(1, 2))
            for tag in section_tags
        )
    if style == "in parts":
        passages = [_wrap_in_tag(container_tag, passage) for passage in passages]
    elif style == "without paragraphs":
        passages = [re.sub(r"(</?)p>", r"\1div>", passage) for passage in passages]
        headline = rng.choice((headline, headline.replace("h1>", "div>")))
    if rng.random() < 0.1:
        passages[0] = passages[0].join(
            _generate_boilerplate(rng, (_MENU,), semantic_prob) for _ in range(2)
        )
    body = "".join(rng.sample(passages + boilerplate, len(passages + boilerplate)))
    if style == "nested":
        headline = _wrap_in_tag("div class=title", headline)
        body = _wrap_in_tag("div class=copy", body)
    if has_content_tag:
        return _wrap_in_tag(rng.choice(_CONTENT_CONTAINERS), headline + body)
    if style == "loose":
        return rng.choice(_MENU[1]) + headline + body + rng.choice(_MENU[1])
    return (
        headline + body
        if style == "in parts"
        else _wrap_in_tag(container_tag, headline + body)
    )


def _generate_page(rng: random.Random) -> str:
    if rng.random() < 0.04:
        parts = [
            _generate_boilerplate(rng, (_MENU, _ADVERT, _NOTICE), 1)
            for _ in range(rng.randint(0, 3))
        ]
        return re.sub("<h1>.*?</h1>", "", "".join(parts)) + rng.choice((_LOGIN, "", ""))
    semantic_prob = rng.choice((1, 1, 0.7, 0, 0))
    has_content_tag = rng.random() < 0.5
    has_decoy = rng.random() < 0.2
    is_wrapped = rng.random() < 0.15
    parts = [
        _generate_boilerplate(rng, _PAGE_BOILERPLATE, semantic_prob)
        for _ in range(rng.randint(0, 5))
    ]
    if has_decoy:
        parts.insert(rng.randint(0, len(parts)), rng.choice(_DECOYS))
    allow_short = not has_decoy and (
        semantic_prob == 1 or has_content_tag and rng.random() < 0.3
    )
    article = _generate_article(rng, has_content_tag, semantic_prob, allow_short)
    if not has_content_tag and rng.random() < 0.2:
        article = _wrap_in_tag(rng.choice(_PLAIN_TAGS), rng.choice(_SHORT_ARTICLES))
    parts.insert(rng.randint(0, len(parts)), article)
    return (
        _wrap_in_tag(rng.choice(_WRAPPERS), "".join(parts))
        if is_wrapped
        else "".join(parts)
    )


def example_page(seed: int) -> str:
    """Generate a labelled page, deterministically for a given seed."""
    rng = random.Random(seed)

    def fill_placeholder(placeholder: re.Match) -> str:
        min_words, max_words = _LENGTH_RANGES[placeholder[1]]
        return "w " * int(
            math.exp(rng.uniform(math.log(min_words), math.log(max_words + 1)))
        )

    return re.sub(r"\$(\w+)", fill_placeholder, _generate_page(rng))
