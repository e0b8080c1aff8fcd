"""The pages here are synthetic, and none is in the decision tree's training set."""

import html
import random
import re

import pytest
from pyspark.sql.functions import col, expr, lit

from rosterspark.llm import queries
from rosterspark.llm.decision_tree import tree_to_sql, fit_tree
from rosterspark.llm.html_blocks import text_blocks
from rosterspark.llm.html_text import extract_main_text, fit_block_tree, labelled_pages
from rosterspark.llm.tables import read_table
from tests.llm.support import generate_text, table

BOILERPLATE_TEMPLATES = [
    "<header><p>{}</p></header>",
    "<nav><a href='/'>{}</a></nav>",
    "<footer>{}</footer>",
    "<aside><p>{}</aside>",
    "<div class='sideBox sidebar'><p>{}</p></div>",
    "<div id=cookieBanner>{}<button>OK</button></div>",
    "<div class='ad'>{}</div>",
    "<form><label>{}</label><input name=q></form>",
    "<section class='comments'><div><p>{}</p></div></section>",
    "<ul><li><a href='/a'>{}</a><li><a href='/b'>more</a></ul>",
    "<script>if (a < b) write('<p>{}</p>')</script>",
    "<div class='x7'>{}</div>",
    "<div><div><b>reader</b><p>{}</p></div></div>",
    "<!-- <p>{}</p> -->",
]
LONG_TEXT = generate_text(random.Random(17), 30)
CONTENT_TEMPLATES = [
    "<article>{}</article>",
    "<main>{}</main>",
    "<div class='entry-content'>{}</div>",
    "<div>{}</div>",
]


@pytest.fixture(scope="module")
def extract(spark):
    tree = fit_block_tree(labelled_pages(spark))

    def extract_texts(pages: list) -> list[str]:
        pages_df = table(
            spark, "pages", [(None, None, page) for page in pages]
        ).withColumn("text", lit(1))
        return [row.text for row in extract_main_text(pages_df, tree).collect()]

    return extract_texts


@pytest.mark.parametrize("column", CONTENT_TEMPLATES)
def test_extracts_articles_from_held_out_layouts(extract, column):
    rng, pages, articles = random.Random(15), [], []

    def generate_boilerplate() -> str:
        return "".join(
            template.format(generate_text(rng, rng.randint(1, 40)))
            for template in rng.sample(BOILERPLATE_TEMPLATES, 4)
        )

    for _ in range(100):
        sizes = [5, 120, *(rng.choice([1, 3, 12, 60]) for _ in range(5))]
        title, *paragraphs = (generate_text(rng, size) for size in sizes)
        body = f"<h1>{title}</h1>" + "".join(
            f"<p>{text}" + rng.choice(["</p>", ""]) for text in paragraphs
        )
        head = "<html><head><title>Site</title></head><body>"
        pages.append(
            head + generate_boilerplate() + column.format(body) + generate_boilerplate()
        )
        articles.append("\n".join([title, *paragraphs]))
    assert (
        sum(actual == expected for actual, expected in zip(extract(pages), articles))
        >= 98
    )


@pytest.mark.parametrize(
    "part",
    [
        "<div>{}</div>",
        "<div class=text>{}</div>",
        "<div class=a><div id=b>{}</div></div>",
    ],
)
def test_extracts_full_article_split_across_similar_containers(extract, part):
    rng, pages, articles = random.Random(23), [], []
    for _ in range(100):
        sizes = [60, *rng.choices([2, 12, 60, 300], k=rng.randint(1, 12))]
        paragraphs = [
            generate_text(rng, size) for size in rng.sample(sizes, len(sizes))
        ]
        fragments = [part.format(f"<p>{text}</p>") for text in paragraphs]
        for template in rng.sample(BOILERPLATE_TEMPLATES, 4):
            fragments.insert(
                rng.randint(0, len(fragments)), template.format(generate_text(rng, 10))
            )
        pages.append("".join(fragments))
        articles.append("\n".join(paragraphs))
    assert (
        sum(actual == expected for actual, expected in zip(extract(pages), articles))
        == 100
    )


def test_keeps_sections_of_similar_length_regardless_of_container(extract):
    pages = [
        f"<div class=top><p>{LONG_TEXT}<p>{LONG_TEXT}</div><div class=rest><p>{LONG_TEXT} {LONG_TEXT} {LONG_TEXT}</div>",
        "<div><p>part one</p></div><div><p>and part two</p></div>",
    ]
    assert extract(pages) == [
        f"{LONG_TEXT}\n{LONG_TEXT}\n{LONG_TEXT} {LONG_TEXT} {LONG_TEXT}",
        "part one\nand part two",
    ]


def extract_article_text(page: str) -> str:
    """Return the text of a sample page's ``<article>`` element."""
    blocks = re.split(
        "</?p>|</?h1>|<br>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    )
    texts = (
        " ".join(html.unescape(re.sub("<.*?>", "", block)).split()) for block in blocks
    )
    return "\n".join(filter(None, texts))


def without_hints(page: str) -> str:
    return re.sub(r"<(/?)(?:article|nav|footer|div)\b[^>]*>", r"<\1div>", page)


def make_misleading_pages(n_words: int) -> list[tuple[str, str]]:
    """Return ``(html, expected_text)`` pairs whose markup misidentifies the main content."""
    rng = random.Random(n_words)
    first, second, third, comment = (
        generate_text(rng, n) for n in (n_words, n_words, n_words, 18)
    )
    body = f"<h1>High tide</h1><p>{first}</p><p>{second}</p>"
    text = f"High tide\n{first}\n{second}"
    section = f"<section id=social-impact><h2>Effects</h2><p>{third}</p></section>"
    reply = f"<article><p>{comment}</p></article>"
    return [
        (f"<main>{body}</main><article>Read our other story</article>", text),
        (f"<article><p>Read our other story</p></article><main>{body}</main>", text),
        (f"<div class=post>{body}</div><section id=discussion>{reply}</section>", text),
        (f"<div class=post>{body}</div><section id=voices>{reply}</section>", text),
        (
            f"<a class=skip-to-content href=#s>Skip to content</a><div>{body}</div>",
            text,
        ),
        (f"<a class=skip-to-content>Skip to content</a><div>{body}</div>", text),
        (f"<article>{body}{section}</article>", f"{text}\nEffects\n{third}"),
        (
            f"<main><div class=k1>Advertisement</div>{body}<div class=k2>Log in</div></main>",
            text,
        ),
        (f"<form>{body}</form>", text),
    ]


@pytest.mark.parametrize("n_words", [20, 45, 150])
def test_extracts_exact_article_despite_misleading_markup(extract, n_words):
    pages, texts = zip(*make_misleading_pages(n_words))
    assert extract(pages) == list(texts)


def test_extracts_form_wrapped_article_of_any_length(extract):
    texts = [generate_text(random.Random(n), n) for n in (4, 9, 10, 38, 39, 40, 400)]
    assert extract([f"<form><h1>Tides</h1><p>{text}</p></form>" for text in texts]) == [
        f"Tides\n{text}" for text in texts
    ]


def test_extracts_sample_pages_without_semantic_tags_or_attributes(
    spark, extract, large_dir
):
    pages = [row.html for row in read_table(spark, large_dir, "pages").collect()]
    actual = extract(list(map(without_hints, pages)))
    assert sum(
        text == extract_article_text(page) for text, page in zip(actual, pages)
    ) >= 0.97 * len(pages)


def test_page_texts_query_matches_sample_article_elements(spark, large_dir):
    expected = {
        row.page_id: extract_article_text(row.html)
        for row in read_table(spark, large_dir, "pages").collect()
    }
    actual = queries.page_texts(spark, large_dir).collect()
    assert (
        [row.page_id for row in actual if row.text != expected.pop(row.page_id)]
        == []
        == list(expected)
    )
    assert all(row.n_chars == len(row.text) for row in actual)


def test_handles_html_entities_whitespace_and_edge_cases(extract):
    cases = {
        "<article><p> a&amp;b &lt;p&gt;\n\t&#233;&#x1F600;&nbsp;&amp </p><p> </p></article>": (
            "a&b <p> é😀 &"
        ),
        "<ARTICLE><P>un<B>bro</B>ken <a title='a>b' href=x>link</a> here<br>next": (
            "unbroken link here\nnext"
        ),
        "<article><p>1 < 2 <span hidden>no</span>yes<style>p{}</style></div></i><p>cut <a hre": (
            "1 < 2 yes\ncut"
        ),
        "<article>" + "<p>word" * 30_000: "\n".join(["word"] * 30_000),
        f"<a href=/>Shop</a><p>Basket is empty<p><a href=/>Pay</a><p>{LONG_TEXT}<p>Short.<p>{LONG_TEXT}": (
            f"{LONG_TEXT}\nShort.\n{LONG_TEXT}"
        ),
        "<nav>only a menu</nav>": "",
        "": "",
        None: "",
    }
    assert extract([*cases, *cases]) == [*cases.values()] * 2


def test_article_wrapper_is_not_boilerplate_regardless_of_name(extract):
    body = f"<h1>Tides</h1><p>{LONG_TEXT}<p>{LONG_TEXT}</p>"
    advert = "<div class=ad>Buy a boat today</div>"
    comment = f"<div class=comment><p>{LONG_TEXT}</div>"
    wrapped = [
        f"<form id=page><nav>Start</nav><div id=content>{body}</div>{advert}{comment}</form>",
        f"<form><div class=sidebar-layout>{advert}<div>{body}</div><form>Search here",
        f"<article class='post comments-open'>{body}{advert}{comment}</article>",
        f"<article>{body}</article><section id=comments><h1>Replies</h1>{f'<p>{LONG_TEXT}' * 5}",
        f"<div class=modal><h1>Join us</h1><p>{LONG_TEXT}</div><div>{body}</div>",
    ]
    fields = "<input name=user><input type=password><button>Go</button>"
    login = f"<form><h1>Log in</h1><p>Enter your name and your password to go on.{fields}</form>"
    assert extract([*wrapped, login]) == [f"Tides\n{LONG_TEXT}\n{LONG_TEXT}"] * len(
        wrapped
    ) + [""]


@pytest.mark.parametrize(
    "piece", ["<a ", "<!--", "<div>", "</x>", "<script>", "<p a='", "&#9"]
)
def test_malformed_markup_is_parsed_in_linear_time(piece):
    assert len(text_blocks("start" + piece * 50_000 + "9" * 5_000)) <= 2


def test_decision_tree_learns_two_feature_rule(spark):
    grid = spark.range(400).selectExpr("double(id % 20) AS a", "double(id DIV 20) AS b")
    train_df = grid.withColumn("label", expr("a > 4 AND b <= 12"))
    prediction = expr(
        tree_to_sql(fit_tree(train_df, "label"), {name: name for name in grid.columns})
    )
    assert train_df.filter(prediction != col("label")).isEmpty()
