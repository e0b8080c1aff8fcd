"""Tests for report rendering. The markup in user-entered values is synthetic."""

import html
from dataclasses import replace
from datetime import date
from html.parser import HTMLParser

import pytest

from rosterspark.model import Role
from rosterspark.operators import rendering
from rosterspark.plans import archive
from tests.support import to_multiset, document, get_physical_plan, table

UNSAFE_TEXT = "<b>&amp;\"' 50% {title} %s \\ 😀"


def make_archive_df(spark, **overrides):
    row = {
        "doc_id": 1,
        "team_id": "team",
        "period": date(2026, 5, 1),
        **document(**overrides),
    }
    return table(spark, "schedule_archive", [row])


def extract_visible_text(markup: str) -> str:
    text_nodes, parser = [], HTMLParser()
    parser.handle_data = text_nodes.append
    parser.feed(markup.rpartition("</head>")[2])
    parser.close()
    return "".join(text_nodes)


@pytest.mark.parametrize(
    "query", [archive.service_cards, archive.note_blocks, archive.monthly_reports]
)
def test_html_displays_shown_values_in_order(spark, messy_dir, query):
    for row in query(spark, messy_dir).collect():
        remaining_text = extract_visible_text(row.html)
        for value in row.shown.replace("\n", "|").split("|"):
            assert value in remaining_text
            remaining_text = remaining_text[remaining_text.index(value) + len(value) :]


def test_user_input_is_escaped_once_and_otherwise_unchanged(spark):
    service = {
        "tipo": "domingo",
        "fecha": UNSAFE_TEXT,
        "asignados": {"obs": UNSAFE_TEXT},
    }
    archive_df = make_archive_df(
        spark,
        **dict.fromkeys(["horario_domingo", "verso", "ubicacion"], UNSAFE_TEXT),
        dias=[service | {"disponibles": [UNSAFE_TEXT]}],
        notas=[{"label": UNSAFE_TEXT, "texto": UNSAFE_TEXT}],
        turnos_por_persona=[
            {"nombre": UNSAFE_TEXT, "turnos": 1, "estilo": UNSAFE_TEXT}
        ],
    )
    page = rendering.monthly_reports(archive_df).first().html
    assert page.count(html.escape(UNSAFE_TEXT)) == 10 and UNSAFE_TEXT not in page
    unescaped_layout = replace(rendering.HTML, escape=False)
    assert (
        rendering.monthly_reports(archive_df, layout=unescaped_layout)
        .first()
        .html.count(UNSAFE_TEXT)
        == 10
    )


def test_adds_css_classes_for_sundays_highlighted_roles_and_tiers(spark):
    loads = [
        {"nombre": "Ana", "turnos": n, "estilo": s}
        for n, s in enumerate(["odd", "", None])
    ]
    days = [
        {"tipo": day_type, "fecha": "03", "asignados": {}}
        for day_type in ("domingo", "Domingo")
    ]
    archive_df = make_archive_df(spark, dias=days, turnos_por_persona=loads)
    sunday_card, other_card = (
        rendering.service_cards(archive_df).orderBy("service_pos").collect()
    )
    assert '"service sunday"' in sunday_card.html and '"service"' in other_card.html
    assert (
        sunday_card.html.count('"slot obs"') == 1
        and sunday_card.html.count('"slot"') == 4
    )
    block = rendering.load_blocks(archive_df).first().html
    assert all(
        fragment in block for fragment in ('"count odd">0<', '"count">1<', '"count">2<')
    )


def test_template_and_roles_are_configurable(spark):
    layout = replace(
        rendering.HTML, page="{{100%}} {title}: {services}", service="{slots}"
    )
    roles = [Role("cam1", "A & B"), Role("audio", "Audio")]
    report = rendering.monthly_reports(make_archive_df(spark), roles, layout).first()
    assert extract_visible_text(report.html) == "{100%} Mayo 2026: A & BBetoAudio—"
    with pytest.raises(ValueError, match="tittle"):
        rendering.page(layout=replace(layout, page="{tittle}"))


def test_rendering_uses_no_shuffle_or_python_udf(messy):
    plan = get_physical_plan(rendering.monthly_reports(messy["schedule_archive"]))
    assert "Exchange" not in plan and "Python" not in plan


def test_manifest_reports_character_count_per_page(spark, messy_dir):
    pages = archive.monthly_reports(spark, messy_dir).collect()
    sizes = to_multiset(
        archive.report_manifest(spark, messy_dir), "doc_id", "n_chars", "n_chars_text"
    )
    assert sizes == {
        (row.doc_id, len(row.html), f"{len(row.html):,}"): 1 for row in pages
    }


def test_recounted_reports_show_computed_totals(spark, messy_dir):
    reports_df = archive.recounted_reports(spark, messy_dir)
    rows = reports_df.join(archive.period_stats(spark, messy_dir), "doc_id").collect()
    assert len(rows) == archive.monthly_reports(spark, messy_dir).count()
    assert all(
        f"|{r.n_services}|{r.n_people}|{r.n_roles}|{r.n_shifts}|" in r.shown
        for r in rows
    )
