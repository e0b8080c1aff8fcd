"""Render documents as reports using row-level expressions, with no shuffles or Python UDFs."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cache
from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, when

from rosterspark.functions import documents as doc
from rosterspark.functions.lists import size_or_zero, named_struct
from rosterspark.functions.text import (
    escape_html,
    fill,
    is_named,
    render_and_join,
    or_empty,
)
from rosterspark.model import ROLES, TOTALS, VACANT, Role


@dataclass(frozen=True)
class Layout:
    """Report templates with ``{name}`` placeholders. Literal braces are escaped by doubling.

    The defaults use every supported placeholder except ``{month}`` and ``{year}``, which a page can
    use to show its title in parts. ``{style}`` expands to the ``style`` template if the element has
    a style (a Sunday, a highlighted role, a tier) and to an empty string otherwise.
    """

    page: str = files(__package__).joinpath("page.html").read_text(encoding="utf-8")
    service: str = (
        '<article class="service{style}">'
        "<h3><span>{day}</span> <small>{time}</small> <strong>{date}</strong></h3>"
        '<dl>{slots}</dl><ul class="standby">{standby}</ul></article>'
    )
    slot: str = '<div class="slot{style}"><dt>{label}</dt><dd>{person}</dd></div>'
    standby: str = "<li>{person}</li>"
    note: str = '<section class="remark"><h3>{label}</h3><p>{text}</p></section>'
    load: str = (
        '<div class="load"><dt>{person}</dt><dd class="count{style}">{shifts}</dd></div>'
    )
    style: str = " {name}"
    between_services: str = "\n\n"
    between_items: str = "\n"
    escape: bool = True


HTML = Layout()

# A fragment's displayed values, unescaped and pipe-delimited, for searching and comparing.
PLAIN = Layout(
    service="{day}|{time}|{date}{slots}{standby}",
    slot="|{label}|{person}",
    standby="|{person}",
    note="{label}|{text}",
    load="{person}|{shifts}{style}",
    style="|{name}",
    escape=False,
)
PLAIN_PAGE = replace(
    PLAIN,
    page="{title}|{motto}|{n_services}|{n_people}|{n_roles}|{n_shifts}"
    "{services}{notes}{loads}|{location}",
    service="|" + PLAIN.service,
    note="|" + PLAIN.note,
    load="|{person}|{shifts}",
    between_services="",
    between_items="",
)


def _render_text(layout: Layout, value: Column) -> Column:
    return or_empty(escape_html(value) if layout.escape else value)


def _render_number(value: Column) -> Column:
    return or_empty(value.cast("string"))


def _render_style(layout: Layout, name: Column) -> Column:
    return when(
        is_named(name), fill(layout.style, name=_render_text(layout, name))
    ).otherwise("")


def _render_service(layout: Layout, roles: Sequence[Role], service: Column) -> Column:
    role_structs = (
        named_struct(
            key=lit(role.key),
            label=_render_text(layout, lit(role.label)),
            style=_render_style(layout, lit(role.style)) if role.style else lit(""),
        )
        for role in roles
    )

    def render_slot(role: Column) -> Column:
        person = _render_text(
            layout, coalesce(doc.holder(service, role["key"]), lit(VACANT))
        )
        return fill(
            layout.slot, style=role["style"], label=role["label"], person=person
        )

    is_sunday = doc.is_sunday(service)
    return fill(
        layout.service,
        style=when(is_sunday, fill(layout.style, name=lit("sunday"))).otherwise(""),
        day=doc.day_label(is_sunday),
        time=_render_text(layout, doc.start_time(is_sunday)),
        date=_render_text(layout, service["fecha"]),
        slots=render_and_join(array(*role_structs), render_slot),
        standby=render_and_join(
            service["disponibles"],
            lambda name: fill(layout.standby, person=_render_text(layout, name)),
        ),
    )


def _render_notes(layout: Layout) -> Column:
    def render_note(note: Column) -> Column:
        label = _render_text(layout, note["label"])
        text = _render_text(layout, note["texto"])
        return fill(layout.note, label=label, text=text)

    return render_and_join("notas", render_note, layout.between_items)


def _render_loads(layout: Layout) -> Column:
    def render_load(load: Column) -> Column:
        return fill(
            layout.load,
            person=_render_text(layout, load["nombre"]),
            shifts=_render_number(load["turnos"]),
            style=_render_style(layout, load["estilo"]),
        )

    return render_and_join("turnos_por_persona", render_load, layout.between_items)


@cache
def _render_page(layout: Layout, roles: tuple[Role, ...]) -> Column:
    return fill(
        layout.page,
        title=_render_text(layout, doc.title()),
        month=_render_text(layout, col("meta.mes")),
        year=_render_number(col("meta.anio")),
        motto=_render_text(layout, col("meta.verso")),
        **{
            name: _render_number(col(f"meta.stats.{key}"))
            for name, key in TOTALS.items()
        },
        services=render_and_join(
            "dias", lambda s: _render_service(layout, roles, s), layout.between_services
        ),
        notes=_render_notes(layout),
        loads=_render_loads(layout),
        location=_render_text(layout, col("meta.ubicacion")),
    )


def page(roles: Sequence[Role] = ROLES, layout: Layout = HTML) -> Column:
    """Render a full report: title, motto, totals as entered, services, notes, loads and location."""
    return _render_page(layout, tuple(roles))


def service_cards(
    documents: DataFrame, roles: Sequence[Role] = ROLES, layout: Layout = HTML
) -> DataFrame:
    """Render one card per service: day, time, date, each role's assignee, then the standby names."""
    return documents.selectExpr(
        "*", "posexplode(dias) AS (service_pos, service)"
    ).select(
        *doc.get_id_columns(documents),
        "service_pos",
        _render_service(PLAIN, roles, col("service")).alias("shown"),
        _render_service(layout, roles, col("service")).alias("html"),
    )


def note_blocks(documents: DataFrame, layout: Layout = HTML) -> DataFrame:
    """Render each document's notes as one block."""
    return documents.select(
        *doc.get_id_columns(documents),
        size_or_zero("notas").alias("n_notes"),
        _render_notes(PLAIN).alias("shown"),
        _render_notes(layout).alias("html"),
    )


def load_blocks(documents: DataFrame, layout: Layout = HTML) -> DataFrame:
    """Render each document's shift counts per person as one block, styling each count by tier."""
    return documents.select(
        *doc.get_id_columns(documents),
        size_or_zero("turnos_por_persona").alias("n_loads"),
        _render_loads(PLAIN).alias("shown"),
        _render_loads(layout).alias("html"),
    )


def monthly_reports(
    documents: DataFrame, roles: Sequence[Role] = ROLES, layout: Layout = HTML
) -> DataFrame:
    """Return each document's title, displayed values (``shown``) and rendered page (``html``)."""
    return documents.select(
        *doc.get_id_columns(documents),
        doc.title().alias("title"),
        page(roles, PLAIN_PAGE).alias("shown"),
        page(roles, layout).alias("html"),
    )


def with_page_lengths(reports: DataFrame) -> DataFrame:
    """Add each page's length in code points, as a number and as text with thousands separators."""
    return reports.selectExpr(
        "*", "length(html) AS n_chars", "format_number(length(html), 0) AS n_chars_text"
    )
