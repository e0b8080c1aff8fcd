"""Build nested monthly documents from flat tables.

Every collected array is bounded by the size of a single document.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_compact,
    array_sort,
    col,
    collect_list,
    create_map,
    expr,
    isnotnull,
    map_from_arrays,
    map_from_entries,
    sort_array,
    struct,
    transform,
    when,
    year,
)

from rosterspark.functions.dates import (
    format_day_of_month,
    day_type_for,
    month_name,
    month_start,
    service_dates,
)
from rosterspark.functions.documents import role_keys
from rosterspark.functions.lists import elements, named_struct
from rosterspark.functions.text import is_named, or_empty
from rosterspark.model import DOCUMENT, HEADER_TEXTS, ROLES, TEAM_MONTH, TOTALS, Role
from rosterspark.operators.keyed import (
    join_on,
    latest_by_key,
    aggregate_by_key,
    union_by_name,
)
from rosterspark.operators.totals import recompute_totals


def with_crew(
    services: DataFrame, entries: DataFrame, roles: Sequence[Role] = ROLES
) -> DataFrame:
    """Add ``crew``, the latest entry for each slot in role order, omitting slots left vacant.

    Each element has the entry's ``role``, ``person``, ``team_id`` and ``service_date``.
    """
    keys = role_keys(roles)
    entry = struct(
        "entered_at", "entry_id", "role", "person", "team_id", "service_date"
    )
    slots = array(*(F.max(when(col("role") == key, entry)) for key in keys))
    crews = (
        entries.filter(col("role").isin(keys))
        .groupBy("service_id")
        .agg(F.filter(slots, lambda slot: is_named(slot["person"])).alias("crew"))
    )
    return services.join(crews, "service_id", "left").withColumn(
        "crew", elements("crew")
    )


def _build_meta() -> Column:
    header_fields = {key: or_empty(name) for name, key in HEADER_TEXTS.items()}
    return named_struct(mes=month_name("period"), anio=year("period"), **header_fields)


def nest_drafts(
    drafts: DataFrame, services_with_crew: DataFrame, roles: Sequence[Role] = ROLES
) -> DataFrame:
    """Build one valid document per draft from its header and the output of ``with_crew``.

    Null strings become empty, null standby names are dropped, and totals and loads are recomputed.
    """
    service = named_struct(
        tipo=or_empty("day_type"),
        fecha=or_empty(format_day_of_month("service_date")),
        roles=col("crew.role"),
        people=col("crew.person"),
        disponibles=array_compact(elements("standby")),
    )
    collected = collect_list(
        struct("service_pos", "service_id", service.alias("service"))
    )
    services_by_draft = services_with_crew.groupBy("draft_id").agg(
        sort_array(collected)["service"].alias("services")
    )

    def build_service(service: Column) -> Column:
        return named_struct(
            tipo=service["tipo"],
            fecha=service["fecha"],
            asignados=map_from_arrays(service["roles"], service["people"]),
            disponibles=service["disponibles"],
        )

    def build_note(note: Column) -> Column:
        return named_struct(label=or_empty(note["label"]), texto=or_empty(note["text"]))

    documents = drafts.join(services_by_draft, "draft_id", "left").select(
        *drafts.drop(*HEADER_TEXTS, "notes").columns,
        _build_meta().alias("meta"),
        transform(elements("services"), build_service).alias("dias"),
        transform(elements("notes"), build_note).alias("notas"),
    )
    return recompute_totals(documents, roles)


def next_month_documents(drafts: DataFrame, roles: Sequence[Role] = ROLES) -> DataFrame:
    """Build a document for the month after each team's latest draft.

    The header is copied from that draft and all services are vacant.
    """

    def build_vacant_service(day: Column) -> Column:
        return named_struct(
            tipo=day_type_for(day),
            fecha=format_day_of_month(day),
            asignados=create_map().cast("map<string, string>"),
            disponibles=array().cast("array<string>"),
        )

    headers = drafts.select("draft_id", *TEAM_MONTH, *HEADER_TEXTS)
    next_month_headers = latest_by_key(
        headers, ["team_id"], ["period", "draft_id"]
    ).withColumn("period", add_months(month_start("period"), 1))
    documents = next_month_headers.select(
        *TEAM_MONTH,
        col("draft_id").alias("from_draft_id"),
        _build_meta().alias("meta"),
        transform(service_dates("period"), build_vacant_service).alias("dias"),
        array().cast(DOCUMENT["notas"].dataType).alias("notas"),
    )
    return recompute_totals(documents, roles)


def _in_order(position: str, element: Column) -> Column:
    """Collect ``element`` into an array sorted by ``position``, skipping null positions."""
    indexed = when(
        isnotnull(position), named_struct(position=col(position), element=element)
    )
    ordered = array_sort(
        collect_list(indexed), lambda a, b: a["position"] - b["position"]
    )
    return ordered["element"]


def nest_flat_tables(
    periods: DataFrame,
    services: DataFrame,
    slots: DataFrame,
    standby: DataFrame,
    notes: DataFrame,
    loads: DataFrame,
    key: Sequence[str] = TEAM_MONTH,
) -> DataFrame:
    """Invert ``flatten``: build one document per row of ``periods``, identified by ``key``.

    Declared totals and loads are preserved, and vacant roles are omitted.
    """
    slot = when(
        expr("role IS NOT NULL AND person IS NOT NULL"), struct("role", "person")
    )
    nested_services = aggregate_by_key(
        union_by_name(services, slots, standby),
        [*key, "service_pos"],
        service=named_struct(
            tipo=F.max("day_type"),
            fecha=F.max("day_text"),
            asignados=map_from_entries(array_compact(_in_order("role_pos", slot))),
            disponibles=_in_order("standby_pos", col("person")),
        ),
    )
    load = named_struct(nombre=col("person"), turnos=col("shifts"), estilo=col("tier"))
    sections = aggregate_by_key(
        union_by_name(nested_services, notes, loads),
        key,
        dias=_in_order("service_pos", col("service")),
        notas=_in_order(
            "note_pos", named_struct(label=col("label"), texto=col("text"))
        ),
        turnos_por_persona=_in_order("load_pos", load),
    )
    stats = named_struct(**{field: col(name) for name, field in TOTALS.items()})
    return join_on(periods, sections, key, "left").select(
        *key,
        _build_meta().withField("stats", stats).alias("meta"),
        *(elements(section).alias(section) for section in sections.drop(*key).columns),
    )
