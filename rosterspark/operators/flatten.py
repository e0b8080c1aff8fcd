"""Flatten nested documents into tables.

Every function preserves the columns outside the four document sections, such as team and month,
and records array order in a zero-based position column. None of them triggers a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    explode,
    inline,
    lit,
    posexplode,
)

from rosterspark.functions import documents as doc
from rosterspark.functions.dates import parse_day_in_month
from rosterspark.functions.lists import named_struct
from rosterspark.model import HEADER_TEXTS, ROLES, TOTALS, VACANT, Role


def _explode_services(documents: DataFrame, *fields: str) -> DataFrame:
    """Explode to one row per service, selecting only ``fields`` so the scan prunes the rest."""
    services = arrays_zip(*(col(f"dias.{field}").alias(field) for field in fields))
    return documents.select("*", posexplode(services).alias("service_pos", "service"))


def period_headers(documents: DataFrame) -> DataFrame:
    """Return each document's title, header texts and declared totals, unchanged even if wrong."""
    return documents.select(
        *doc.get_id_columns(documents),
        doc.title().alias("title"),
        *(col(f"meta.{key}").alias(name) for name, key in HEADER_TEXTS.items()),
        *(col(f"meta.stats.{key}").alias(name) for name, key in TOTALS.items()),
    )


def service_days(documents: DataFrame) -> DataFrame:
    """Return one row per service.

    The label and start time come from the declared day type, not the actual weekday.
    """
    service = col("service")
    is_sunday = doc.is_sunday(service)
    return _explode_services(documents, "tipo", "fecha").select(
        *doc.get_id_columns(documents),
        "service_pos",
        parse_day_in_month("period", service["fecha"]).alias("service_date"),
        service["tipo"].alias("day_type"),
        service["fecha"].alias("day_text"),
        is_sunday.alias("is_sunday"),
        doc.day_label(is_sunday).alias("day_label"),
        doc.start_time(is_sunday).alias("start_time"),
    )


def role_slots(documents: DataFrame, roles: Sequence[Role] = ROLES) -> DataFrame:
    """Return one row per service and role in ``roles``; ``person`` is null for vacant slots."""
    role_structs = (
        named_struct(
            role_pos=lit(position),
            role=lit(role.key),
            role_label=lit(role.label),
            role_style=lit(role.style),
        )
        for position, role in enumerate(roles)
    )
    return (
        _explode_services(documents, "asignados")
        .select(
            *doc.get_id_columns(documents),
            "service_pos",
            "service",
            inline(array(*role_structs)),
        )
        .withColumn("person", doc.holder(col("service"), col("role")))
        .withColumn("display_name", coalesce("person", lit(VACANT)))
        .drop("service")
    )


def shifts(documents: DataFrame, roles: Sequence[Role] = ROLES) -> DataFrame:
    """Return one row per filled slot; ``service_date`` is null if the day text is invalid."""
    return (
        _explode_services(documents, "fecha", "asignados")
        .withColumn("service_date", parse_day_in_month("period", col("service.fecha")))
        .withColumn("role", explode(lit(doc.role_keys(roles))))
        .withColumn("person", doc.holder(col("service"), col("role")))
        .filter("person IS NOT NULL")
        .select(
            *doc.get_id_columns(documents),
            "service_pos",
            "service_date",
            "role",
            "person",
        )
    )


def standby_lists(documents: DataFrame) -> DataFrame:
    """Return one row per element of each service's standby list, keeping duplicates and blanks."""
    return _explode_services(documents, "disponibles").select(
        *doc.get_id_columns(documents),
        "service_pos",
        posexplode("service.disponibles").alias("standby_pos", "person"),
    )


def period_notes(documents: DataFrame) -> DataFrame:
    """Return one row per note, without truncating its text."""
    id_columns = doc.get_id_columns(documents)
    return documents.selectExpr(
        *id_columns, "posexplode(notas) AS (note_pos, note)"
    ).selectExpr(*id_columns, "note_pos", "note.label AS label", "note.texto AS text")


def declared_loads(documents: DataFrame) -> DataFrame:
    """Return one row per declared shift count. A missing tier defaults to the empty string."""
    id_columns = doc.get_id_columns(documents)
    loads = documents.selectExpr(
        *id_columns, "posexplode(turnos_por_persona) AS (load_pos, load)"
    )
    return loads.selectExpr(
        *id_columns,
        "load_pos",
        "load.nombre AS person",
        "load.turnos AS shifts",
        "coalesce(load.estilo, '') AS tier",
    )
