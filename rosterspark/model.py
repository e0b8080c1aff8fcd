"""The roster data model: roles, day types, key columns and the monthly document schema."""

from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructType,
)


class Role(NamedTuple):
    """A role to staff at every service, with its document key, display label and style class."""

    key: str
    label: str
    style: str = ""


class DayType(NamedTuple):
    """A service type, with its document key, display label and weekday (Monday is 0)."""

    key: str
    label: str
    weekday: int


# The roles of a media team, in display order.
ROLES = (
    Role("obs", "OBS", "obs"),
    Role("cam1", "Cám 1"),
    Role("cam2", "Cám 2"),
    Role("proy1", "Proy 1"),
    Role("proy2", "Proy 2"),
)

# The two weekly services.
SUNDAY = DayType("domingo", "Domingo", 6)
THURSDAY = DayType("jueves", "Jueves", 3)

# Month names as they appear in documents, starting with January.
MONTH_NAMES = (
    "enero",
    "febrero",
    "marzo",
    "abril",
    "mayo",
    "junio",
    "julio",
    "agosto",
    "septiembre",
    "octubre",
    "noviembre",
    "diciembre",
)
FIRST_YEAR, LAST_YEAR = 1900, 2999

# Placeholder shown in reports for an unassigned slot.
VACANT = "—"

# Departments whose duties rule out a shift on the same day.
BLOCKING_DEPARTMENTS = ("children",)

# A person is identified by display name within a team, so every key starts with team_id.
TEAM_MONTH = ("team_id", "period")
TEAM_DAY = ("team_id", "service_date")
PERSON = ("team_id", "person")
PERSON_DAY = ("team_id", "person", "service_date")
PERSON_ROLE = ("team_id", "person", "role")

# Sort keys that determine the latest save or dropout notice, regardless of arrival order.
SAVE_ORDER = ("saved_at", "save_id")
NOTICE_ORDER = ("reported_at", "notice_id")

# The four summary totals (column name -> document key), in display order.
TOTALS = {
    "n_services": "cultos",
    "n_people": "servidores",
    "n_roles": "roles",
    "n_shifts": "turnos",
}


def _struct_type(**fields) -> StructType:
    schema = StructType()
    for name, data_type in fields.items():
        schema.add(name, data_type)
    return schema


_TEXT, _COUNT = StringType(), LongType()

# Schema of the JSON document that leaders write for one team and month.
DOCUMENT = _struct_type(
    meta=_struct_type(
        mes=_TEXT,
        anio=IntegerType(),
        horario_domingo=_TEXT,
        horario_jueves=_TEXT,
        verso=_TEXT,
        ubicacion=_TEXT,
        stats=_struct_type(**dict.fromkeys(TOTALS.values(), _COUNT)),
    ),
    dias=ArrayType(
        _struct_type(
            tipo=_TEXT,
            fecha=_TEXT,
            asignados=MapType(_TEXT, _TEXT),
            disponibles=ArrayType(_TEXT),
        )
    ),
    notas=ArrayType(_struct_type(label=_TEXT, texto=_TEXT)),
    turnos_por_persona=ArrayType(
        _struct_type(nombre=_TEXT, turnos=_COUNT, estilo=_TEXT)
    ),
)
SECTIONS = tuple(DOCUMENT.fieldNames())

# All other document fields are required.
OPTIONAL_FIELDS = frozenset({"disponibles", "estilo"})

# Free-text header fields (column name -> document key).
HEADER_TEXTS = {
    "sunday_time": "horario_domingo",
    "thursday_time": "horario_jueves",
    "motto": "verso",
    "location": "ubicacion",
}
