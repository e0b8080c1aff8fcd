"""Generate small input tables full of edge cases that the schemas allow.

All names, contacts and malformed files are synthetic. Values are sampled from short lists, so
ties, duplicates, conflicts, dangling references and inconsistent columns are common.
"""

import json
import random
from datetime import date, datetime, timedelta

TEAMS = ["big", "big", "big", "small", "a/b c", ""]
PEOPLE = [
    "Ana",
    "Ana",
    "Beto",
    "Beto",
    "Cora",
    "Dani",
    "Édu",
    "ana",
    " ",
    "<b>&'\"",
    "🎥",
    "ｚ",
]
NAMES = [*PEOPLE, "", None]
ROLE_KEYS = ["obs", "cam1", "cam2", "proy1", "proy2"]
ROLES = [*ROLE_KEYS, *ROLE_KEYS, "obs", "OBS", "standby", ""]
DEPARTMENTS = ["children", "children", "music", "Children", "", None]
DAY_TYPES = ["domingo", "domingo", "jueves", "jueves", "Domingo", "sabado", None]
TEXTS = ["10:00 hs", "50% {title} \\", "a|b\nc", "&amp; <i>", "año 😀", "", None]
EMAILS = ["a{}@x.test", " A{}@X.test", "Ñ{}@x.test", "ñ{}@x.test"]
PERIODS = [
    date(2025, 12, 1),
    *(date(2026, *day) for day in [(1, 1), (3, 1), (3, 9), (4, 1)]),
]
DATES = [
    *(date(2025, 12, day) for day in (25, 28)),
    date(2026, 1, 1),
    *(date(2026, 3, day) for day in (1, 5, 28, 29)),
    *(date(2026, 4, day) for day in (2, 5)),
    None,
]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    pick = rng.choice

    def random_list(factory, max_size: int) -> list:
        return [factory() for _ in range(rng.randint(0, max_size))]

    def maybe_replace(value, replacement=None, rate: float = 0.1):
        return replacement if rng.random() < rate else value

    def random_timestamp() -> datetime:
        day = pick(
            [datetime(2025, 12, 27), datetime(2025, 12, 29), datetime(2026, 4, 4)]
        )
        step = pick([timedelta(minutes=30), timedelta(hours=24)])
        return (
            day + rng.randint(0, 2) * step + pick([0, 0, 1]) * timedelta(microseconds=1)
        )

    def make_rows(
        count: int, id_column: str | None = None, n_duplicates: int = 0, **columns
    ) -> list[dict]:
        columns = {"team_id": TEAMS, **columns}
        rows = [
            {
                name: pick(c) if isinstance(c, list) else c()
                for name, c in columns.items()
            }
            | ({id_column: row_id} if id_column else {})
            for row_id in range(count)
        ]
        rows += rng.choices(rows, k=n_duplicates)
        return rng.sample(rows, len(rows))

    def make_document(null_rate: float) -> dict:
        def inject_nulls(**fields) -> dict | None:
            return maybe_replace(
                {k: maybe_replace(v, rate=null_rate) for k, v in fields.items()},
                rate=null_rate,
            )

        def random_text() -> str:
            return pick(TEXTS[:-1])

        def make_service() -> dict | None:
            return inject_nulls(
                tipo=pick(DAY_TYPES[:-1]),
                fecha=pick(
                    ["01", "1", "02", "05", "28", "29", "31", "00", "5\n", "٥", "1 y 2"]
                ),
                asignados={
                    role: pick(NAMES) for role in random_list(lambda: pick(ROLES), 7)
                },
                disponibles=maybe_replace(random_list(lambda: pick(NAMES), 4)),
            )

        def make_person_load() -> dict | None:
            tier = pick(["high", "low", "", None, '"x'])
            return inject_nulls(
                nombre=pick(NAMES[:-1]), turnos=rng.randint(0, 3), estilo=tier
            )

        stat_names = ("cultos", "servidores", "roles", "turnos")
        sections = {
            "meta": inject_nulls(
                mes=maybe_replace(
                    pick(["Marzo", "MARZO", "abril"]), pick(["Marzo ", "Smarch"])
                ),
                anio=maybe_replace(2026, pick([1899, 1900, 2999, 3000])),
                horario_domingo=random_text(),
                horario_jueves=random_text(),
                verso=random_text(),
                ubicacion=random_text(),
                stats=inject_nulls(**{name: rng.randint(0, 5) for name in stat_names}),
            ),
            "dias": random_list(make_service, 3),
            "notas": random_list(
                lambda: inject_nulls(label=random_text(), texto=random_text()), 2
            ),
            "turnos_por_persona": random_list(make_person_load, 4),
        }
        return {
            name: maybe_replace(section, rate=null_rate)
            for name, section in sections.items()
        }

    bodies = [
        json.dumps(make_document(0.005), ensure_ascii=pick([True, False]))
        for _ in range(24)
    ]

    def make_body() -> str:
        text = pick(bodies[: pick([3, len(bodies)])])
        malformed = [
            "",
            text[:-1],
            f"{text} x",
            f"\ufeff{text}",
            f"[{text}]",
            text[:-1] + ",}",
        ]
        return maybe_replace(text, pick(malformed))

    def make_note() -> dict | None:
        return maybe_replace(
            {"label": pick(["Llaves", "", None]), "text": pick(TEXTS[3:])}
        )

    person_day = {"person": NAMES, "service_date": DATES}
    archive = make_rows(
        60, "doc_id", team_id=[*TEAMS, *"abcdefghijklmnopqrstuvwxyz"], period=PERIODS
    )
    return {
        "schedule_files": make_rows(
            120,
            "save_id",
            n_duplicates=15,
            source_file=["a.json", "b.json"],
            saved_at=random_timestamp,
            received_at=random_timestamp,
            message=["ok", "ok", "ok", " ", "", None],
            body=make_body,
        ),
        "schedule_archive": [row | make_document(null_rate=0.03) for row in archive],
        "roster_drafts": make_rows(
            30,
            "draft_id",
            period=PERIODS,
            **dict.fromkeys(
                ["sunday_time", "thursday_time", "motto", "location"], TEXTS
            ),
            notes=lambda: maybe_replace(random_list(make_note, 6)),
        ),
        "draft_services": make_rows(
            80,
            "service_id",
            draft_id=list(range(3, 33)),
            period=PERIODS,
            service_pos=[0, 1, 2],
            service_date=DATES,
            day_type=DAY_TYPES,
            standby=lambda: maybe_replace(random_list(lambda: pick(NAMES), 6)),
        ),
        "shift_entries": make_rows(
            400,
            "entry_id",
            service_id=list(range(3, 85)),
            period=PERIODS,
            role=ROLES,
            entered_at=random_timestamp,
            **person_day,
        ),
        "survey_answers": make_rows(
            900,
            "answer_id",
            n_duplicates=90,
            available=[True, True, True, False, None],
            answered_at=random_timestamp,
            received_at=random_timestamp,
            **person_day,
        ),
        "restrictions": make_rows(
            90, n_duplicates=10, person=NAMES, role=[*ROLES, None]
        ),
        "commitments": make_rows(
            200,
            n_duplicates=20,
            department=DEPARTMENTS,
            posted_at=random_timestamp,
            **person_day,
        ),
        "absences": make_rows(
            40,
            n_duplicates=8,
            person=NAMES,
            from_date=DATES,
            to_date=[*DATES, date(2099, 12, 31)],
        ),
        "conditional_members": make_rows(
            20, n_duplicates=5, person=NAMES, department=DEPARTMENTS
        ),
        "dropouts": make_rows(
            400,
            "notice_id",
            n_duplicates=40,
            replacement=NAMES,
            reason=TEXTS,
            reported_at=random_timestamp,
            received_at=random_timestamp,
            **person_day,
        ),
        "team_members": make_rows(
            30,
            "member_id",
            person=[*NAMES, "Anna", "Edu", "Bet", "z"],
            full_name=["Cora P", "DANI ", "Dany", "\u0301", "", None],
            email=lambda: maybe_replace(pick(EMAILS), "no").format(rng.randint(0, 15)),
            phone=lambda: pick(
                [f"+999 000-{rng.randint(10, 25)}", "999 0001", "0", "", None]
            ),
            joined_on=DATES,
            left_on=[*DATES, None, None, None],
        ),
        "draft_sites": make_rows(14, "draft_id", site_id=[1, 1, 2]),
        "member_sites": make_rows(24, "listing_id", person=NAMES, site_id=[1, 1, 2, 3]),
    }
