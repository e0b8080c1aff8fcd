"""Generate a full monthly roster proposal from availability and the staffing rules."""

from collections import Counter
from collections.abc import Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    posexplode,
    sort_array,
    transform,
    unix_date,
    xxhash64,
)

from rosterspark.functions.documents import role_keys
from rosterspark.functions.lists import named_struct
from rosterspark.model import BLOCKING_DEPARTMENTS, PERSON, ROLES, Role
from rosterspark.operators import facts, seating
from rosterspark.operators.keyed import semi_join, aggregate_by_key
from rosterspark.operators.sites import with_person_site, with_service_site

# Pickle the seating module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(seating)

_SERVICE_COLUMNS = ("service_id", "team_id", "period", "service_date", "site_id")
_SITE_KEY = ("team_id", "site")
_STAFFED_SCHEMA = """
    service_id BIGINT, team_id STRING, period DATE, service_date DATE, site_id BIGINT,
    crew ARRAY<STRUCT<person: STRING, conditional: BOOLEAN>>, n_filled BIGINT"""


def _build_volunteer_pool(
    answers: DataFrame,
    restrictions: DataFrame,
    commitments: DataFrame,
    absences: DataFrame,
    conditional: DataFrame,
    roles: Sequence[Role],
    departments: Sequence[str],
) -> DataFrame:
    """Return available ``days``, eligible ``roles`` and a tiebreaker (``lot``) per person and month."""
    conflicts = facts.filter_blocking_commitments(commitments, departments).union(
        semi_join(commitments, conditional, [*PERSON, "department"])
    )
    available = facts.build_day_facts(answers, busy=conflicts).filter(
        "available AND NOT busy"
    )
    monthly_availability = aggregate_by_key(
        facts.with_month(available),
        [*PERSON, "month"],
        dates=collect_list("service_date"),
    ).withColumn("lot", xxhash64("person"))
    days = transform(F.filter("dates", lambda day: ~facts.is_absent(day)), unix_date)
    eligible_roles = array_except(lit(role_keys(roles)), "barred")
    hashed_roles = transform(
        eligible_roles, lambda role: named_struct(lot=xxhash64("lot", role), role=role)
    )
    return (
        facts.with_person_facts(
            monthly_availability, absences, restrictions, conditional, roles
        )
        .withColumns({"days": days, "roles": sort_array(hashed_roles)["role"]})
        .drop("dates", "spells", "barred")
    )


def _staff_sites(
    services: DataFrame, volunteers: DataFrame, role_names: list[str]
) -> DataFrame:
    """Return each dated service with its ``crew`` in role order and ``n_filled`` for its date."""
    crew_type = pa.list_(pa.struct({"person": pa.string(), "conditional": pa.bool_()}))

    def build_volunteer_lookup(availability: pa.Table) -> dict[seating.Volunteer, dict]:
        availability = availability.sort_by(
            [("lot", "ascending"), ("person", "ascending")]
        )
        rows = availability.select(
            ["person", "days", "roles", "conditional"]
        ).to_pylist()
        lookup = {}
        for _, (first, *rest) in groupby(rows, itemgetter("person")):
            days = sorted(
                day for month_row in (first, *rest) for day in month_row["days"]
            )
            lookup[seating.Volunteer(days, first["roles"], first["conditional"])] = (
                first
            )
        return lookup

    def staff_site(site_services: pa.Table, site_availability: pa.Table) -> pa.Table:
        site_services = site_services.sort_by(
            [("day", "ascending"), ("service_id", "ascending")]
        )
        days, periods = (site_services[name].to_pylist() for name in ("day", "period"))
        slots = [
            [seating.Slot(*day_period, role) for role in role_names]
            for day_period in zip(days, periods)
        ]
        volunteer_lookup = build_volunteer_lookup(site_availability)
        seating.assign_volunteers(slots, list(volunteer_lookup))
        crews = [
            [volunteer_lookup.get(slot.holder) for slot in service] for service in slots
        ]
        n_filled = Counter(
            slot.day for service in slots for slot in service if slot.holder
        )
        return (
            site_services.select(_SERVICE_COLUMNS)
            .append_column("crew", pa.array(crews, crew_type))
            .append_column(
                "n_filled", pa.array([n_filled[day] for day in days], pa.int64())
            )
        )

    # Sites are small but compute-heavy, so set the partition count to stop AQE coalescing by size.
    n_partitions = int(services.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    service_groups, volunteer_groups = (
        df.repartition(n_partitions, *_SITE_KEY).groupBy(*_SITE_KEY)
        for df in (services, volunteers)
    )
    return service_groups.cogroup(volunteer_groups).applyInArrow(
        staff_site, _STAFFED_SCHEMA
    )


def balanced_roster_proposal(
    services: DataFrame,
    answers: DataFrame,
    restrictions: DataFrame,
    commitments: DataFrame,
    absences: DataFrame,
    conditional: DataFrame,
    draft_sites: DataFrame,
    member_sites: DataFrame,
    roles: Sequence[Role] = ROLES,
    departments: Sequence[str] = BLOCKING_DEPARTMENTS,
) -> DataFrame:
    """Return one row per service and role with the proposed ``person``, or null if vacant.

    A person is proposed only at their own site, and only if their latest answer is a yes, they are
    trained for the role, they are not absent, and they have no commitment that day to a department
    that blocks or must confirm their shifts. Nobody gets two slots on one date, and undated
    services stay vacant. ``n_filled`` counts the filled slots per site and date, and is the maximum
    possible. No slot could be reassigned to someone unassigned that day with at least two fewer
    shifts in the service's period. Remaining ties favour rest between shifts, including across
    month boundaries, and role rotation. ``to_confirm`` flags shifts that another department must
    approve.

    Spark computes availability, then each site, which is small, is staffed in memory. A team with
    many sites is therefore distributed across many tasks and needs no special handling.
    """
    role_names = role_keys(roles)
    site = coalesce(col("site_id").cast("string"), lit("")).alias("site")
    planned = facts.with_month(with_service_site(services, draft_sites))
    planned = planned.select(
        *_SERVICE_COLUMNS, "month", unix_date("service_date").alias("day"), site
    )
    dated = planned.filter("day IS NOT NULL")
    volunteer_pool = _build_volunteer_pool(
        answers, restrictions, commitments, absences, conditional, roles, departments
    )
    candidates = semi_join(
        with_person_site(volunteer_pool, member_sites).select("*", site),
        dated,
        [*_SITE_KEY, "month"],
    )

    undated = planned.filter("day IS NULL").select(*_SERVICE_COLUMNS)
    slots = (
        _staff_sites(dated, candidates, role_names)
        .unionByName(undated, allowMissingColumns=True)
        .select("*", posexplode(lit(role_names)).alias("role_pos", "role"))
        .withColumn("holder", get("crew", "role_pos"))
    )
    return slots.selectExpr(
        "service_id",
        "role",
        *_SERVICE_COLUMNS[1:],
        "holder.person",
        "holder.conditional IS TRUE AS to_confirm",
        "coalesce(n_filled, 0) AS n_filled",
    )
