"""Service coverage: standby pools, audits of manually entered standby lists, and vacancies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_intersect,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    exists,
    explode,
    flatten,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from rosterspark.functions.documents import role_keys
from rosterspark.functions.lists import elements, first_matching_name, named_struct
from rosterspark.functions.text import is_named
from rosterspark.model import (
    BLOCKING_DEPARTMENTS,
    PERSON,
    PERSON_DAY,
    ROLES,
    TEAM_DAY,
    TEAM_MONTH,
    Role,
)
from rosterspark.operators import facts, ordered
from rosterspark.operators.keyed import semi_join, join_on, aggregate_by_key
from rosterspark.session import staged

# The grouping set for each level of the coverage rollup.
COVERAGE_LEVELS = {
    "team_month": ("team_id", "period"),
    "team_role": ("team_id", "role"),
    "team": ("team_id",),
    "month_role": ("period", "role"),
    "month": ("period",),
    "total": (),
}


def standby_pool(
    services: DataFrame,
    answers: DataFrame,
    entries: DataFrame,
    commitments: DataFrame,
    absences: DataFrame,
    departments: Sequence[str] = BLOCKING_DEPARTMENTS,
) -> DataFrame:
    """Rank available people by name per service date, excluding the assigned, blocked or absent."""
    busy = entries.select(*PERSON_DAY).union(
        facts.filter_blocking_commitments(commitments, departments).select(*PERSON_DAY)
    )
    available = facts.build_day_facts(answers, busy=busy).filter(
        "available AND NOT busy"
    )
    eligible = facts.with_absence_intervals(available, absences).filter(
        ~facts.is_absent(col("service_date"))
    )
    pool = staged(semi_join(eligible.select(*TEAM_DAY, "person"), services, TEAM_DAY))
    split_pool = ordered.split_large_groups(pool, TEAM_DAY, ["person"])
    ranked = ordered.with_window_columns(
        split_pool, TEAM_DAY, ["person"], standby_pos=ordered.position()
    )
    return ranked.select(*TEAM_DAY, "person", "standby_pos")


def standby_list_audit(
    services: DataFrame,
    answers: DataFrame,
    entries: DataFrame,
    commitments: DataFrame,
    absences: DataFrame,
    departments: Sequence[str] = BLOCKING_DEPARTMENTS,
) -> DataFrame:
    """Return invalid names on the standby lists of dated services, with their first ``problem``."""
    standby_rows = (
        services.filter("service_date IS NOT NULL")
        .selectExpr("*", "posexplode(standby) AS (standby_pos, person)")
        .selectExpr(
            "service_id",
            "standby_pos",
            *TEAM_DAY,
            "person",
            "array_position(standby, person) <= standby_pos AS repeated",
        )
    )
    enriched = facts.with_day_facts(
        standby_rows,
        answers,
        assigned=entries,
        committed=facts.filter_blocking_commitments(commitments, departments),
    )
    problem = first_matching_name(
        blank=~is_named("person"),
        repeated=col("repeated"),
        assigned=col("assigned"),
        absent=facts.is_absent(col("service_date")),
        committed=col("committed"),
        unavailable=~col("available"),
    )
    return (
        facts.with_absence_intervals(enriched, absences)
        .select(
            "service_id", "standby_pos", *TEAM_DAY, "person", problem.alias("problem")
        )
        .filter("problem IS NOT NULL")
    )


def _with_openings(
    services: DataFrame, entries: DataFrame, keys: list[str]
) -> DataFrame:
    """Add each service's unfilled roles (``vacancies``) and unassigned standby people (``spare``).

    A service belongs to one draft, so its crew and standby arrays are small for any team size.
    """
    crews = (
        facts.filter_named(entries)
        .groupBy("service_id")
        .agg(collect_set("role").alias("filled"), collect_set("person").alias("crew"))
    )
    standby = F.filter(elements("standby"), is_named)
    return services.join(crews, "service_id", "left").select(
        "service_id",
        *TEAM_DAY,
        array_except(lit(keys), elements("filled")).alias("vacancies"),
        array_except(standby, elements("crew")).alias("spare"),
    )


def _with_barred_roles(
    openings: DataFrame, restrictions: DataFrame, keys: list[str]
) -> DataFrame:
    """Convert ``spare`` to an array of ``(place, person, barred)`` structs, in standby order."""
    barred_roles = aggregate_by_key(
        restrictions.filter(col("role").isin(keys)), PERSON, barred=collect_set("role")
    )
    people = openings.selectExpr(
        "*", "posexplode_outer(spare) AS (place, person)"
    ).drop("spare")
    candidate = when(col("place").isNotNull(), struct("place", "person", "barred"))
    return (
        join_on(people, barred_roles, PERSON, "left")
        .withColumn("barred", elements("barred"))
        .groupBy("service_id", *TEAM_DAY, "vacancies")
        .agg(sort_array(collect_list(candidate)).alias("spare"))
    )


def uncovered_slots(
    services: DataFrame,
    entries: DataFrame,
    restrictions: DataFrame,
    roles: Sequence[Role] = ROLES,
) -> DataFrame:
    """Return the slots, filled or vacant, for which no unassigned standby person is eligible."""
    keys = role_keys(roles)
    uncovered = aggregate(
        "spare.barred", lit(keys).cast("array<string>"), array_intersect
    )
    return (
        _with_barred_roles(_with_openings(services, entries, keys), restrictions, keys)
        .withColumn("role", explode(uncovered))
        .selectExpr(
            "service_id",
            "role",
            *TEAM_DAY,
            "array_contains(vacancies, role) AS vacant",
            "size(spare) AS n_spare",
        )
    )


def _maximum_matching(vacancies: Column, candidates: Column) -> Column:
    """Return a maximum bipartite matching of vacancies to eligible people as ``(role, person)``.

    Folds over the candidates and keeps one matching for each set of roles that can be filled so
    far, which is at most 32 matchings for five roles. Earlier candidates are preferred.
    """

    def add_candidate(matchings: Column, candidate: Column) -> Column:
        allowed_roles = array_except(vacancies, candidate["barred"])

        def extend(matching: Column) -> Column:
            def assign_role(role: Column) -> Column:
                assignment = named_struct(role=role, person=candidate["person"])
                return sort_array(array_append(matching, assignment))

            return transform(array_except(allowed_roles, matching["role"]), assign_role)

        return aggregate(
            flatten(transform(matchings, extend)), matchings, append_if_new
        )

    def append_if_new(matchings: Column, matching: Column) -> Column:
        is_duplicate = exists(
            matchings, lambda other: other["role"] == matching["role"]
        )
        return when(is_duplicate, matchings).otherwise(
            array_append(matchings, matching)
        )

    def pick_larger(best: Column, matching: Column) -> Column:
        return when(size(matching) > size(best), matching).otherwise(best)

    matching_type = "array<struct<role: string, person: string>>"
    initial = array(array()).cast(f"array<{matching_type}>")
    return aggregate(
        aggregate(candidates, initial, add_candidate),
        array().cast(matching_type),
        pick_larger,
    )


def fill_vacancies(
    services: DataFrame,
    entries: DataFrame,
    restrictions: DataFrame,
    roles: Sequence[Role] = ROLES,
) -> DataFrame:
    """Fill as many vacancies per service as possible from standby, as a JSON ``proposal``."""
    keys = role_keys(roles)
    understaffed = _with_openings(services, entries, keys).filter("size(vacancies) > 0")
    return (
        _with_barred_roles(understaffed, restrictions, keys)
        .withColumn("filling", _maximum_matching(col("vacancies"), col("spare")))
        .selectExpr(
            "service_id",
            "team_id",
            "size(vacancies) AS n_vacant",
            "size(filling) AS n_fillable",
            "to_json(map_from_entries(filling)) AS proposal",
        )
    )


def coverage_rollup(
    services: DataFrame, entries: DataFrame, roles: Sequence[Role] = ROLES
) -> DataFrame:
    """Count filled and vacant slots at each level in ``COVERAGE_LEVELS``.

    Slots are pre-aggregated by team, month and role, so the grouping sets expand only those rows.
    """
    keys = role_keys(roles)
    dimensions = (*TEAM_MONTH, "role")
    crews = (
        facts.filter_named(entries)
        .groupBy("service_id")
        .agg(array(*(bool_or(col("role") == key) for key in keys)).alias("filled"))
    )
    role_counts = (
        named_struct(role=lit(key), n_filled=count_if(col("filled")[index]))
        for index, key in enumerate(keys)
    )
    monthly_counts = aggregate_by_key(
        services.join(crews, "service_id", "left"),
        TEAM_MONTH,
        n_slots=count("*"),
        by_role=array(*role_counts),
    )

    def grouping_id(cols: Sequence[str]) -> int:
        return sum(
            1 << bit
            for bit, name in enumerate(reversed(dimensions))
            if name not in cols
        )

    level = first_matching_name(
        **{
            name: col("level") == grouping_id(cols)
            for name, cols in COVERAGE_LEVELS.items()
        }
    )
    return (
        monthly_counts.select(*TEAM_MONTH, "n_slots", inline("by_role"))
        .groupingSets(list(COVERAGE_LEVELS.values()), *dimensions)
        .agg(
            F.grouping_id().alias("level"),
            F.sum("n_slots").alias("n_slots"),
            F.sum("n_filled").alias("n_filled"),
        )
        .select(level.alias("level"), *dimensions, "n_slots", "n_filled")
        .selectExpr(
            "*", "n_slots - n_filled AS n_vacant", "n_filled / n_slots AS fill_rate"
        )
    )
