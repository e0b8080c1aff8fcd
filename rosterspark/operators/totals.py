"""Recompute and reconcile manually entered document totals. No operator here shuffles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_union,
    col,
    concat,
    inline,
    lit,
    transform,
    try_element_at,
    zeroifnull,
)

from rosterspark.functions import documents as doc
from rosterspark.functions.lists import elements, count_occurrences, named_struct
from rosterspark.functions.text import is_named
from rosterspark.model import ROLES, TOTALS, Role
from rosterspark.operators.flatten import declared_loads


def period_stats(documents: DataFrame, roles: Sequence[Role] = ROLES) -> DataFrame:
    """Count each document's services, distinct people, roles and shifts from its service list."""
    totals = doc.compute_totals(col("_holders"), roles)
    return documents.withColumn("_holders", doc.assigned_names(roles)).select(
        *doc.get_id_columns(documents),
        *(total.alias(name) for name, total in totals.items()),
    )


def reconcile_totals(documents: DataFrame, roles: Sequence[Role] = ROLES) -> DataFrame:
    """Return the declared totals that differ from their recomputed values.

    The four summary totals have a null ``person``. The ``shifts`` metric compares the sum of each
    person's declared counts with their assigned shifts; a missing side defaults to 0.
    """
    assignees = col("_holders")
    loads = elements("turnos_por_persona")

    def metric_struct(
        metric: str, person: Column, declared: Column, derived: Column
    ) -> Column:
        derived = derived.cast("bigint")
        return named_struct(
            metric=lit(metric), person=person, declared=declared, derived=derived
        )

    def person_metric(person: Column) -> Column:
        counts = F.filter(loads, lambda load: load["nombre"] == person)["turnos"]
        declared = aggregate(
            counts, lit(0).cast("bigint"), lambda acc, x: acc + zeroifnull(x)
        )
        return metric_struct(
            "shifts", person, declared, count_occurrences(assignees, person)
        )

    summary_metrics = (
        metric_struct(
            name, lit(None).cast("string"), col(f"meta.stats.{TOTALS[name]}"), derived
        )
        for name, derived in doc.compute_totals(assignees, roles).items()
    )
    people = array_union(assignees, F.filter(loads["nombre"], is_named))
    metrics = concat(array(*summary_metrics), transform(people, person_metric))
    return (
        documents.withColumn("_holders", doc.assigned_names(roles))
        .select(*doc.get_id_columns(documents), inline(metrics))
        .filter("declared IS DISTINCT FROM derived")
    )


def load_tiers(documents: DataFrame) -> DataFrame:
    """Compare each declared tier with the one computed from its document's declared counts."""
    counts = "turnos_por_persona.turnos"
    bounds = documents.withColumns(
        {"_fewest": array_min(counts), "_most": array_max(counts)}
    )
    expected_tier = doc.workload_tier(col("shifts"), col("_fewest"), col("_most"))
    return (
        declared_loads(bounds)
        .filter("shifts IS NOT NULL")
        .select(
            *doc.get_id_columns(documents),
            "load_pos",
            "person",
            "shifts",
            expected_tier.alias("tier"),
            col("tier").alias("declared_tier"),
            (expected_tier == col("tier")).alias("agrees"),
        )
    )


def recompute_totals(documents: DataFrame, roles: Sequence[Role] = ROLES) -> DataFrame:
    """Replace each document's totals, loads and tiers with values computed from its services."""
    assignees = col("_holders")
    ranked_counts = col("_tally")
    max_shifts, min_shifts = (
        try_element_at(ranked_counts, lit(i))["shifts"] for i in (1, -1)
    )

    def load_struct(entry: Column) -> Column:
        tier = doc.workload_tier(entry["shifts"], min_shifts, max_shifts)
        return named_struct(nombre=entry["person"], turnos=entry["shifts"], estilo=tier)

    stats = {
        TOTALS[name]: total
        for name, total in doc.compute_totals(assignees, roles).items()
    }
    return (
        documents.withColumn("_holders", doc.assigned_names(roles))
        .withColumn("_tally", doc.rank_by_shift_count(assignees))
        .withColumn("meta", col("meta").withField("stats", named_struct(**stats)))
        .withColumn("turnos_por_persona", transform(ranked_counts, load_struct))
        .drop("_holders", "_tally")
    )
