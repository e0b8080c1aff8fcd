"""Workload distribution across people, roles and time.

Entries are always aggregated per person first. Because a team may be very large, team-wide
comparisons use either a histogram of those counts or the ``ordered`` window helpers.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_remove,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    element_at,
    expr,
    inline,
    lag,
    lit,
    max_by,
    size,
    sort_array,
    transform,
    unix_date,
    zeroifnull,
)

from rosterspark.functions.dates import month_start, month_diff
from rosterspark.functions.documents import role_keys, workload_tier
from rosterspark.functions.lists import consecutive_runs
from rosterspark.model import PERSON, PERSON_DAY, ROLES, TEAM_DAY, TEAM_MONTH, Role
from rosterspark.operators import ordered
from rosterspark.operators.facts import filter_named_and_dated, filter_named
from rosterspark.operators.keyed import join_on, aggregate_by_key, window_by
from rosterspark.session import staged


def _shifts_per_person(entries: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return (
        filter_named(entries)
        .groupBy(*group_cols, "person")
        .agg(count("*").alias("shifts"))
    )


def person_loads(entries: DataFrame) -> DataFrame:
    """Count each person's ``shifts`` per team and month, including every entry with a name."""
    return _shifts_per_person(entries, TEAM_MONTH)


def ranked_loads(loads: DataFrame) -> DataFrame:
    """Add ``load_pos`` (by shifts descending, then name) and ``tier`` to ``person_loads``."""
    shifts = col("shifts")
    order_cols = ("_rank", "person")
    with_sort_key = staged(loads).withColumn("_rank", -shifts)
    ranked = ordered.with_window_columns(
        ordered.split_large_groups(with_sort_key, TEAM_MONTH, order_cols),
        TEAM_MONTH,
        order_cols,
        load_pos=ordered.position(),
        _fewest=ordered.lowest(shifts),
        _most=ordered.group_max(shifts),
    )
    return ranked.select(
        *loads.columns,
        "load_pos",
        workload_tier(shifts, col("_fewest"), col("_most")).alias("tier"),
    )


def _load_histogram(entries: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Build a histogram with one row per group and distinct per-person ``shifts`` count.

    Each row has the number of ``people`` with that load and the ``first_person`` by name, running
    totals over higher loads (``busier_people``, ``busier_shifts``) and group totals (``n_people``,
    ``n_shifts``). A group with n shifts has at most sqrt(2n) distinct loads, so window partitions
    stay small.
    """
    window = Window.partitionBy(*group_cols).orderBy(desc("shifts"))
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    people = F.sum("people")
    shifts = expr("sum(people * shifts)")
    return (
        _shifts_per_person(entries, group_cols)
        .groupBy(*group_cols, "shifts")
        .agg(count("*").alias("people"), F.min("person").alias("first_person"))
        .withColumns(
            {
                "busier_people": zeroifnull(people.over(preceding_frame)),
                "busier_shifts": zeroifnull(shifts.over(preceding_frame)),
                "n_people": people.over(full_frame),
                "n_shifts": shifts.over(full_frame),
            }
        )
    )


def workload_fairness(entries: DataFrame) -> DataFrame:
    """Compute the min, max, exact median and Gini coefficient of loads per team and month.

    In the sum of pairwise differences, each load is added once per lower load and subtracted once
    per higher load, so the Gini coefficient needs no self-join.
    """

    def load_at(position: str) -> Column:
        return expr(f"min(shifts) FILTER (WHERE busier_people <= {position})")

    median = (load_at("(n_people - 1) DIV 2") + load_at("n_people DIV 2")) / 2
    gini_term = (
        "CAST(people * shifts AS DOUBLE) * (n_people - people - 2 * busier_people)"
    )
    return (
        _load_histogram(entries, TEAM_MONTH)
        .groupBy(*TEAM_MONTH, "n_people", "n_shifts")
        .agg(
            F.min("shifts").alias("min_load"),
            F.max("shifts").alias("max_load"),
            median.alias("median_load"),
            expr(f"sum({gini_term}) / (CAST(n_people AS DOUBLE) * n_shifts) AS gini"),
        )
    )


def key_person_risk(entries: DataFrame) -> DataFrame:
    """Return the top person and the fewest people covering half the shifts, per team and role."""
    remaining = "greatest(n_shifts - 2 * busier_shifts, 0)"
    return (
        _load_histogram(entries, ("team_id", "role"))
        .groupBy("team_id", "role", "n_shifts", "n_people")
        .agg(
            max_by("first_person", "shifts").alias("top_person"),
            expr("max(shifts) / n_shifts AS top_share"),
            expr(
                f"sum(least(people, ceil({remaining} / (2 * shifts)))) AS people_for_half"
            ),
        )
    )


def service_streaks(entries: DataFrame, min_length: int = 3) -> DataFrame:
    """Find runs where a person serves at least ``min_length`` consecutive team service dates.

    Dates are collected into one array per team and per person; the calendar bounds their size.
    """
    dates = sort_array(collect_set("service_date"))
    calendars = aggregate_by_key(
        aggregate_by_key(entries, TEAM_DAY), ["team_id"], calendar=dates
    )
    date_positions = transform("dates", lambda day: array_position("calendar", day))
    return (
        join_on(
            aggregate_by_key(filter_named_and_dated(entries), PERSON, dates=dates),
            calendars,
            ["team_id"],
        )
        .withColumn("served", date_positions)
        .select(
            *PERSON,
            "calendar",
            inline(consecutive_runs("served", lambda a, b: a + 1 == b)),
        )
        .selectExpr(
            *PERSON,
            "calendar[first - 1] AS first_date",
            "calendar[last - 1] AS last_date",
            "last - first + 1 AS n_dates",
        )
        .filter(col("n_dates") >= min_length)
    )


def rolling_workload(entries: DataFrame) -> DataFrame:
    """Compute daily, rolling 28-day and cumulative shifts, and rest days, per person and date."""
    window = window_by(PERSON).orderBy("day")
    shifts = F.sum("shifts")
    return (
        aggregate_by_key(filter_named_and_dated(entries), PERSON_DAY, shifts=count("*"))
        .withColumn("day", unix_date("service_date"))
        .select(
            *PERSON_DAY,
            "shifts",
            shifts.over(window.rangeBetween(-27, 0)).alias("shifts_28d"),
            (col("day") - lag("day").over(window)).alias("rest_days"),
            shifts.over(window.rowsBetween(Window.unboundedPreceding, 0)).alias(
                "shifts_to_date"
            ),
        )
    )


def role_rotation(entries: DataFrame, roles: Sequence[Role] = ROLES) -> DataFrame:
    """Return each person's shifts per role and most frequent role; ``roles`` order breaks ties."""
    keys = role_keys(roles)
    counts = {f"n_{key}": count_if(col("role") == key) for key in keys}
    count_array = array(*counts)
    max_count = array_max(count_array)
    main_role = element_at(
        lit(keys), array_position(count_array, max_count).cast("int")
    )
    shifts = filter_named(entries).filter(col("role").isin(keys))
    return aggregate_by_key(shifts, PERSON, total=count("*"), **counts).select(
        *PERSON,
        *counts,
        size(array_remove(count_array, 0)).alias("n_roles"),
        main_role.alias("main_role"),
        (max_count / col("total")).alias("main_share"),
    )


def volunteer_retention(entries: DataFrame) -> DataFrame:
    """Compute monthly retention across all teams, with cohorts defined by first month served."""
    active = aggregate_by_key(
        filter_named(entries).withColumn("month", month_start("period")),
        [*PERSON, "month"],
    )
    cohorts = (
        aggregate_by_key(active, PERSON, months=collect_list("month"))
        .selectExpr("array_min(months) AS cohort", "explode(months) AS month")
        .groupBy("cohort", "month")
        .count()
        .groupBy("cohort")
        .agg(expr("map_from_entries(collect_list(struct(month, count))) AS active"))
    )
    # An unpartitioned window is safe here because there is only one row per cohort month.
    last_month = expr("max(array_max(map_keys(active))) OVER ()")
    return (
        cohorts.withColumn("span", month_diff("cohort", last_month))
        .selectExpr("cohort", "active", "explode(sequence(0, span)) AS months_since")
        .selectExpr(
            "cohort",
            "months_since",
            "active[cohort] AS cohort_size",
            "coalesce(try_element_at(active, add_months(cohort, months_since)), 0) AS n_active",
        )
        .selectExpr("*", "n_active / cohort_size AS retention")
    )


def crew_pairs(entries: DataFrame) -> DataFrame:
    """Compute the shared service count and Jaccard similarity for people who serve together.

    Pairs are generated only within each service's small crew, never across a whole team.
    """
    crews = (
        filter_named(entries)
        .groupBy("service_id", "team_id")
        .agg(sort_array(collect_set("person")).alias("crew"))
        .selectExpr("team_id", "crew", "posexplode(crew) AS (place, person)")
    )
    service_counts = aggregate_by_key(crews, PERSON, n=count("*"))
    service_pairs = crews.selectExpr(
        "team_id",
        "person AS person_a",
        "explode(slice(crew, place + 2, size(crew))) AS person_b",
    )
    pairs = aggregate_by_key(
        service_pairs, service_pairs.columns, n_together=count("*")
    )
    for side in "ab":
        counts = service_counts.withColumnsRenamed(
            {"person": f"person_{side}", "n": f"n_{side}"}
        )
        pairs = join_on(pairs, counts, ["team_id", f"person_{side}"])
    return pairs.selectExpr("*", "n_together / (n_a + n_b - n_together) AS overlap")


def training_progress(restrictions: DataFrame, entries: DataFrame) -> DataFrame:
    """Summarize the trainee's experience in other roles for each restriction."""
    trainees = aggregate_by_key(
        filter_named(restrictions).filter("role != ''"), [*PERSON, "role"]
    )
    role_stats = aggregate_by_key(
        filter_named(entries).withColumnRenamed("role", "served"),
        [*PERSON, "served"],
        shifts=count("*"),
        periods=collect_set("period"),
        last_date=F.max("service_date"),
    )
    role_filter = "FILTER (WHERE served != role)"
    return aggregate_by_key(
        join_on(trainees, role_stats, PERSON, "left"),
        trainees.columns,
        other_shifts=expr(f"coalesce(sum(shifts) {role_filter}, 0)"),
        other_roles=expr(f"count(served) {role_filter}"),
        n_months=expr(
            f"bigint(size(array_distinct(flatten(collect_set(periods) {role_filter}))))"
        ),
        last_date=expr(f"max(last_date) {role_filter}"),
        restricted_shifts=expr("coalesce(sum(shifts) FILTER (WHERE served = role), 0)"),
    )


def personal_agendas(entries: DataFrame, services: DataFrame) -> DataFrame:
    """Build a one-line agenda per person and month, listing assignments and standby dates."""
    assignments = entries.selectExpr(
        *TEAM_MONTH, "service_date", "role", "true AS is_duty", "person"
    )
    standby = services.selectExpr(
        *TEAM_MONTH, "service_date", "'standby'", "false", "explode(standby)"
    )
    item_expr = "concat(CAST(service_date AS STRING), ' ', role)"
    monthly_items = aggregate_by_key(
        filter_named_and_dated(assignments.union(standby)),
        [*TEAM_MONTH, "person"],
        duties=expr(f"collect_set({item_expr}) FILTER (WHERE is_duty)"),
        standby=expr(f"collect_set({item_expr}) FILTER (WHERE NOT is_duty)"),
    )
    return monthly_items.selectExpr(
        *TEAM_MONTH,
        "person",
        "bigint(size(duties)) AS n_duties",
        "bigint(size(standby)) AS n_standby",
        "array_join(sort_array(concat(duties, standby)), '; ') AS agenda",
    )
