"""Process dropout notices: find candidates, audit replacements and resolve replacement chains."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    struct,
    zeroifnull,
)

from rosterspark.functions.lists import first_matching_name
from rosterspark.functions.text import is_named
from rosterspark.model import NOTICE_ORDER, PERSON, PERSON_DAY, PERSON_ROLE, TEAM_DAY
from rosterspark.operators import graphs
from rosterspark.operators.facts import filter_named_and_dated, filter_named
from rosterspark.operators.keyed import (
    with_match_flag,
    semi_join,
    join_on,
    lacking,
    aggregate_by_key,
    union_by_name,
)
from rosterspark.operators.rules import SHIFT_COLUMNS
from rosterspark.session import checkpoint


def has_replacement() -> Column:
    """Check whether a notice names someone else as replacement. Never null for a named person."""
    return is_named("replacement") & expr("replacement != person")


def latest_notices(dropouts: DataFrame) -> DataFrame:
    """Return the latest notice per person and date, with the ``first_reported`` timestamp."""
    notices = aggregate_by_key(
        filter_named_and_dated(dropouts),
        PERSON_DAY,
        notice=F.max(struct(*NOTICE_ORDER, "replacement")),
        first_reported=F.min("reported_at"),
    )
    return notices.select(*PERSON_DAY, "notice.*", "first_reported")


def _rename_person_column(df: DataFrame, new_name: str) -> DataFrame:
    """Rename ``person`` so a lookup table can be joined on someone other than the shift's assignee."""
    return df.withColumnRenamed("person", new_name)


def _with_standby(shifts: DataFrame, services: DataFrame) -> DataFrame:
    return shifts.join(services.select("service_id", "standby"), "service_id", "left")


def _filter_trained(candidates: DataFrame, restrictions: DataFrame) -> DataFrame:
    return lacking(
        candidates,
        _rename_person_column(restrictions, "candidate"),
        ["team_id", "candidate", "role"],
    )


def replacement_candidates(
    entries: DataFrame,
    services: DataFrame,
    restrictions: DataFrame,
    dropouts: DataFrame | None = None,
) -> DataFrame:
    """For each dropped shift, return the service's standby people who are eligible for the role.

    People who have also dropped out of that date are excluded. Without ``dropouts``, candidates are
    returned for every dated shift.
    """
    shifts = (
        filter_named_and_dated(entries)
        if dropouts is None
        else semi_join(filter_named_and_dated(entries), dropouts, PERSON_DAY)
    )
    candidates = (
        _with_standby(shifts, services)
        .selectExpr(*SHIFT_COLUMNS, "posexplode(standby) AS (standby_pos, candidate)")
        .filter("candidate != ''")
    )
    if dropouts is not None:
        candidates = lacking(
            candidates,
            _rename_person_column(dropouts, "candidate"),
            [*TEAM_DAY, "candidate"],
        )
    return _filter_trained(candidates, restrictions)


def cover_options(
    entries: DataFrame, services: DataFrame, restrictions: DataFrame
) -> DataFrame:
    """For each dated shift, return the people on the service's standby list who could cover it.

    Candidates must be trained for the role and have no shift in that service or in the team that
    day, which also excludes the assignee. Duplicate standby names keep their first position.

    Each standby name is checked once per service. Candidates are joined to the service's shifts
    last, so the resulting pairs are never shuffled.
    """
    crews = filter_named(entries).groupBy("service_id")
    crews = crews.agg(
        collect_set("person").alias("crew"),
        collect_set(struct(*TEAM_DAY)).alias("days"),
    )
    candidates = (
        _with_standby(crews, services)
        .selectExpr("service_id", "standby", "crew", "inline(days)")
        .withColumn("person", explode(array_except("standby", "crew")))
        .withColumn("standby_pos", expr("int(array_position(standby, person) - 1)"))
    )
    # The two arrays collected per person are bounded by the number of dates and roles.
    constraints = aggregate_by_key(
        union_by_name(
            filter_named_and_dated(entries).select(*PERSON_DAY),
            restrictions.select(*PERSON_ROLE),
        ),
        PERSON,
        busy=collect_set("service_date"),
        barred=collect_set("role"),
    )
    available = (
        join_on(filter_named_and_dated(candidates), constraints, PERSON, "left")
        .filter("array_contains(busy, service_date) IS NOT TRUE")
        .withColumn("day", struct(*TEAM_DAY))
        .selectExpr("service_id", "day", "standby_pos", "person AS candidate", "barred")
    )
    return (
        filter_named_and_dated(entries)
        .join(available, "service_id")
        .filter("team_id <=> day.team_id AND service_date = day.service_date")
        .filter("array_contains(barred, role) IS NOT TRUE")
        .select(*SHIFT_COLUMNS, "standby_pos", "candidate")
    )


def dropout_alerts(
    notices: DataFrame, entries: DataFrame, services: DataFrame, restrictions: DataFrame
) -> DataFrame:
    """Return one alert per distinct notice and affected shift.

    ``suggestion`` is the first other person on the standby list who is eligible for the role. An
    alert is ``urgent`` if no replacement was named and the notice was reported the day before the
    service or later.
    """
    alert_cols = ("notice_id", "entry_id", *PERSON_DAY, "role", "replacement")
    shifts = entries.select("entry_id", "service_id", *PERSON_DAY, "role")
    is_late = expr("CAST(reported_at AS DATE) >= date_sub(service_date, 1)")
    candidates = (
        _with_standby(
            join_on(filter_named_and_dated(notices), shifts, PERSON_DAY), services
        )
        .withColumn("urgent", ~is_named("replacement") & is_late)
        .selectExpr(
            *alert_cols, "urgent", "posexplode_outer(standby) AS (place, candidate)"
        )
    )
    candidates = with_match_flag(
        candidates,
        _rename_person_column(restrictions, "candidate"),
        ["team_id", "candidate", "role"],
        "barred",
    )
    eligible_sql = "candidate != '' AND candidate != person AND NOT barred"
    return (
        candidates.groupBy(*alert_cols, "urgent")
        .agg(
            expr(
                f"min_by(candidate, place) FILTER (WHERE {eligible_sql}) AS suggestion"
            )
        )
        .select(*alert_cols, "suggestion", "urgent")
    )


def replacement_audit(
    dropouts: DataFrame,
    entries: DataFrame,
    services: DataFrame,
    restrictions: DataFrame,
) -> DataFrame:
    """Validate the replacement and compute the days of notice for each person and dropped date.

    The ``verdict`` is the first of ``no_shift``, ``no_replacement``, ``already_assigned``,
    ``ineligible`` and ``not_on_standby`` that applies to any of their shifts, otherwise ``ok``.
    """
    notices = checkpoint(latest_notices(dropouts))
    shifts = join_on(
        notices, entries.select("service_id", *PERSON_DAY, "role"), PERSON_DAY
    )
    shifts = with_match_flag(
        _with_standby(shifts, services),
        _rename_person_column(restrictions.select(*PERSON_ROLE), "replacement"),
        ["team_id", "replacement", "role"],
        "barred",
    )
    violation_flags = aggregate_by_key(
        shifts,
        PERSON_DAY,
        barred=bool_or("barred"),
        unlisted=expr("bool_or(array_contains(standby, replacement) IS NOT TRUE)"),
    )
    join_keys = [*TEAM_DAY, "replacement"]
    assigned = semi_join(
        _rename_person_column(entries, "replacement"), notices, join_keys
    )
    flagged = with_match_flag(
        join_on(notices, violation_flags, PERSON_DAY, "left"),
        assigned,
        join_keys,
        "busy",
    )
    verdict = first_matching_name(
        no_shift=col("barred").isNull(),
        no_replacement=~has_replacement(),
        already_assigned=col("busy"),
        ineligible=col("barred"),
        not_on_standby=col("unlisted"),
        otherwise="ok",
    )
    return flagged.select(
        *PERSON_DAY,
        "notice_id",
        "replacement",
        verdict.alias("verdict"),
        expr("datediff(service_date, CAST(first_reported AS DATE)) AS notice_days"),
    )


def resolve_chain_outcomes(dropouts: DataFrame) -> DataFrame:
    """Resolve the replacement chain for each person and date with a dropout notice.

    The ``outcome`` is ``covered`` (by ``final_person``), ``vacant`` or ``cycle``. ``hops`` counts
    the other people that the shift was reassigned to.
    """
    notices = checkpoint(
        latest_notices(dropouts).select(*PERSON_DAY, "notice_id", "replacement")
    )
    successors = notices.selectExpr(
        *TEAM_DAY, "person AS replacement", "notice_id AS next"
    )
    edges = join_on(
        notices.filter("replacement != ''"), successors, [*TEAM_DAY, "replacement"]
    )
    chains = graphs.resolve_chains(edges.selectExpr("notice_id AS node", "next"))
    final_replacements = notices.selectExpr(
        "notice_id AS last", "nullif(replacement, '') AS final_person"
    )
    resolved = (
        notices.selectExpr(*PERSON_DAY, "notice_id AS node")
        .join(chains, "node", "left")
        .withColumn("is_cycle", expr("reached IS NOT NULL AND last IS NULL"))
        .withColumn("last", coalesce("last", "node"))
        .join(final_replacements, "last")
        .withColumn("final_person", expr("if(is_cycle, NULL, final_person)"))
    )
    is_covered = col("final_person").isNotNull()
    outcome = first_matching_name(
        cycle=col("is_cycle"), covered=is_covered, otherwise="vacant"
    )
    return resolved.select(
        *PERSON_DAY,
        outcome.alias("outcome"),
        "final_person",
        (zeroifnull("reached") + is_covered.cast("int")).cast("int").alias("hops"),
    )


def replacement_chains(entries: DataFrame, dropouts: DataFrame) -> DataFrame:
    """Join each dropped shift to its ``resolve_chain_outcomes`` result, for any chain length."""
    return join_on(
        filter_named_and_dated(entries), resolve_chain_outcomes(dropouts), PERSON_DAY
    ).select("entry_id", *TEAM_DAY, "role", "person", "outcome", "final_person", "hops")


def cover_reliance_rank(dropouts: DataFrame) -> DataFrame:
    """Compute each person's PageRank in their team's graph of person-to-replacement edges."""
    handovers = latest_notices(dropouts).filter(has_replacement())
    edges = handovers.selectExpr(
        "team_id AS graph", "person AS source", "replacement AS target"
    )
    return graphs.pagerank(
        aggregate_by_key(edges, edges.columns, weight=count("*"))
    ).selectExpr(
        "graph AS team_id",
        "node AS person",
        "weight_in AS covers_given",
        "weight_out AS covers_asked",
        "score",
    )
