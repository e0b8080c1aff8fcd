"""Month-end close: resolve who served after all dropouts and build the final documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    isnull,
    posexplode,
    sort_array,
    struct,
)

from rosterspark.functions.lists import elements
from rosterspark.jobs.monthly import DRAFT_KEY, get_draft_staffing
from rosterspark.model import PERSON_DAY, ROLES, Role
from rosterspark.operators.keyed import join_on
from rosterspark.operators.nesting import nest_drafts
from rosterspark.operators.replacements import resolve_chain_outcomes
from rosterspark.session import checkpoint
from rosterspark.sources.store import Store, Table
from rosterspark.sources.tables import Tables

FINAL_DOCUMENTS = Table("final_documents", ["draft_id"], format="json")
CLOSED_DRAFTS = Table("closed_drafts", ["draft_id"], month="period")
FINAL_ROSTER = Table(
    "final_roster", ["draft_id"], month="period", header=CLOSED_DRAFTS.name
)
FINAL_COUNTS = Table(
    "final_counts", ["draft_id"], month="period", header=CLOSED_DRAFTS.name
)


def final_roster(
    drafts: DataFrame, staffing: DataFrame, dropouts: DataFrame
) -> DataFrame:
    """Return each filled slot with its ``planned_person`` and ``serving_person`` (null if vacant)."""
    slots = (
        staffing.select("draft_id", "service_id", "service_date", "crew")
        .join(drafts.select(*DRAFT_KEY), "draft_id")
        .select(
            *DRAFT_KEY,
            "service_id",
            "service_date",
            posexplode("crew").alias("role_pos", "slot"),
        )
        .select(
            *DRAFT_KEY,
            "service_id",
            "service_date",
            "role_pos",
            "slot.role",
            "slot.person",
        )
    )
    return join_on(
        slots, resolve_chain_outcomes(dropouts), PERSON_DAY, "left"
    ).selectExpr(
        *slots.drop("person").columns,
        "person AS planned_person",
        "if(outcome IS NULL, person, final_person) AS serving_person",
    )


def final_counts(roster: DataFrame) -> DataFrame:
    """Count the slots planned, given up, left vacant, taken over and served per draft and person."""

    def count_where(condition: Column, alias: str) -> Column:
        return count_if(condition).alias(alias)

    slot_people = array_compact(
        array_distinct(array("planned_person", "serving_person"))
    )
    is_planned = expr("person <=> planned_person")
    has_served = expr("person <=> serving_person")
    return (
        roster.withColumn("person", explode(slot_people))
        .groupBy(*DRAFT_KEY, "person")
        .agg(
            count_where(is_planned, "planned"),
            count_where(is_planned & ~has_served, "given_up"),
            count_where(isnull("serving_person"), "left_vacant"),
            count_where(has_served & ~is_planned, "taken_over"),
            count_where(has_served, "served"),
        )
    )


def close_drafts(
    drafts: DataFrame,
    services: DataFrame,
    entries: DataFrame,
    dropouts: DataFrame,
    store: Store,
    roles: Sequence[Role] = ROLES,
    whole_sheet: bool = False,
) -> None:
    """Upsert the final roster, counts and document of the given drafts, leaving others unchanged."""
    staffing = get_draft_staffing(drafts, services, entries, roles, whole_sheet)
    roster = checkpoint(final_roster(drafts, staffing, dropouts))
    slot = struct("role_pos", "role", col("serving_person").alias("person"))
    crews = (
        roster.filter("serving_person IS NOT NULL")
        .groupBy("service_id")
        .agg(sort_array(collect_list(slot)).alias("crew"))
    )
    final_staffing = staffing.drop("crew").join(crews, "service_id", "left")
    outputs = {
        CLOSED_DRAFTS: drafts.select(*DRAFT_KEY),
        FINAL_ROSTER: roster.drop("role_pos"),
        FINAL_COUNTS: final_counts(roster),
        FINAL_DOCUMENTS: nest_drafts(
            drafts, final_staffing.withColumn("crew", elements("crew")), roles
        ),
    }
    store.commit(*(table.upsert(df) for table, df in outputs.items()))


def close_month(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Close every drafted month and return each person's planned and actual shift counts."""
    tables = Tables(spark, data_dir)
    store = Store(spark, output)
    table_names = ("roster_drafts", "draft_services", "shift_entries", "dropouts")
    close_drafts(*(tables[name] for name in table_names), store, whole_sheet=True)
    return store.read(FINAL_COUNTS)
