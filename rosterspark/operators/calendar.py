"""Generate the Thursday and Sunday service calendar and validate drafts against it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_union,
    bool_or,
    col,
    collect_list,
    count,
    explode,
    map_from_entries,
    map_keys,
    posexplode,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from rosterspark.functions.dates import (
    format_day_of_month,
    day_type_for,
    is_sunday,
    service_dates,
)
from rosterspark.functions.documents import day_label
from rosterspark.functions.lists import all_matching_names, elements, named_struct
from rosterspark.model import TEAM_MONTH


def service_calendar(drafts: DataFrame) -> DataFrame:
    """Return one row per Thursday and Sunday in each draft's month, with the draft's start time."""
    on_sunday = is_sunday("service_date")
    start_time = when(on_sunday, col("sunday_time")).otherwise(col("thursday_time"))
    dates = posexplode(service_dates("period")).alias("service_pos", "service_date")
    return drafts.select("*", dates).select(
        "draft_id",
        *TEAM_MONTH,
        "service_date",
        "service_pos",
        format_day_of_month("service_date").alias("day_text"),
        on_sunday.alias("is_sunday"),
        day_type_for("service_date").alias("day_type"),
        day_label(on_sunday).alias("day_label"),
        start_time.alias("start_time"),
    )


def calendar_gaps(drafts: DataFrame, services: DataFrame) -> DataFrame:
    """Return the dates where a draft does not match its calendar, one row per ``issue``.

    A date is ``missing``, ``off_calendar``, ``repeated`` or has a service of the ``wrong_type``.
    """
    is_wrong_type = ~col("day_type").eqNullSafe(day_type_for("service_date"))
    planned = (
        services.filter("service_date IS NOT NULL")
        .groupBy("draft_id", "service_date")
        .agg(named_struct(n=count("*"), mistyped=bool_or(is_wrong_type)).alias("day"))
        .groupBy("draft_id")
        .agg(
            map_from_entries(collect_list(struct("service_date", "day"))).alias(
                "planned"
            )
        )
    )
    dates = array_union("calendar", elements(map_keys("planned")))
    is_expected = array_contains("calendar", col("service_date"))
    n_services = zeroifnull("day.n")
    issues = all_matching_names(
        missing=n_services == 0,
        off_calendar=~is_expected,
        repeated=n_services > 1,
        wrong_type=is_expected & col("day.mistyped"),
    )
    return (
        drafts.join(planned, "draft_id", "left")
        .withColumn("calendar", service_dates("period"))
        .withColumn("service_date", explode(dates))
        .withColumn("day", try_element_at("planned", "service_date"))
        .withColumn("issue", explode(issues))
        .select(
            "draft_id",
            "team_id",
            "service_date",
            "issue",
            n_services.alias("n_services"),
        )
    )
