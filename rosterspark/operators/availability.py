"""Metrics on availability survey answers and how the roster used them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    try_divide,
    xxhash64,
)

from rosterspark.functions.dates import month_start
from rosterspark.functions.lists import elements, first_matching_name
from rosterspark.model import PERSON, PERSON_DAY
from rosterspark.operators import ordered
from rosterspark.operators.facts import (
    filter_named_and_dated,
    build_day_facts,
    filter_named,
    with_sortable_answer,
    with_month,
)
from rosterspark.operators.keyed import join_on, aggregate_by_key

# 2^14 registers give a standard error below 1%.
_SKETCH_BITS = 14

# The relative rank error of the quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def availability_use(answers: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute dates offered, dates served and the share of offers used, per person and month."""
    day_facts = build_day_facts(answers, served=entries).filter("available OR served")
    monthly_counts = aggregate_by_key(
        with_month(day_facts),
        ("team_id", "month", "person"),
        n_offered=count_if("available"),
        n_served=count_if("served"),
        n_used=expr("count_if(available AND served)"),
    )
    return monthly_counts.withColumn("use_rate", try_divide("n_used", "n_offered"))


def survey_nonresponders(
    members: DataFrame, drafts: DataFrame, answers: DataFrame
) -> DataFrame:
    """Return the members in each drafted month with no yes or no answer for any of its dates.

    The collected arrays hold only distinct months, which bounds their size.
    """
    drafted = aggregate_by_key(
        drafts, ["team_id"], drafted=collect_set(month_start("period"))
    )
    memberships = (
        join_on(filter_named(members), drafted, ["team_id"])
        .withColumn("month", explode("drafted"))
        .filter(
            "(joined_on > last_day(month)) IS NOT TRUE AND (left_on < month) IS NOT TRUE"
        )
    )
    due_months = aggregate_by_key(memberships, PERSON, due=collect_set("month"))
    responses = filter_named_and_dated(answers).filter("available IS NOT NULL")
    responses = aggregate_by_key(with_month(responses), [*PERSON, "month"])
    answered_months = aggregate_by_key(
        responses, PERSON, answered=collect_list("month")
    )
    return (
        join_on(due_months, answered_months, PERSON, "left")
        .withColumn("month", explode(array_except("due", elements("answered"))))
        .selectExpr(
            "team_id",
            "month",
            "person",
            "array_max(filter(answered, earlier -> earlier < month)) AS last_answered_month",
        )
    )


def availability_at_assignment(entries: DataFrame, answers: DataFrame) -> DataFrame:
    """Return each shift's answer as of the time it was entered, along with the final answer.

    The ``status`` is ``confirmed`` if both are yes, ``withdrawn`` if only the as-of answer is,
    ``confirmed_later`` if only the final answer is, and ``unconfirmed`` otherwise.

    The as-of join uses a union and a window per person and date to avoid pairing every shift with
    every answer. On ties the answer comes first, since it has no ``entry_id`` and nulls sort first.
    """
    order_by = ("at", "entry_id")
    received = with_sortable_answer(answers).withColumnRenamed("received_at", "at")
    timeline = aggregate_by_key(
        received, [*PERSON_DAY, "at"], answer=F.max("answer")
    ).unionByName(
        filter_named_and_dated(entries).selectExpr(
            *PERSON_DAY, "entered_at AS at", "entry_id"
        ),
        allowMissingColumns=True,
    )
    windowed = ordered.with_window_columns(
        ordered.split_large_groups(timeline, PERSON_DAY, order_by),
        PERSON_DAY,
        order_by,
        known=ordered.max_preceding(col("answer")),
        final=ordered.group_max(col("answer")),
    )
    was_available = col("known.available")
    is_available = col("final.available")
    status = first_matching_name(
        confirmed=was_available & is_available,
        withdrawn=was_available,
        confirmed_later=is_available,
        otherwise="unconfirmed",
    )
    return windowed.filter("entry_id IS NOT NULL").select(
        "entry_id",
        *PERSON_DAY,
        col("known.answer_id").alias("known_answer_id"),
        col("final.answer_id").alias("final_answer_id"),
        status.alias("status"),
    )


def approx_active_volunteers(answers: DataFrame) -> DataFrame:
    """Estimate monthly, rolling three-month and cumulative counts of distinct respondents.

    A single scan builds one HyperLogLog sketch per team and month. The sketches are merged by
    month, then over windows of the monthly rows for the longer periods. Team counts are exact.
    """
    sketch = hll_sketch_agg(xxhash64(*PERSON), _SKETCH_BITS)
    team_sketches = aggregate_by_key(
        with_month(filter_named_and_dated(answers)), ["month", "team_id"], sketch=sketch
    )
    monthly_sketches = team_sketches.groupBy("month").agg(
        count("*").alias("n_teams"), hll_union_agg("sketch").alias("sketch")
    )
    month_window = Window.orderBy(expr("year(month) * 12 + month(month)"))
    frame_starts = {
        "n_month": 0,
        "n_3_months": -2,
        "n_to_date": Window.unboundedPreceding,
    }
    merged = hll_union_agg("sketch")
    return monthly_sketches.select(
        "month",
        "n_teams",
        *(
            hll_sketch_estimate(merged.over(month_window.rangeBetween(start, 0))).alias(
                name
            )
            for name, start in frame_starts.items()
        ),
    )


def approx_answer_lead_times(answers: DataFrame) -> DataFrame:
    """Estimate the monthly p10, p50 and p90 lead time from answer to service date, in hours."""
    hours = "timestampdiff(MICROSECOND, answered_at, CAST(service_date AS TIMESTAMP_NTZ)) / 3.6e9"
    quantiles = percentile_approx(expr(hours), [0.1, 0.5, 0.9], _QUANTILE_ACCURACY)
    return (
        answers.filter("service_date IS NOT NULL")
        .select("answer_id", "service_date", "answered_at")
        .distinct()
        .groupBy(month_start("service_date").alias("month"))
        .agg(count("*").alias("n_answers"), quantiles.alias("hours"))
        .selectExpr(
            "month",
            "n_answers",
            "hours[0] AS p10_hours",
            "hours[1] AS p50_hours",
            "hours[2] AS p90_hours",
        )
    )
