"""Predict dropout risk for upcoming shifts.

A dropout notice cancels all of a person's shifts on a date, so each training example is a duty:
one person on one date.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    expr,
    lit,
    log,
    unix_date,
    when,
)

from rosterspark.functions.dates import is_sunday, month_start
from rosterspark.model import PERSON, PERSON_DAY
from rosterspark.operators.facts import build_day_facts
from rosterspark.operators.keyed import join_on, window_by
from rosterspark.session import checkpoint

# Prior strength: a person's history outweighs the overall dropout rate after this many duties.
PRIOR_DUTIES = 10

_FLAG_FEATURES = ("said_no", "silent", "on_sunday", "double_booked")


def _build_duty_features(
    entries: DataFrame, dropouts: DataFrame, answers: DataFrame, cutoff: date
) -> DataFrame:
    """Build the label and point-in-time features for each duty.

    A person's history covers only earlier months, up to the cutoff. This prevents label leakage:
    neither training nor upcoming duties see their own outcome. The window has at most one row per
    date.
    """
    advance_answers = answers.filter("CAST(received_at AS DATE) < service_date")
    as_of_date = when(
        col("service_date") < cutoff, month_start("service_date")
    ).otherwise(cutoff)
    person_window = window_by(PERSON).orderBy(unix_date(as_of_date))
    history_window = person_window.rangeBetween(Window.unboundedPreceding, -1)
    return (
        build_day_facts(advance_answers, shifts=entries, dropped=dropouts)
        .filter("shifts")
        .select(
            *PERSON_DAY,
            "dropped",
            count("*").over(history_window).alias("past_duties"),
            count_if("dropped").over(history_window).alias("past_drops"),
            expr("answered AND NOT available AS said_no"),
            expr("NOT answered AS silent"),
            is_sunday("service_date").alias("on_sunday"),
            expr("n_shifts > 1 AS double_booked"),
        )
    )


def _fit(training: DataFrame) -> Column:
    """Fit a logistic regression and return the dropout probability as a column expression.

    Duties with identical features and label are aggregated first, so training iterates over a small
    weighted table. Falls back to the smoothed base rate unless both classes are present.
    """
    counts = checkpoint(
        training.groupBy(
            "past_duties", "past_drops", *_FLAG_FEATURES, "dropped"
        ).count()
    )
    totals = counts.selectExpr("sum(count)", "sum(count) FILTER (WHERE dropped)")
    n_duties, n_drops = totals.fillna(0).first()
    base_rate = (n_drops + 0.5) / (n_duties + 1)
    if n_drops in (0, n_duties):
        return lit(base_rate)

    smoothed_dropped = col("past_drops") + PRIOR_DUTIES * base_rate
    smoothed_served = expr("past_duties - past_drops") + PRIOR_DUTIES * (1 - base_rate)
    features = {"own_log_odds": log(smoothed_dropped / smoothed_served)}
    features |= {flag: col(flag).cast("double") for flag in _FLAG_FEATURES}
    examples = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(
        counts.withColumns({**features, "label": col("dropped").cast("double")})
    )
    model = LogisticRegression(weightCol="count", regParam=1 / n_duties).fit(examples)
    # Round so the result does not depend on floating-point summation order across partitions.
    intercept, *weights = (
        round(float(w), 6) for w in (model.intercept, *model.coefficients)
    )
    log_odds = sum(
        (w * feature for w, feature in zip(weights, features.values())), intercept
    )
    return 1 / (1 + exp(-log_odds))


def dropout_risk(
    entries: DataFrame, dropouts: DataFrame, answers: DataFrame, cutoff: date
) -> DataFrame:
    """Predict ``risk`` for each shift on or after ``cutoff``, with the actual ``dropped`` label.

    Features are the person's smoothed dropout history, the weekday, whether they have multiple
    shifts that day, and their latest answer received before the service date.
    """
    is_upcoming = col("service_date") >= cutoff
    duties = checkpoint(_build_duty_features(entries, dropouts, answers, cutoff))
    risk = _fit(duties.filter(~is_upcoming)).alias("risk")
    return join_on(
        entries.filter(is_upcoming).select("entry_id", *PERSON_DAY),
        duties.filter(is_upcoming).select(*PERSON_DAY, "dropped", risk),
        PERSON_DAY,
    )
