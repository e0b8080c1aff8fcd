"""Forecast each person's availability from their past answers."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, get, lit, zeroifnull

from rosterspark.model import PERSON, PERSON_DAY
from rosterspark.operators.facts import latest_answers
from rosterspark.operators.keyed import join_on, aggregate_by_key
from rosterspark.session import checkpoint

# Bounds on the intraclass correlation: the share of answer variance that is between people.
_CORRELATION_BOUNDS = (0.01, 0.9)


def _weekday_priors(answer_counts: DataFrame) -> tuple[Column, Column]:
    """Return the prior pseudo-counts of yes answers and total answers for each row's weekday.

    These parameterize a beta-binomial model fitted by the method of moments: the higher the
    within-person correlation, the weaker the prior. Moments are aggregated in Spark, so only one
    row per weekday is collected to the driver.
    """
    moments = answer_counts.groupBy("weekday").agg(
        expr("(sum(n_yes) + 0.5) / (sum(n) + 1)").cast("double"),
        expr("try_divide(sum(n_yes * (n_yes - 1)), sum(n * (n - 1)))"),
    )
    prior_yes, prior_total = [0.5] * 7, [1.0] * 7
    for weekday, rate, p_both_yes in moments.collect():
        correlation = (
            0.5 if p_both_yes is None else (p_both_yes - rate**2) / (rate - rate**2)
        )
        prior_total[weekday] = (
            1 / min(max(correlation, _CORRELATION_BOUNDS[0]), _CORRELATION_BOUNDS[1])
            - 1
        )
        prior_yes[weekday] = rate * prior_total[weekday]
    return get(lit(prior_yes), "weekday"), get(lit(prior_total), "weekday")


def availability_forecast(answers: DataFrame, cutoff: date) -> DataFrame:
    """Predict availability per person and date on or after ``cutoff``, with the actual answer.

    The probability is the person's pre-cutoff rate for that weekday, shrunk towards the population
    rate. Fewer answers mean more shrinkage, and a person with no history gets the population rate.
    """
    examples = (
        latest_answers(answers)
        .filter("available IS NOT NULL")
        .withColumn("weekday", F.weekday("service_date"))
    )
    is_upcoming = col("service_date") >= cutoff
    keys = [*PERSON, "weekday"]
    answer_counts = checkpoint(
        aggregate_by_key(
            examples.filter(~is_upcoming),
            keys,
            n=count("*"),
            n_yes=count_if("available"),
        )
    )
    prior_yes, prior_total = _weekday_priors(answer_counts)
    probability = (zeroifnull("n_yes") + prior_yes) / (zeroifnull("n") + prior_total)
    return join_on(examples.filter(is_upcoming), answer_counts, keys, "left").select(
        *PERSON_DAY, "available", probability.alias("p_available")
    )
