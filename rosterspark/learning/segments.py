"""Segment volunteers by their availability patterns."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    hypot,
    least,
    weekday,
    when,
)

from rosterspark.model import PERSON, SUNDAY, THURSDAY
from rosterspark.operators.facts import latest_answers
from rosterspark.operators.keyed import aggregate_by_key
from rosterspark.session import checkpoint, run_actions_concurrently

_RATE_WEEKDAYS = {"sunday_rate": SUNDAY.weekday, "thursday_rate": THURSDAY.weekday}

# k-means can converge to a poor local optimum, so fit with several seeds and keep the best.
_SEEDS = (1, 2, 3)


def _fit_centroids(person_rates: DataFrame, n_segments: int) -> list[tuple[float, ...]]:
    """Fit centroids to distinct rate pairs, weighted by person count and sorted for determinism."""
    pairs = checkpoint(
        person_rates.groupBy(*_RATE_WEEKDAYS).count().orderBy(*_RATE_WEEKDAYS)
    )
    if (
        len(first_pairs := pairs.select(*_RATE_WEEKDAYS).take(n_segments + 1))
        <= n_segments
    ):
        return [tuple(pair) for pair in first_pairs] or [(0.0, 0.0)]
    points = VectorAssembler(
        inputCols=list(_RATE_WEEKDAYS), outputCol="features"
    ).transform(pairs)

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=n_segments, seed=seed, weightCol="count", tol=1e-3).fit(points)

    models = run_actions_concurrently(person_rates.sparkSession, fit, _SEEDS)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(tuple(centroid.tolist()) for centroid in best_model.clusterCenters())


def volunteer_segments(
    answers: DataFrame, n_segments: int = 4, min_answers: int = 4
) -> DataFrame:
    """Return each person's Sunday and Thursday availability rates and k-means ``segment``.

    Only people with at least ``min_answers`` on each of the two weekdays are included. Segments are
    numbered by ascending Sunday rate.
    """
    available = col("available").cast("int")
    weekday_answers = {
        name: when(weekday("service_date") == day, available)
        for name, day in _RATE_WEEKDAYS.items()
    }
    person_rates = aggregate_by_key(
        latest_answers(answers),
        PERSON,
        **{name: avg(answer) for name, answer in weekday_answers.items()},
        n_answers=least(*map(count, weekday_answers.values())),
    )
    person_rates = checkpoint(
        person_rates.filter(col("n_answers") >= min_answers).drop("n_answers")
    )
    distances = array(
        *(
            hypot(col("sunday_rate") - sunday, col("thursday_rate") - thursday)
            for sunday, thursday in _fit_centroids(person_rates, n_segments)
        )
    )
    nearest_index = array_position(distances, array_min(distances)) - 1
    return person_rates.withColumn("segment", nearest_index.cast("int"))
