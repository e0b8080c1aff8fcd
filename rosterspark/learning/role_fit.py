"""Recommend roles for each person from their shift history."""

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    ceil,
    col,
    collect_set,
    datediff,
    greatest,
    lit,
    posexplode,
    sort_array,
    when,
)

from rosterspark.functions.documents import role_keys
from rosterspark.functions.lists import elements, named_struct
from rosterspark.model import PERSON, ROLES, Role
from rosterspark.operators.facts import filter_named_and_dated
from rosterspark.operators.keyed import join_on, aggregate_by_key
from rosterspark.session import checkpoint

# Half-life of the exponential decay applied to shift weights.
HALF_LIFE_DAYS = 180

# Weight of the role affinity prior, as an equivalent number of the person's recent shifts.
PRIOR_SHIFTS = 2


def _role_affinity_matrix(profiles: DataFrame, n_roles: int) -> np.ndarray:
    """Return a matrix where ``[a, b]`` is role ``b``'s share of work among people in role ``a``."""
    cooccurrence = profiles.selectExpr(
        *(
            f"sum(share[{a}] * share[{b}])"
            for a in range(n_roles)
            for b in range(n_roles)
        )
    )
    smoothed = (
        np.reshape(cooccurrence.fillna(0).first(), (n_roles, n_roles)) + 1 / n_roles
    )
    return np.round(smoothed / smoothed.sum(axis=1, keepdims=True), 6)


def role_recommendations(
    entries: DataFrame,
    restrictions: DataFrame,
    cutoff: date,
    roles: Sequence[Role] = ROLES,
) -> DataFrame:
    """Score and rank the allowed roles for each person who served before ``cutoff``.

    The ``score`` estimates the role's share of the person's future shifts. It blends their
    recency-weighted role distribution with a prior based on role co-occurrence across all teams.
    The prior determines the ranking of roles they have never held.
    """
    keys = role_keys(roles)
    is_known_role = col("role").isin(keys)
    recency = F.pow(0.5, datediff(lit(cutoff), "service_date") / HALF_LIFE_DAYS)
    # Use integer weights (thousandths) so the sums do not depend on row order.
    weight = greatest(ceil(1000 * recency), lit(1))
    role_weights = (
        F.sum(when(col("role") == key, weight).otherwise(0)) for key in keys
    )
    profiles = checkpoint(
        aggregate_by_key(
            filter_named_and_dated(entries).filter(
                is_known_role & (col("service_date") < cutoff)
            ),
            PERSON,
            evidence=F.sum(weight) / 1000,
            share=array(*(role_weight / F.sum(weight) for role_weight in role_weights)),
        )
    )
    affinity = _role_affinity_matrix(profiles, len(keys))
    share = col("share")
    evidence = col("evidence")
    candidates = []
    for index, key in enumerate(keys):
        prior_share = sum(
            share[i] * float(coef) for i, coef in enumerate(affinity[:, index])
        )
        score = (evidence * share[index] + PRIOR_SHIFTS * prior_share) / (
            evidence + PRIOR_SHIFTS
        )
        candidates.append(
            named_struct(rank=-F.round(score, 9), position=lit(index), role=lit(key))
        )
    restricted_roles = aggregate_by_key(
        restrictions.filter(is_known_role), PERSON, barred=collect_set("role")
    )
    allowed = F.filter(
        array(*candidates),
        lambda candidate: ~array_contains(elements("barred"), candidate["role"]),
    )
    return (
        join_on(profiles, restricted_roles, PERSON, "left")
        .select(*PERSON, posexplode(sort_array(allowed)).alias("place", "option"))
        .selectExpr(
            *PERSON, "option.role", "-option.rank AS score", "place + 1 AS role_rank"
        )
    )
