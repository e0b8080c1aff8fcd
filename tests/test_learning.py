"""Tests for the models: holdout accuracy, data leakage and insufficient training data."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from rosterspark.learning.dropout import dropout_risk
from rosterspark.learning.forecast import availability_forecast
from rosterspark.learning.role_fit import role_recommendations
from rosterspark.learning.segments import volunteer_segments
from rosterspark.operators.facts import filter_named_and_dated
from rosterspark.plans import predictions
from rosterspark.plans.predictions import CUTOFF
from rosterspark.sources.tables import Tables
from rosterspark.statements import build_statement
from tests.support import (
    assert_same_rows,
    to_multiset,
    run_sql,
    collect_stage_metrics,
    run_statement,
    make_survey_round,
    table,
)


@pytest.fixture
def tables(spark, medium_dir):
    return Tables(spark, medium_dir)


def filter_before_cutoff(df):
    return df.where(col("service_date") < CUTOFF)


def test_dropout_risk_meets_auc_and_calibration_targets_without_leakage(spark, tables):
    risks = predictions.dropout_risk(spark, tables.data_dir)
    pdf = risks.toPandas()
    entries = filter_named_and_dated(tables["shift_entries"])
    assert len(pdf) == entries.count() - filter_before_cutoff(entries).count()
    n_dropped = pdf.dropped.sum()
    u_statistic = pdf.risk.rank()[pdf.dropped].sum() - n_dropped * (n_dropped + 1) / 2
    assert u_statistic / (n_dropped * (len(pdf) - n_dropped)) >= 0.66
    assert abs(pdf.risk.mean() - pdf.dropped.mean()) <= 0.02

    prior_answers = tables["survey_answers"].where(
        "received_at < CAST(service_date AS TIMESTAMP_NTZ)"
    )
    leakage_free = dropout_risk(
        entries, filter_before_cutoff(tables["dropouts"]), prior_answers, CUTOFF
    )
    assert to_multiset(leakage_free, "entry_id", "risk") == to_multiset(
        risks, "entry_id", "risk"
    )


def test_forecast_beats_base_rate_without_leakage(spark, tables):
    forecast = predictions.availability_forecast(spark, tables.data_dir)
    pdf = forecast.toPandas()
    examples = run_statement(tables.data_dir, "latest_answers").drop_null().to_pandas()
    training = examples[examples.service_date < CUTOFF]
    assert len(pdf) == len(examples) - len(training)
    brier_score = ((pdf.available - pdf.p_available) ** 2).mean()
    assert (
        brier_score <= 0.8 * ((pdf.available - training.available.mean()) ** 2).mean()
    )

    flipped_label = col("available") == (col("service_date") < CUTOFF)
    flipped_forecast = availability_forecast(
        tables["survey_answers"].withColumn("available", flipped_label), CUTOFF
    )
    assert to_multiset(flipped_forecast.drop("available")) == to_multiset(
        forecast.drop("available")
    )


def test_top_role_recommendation_meets_holdout_accuracy_target(spark, tables):
    ranked = predictions.role_recommendations(spark, tables.data_dir)
    entries = filter_named_and_dated(tables["shift_entries"])
    restrictions = tables["restrictions"]
    top_roles = ranked.where("role_rank = 1").selectExpr(
        "team_id", "person", "role AS best"
    )
    holdout = entries.where(col("service_date") >= CUTOFF).join(
        top_roles, ["team_id", "person"]
    )
    assert holdout.selectExpr("avg(int(role = best))").first()[0] >= 0.36
    assert ranked.join(restrictions, ["team_id", "person", "role"]).isEmpty()
    for _, person_roles in (
        ranked.orderBy("role_rank").toPandas().groupby(["team_id", "person"])
    ):
        assert list(person_roles.role_rank) == list(range(1, len(person_roles) + 1))
        assert person_roles.score.is_monotonic_decreasing
    assert to_multiset(
        role_recommendations(filter_before_cutoff(entries), restrictions, CUTOFF)
    ) == to_multiset(ranked)


def test_segments_are_compact_and_match_nearest_centroid(spark, tables):
    people = predictions.volunteer_segments(spark, tables.data_dir).toPandas()
    rates = people[["sunday_rate", "thursday_rate"]]
    centroids = rates.groupby(people.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    squared_distances = ((rates.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    inertia = squared_distances[np.arange(len(people)), people.segment].sum()
    assert inertia <= 0.3 * ((rates - rates.mean()) ** 2).to_numpy().sum()
    assert (squared_distances.argmin(axis=1) == people.segment).mean() >= 0.98


# Expected rows and labels for each model, independent of the predicted values.
ANSWERED_SQL = (
    f"SELECT * FROM ({build_statement('latest_answers')}) WHERE available IS NOT NULL"
)
EXPECTED_LABELS_SQL = {
    predictions.dropout_risk: f"""
        SELECT entry_id, count(notice_id) > 0 AS dropped
        FROM shift_entries LEFT JOIN dropouts USING (team_id, person, service_date)
        WHERE person <> '' AND service_date >= '{CUTOFF}' GROUP BY ALL""",
    predictions.availability_forecast: f"""
        SELECT team_id, person, service_date, available FROM ({ANSWERED_SQL})
        WHERE service_date >= '{CUTOFF}'""",
    predictions.role_recommendations: f"""
        WITH listed AS ({build_statement("roles")})
        SELECT team_id, person, listed.role FROM shift_entries e, listed
        WHERE person <> '' AND service_date < '{CUTOFF}' AND e.role IN (SELECT role FROM listed)
        EXCEPT FROM restrictions""",
}


@pytest.mark.parametrize("query", EXPECTED_LABELS_SQL)
def test_models_score_all_expected_rows_between_0_and_1_on_messy_data(
    spark, messy_dir, query
):
    result = query(spark, messy_dir).toArrow()
    assert_same_rows(result, run_sql(messy_dir, EXPECTED_LABELS_SQL[query]))
    assert result.to_pandas().select_dtypes(float).squeeze().between(0, 1).all()


def test_segments_use_latest_answers_per_person(messy):
    rates_sql = f"""
        SELECT team_id, person,
            avg(available::INT) FILTER (isodow(service_date) = 7) AS sunday_rate,
            avg(available::INT) FILTER (isodow(service_date) = 4) AS thursday_rate
        FROM ({ANSWERED_SQL}) GROUP BY ALL
        HAVING least(count_if(isodow(service_date) = 7), count_if(isodow(service_date) = 4)) >= 3"""
    people = volunteer_segments(messy["survey_answers"], min_answers=3).toArrow()
    assert_same_rows(people, run_sql(messy.data_dir, rates_sql))
    features = ("sunday_rate", "thursday_rate")
    assert len(to_multiset(people, *features, "segment")) == len(
        to_multiset(people, *features)
    )


def test_models_learn_synthetic_patterns_and_handle_cold_start(spark):
    sundays = [date(2026, 4, 5) - timedelta(weeks=week) for week in range(20)]
    shifts = [(person, day) for person in ("Ana", "Beto") for day in sundays] + [
        ("Cora", sundays[0])
    ]
    rows = [
        {
            "team_id": "team",
            "person": person,
            "service_date": day,
            "entry_id": n,
            "answer_id": n,
        }
        | {"available": person == "Ana", "role": "cam2" if person == "Ana" else "proy1"}
        for n, (person, day) in enumerate(shifts)
    ]
    entries = table(spark, "shift_entries", rows)
    answers = table(spark, "survey_answers", rows)
    notices = table(
        spark, "dropouts", [row for row in rows[1::2] if row["person"] == "Beto"]
    )

    def sort_people_by(df, column):
        return [row.person for row in df.orderBy(column).collect()]

    risks = dropout_risk(entries, notices, answers, CUTOFF)
    assert sort_people_by(risks, "risk") == ["Ana", "Cora", "Beto"]
    forecast = availability_forecast(answers, CUTOFF)
    assert sort_people_by(forecast, "p_available") == ["Beto", "Cora", "Ana"]
    ranked = role_recommendations(entries, table(spark, "restrictions", []), CUTOFF)
    top_roles = to_multiset(ranked.where("role_rank = 1"), "person", "role")
    assert top_roles == {("Ana", "cam2"): 1, ("Beto", "proy1"): 1}


def test_models_fall_back_with_insufficient_training_data(messy):
    entries = messy["shift_entries"]
    answers = messy["survey_answers"]
    cutoff = date(2000, 1, 1)
    assert set(
        to_multiset(dropout_risk(entries, messy["dropouts"], answers, cutoff), "risk")
    ) == {(0.5,)}
    assert set(to_multiset(availability_forecast(answers, cutoff), "p_available")) == {
        (0.5,)
    }
    assert role_recommendations(entries, messy["restrictions"], cutoff).isEmpty()
    assert volunteer_segments(answers, min_answers=99).isEmpty()
    segments = volunteer_segments(
        answers.withColumn("available", lit(True)), min_answers=1
    )
    assert set(to_multiset(segments, "segment")) == {(0,)}


def test_rows_per_task_stay_bounded_as_answer_count_grows(spark, monkeypatch):
    monkeypatch.setattr("rosterspark.operators.keyed.TASK_ROWS", 200, raising=False)
    answers = table(spark, "survey_answers", make_survey_round(1, 4_000))
    shift = {
        "entry_id": 1,
        "team_id": "team",
        "person": "P0",
        "service_date": date(2026, 5, 3),
    }
    entries = table(spark, "shift_entries", [shift])
    notices = table(spark, "dropouts", [])
    stages = collect_stage_metrics(
        spark, lambda: dropout_risk(entries, notices, answers, CUTOFF).collect()
    )
    rows_per_task = [
        stage.shuffleReadRecords() / max(stage.numTasks(), 1) for stage in stages
    ]
    assert 100 < max(rows_per_task) <= 200
    [scan_stage] = [stage for stage in stages if stage.shuffleWriteRecords() >= 4_000]
    assert scan_stage.peakExecutionMemory() == 0
