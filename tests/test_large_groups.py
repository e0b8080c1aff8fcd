"""Tests for groups too large for one task, simulated on small data by lowering the thresholds."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, last, lead, zeroifnull

from rosterspark.catalog import QUERIES
from rosterspark.operators import graphs, ordered
from rosterspark.operators.keyed import join_on, aggregate_by_key
from rosterspark.session import with_settings
from tests.support import (
    assert_same_rows,
    to_multiset,
    get_physical_plan,
    run_statement,
)


@pytest.fixture
def skewed(spark):
    return spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 5000)) AS team",
        "concat('same prefix ', md5(string(id))) AS name",
        "if(id % 997 = 0, hash(id) % 100, NULL) AS value",
    )


def test_window_columns_across_blocks_match_native_window(skewed, monkeypatch):
    monkeypatch.setattr(ordered, "BLOCK_ROWS", 100)
    blocks = ordered.split_large_groups(skewed, ["team"], ["name"])
    assert max(to_multiset(blocks, "team", *ordered.BLOCK_COLUMNS).values()) < 1_000
    value = col("value")
    actual = ordered.with_window_columns(
        blocks,
        ["team"],
        ["name"],
        position=ordered.position(),
        total=ordered.sum_preceding(value),
        last=ordered.last_preceding(value),
        record=ordered.max_preceding(value),
        next=ordered.following(col("name")),
        top=ordered.group_max(value),
        bottom=ordered.lowest(value),
    )
    team_window = Window.partitionBy("team")
    preceding_window = team_window.orderBy("name").rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected = skewed.select(
        "*",
        count("*").over(preceding_window),
        zeroifnull(F.sum(value).over(preceding_window)),
        last(value, ignorenulls=True).over(preceding_window),
        F.max(value).over(preceding_window),
        lead("name").over(team_window.orderBy("name")),
        F.max(value).over(team_window),
        F.min(value).over(team_window),
    )
    assert to_multiset(actual.drop(*ordered.BLOCK_COLUMNS)) == to_multiset(expected)


def test_plan_uses_single_window_without_large_groups(skewed):
    blocks = ordered.split_large_groups(
        skewed.filter("team != 'hot'"), ["team"], ["name"]
    )
    plan = get_physical_plan(
        ordered.with_window_columns(blocks, ["team"], ["name"], n=ordered.position())
    )
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_join_to_aggregate_uses_aqe_skew_join(spark, skewed):
    skew_join_settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    with with_settings(spark, skew_join_settings):
        joined = join_on(
            skewed,
            aggregate_by_key(skewed, ["team"], size=count("*")),
            ["team"],
            "left",
        )
        assert len(joined.collect()) == 30_000
        assert "skew=true" in get_physical_plan(joined)


@pytest.mark.parametrize(
    "name",
    [
        "ranked_loads",
        "standby_pool",
        "slot_history",
        "document_changes",
        "release_updates",
        "availability_at_assignment",
    ],
)
def test_splitting_groups_preserves_query_results(spark, messy_dir, monkeypatch, name):
    monkeypatch.setattr(ordered, "BLOCK_ROWS", 2)
    assert_same_rows(QUERIES[name](spark, messy_dir), run_statement(messy_dir, name))


def test_join_based_pagerank_matches_reference_scores(spark, messy_dir, monkeypatch):
    monkeypatch.setattr(graphs, "TASK_EDGES", 30)
    name = "cover_reliance_rank"
    ranks = QUERIES[name](spark, messy_dir)
    assert "Union" in get_physical_plan(ranks)
    assert_same_rows(ranks, run_statement(messy_dir, name))
