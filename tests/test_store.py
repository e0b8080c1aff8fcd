import re
from datetime import date
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, raise_error

from rosterspark.operators import keyed
from rosterspark.sources import store as store_module
from rosterspark.sources.store import Store, Table
from tests.support import to_multiset, get_physical_plan, snapshot_store

MAY, JUNE = date(2026, 5, 1), date(2026, 6, 1)
ITEMS = Table("items", ["key"], month="month")
LAYOUTS = [ITEMS, Table("items", ["key"]), Table("items", ["key"], format="json")]


@pytest.fixture
def items(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "key STRING, month DATE, value INT"
    )


def values(store: Store, table: Table = ITEMS) -> list[int]:
    return sorted(
        row.value for row in Store(store.spark, store.root).read(table).collect()
    )


@pytest.mark.parametrize("table", LAYOUTS, ids=["by month", "unpartitioned", "json"])
def test_upsert_replaces_all_rows_for_matching_keys_only(store, items, table):
    store.commit(
        table.upsert(items(("a", MAY, 1), ("a", MAY, 2), ("b", MAY, 3), ("c", None, 4)))
    )
    store.commit(table.upsert(items(("a", MAY, 5), ("c", None, 6), ("d", JUNE, 7))))
    assert values(store, table) == [3, 5, 6, 7]

    store.commit(table.upsert(items(("a", MAY, 8))))
    store.commit(table.append(items(("e", MAY, 9))))
    assert values(store, table) == [3, 6, 7, 8, 9]

    store.compact()
    assert values(store, table) == [3, 6, 7, 8, 9]
    assert "Join" not in get_physical_plan(store.read(table))

    store.commit(table.replace(items()))
    assert values(store, table) == []
    assert store.read(table).columns == ["key", "month", "value"]


def test_multi_table_commit_is_atomic_and_retryable(store, items):
    other_table = Table("other")
    store.commit(ITEMS.upsert(items(("a", MAY, 1))))
    snapshot_before = snapshot_store(store)
    update_df = items(("a", MAY, 2))
    failing_df = update_df.filter(raise_error(col("key")).cast("boolean"))
    with pytest.raises(SparkRuntimeException):
        store.commit(ITEMS.upsert(update_df), other_table.append(failing_df))
    assert snapshot_store(store) == snapshot_before

    Store(store.spark, store.root).commit(
        ITEMS.upsert(update_df), other_table.append(update_df)
    )
    assert values(store) == values(store, other_table) == [2]


def test_empty_commit_does_not_create_new_version(store, items):
    store.commit(ITEMS.upsert(items(("a", MAY, 1))))
    store.commit(ITEMS.append(store.unseen(ITEMS, items(("a", MAY, 2)))))
    assert store.version == 1


def test_concurrent_writer_fails_without_overwriting_first_commit(store, items):
    concurrent_store = Store(store.spark, store.root)
    store.commit(ITEMS.upsert(items(("a", MAY, 1))))
    with pytest.raises(FileExistsError):
        concurrent_store.commit(ITEMS.upsert(items(("a", MAY, 2))))
    assert values(store) == [1]


def test_only_relevant_month_partitions_are_read_or_merged(store, items):
    store.commit(ITEMS.upsert(items(("a", MAY, 1), ("b", None, 2))))
    store.commit(ITEMS.upsert(items(("c", JUNE, 3))))
    assert "Join" not in get_physical_plan(store.read(ITEMS))
    result_df = store.read_near(ITEMS, items(("x", JUNE, 0), ("y", None, 0)))
    assert to_multiset(result_df, "value") == {(2,): 1, (3,): 1}


def test_large_table_is_filtered_by_batch_keys_only_within_broadcast_limit(
    store, items, monkeypatch
):
    store.commit(ITEMS.upsert(items(("a", MAY, 1), ("b", MAY, 2), ("c", MAY, 3))))
    monkeypatch.setattr(store_module, "SMALL_BYTES", 0)
    monkeypatch.setattr(keyed, "MAX_BROADCAST_KEYS", 1)
    assert to_multiset(store.read_near(ITEMS, items(("a", MAY, 0))), "value") == {
        (1,): 1
    }
    assert store.read_near(ITEMS, items(("a", MAY, 0), ("b", MAY, 0))).count() == 3


def test_lookup_filters_each_scan_before_merging_updates(store, items, as_if_large):
    for value in (1, 2):
        store.commit(ITEMS.upsert(items(("a", MAY, value), ("b", MAY, 10 * value))))
    result_df = store.read_near(ITEMS, items(("a", MAY, 0)))
    plan = result_df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    nodes = [
        line for line in plan if re.search("Join|Aggregate|Relation.*parquet", line)
    ]
    scan_parents = [parent for parent, node in pairwise(nodes) if "Relation" in node]
    assert len(scan_parents) == 3 and all(
        "Join LeftSemi" in node for node in scan_parents
    )
    assert to_multiset(result_df, "value") == {(2,): 1}


def test_lookup_by_functionally_dependent_column_reflects_updates(
    store, items, as_if_large
):
    for batch_df in (
        items(("a", MAY, 1), ("b", MAY, 2), ("c", JUNE, 3)),
        items(("a", MAY, 4)),
    ):
        store.commit(LAYOUTS[1].upsert(batch_df))
    result_df = store.read_near(LAYOUTS[1], items(("x", MAY, 0)), by=["month"])
    assert to_multiset(result_df, "value") == {(2,): 1, (4,): 1}


@pytest.mark.parametrize(
    "header", LAYOUTS[:2], ids=["header by month", "header unpartitioned"]
)
@pytest.mark.parametrize("month", ["month", None])
def test_header_upsert_replaces_its_detail_rows(store, items, header, month):
    details = Table("details", ["key"], month, header=header.name)
    initial_df = items(("a", MAY, 1), ("b", MAY, 2), ("c", MAY, 3), ("d", JUNE, 4))
    store.commit(header.upsert(initial_df), details.upsert(initial_df))
    update_df = items(("a", MAY, 5), ("b", MAY, 6))
    store.commit(
        header.upsert(update_df), details.upsert(update_df.filter("key = 'a'"))
    )
    assert values(store, details) == [3, 4, 5]
    store.commit(header.upsert(items(("d", JUNE, 7))), details.upsert(items()))
    assert values(store, details) == [3, 5]
    store.compact()
    assert (values(store, header), values(store, details)) == ([3, 5, 6, 7], [3, 5])


def test_writes_are_append_only_and_compaction_retains_old_files(store, items):
    for value in range(3):
        store.commit(
            ITEMS.upsert(items(("a", MAY, value), (f"k{value}", MAY, 10 + value)))
        )
    assert store.spark.read.parquet(f"{store.root}/items").count() == 6
    files_before = set(Path(store.root).rglob("*"))
    store.compact()
    assert files_before < set(Path(store.root).rglob("*"))
    [compacted_dir] = store.folders(ITEMS)
    assert sorted(to_multiset(store.spark.read.parquet(compacted_dir), "value")) == [
        (2,),
        (10,),
        (11,),
        (12,),
    ]


def test_unknown_table_error_includes_table_name(store):
    with pytest.raises(LookupError, match="items"):
        store.read(ITEMS)
