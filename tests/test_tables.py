from __future__ import annotations

from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import PySparkException

from curbside.operators.merge import MergeRule
from curbside.sources.schemas import BIGINT, columns
from curbside.tables.keyed import (
    AUDIT_COLUMN,
    RUN_COLUMN,
    AmbiguousMergeError,
    KeyedTable,
    TableSpec,
)
from curbside.tables.table import BatchId
from curbside.tables.versions import ConcurrentWriteError
from curbside.warehouse import HARMONIZED, Warehouse
from tests.builders import make_df
from tests.compare import assert_same_rows, collect_sorted_rows

TABLE_SPEC = TableSpec(
    columns(k=BIGINT, v=BIGINT), keys=("k",), cluster_by=("k",), log_previous=("v",)
)
BATCH = st.dictionaries(
    st.sampled_from([None, 1, 2, 3]), st.none() | st.integers(0, 9), min_size=2
)


def pairs(spark, *rows):
    return make_df(spark, "k bigint, v bigint", rows)


def keyed(spark, *rows, warehouse=None, **spec_overrides) -> KeyedTable:
    warehouse = warehouse or Warehouse.scratch(spark)
    table = warehouse.keyed_table(
        HARMONIZED, "t", replace(TABLE_SPEC, **spec_overrides)
    )
    if rows:
        table.merge(pairs(spark, *rows))
    return table


def published(warehouse: Warehouse, view_name: str = "t"):
    warehouse.create_namespaces(HARMONIZED)
    warehouse.publish_keyed_table(HARMONIZED, "t", TABLE_SPEC)
    return warehouse.from_catalog(HARMONIZED, view_name)


def collect_key_values(table: KeyedTable):
    return collect_sorted_rows(table.read(), "k", "v")


def test_table_supports_append_overwrite_and_time_travel(spark, warehouse):
    table = warehouse.table(HARMONIZED, "t")
    assert not table.exists()
    table.append(pairs(spark, (1, 1)))
    second_version = table.append(pairs(spark, (2, 2)).select("v", "k"))
    table.replace(table.read().selectExpr("k", "v * 10 AS v"))
    assert collect_sorted_rows(table.read()) == [(1, 10), (2, 20)]
    assert collect_sorted_rows(table.read(second_version.number)) == [(1, 1), (2, 2)]


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table(HARMONIZED, "t")
    table.append(pairs(spark, (1, 1)))
    with pytest.raises(PySparkException):
        table.append(spark.range(100).selectExpr("id AS k", "1 DIV (id - 99) AS v"))
    assert collect_sorted_rows(table.read()) == [(1, 1)]


def test_retried_task_rows_are_written_and_counted_exactly_once(spark, warehouse):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("planned failure")

    table = warehouse.table(HARMONIZED, "t")
    df = spark.range(100_000, numPartitions=2).mapInArrow(
        fail_first_attempt, "id bigint"
    )
    assert table.append(df).note["rows"] == 100_000
    assert table.read().count() == table.read().distinct().count() == 100_000


def test_concurrent_commit_of_same_version_is_rejected(warehouse):
    log = warehouse.log(HARMONIZED, "t")
    log.publish(log.draft(), 0, {"by": "first"})
    with pytest.raises(ConcurrentWriteError):
        log.publish(log.draft(), 0, {"by": "second"})
    assert log.latest().note == {"by": "first"}


def test_merge_is_idempotent_for_replayed_batches(spark):
    table = keyed(spark)
    for batch_number, value in [(0, 1), (1, 2), (1, 3), (0, 4)]:
        table.merge(pairs(spark, (1, value)), batch=BatchId("job", batch_number))
    table.merge(pairs(spark, (2, 5)), batch=BatchId("another job", 0))
    assert collect_key_values(table) == [(1, 2), (2, 5)]
    assert table.changes().count() == 3


def test_merge_upserts_rows_sets_audit_timestamps_and_logs_changes(spark):
    table = keyed(spark, (1, 1), (2, 2))
    version = table.merge(pairs(spark, (2, None), (3, 3)))
    assert collect_key_values(table) == [(1, 1), (2, None), (3, 3)]
    assert version.note["written"] == {"insert": 1, "update": 1, "delete": 0}
    audit_timestamps = dict(collect_sorted_rows(table.read(), "k", AUDIT_COLUMN))
    assert audit_timestamps[1] < audit_timestamps[2] == audit_timestamps[3]
    assert collect_sorted_rows(
        table.changes(version.number), "k", "change_type", "v", "previous_v"
    ) == [
        (2, "update", None, 2),
        (3, "insert", 3, None),
    ]


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (MergeRule(insert_if="false"), [(1, 5), (2, 0)]),
        (MergeRule(update_if="false"), [(1, 1), (2, 2), (3, 3)]),
        (MergeRule(update={"v": "stored.v + source.v"}), [(1, 6), (2, 2), (3, 3)]),
        (MergeRule(keep_if="source.v < stored.v"), [(1, 5), (2, 2), (3, 3)]),
        (MergeRule(delete_if="source.v = 0"), [(1, 5), (3, 3)]),
    ],
    ids=["update only", "insert only", "computed update", "keep", "delete"],
)
def test_merge_rules(spark, warehouse, rule, expected):
    table = keyed(spark, (1, 1), (2, 2), warehouse=warehouse)
    table.merge(pairs(spark, (1, 5), (2, 0), (3, 3)), rule)
    assert collect_key_values(table) == expected
    assert collect_sorted_rows(published(warehouse), "k", "v") == expected


def test_duplicate_source_keys_are_allowed_on_insert_but_rejected_on_update(spark):
    table = keyed(spark, (1, 1), (1, 2))
    with pytest.raises(AmbiguousMergeError):
        table.merge(pairs(spark, (1, 3), (1, 4), (2, 5)))
    assert collect_key_values(table) == [(1, 1), (1, 2)]
    table.merge(pairs(spark, (1, 9)))
    assert collect_key_values(table) == [(1, 9), (1, 9)]


def test_sparse_updates_do_not_rewrite_files_until_compaction_threshold(
    spark, warehouse
):
    table = keyed(spark, warehouse=warehouse)
    table.merge(spark.range(1_000).selectExpr("id AS k", "0L AS v"))
    initial_files = set(table.read().inputFiles())
    expected = dict.fromkeys(range(1_000), 0)

    def update_and_list_files(keys, value):
        expected.update(dict.fromkeys(keys, value))
        table.merge(pairs(spark, *((key, value) for key in keys)))
        assert collect_key_values(table) == sorted(expected.items())
        assert collect_sorted_rows(published(warehouse)) == collect_sorted_rows(
            table.read()
        )
        return set(table.read().inputFiles())

    assert initial_files <= update_and_list_files([3, 700], 1)
    assert initial_files <= update_and_list_files([3, 900], 2)
    assert initial_files <= update_and_list_files(range(100, 500), 3)
    assert not initial_files & update_and_list_files([3, 100, 700], 4)
    assert table.version().note["replaced"] == 3


def test_compaction_preserves_rows_audit_timestamps_and_change_log(spark):
    table = keyed(spark, (1, 1), (2, 2), (None, 0))
    merged_version = table.merge(pairs(spark, (2, 5)), batch=BatchId("job", 0))
    rows = collect_sorted_rows(table.read())
    change_rows = collect_sorted_rows(table.changes())
    compacted_version = table.compact()
    assert collect_sorted_rows(table.read()) == rows
    assert (
        collect_sorted_rows(table.changes()) == change_rows
        and table.changes(compacted_version.number).isEmpty()
    )
    assert table.merge(pairs(spark, (2, 6)), batch=BatchId("job", 0)) == merged_version

    table.merge(pairs(spark, (1, 7), (3, 3)))
    assert collect_sorted_rows(table.read(merged_version.number)) == rows


def test_runs_are_numbered_without_gaps_across_compactions(spark):
    table = keyed(spark)
    for batch_number in range(3):
        table.merge(pairs(spark, (1, batch_number)), batch=BatchId("job", batch_number))
    assert table.version().note["full_writes"]
    assert collect_sorted_rows(table.changes(), RUN_COLUMN, "v") == [
        (1, 0),
        (2, 1),
        (3, 2),
    ]


def test_published_views_reflect_merges_and_compactions(spark, warehouse):
    table = keyed(spark, warehouse=warehouse)
    assert published(warehouse).isEmpty()
    table.merge(pairs(spark, (1, 1), (2, 2), (3, 3)))
    table.compact()
    table.merge(
        pairs(spark, (1, 5), (2, 0), (4, 4)), MergeRule(delete_if="source.v = 0")
    )
    spark.catalog.refreshTable(warehouse.name(HARMONIZED, "t"))
    assert collect_sorted_rows(warehouse.from_catalog(HARMONIZED, "t"), "k", "v") == [
        (1, 5),
        (3, 3),
        (4, 4),
    ]

    table.rebuild(pairs(spark, (9, 9)))
    assert collect_sorted_rows(published(warehouse), "k", "v") == [(9, 9)]
    changes_df = table.changes()
    assert collect_sorted_rows(
        published(warehouse, "t_changes"), *changes_df.columns
    ) == collect_sorted_rows(changes_df)


def test_insert_only_table_does_not_accumulate_small_files(spark, monkeypatch):
    monkeypatch.setattr("curbside.tables.keyed.COMPACTION_MERGES", 3)
    table = keyed(spark)
    for key in range(4):
        table.merge(pairs(spark, (key, 0)))
    assert len(collect_key_values(table)) == 4 and len(table.read().inputFiles()) == 2


def test_filtered_read_reflects_updates_to_filter_column(spark):
    table = keyed(spark, *((key, key % 2) for key in range(20)))
    table.merge(pairs(spark, (0, 1), (1, 0)))
    table.merge(pairs(spark, (0, 0), (3, None)))
    for condition in ("v = 0", "v = 1", "v IS NULL", "k < 2"):
        assert collect_sorted_rows(table.read_where(condition)) == collect_sorted_rows(
            table.read().filter(condition)
        )


def test_rebuild_discards_previous_merge_state(spark):
    table = keyed(spark, *((key, 0) for key in range(50)))
    table.merge(pairs(spark, (1, 1)))
    table.rebuild(pairs(spark, (1, 7)))
    assert collect_key_values(table) == [(1, 7)]


@settings(max_examples=3)
@given(batches=st.tuples(BATCH, BATCH, BATCH), nulls_match=st.booleans())
def test_merges_match_dict_update_semantics(spark, batches, nulls_match):
    table, expected = keyed(spark, nulls_match=nulls_match), []
    for batch in batches:
        table.merge(pairs(spark, *batch.items()))
        replaced_keys = {key for key in batch if key is not None or nulls_match}
        expected = [row for row in expected if row[0] not in replaced_keys] + list(
            batch.items()
        )
    assert_same_rows(collect_key_values(table), expected)
