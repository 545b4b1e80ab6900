from __future__ import annotations

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from curbside.jobs.catalog import FLAT_VIEW, create_flat_view
from curbside.jobs.raw_tables import load_raw_tables, create_temp_stage
from curbside.plans.orders import FLAT_SCHEMA
from curbside.sources.export import Export
from curbside.sources.schemas import BIGINT, SCHEMAS, TEXT, columns
from curbside.sources.stage import FileFormat, Stage, StagedFileChangedError, copy_into
from curbside.warehouse import HARMONIZED, RAW_CUSTOMER, RAW_POS
from tests.builders import (
    LOOKUP_TABLES,
    make_order_header,
    make_order_line,
    write_export,
)
from tests.compare import collect_sorted_rows


def put(path: Path, **column_values: list) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(column_values), path)


@pytest.fixture
def target(warehouse):
    return warehouse.table(RAW_POS, "t")


def test_columns_are_matched_by_exact_name(tmp_path, target):
    target.create(columns(id=BIGINT, name=TEXT))
    put(tmp_path / "reordered/a.parquet", name=["a"], id=[1], extra=[0])
    put(tmp_path / "narrower/a.parquet", id=pa.array([2], pa.int32()))
    put(tmp_path / "mixed/a.parquet", id=[3], NAME=["wrong case"])
    put(tmp_path / "mixed/b.parquet", id=[4], NAME=["wrong case"], name=["d"])
    assert (
        copy_into(target, Stage(str(tmp_path)), ["reordered", "narrower", "mixed"]) == 4
    )
    assert collect_sorted_rows(target.read()) == [
        (1, "a"),
        (2, None),
        (3, None),
        (4, "d"),
    ]
    assert target.schema == columns(id=BIGINT, name=TEXT)
    assert target.spark.conf.get("spark.sql.caseSensitive") == "false"


def test_each_file_is_loaded_once_unless_forced(tmp_path, target):
    stage = Stage(str(tmp_path))
    put(tmp_path / "t/a.parquet", id=[1, 1])
    assert copy_into(target, stage, ["t", "missing"]) == 2
    assert copy_into(target, stage, ["t"]) == 0
    put(tmp_path / "t/later/b [c] 100%.parquet", id=[2])
    assert copy_into(target, stage, ["t", "t/later"]) == 1
    assert copy_into(target, Stage(f"file:{tmp_path}/"), ["t/later"]) == 0
    assert copy_into(target, stage, ["t/later"], force=True) == 1
    assert collect_sorted_rows(target.read()) == [(1,), (1,), (2,), (2,)]


@pytest.mark.parametrize("ids", [[2], [2, 3, 4]], ids=["same size", "another size"])
def test_overwritten_file_is_rejected_until_original_load_is_rolled_back(
    tmp_path, target, ids
):
    stage = Stage(str(tmp_path))
    put(tmp_path / "t/a.parquet", id=[1])
    copy_into(target, stage, ["t"], name="first")
    put(tmp_path / "t/a.parquet", id=ids)
    with pytest.raises(StagedFileChangedError, match="a.parquet"):
        copy_into(target, stage, ["t"])
    assert [target.withdraw("first"), target.withdraw("first")] == [1, 0]
    assert copy_into(target, stage, ["t"]) == len(ids)
    assert copy_into(target, stage, ["t/a.parquet"]) == 0
    assert collect_sorted_rows(target.read()) == [(value,) for value in ids]


def test_files_are_read_in_batches_and_committed_atomically(
    tmp_path, target, monkeypatch
):
    monkeypatch.setattr("curbside.sources.stage.FILES_PER_READ", 4)
    for file_index in range(10):
        put(tmp_path / f"t/{file_index}.parquet", id=[file_index])
    assert [copy_into(target, Stage(str(tmp_path)), ["t"]) for _ in range(2)] == [10, 0]
    assert target.version().number == 1 and ".parquet" not in json.dumps(
        target.version().note
    )
    assert target.read().distinct().count() == 10


def test_corrupt_file_aborts_load_and_allows_retry(tmp_path, target):
    put(tmp_path / "t/a.parquet", id=[1])
    # Write deliberately invalid content to simulate a corrupt file.
    (tmp_path / "t/b.parquet").write_text("not a Parquet file")
    with pytest.raises(Exception, match="b.parquet"):
        copy_into(target, Stage(str(tmp_path)), ["t"])
    put(tmp_path / "t/b.parquet", id=[2])
    assert copy_into(target, Stage(str(tmp_path)), ["t"]) == 2


def test_stage_supports_custom_file_format(tmp_path, target):
    (tmp_path / "t").mkdir()
    (tmp_path / "t/a.csv").write_text("name;id\nsoup;7\n")
    target.create(columns(id=BIGINT, name=TEXT))
    stage = Stage(str(tmp_path), FileFormat("csv", {"header": "true", "sep": ";"}))
    copy_into(target, stage, ["t"])
    assert collect_sorted_rows(target.read()) == [(7, "soup")]


def test_raw_tables_are_registered_in_catalog_and_view_reflects_new_loads(
    spark, tmp_path, warehouse
):
    lines = [
        make_order_line(1, 1),
        make_order_line(2, 1, "2022-01-01"),
        make_order_line(3, 1, "2023-01-01"),
    ]
    export_dir = write_export(
        tmp_path,
        **LOOKUP_TABLES,
        order_detail=lines,
        order_header=[make_order_header(1)],
    )
    stage = create_temp_stage(Export(spark, export_dir))

    assert load_raw_tables(warehouse, stage, [2020, 2021])["order_detail"] == 1
    create_flat_view(warehouse)
    assert (
        warehouse.from_catalog(RAW_POS, "order_detail").schema
        == SCHEMAS["order_detail"]
    )
    assert warehouse.from_catalog(RAW_CUSTOMER, "customer_loyalty").isEmpty()
    table_metadata = json.loads(
        spark.catalog.getTable(warehouse.name(RAW_POS, "menu")).description
    )
    assert table_metadata["source"].endswith("pos/menu")
    assert collect_sorted_rows(
        warehouse.from_catalog(HARMONIZED, FLAT_VIEW), "order_detail_id"
    ) == [(1,)]

    assert sum(load_raw_tables(warehouse, stage, [2021, 2022]).values()) == 1
    view = warehouse.from_catalog(HARMONIZED, FLAT_VIEW)
    assert view.schema.simpleString() == FLAT_SCHEMA.simpleString()
    assert collect_sorted_rows(view, "order_detail_id") == [(1,), (2,)]
