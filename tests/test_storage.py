"""Tests that table writes are atomic and persist across Spark sessions."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from carbonpanel.storage.files import Folder, unique_name
from carbonpanel.storage.relations import CommitMarker
from carbonpanel.storage.rewrites import replace_keys
from carbonpanel.storage.scratch import ScratchScope, materialize
from carbonpanel.storage.warehouse import MARTS, PROD, RAW, STAGING, Warehouse
from tests.comparing import collect_sorted_rows


def ids(df) -> list[int]:
    return [row_id for (row_id,) in collect_sorted_rows(df, "id")]


@pytest.fixture
def table(spark, warehouse):
    table = warehouse.table(RAW, "numbers")
    table.replace(spark.range(3))
    return table


@pytest.mark.parametrize("write", ["replace", "append"])
def test_failed_write_leaves_table_unchanged(spark, warehouse, table, write):
    failing_df = spark.range(0, 100, 1, 4).selectExpr(
        "IF(id = 99, raise_error('lost'), id) AS id"
    )
    with pytest.raises(PySparkException, match="lost"):
        getattr(table, write)(failing_df)
    assert ids(table.read()) == ids(spark.table(table.sql_name)) == [0, 1, 2]


def test_reads_have_snapshot_isolation(spark, table):
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id + 10 AS id", "'new' AS note"))
    assert ids(snapshot_df) == [0, 1, 2]
    assert collect_sorted_rows(spark.table(table.sql_name)) == [
        (10, "new"),
        (11, "new"),
        (12, "new"),
    ]


def test_append_with_commit_marker_is_idempotent(spark, table):
    for _ in range(2):
        table.append(spark.range(3, 4), CommitMarker("load", "monday"))
    table.append(spark.range(4, 5), CommitMarker("load", "tuesday"))
    assert ids(table.read()) == ids(spark.table(table.sql_name)) == [0, 1, 2, 3, 4]


@pytest.mark.parametrize("same_file_system", [True, False])
def test_append_copies_external_data_only_across_file_systems(
    spark, warehouse, tmp_path, monkeypatch, same_file_system
):
    monkeypatch.setattr(
        Folder, "shares_file_system", lambda folder, other: same_file_system
    )
    spark.range(2).write.parquet(str(tmp_path / "landed"))
    table = warehouse.table(RAW, "numbers")
    table.adopt(str(tmp_path / "landed"), spark.range(2).schema)
    (external_path,) = table.folders()
    table.append(spark.range(2, 3))

    assert (external_path in table.folders()) == same_file_system
    assert ids(spark.table(table.sql_name)) == [0, 1, 2]
    assert ids(spark.read.parquet(external_path)) == [0, 1]


def test_append_rejects_schema_mismatch(spark, table):
    with pytest.raises(ValueError, match="id:string"):
        table.append(spark.sql("SELECT 'three' AS id"))


def test_replaces_only_given_partitions(spark, warehouse):
    def make_df(values: str):
        return spark.sql(f"SELECT * FROM VALUES {values} AS rows(year, note)")

    table = warehouse.table(RAW, "years")
    table.replace(make_df("(1, 'a'), (1, 'b'), (2, 'c'), (3, 'd'), (NULL, 'e')"))
    table.replace_partitions(make_df("(1, 'f')"), "year")
    folders_before = set(table.folders())
    table.replace_partitions(make_df("(2, 'g'), (4, 'h')"), "year")

    expected = [(None, "e"), (1, "f"), (2, "g"), (3, "d"), (4, "h")]
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.table(table.sql_name))
        == expected
    )
    assert len(folders_before & set(table.folders())) == 3


def test_opening_warehouse_restores_catalog(spark, warehouse, table):
    view = warehouse.view(STAGING, "large")
    view.publish(f"SELECT id FROM {table.sql_name} WHERE id > 1")
    for layer in (STAGING, RAW):
        spark.sql(
            f"DROP DATABASE {warehouse.namespace(layer)}{warehouse.suffix} CASCADE"
        )
    Warehouse.open(spark, warehouse.root.path, suffix=warehouse.suffix)
    assert ids(spark.table(view.sql_name)) == [2]


def test_opening_warehouse_skips_up_to_date_catalog_entries(
    spark, warehouse, table, monkeypatch
):
    table.append(spark.range(3, 4))
    statements, original_sql = [], spark.sql
    monkeypatch.setattr(
        spark, "sql", lambda query: statements.append(query) or original_sql(query)
    )
    Warehouse.open(spark, warehouse.root.path, suffix=warehouse.suffix)
    assert {query.split()[0] for query in statements} == {"DESC"}


@pytest.mark.parametrize("name", ["marts", "dev_staging", "../raw", ""])
def test_raw_namespace_cannot_be_another_layer_or_path(spark, tmp_path, name):
    with pytest.raises(ValueError, match="cannot name"):
        Warehouse(spark, str(tmp_path), raw_namespace=name)


def test_targets_share_only_raw_layer(spark, warehouse, table):
    prod = Warehouse(spark, warehouse.root.path, PROD, warehouse.suffix)
    warehouse.table(MARTS, "facts").replace(spark.range(1))
    assert [target.namespace(MARTS) for target in (warehouse, prod)] == [
        "dev_marts",
        "marts",
    ]
    assert [table.name for table in prod.tables()] == ["numbers"]


def test_replaced_data_is_listed_as_unused_but_not_deleted(spark, warehouse, table):
    replaced_folders = table.folders()
    table.replace(spark.range(1))
    assert warehouse.unused_folders() == replaced_folders
    assert ids(spark.read.parquet(*replaced_folders)) == [0, 1, 2]


def test_warehouse_path_supports_spaces_commas_and_quotes(spark, tmp_path):
    warehouse = Warehouse(
        spark, str(tmp_path / "Ann's files, é"), suffix=unique_name("_test")
    )
    table = warehouse.table(RAW, "numbers")
    table.append(spark.range(1))
    table.append(spark.range(1, 2))
    assert ids(spark.table(table.sql_name)) == [0, 1]
    replace_keys(table, spark.range(1), spark.range(5, 6))
    assert ids(table.read()) == ids(spark.table(table.sql_name)) == [1, 5]


def test_reading_missing_table_raises_lookup_error(warehouse):
    with pytest.raises(LookupError, match="dev_marts.facts has not been"):
        warehouse.table(MARTS, "facts").read()


def test_write_json_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.write_json("1.json", {"by": "first"})
    with pytest.raises(FileExistsError):
        folder.write_json("1.json", {"by": "second"})
    assert (folder.names(), folder.read_json("1.json")) == (["1.json"], {"by": "first"})


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert ids(materialized_df) == [0, 1, 2]
    assert all(
        Path(checkpoint_dir).name in Path(file).parts
        for file in materialized_df.inputFiles()
    )


def test_scratch_scope_deletes_temp_files_but_preserves_retained_data(spark):
    with ScratchScope() as scope:
        temp_df = materialize(spark.range(3))
        retained_df = scope.keep(temp_df.filter("id > 0"))
        temp_files = temp_df.inputFiles()
    assert ids(retained_df) == [1, 2]
    assert not any(Folder(spark, file).exists() for file in temp_files)


def test_release_rejects_non_temporary_folder(spark, tmp_path):
    with pytest.raises(PermissionError):
        Folder(spark, str(tmp_path)).release()


def test_tables_use_zstd_unless_session_sets_codec(spark, warehouse, setting):
    table = warehouse.table(RAW, "numbers")
    table.replace(spark.range(3))
    assert {file.split(".")[-2] for file in table.read().inputFiles()} == {"zstd"}
    setting("spark.sql.parquet.compression.codec", "snappy")
    table.replace(spark.range(3))
    assert {file.split(".")[-2] for file in table.read().inputFiles()} == {"snappy"}
