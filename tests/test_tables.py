"""Test that table writes are atomic and never delete files."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from filinglens.storage import tables
from filinglens.storage.tables import AppendOnlyTable, KeyedTable
from tests.build import frame
from tests.compare import collect_sorted

SCHEMA = "name string, amount int"


@pytest.fixture
def some(spark):
    return lambda *records: frame(spark, SCHEMA, list(records))


def test_snapshot_replaces_seed_and_earlier_appends(spark, tmp_path, some):
    table = AppendOnlyTable(
        spark, str(tmp_path), SCHEMA, seed=some(("a", 1)).select("name")
    )
    table.append(some(("b", 2)))
    before_df = table.read()
    table.replace(before_df.filter("name = 'b'"))
    table.append(some(("c", 3)))
    assert collect_sorted(table.read()) == [("b", 2), ("c", 3)]
    assert collect_sorted(before_df) == [("a", None), ("b", 2)]
    commit_marker, data_dir = table.superseded()
    assert Path(commit_marker).is_file()
    assert collect_sorted(spark.read.parquet(data_dir)) == [("b", 2)]


def test_write_without_commit_marker_is_not_visible(spark, tmp_path, some, monkeypatch):
    def fail_commit(_):
        raise InterruptedError

    table = AppendOnlyTable(spark, str(tmp_path), SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(tables.FileSystemPath, "touch", fail_commit)
        table.append(some(("lost", 1)))
    assert not table.exists()
    table.append(some(("kept", 2)))
    assert collect_sorted(table.read()) == [("kept", 2)]
    assert [Path(data_dir).exists() for data_dir in table.superseded()] == [True]


def test_upsert_replaces_or_deletes_all_rows_for_key(spark, tmp_path, some):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"])
    table.upsert(some(("a", 1), ("a", 2), ("b", 1), ("c", 1), (None, 1)))
    table.upsert(some(("a", 3), ("b", 2), (None, 2)))
    table.upsert(some(("b", None), ("c", None)), remove_if=F.col("amount").isNull())
    table.upsert(some(("c", 4), ("c", 5)))
    assert collect_sorted(table.read()) == [(None, 2), ("a", 3), ("c", 4), ("c", 5)]


def test_merge_keeps_top_ranked_row_and_compacts_changes(
    spark, tmp_path, some, monkeypatch
):
    monkeypatch.setattr(tables, "CHANGES_BETWEEN_CHECKS", 3)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"])
    for amount in (2, 9, 9, 4):
        table.merge(some(("a", amount), ("b", -amount)), ["amount DESC"])
    assert collect_sorted(table.read()) == [("a", 9), ("b", -2)]
    assert sum(Path(path).is_dir() for path in table.superseded()) == 4


def test_large_table_is_not_compacted_for_small_changes(
    spark, tmp_path, some, monkeypatch
):
    monkeypatch.setattr(tables, "CHANGES_BETWEEN_CHECKS", 1)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"])
    table.replace(
        spark.range(20_000).selectExpr("string(id) AS name", "hash(id) AS amount")
    )
    table.upsert(some(("a", 1)))
    assert table.superseded() == []


def test_table_works_without_superseded_files(spark, tmp_path, some):
    table = KeyedTable(spark, str(tmp_path / "full"), SCHEMA, ["name"])
    for amount in (1, 2, 3):
        table.replace(some(("a", amount), ("b", amount)))
    superseded = {Path(path).name for path in table.superseded()}
    shutil.copytree(table.path, tmp_path / "lean", ignore=lambda *_: superseded)
    vacuumed_table = KeyedTable(spark, str(tmp_path / "lean"), SCHEMA, ["name"])
    vacuumed_table.upsert(some(("a", 4)))
    assert collect_sorted(vacuumed_table.read()) == [("a", 4), ("b", 3)]
