"""Test keyed tables, the store built on them, and scratch storage for materialized DataFrames."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from offerlens.plans import tracking, upkeep
from offerlens.sources.keyed_table import KeyedTable
from offerlens.sources.store import Store
from offerlens.sources.tables import read_table
from offerlens.sources.versions import Versions
from offerlens.workspace import drop_materialized, scratch_root, materialize
from tests.builders import read_folder_contents, make_df
from tests.comparison import assert_same_table, collect_sorted

SCHEMA = "name STRING, value INT"


def rows(*pairs):
    return make_df(SCHEMA, [{"name": name, "value": value} for name, value in pairs])


@pytest.fixture
def table(spark, tmp_path):
    initial_df = rows(("a", 1), ("a", 2), ("b", 1), (None, 1))
    return KeyedTable(spark, str(tmp_path), SCHEMA, ["name"], initial_df, max_changes=2)


def test_upsert_replaces_all_rows_with_matching_keys(table):
    before_df = table.read()
    table.upsert(rows(("a", 3), ("c", 3), ("c", 3)))
    table.upsert(rows(("a", 4), (None, 4)))
    assert collect_sorted(table.read()) == [
        (None, 4),
        ("a", 4),
        ("b", 1),
        ("c", 3),
        ("c", 3),
    ]
    assert collect_sorted(table.read(keys_of=rows(("a", 0), ("b", 0), ("b", 0)))) == [
        ("a", 4),
        ("b", 1),
    ]
    assert collect_sorted(table.read(keys_of=rows((None, 0), ("b", 0)))) == [
        (None, 4),
        ("b", 1),
    ]
    assert collect_sorted(
        table.read(keys_of=rows(*((f"unknown {n}", 0) for n in range(500)), ("a", 0)))
    ) == [("a", 4)]
    assert collect_sorted(before_df) == [(None, 1), ("a", 1), ("a", 2), ("b", 1)]


def test_merging_changes_preserves_existing_files_and_writes_no_snapshot(
    spark, tmp_path, table
):
    table.upsert(rows(("a", 3)))
    table.upsert(rows(("c", 4)))
    files_before = read_folder_contents(tmp_path)
    table.upsert(rows(("c", 5)))
    assert collect_sorted(table.read()) == [(None, 1), ("a", 3), ("b", 1), ("c", 5)]
    assert files_before.items() <= read_folder_contents(tmp_path).items()
    superseded = Versions(spark, table.location).superseded_folders()
    assert sorted(Path(folder).name for folder in superseded) == [
        "version=1",
        "version=2",
    ]
    assert not (tmp_path / "snapshots").exists()
    assert collect_sorted(table.read(keys_of=rows(("a", 0), ("c", 0)))) == [
        ("a", 3),
        ("c", 5),
    ]


def test_key_lookup_prunes_files_in_compacted_table(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "60",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    name_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id > 1 THEN format_string('%05d', id) END AS name"
    source_df = spark.range(30_000).selectExpr(name_expr, "int(id) AS value")
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"], source_df)
    table.compact()
    assert len(table.read().inputFiles()) == 60

    file_limits = {
        "value < 900 AND value % 3 > 0": 4,
        "value % 6000 = 5": 5,
        "name = 'hot'": 24,
        "value < 0": 0,
    }
    for predicate, max_files in file_limits.items():
        batch_df = source_df.filter(predicate)
        matched_df = table.read(keys_of=batch_df.union(rows(("unknown", 0))))
        assert len(matched_df.inputFiles()) <= max_files
        assert_same_table(matched_df, batch_df)


def test_read_ignores_uncommitted_writes(tmp_path, table):
    table.upsert(rows(("a", 3)))
    for folder in ("snapshots/version=2", "changes/version=3"):
        (tmp_path / folder).mkdir(parents=True)
        (tmp_path / folder / "part-00000").write_text('{"name": "a", "value": 99}')
    assert collect_sorted(table.read()) == [(None, 1), ("a", 3), ("b", 1)]
    table.upsert(rows(("b", 4)))
    assert collect_sorted(table.read()) == [(None, 1), ("a", 3), ("b", 4)]


def test_merge_price_series_is_idempotent(spark, tmp_path, awkward_dir):
    tracking.merge_price_series(spark, awkward_dir, store=str(tmp_path))
    first_run_df = Store(spark, str(tmp_path)).daily_prices.read()
    changes_df = tracking.merge_price_series(spark, awkward_dir, store=str(tmp_path))
    assert set(collect_sorted(changes_df, "change_type")) == {("confirmed",), ("kept",)}
    assert_same_table(Store(spark, str(tmp_path)).daily_prices.read(), first_run_df)


def test_compacted_store_is_self_contained_and_exports_as_data_dir(
    spark, tmp_path, awkward_dir
):
    store = str(tmp_path / "store")
    output = str(tmp_path / "exported")
    assert upkeep.compact_store(spark, awkward_dir, store=store).isEmpty()
    assert (f"{store}/history/snapshots/version=1",) in collect_sorted(
        upkeep.compact_store(spark, awkward_dir, store=store)
    )
    upkeep.export_store(spark, str(tmp_path / "nothing"), store=store, output=output)
    for name in ("offers", "stored_documents", "daily_prices"):
        assert_same_table(
            read_table(spark, output, name), read_table(spark, awkward_dir, name)
        )


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(rows(("a", 1)), "example").inputFiles()
    assert files
    assert all(spark.conf.get("spark.checkpoint.dir") in file for file in files)


def test_only_materialized_tables_can_be_dropped(spark, tmp_path):
    materialized_df = materialize(rows(("a", 1)), "example")
    folder = Path(materialized_df.inputFiles()[0].removeprefix("file:")).parent
    drop_materialized(materialized_df)
    assert not folder.exists()

    rows(("a", 1)).write.parquet(f"{tmp_path}/own")
    with pytest.raises(ValueError, match="staged"):
        drop_materialized(spark.read.parquet(f"{tmp_path}/own"))
    assert read_folder_contents(tmp_path)


def make_session_without_checkpoint_dir(master: str) -> SimpleNamespace:
    return SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_checkpoint_dir_is_required_outside_local_mode():
    assert scratch_root(make_session_without_checkpoint_dir("local[2]")).startswith(
        "file://"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(make_session_without_checkpoint_dir("yarn"))
