from pathlib import Path
from unittest.mock import Mock

import pytest

from storemetrics import scratch
from storemetrics.loading.maintenance import compact_store, stored_table
from storemetrics.operators.calendar import Days
from storemetrics.session import create_local_df, run_concurrently
from storemetrics.sources import folders
from storemetrics.sources.store import ConcurrentWriteError, Store
from storemetrics.sources.tables import Table
from tests.shops import june
from tests.support import rows

PARTITIONED_TABLE = Table("by_day", "id bigint, day date", partition="day")
UNPARTITIONED_TABLE = Table("plain", "id bigint, day date")


@pytest.fixture
def dated(spark):
    return lambda *pairs: create_local_df(
        spark, [(n, day and june(day)) for n, day in pairs], UNPARTITIONED_TABLE.ddl
    )


@pytest.fixture
def store(spark, store_dir, dated):
    store = Store(spark, store_dir)
    with store.change() as txn:
        for table in (PARTITIONED_TABLE, UNPARTITIONED_TABLE):
            txn.append(table, dated((1, 1), (2, 2), (3, None)))
    return store


def test_unwritten_table_reads_as_empty_with_schema(spark, store_dir):
    df = Store(spark, store_dir).read(PARTITIONED_TABLE)
    assert (df.dtypes, rows(df)) == ([("id", "bigint"), ("day", "date")], [])


def test_read_prunes_partitions_by_date(store):
    assert len(store.read(PARTITIONED_TABLE).inputFiles()) == 3
    assert [
        Path(f).parents[1].name
        for f in store.read(PARTITIONED_TABLE, Days(june(2))).inputFiles()
    ] == ["day=2025-06-02"]
    assert rows(store.read(PARTITIONED_TABLE, {None})) == [(3, None)]


def test_failed_write_aborts_entire_transaction(spark, store, dated):
    with pytest.raises(Exception, match="disk full"), store.change() as txn:
        txn.replace(UNPARTITIONED_TABLE, dated((4, 4)))
        txn.append(
            PARTITIONED_TABLE,
            dated((4, 4)).selectExpr("raise_error('disk full') AS id", "day"),
        )
        txn.note("cursor", 4)

    for reader in (store, Store(spark, store.folder)):
        assert (
            rows(reader.read(UNPARTITIONED_TABLE))
            == rows(reader.read(PARTITIONED_TABLE))
            == [(1, june(1)), (2, june(2)), (3, None)]
        )
        assert reader.note("cursor") is None


def test_replace_partitions_clears_partitions_without_new_rows(store, dated):
    snapshot_df = store.read(PARTITIONED_TABLE)
    with store.change() as txn:
        txn.replace_partitions(
            PARTITIONED_TABLE, ["2025-06-01", "2025-06-02"], dated((5, 2))
        )
    assert rows(store.read(PARTITIONED_TABLE)) == [(3, None), (5, june(2))]
    assert snapshot_df.count() == 3


@pytest.mark.parametrize(
    "table", [PARTITIONED_TABLE, UNPARTITIONED_TABLE], ids=lambda table: table.name
)
def test_append_new_skips_existing_keys(store, dated, table):
    with store.change() as txn:
        txn.append_new(table, dated((2, 2), (3, None), (4, 2)))
    assert rows(store.read(table), "id") == [(1,), (2,), (3,), (4,)]


def test_upsert_replaces_by_key(store, dated):
    with store.change() as txn:
        txn.upsert(UNPARTITIONED_TABLE, dated((2, 9), (4, 9)))
    assert rows(store.read(UNPARTITIONED_TABLE)) == [
        (1, june(1)),
        (2, june(9)),
        (3, None),
        (4, june(9)),
    ]


def test_concurrent_write_conflict_rejects_second_commit(spark, store, dated):
    with pytest.raises(ConcurrentWriteError), store.change() as slow_txn:
        slow_txn.append(UNPARTITIONED_TABLE, dated((4, 4)))
        with Store(spark, store.folder).change() as fast_txn:
            fast_txn.append(UNPARTITIONED_TABLE, dated((5, 5)))
    assert rows(stored_table(spark, store.folder, "plain"), "id") == [
        (1,),
        (2,),
        (3,),
        (5,),
    ]


def test_compaction_merges_files_without_deleting_data(spark, store, dated):
    with store.change() as txn:
        for table in (PARTITIONED_TABLE, UNPARTITIONED_TABLE):
            txn.append(table, dated((4, 2)))
    expected = rows(store.read(UNPARTITIONED_TABLE))

    unreferenced_dirs = rows(compact_store(spark, store.folder))
    compacted_dfs = [
        stored_table(spark, store.folder, name) for name in ("by_day", "plain")
    ]
    assert [(rows(df), len(df.inputFiles())) for df in compacted_dfs[:1]] == [
        (expected, 3)
    ]
    assert rows(compacted_dfs[1]) == expected
    assert [name for name, path in unreferenced_dirs if Path(path).is_dir()] == [
        "by_day",
        "by_day",
        "plain",
        "plain",
    ]


def test_unknown_table_error_lists_available_tables(spark, store):
    with pytest.raises(LookupError, match="by_day, plain"):
        stored_table(spark, store.folder, "other")


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert all(spark.conf.get("spark.checkpoint.dir") in file for file in files)


def test_checkpoint_dir_is_required_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_dir(mock_spark)


def test_latest_version_resolves_without_file_listing_until_old_versions_expire(
    spark, store, monkeypatch
):
    with monkeypatch.context() as patched:
        patched.setattr(folders, "last_match", Mock(side_effect=AssertionError))
        for version in range(2, 20):
            with store.change() as txn:
                txn.note("version", version)
            assert Store(spark, store.folder).note("version") == version
    for old_manifest in sorted(Path(store.folder, "_versions").glob("0*.json"))[:-1]:
        old_manifest.unlink()
    assert Store(spark, store.folder).version == 19


def test_lists_partitions_written_after_version(store, dated):
    with store.change() as txn:
        txn.append(PARTITIONED_TABLE, dated((4, 2), (5, 3)))
    assert store.partitions(PARTITIONED_TABLE, written_after=1) == {
        "2025-06-02",
        "2025-06-03",
    }


def test_temporary_tables_removes_only_tables_created_in_scope(spark):
    before_df = scratch.materialize(spark.range(1))
    with scratch.temporary_tables(spark):
        (scoped_df,) = run_concurrently(
            spark, lambda: scratch.materialize(spark.range(2))
        )
        assert scoped_df.count() == 2
    after_df = scratch.materialize(spark.range(3))
    assert (before_df.count(), after_df.count()) == (1, 3)
    assert not any(folders.exists(spark, file) for file in scoped_df.inputFiles())
