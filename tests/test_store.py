"""Tests for the table store and the shared directory."""

import shutil
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from spendloom.errors import ConcurrentCommitError, MissingInputError, SpendloomError
from spendloom.schemas import STORED_SCHEMAS
from spendloom.session import materialize, run_concurrently, get_shared_dir
from spendloom.sources.store import TableStore
from tests.support import collect_by_key, make_df


@pytest.fixture
def store(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    with store.transaction() as tx:
        tx.write("numbers", spark.range(3))
    return store


def read_numbers(source):
    return sorted(row.id for row in source.read("numbers").collect())


def test_table_can_be_overwritten_from_itself(store):
    old_snapshot = store.current()
    with store.transaction() as tx:
        tx.write("numbers", tx.read("numbers").selectExpr("id + 10 AS id"))
        assert read_numbers(store) == [0, 1, 2]
    assert read_numbers(store) == [10, 11, 12]
    assert read_numbers(old_snapshot) == [0, 1, 2]
    assert store.superseded_folders() == old_snapshot.folders("numbers")


def test_copied_store_is_self_contained(spark, store, tmp_path, tmp_path_factory):
    copied_store = TableStore(
        spark, shutil.copytree(tmp_path, tmp_path_factory.mktemp("copy") / "store")
    )
    assert read_numbers(copied_store) == read_numbers(store)
    assert all(
        folder.startswith(copied_store.root)
        for folder in copied_store.current().folders("numbers")
    )


def test_failed_transaction_leaves_tables_unchanged(spark, store):
    with pytest.raises(RuntimeError), store.transaction() as tx:
        tx.write("numbers", spark.range(1))
        tx.write("others", spark.range(1))
        raise RuntimeError("stopped")
    assert read_numbers(store) == [0, 1, 2]
    with pytest.raises(MissingInputError):
        store.read("others")
    assert store.uncommitted_folders() == tx.folders("numbers") + tx.folders("others")


def test_pointer_file_references_current_export(spark, store, tmp_path):
    for num_rows in (5, 2):
        with store.transaction() as tx:
            tx.export_csv("numbers", spark.range(num_rows))
    export_path = (
        tmp_path / "csv/numbers" / (tmp_path / "csv/numbers/_CURRENT").read_text()
    )
    assert spark.read.csv(str(export_path), header=True).count() == 2


def test_amend_upserts_by_key_and_compaction_preserves_rows(spark, store):
    def make_versioned_df(first, last, version):
        return spark.range(first, last + 1).selectExpr("id", f"{version} AS version")

    with store.transaction() as tx:
        tx.amend("versions", make_versioned_df(0, 3, 1), ["id"])
    base_folders = store.current().folders("versions")
    for first, last, version in ((2, 4, 2), (4, 5, 3)):
        with store.transaction() as tx:
            tx.amend("versions", make_versioned_df(first, last, version), ["id"])
            tx.append("numbers", spark.range(last, last + 1))
    expected = {0: 1, 1: 1, 2: 2, 3: 2, 4: 3, 5: 3}
    assert collect_by_key(store.read("versions"), "id", "version") == expected
    assert (
        store.current().folders("versions") == base_folders
        and not store.superseded_folders()
    )

    with store.transaction() as tx:
        tx.compact_all()
    assert collect_by_key(store.read("versions"), "id", "version") == expected
    assert read_numbers(store) == [0, 1, 2, 4, 5]
    assert (
        len(store.current().commit.folders()) == 3 and not store.uncommitted_folders()
    )


@pytest.mark.parametrize("dry_run", [False, True])
def test_deleted_key_stays_deleted_until_reinserted(spark, store, dry_run):
    with store.transaction(dry_run) as tx:
        tx.amend("numbers", spark.range(1, 2), ["id"], removed=spark.range(2))
        tx.amend("numbers", spark.range(5, 6), ["id"], removed=spark.range(2, 4))
        assert sorted(row.id for row in tx.read("numbers").collect()) == [1, 5]
        tx.amend("numbers", spark.range(1), ["id"])
    assert read_numbers(store) == ([0, 1, 2] if dry_run else [0, 1, 5])


def test_overwriting_one_part_preserves_other_parts(spark, store):
    for value in (7, 8):
        with store.transaction() as tx:
            tx.write("numbers", spark.range(value, value + 1), part="extra")
    assert read_numbers(store) == [0, 1, 2, 8]


def test_dry_run_reads_own_changes_without_writing_files(spark, store, tmp_path):
    files_before = set(tmp_path.rglob("*"))
    with store.transaction(dry_run=True) as tx:
        tx.append("numbers", spark.range(5, 6))
        tx.export_csv("numbers", tx.read("numbers"))
        assert read_numbers(tx) == [0, 1, 2, 5]
    assert set(tmp_path.rglob("*")) == files_before


def test_second_concurrent_commit_fails(spark, store):
    with pytest.raises(ConcurrentCommitError), store.transaction() as slow_tx:
        with store.transaction() as fast_tx:
            fast_tx.write("numbers", spark.range(1))
        slow_tx.write("numbers", spark.range(2))
    assert read_numbers(store) == [0]


def test_seed_applies_only_when_table_does_not_exist(spark, store):
    assert (
        store.read("pr_pre_mappings").columns == STORED_SCHEMAS["pr_pre_mappings"].names
    )
    for rule_id in ("first", "second"):
        with store.transaction() as tx:
            tx.seed(
                "pr_pre_mappings",
                make_df(spark, "pr_pre_mappings", [{"rule_id": rule_id}]),
            )
    assert [row.rule_id for row in store.read("pr_pre_mappings").collect()] == ["first"]


def test_materialize_writes_to_shared_dir(spark):
    (file,) = materialize(spark.range(1).coalesce(1)).inputFiles()
    assert Path(urlparse(file).path).is_relative_to(
        urlparse(get_shared_dir(spark)).path
    )


def test_cluster_requires_configured_shared_dir():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(SpendloomError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(5).count, spark.range(2).count) == [5, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(5).count, lambda: 1 / 0)
