"""Tests for reconciling the incremental ledger with deleted, corrected and restored postings."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from spendloom import cli
from spendloom.errors import LoadStopped
from spendloom.operators import balances
from spendloom.plans import books, sql, tracking
from spendloom.plans.books import COST_LEDGER_SPEC
from spendloom.plans.datasets import Datasets
from spendloom.sources.store import TableStore
from tests.support import (
    SIMPLE_LINE_ATTRS,
    collect_multiset,
    make_df,
    line,
    make_posting,
    collect_row_set,
    run_sql,
    stop,
    write_inputs,
)

FIRST = date(2025, 4, 7)
SECOND = date(2025, 4, 14)
THIRD = date(2025, 4, 21)

# Both lines have a unit price of 10.
LINES = [line("1-1"), line("1-2", **SIMPLE_LINE_ATTRS)]
JANUARY = make_posting("1-1", date(2025, 1, 5), 4)
FEBRUARY = make_posting("1-1", date(2025, 2, 10), 3)
REDATED = make_posting("1-1", date(2025, 4, 1), 3)
INVOICE = make_posting("1-1", date(2025, 3, 3), 6)
OTHER_POSTING = make_posting("1-2", date(2025, 1, 7), 2)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, tmp_path / "store")


def assert_ledger_matches_full_rebuild(store, datasets):
    tables = {
        name: datasets.table(name) for name in ("po_lines", *tracking.POSTING_TABLES)
    }
    expected_ledger = run_sql(
        datasets.data_dir, sql.render_query("cost_impact_ledger"), **tables
    )
    expected_balances = run_sql(
        datasets.data_dir, sql.render_query("monthly_ledger_balances"), **tables
    )
    assert collect_multiset(store.read(COST_LEDGER_SPEC.ledger)) == collect_multiset(
        expected_ledger
    )
    balances_df = store.read(COST_LEDGER_SPEC.balances).drop("pricing", "last_batch")
    assert collect_multiset(balances_df) == collect_multiset(
        expected_balances.drop_columns("last_batch")
    )


def test_reconciles_redated_deleted_and_restored_receipts_from_keyless_extracts(
    spark, store, tmp_path, monkeypatch
):
    landing_store = TableStore(spark, tmp_path / "landed")

    def ingest_extracts(extract_date, **extracts):
        with landing_store.transaction() as tx:
            tx.write("landed/po_lines", make_df(spark, "po_lines", LINES))
            for table, rows in extracts.items():
                tracking.ingest_extract(
                    tx, table, make_df(spark, table, rows), extract_date
                )
        return Datasets(spark, landing_store.root)

    ingest_extracts(
        FIRST,
        gr_postings=[JANUARY, FEBRUARY, OTHER_POSTING, OTHER_POSTING],
        ir_postings=[INVOICE],
    )
    books.monthly_ledger_balances(spark, landing_store.root, store.root, batch_days=())
    datasets = ingest_extracts(SECOND, gr_postings=[OTHER_POSTING, REDATED, JANUARY])
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(balances, "adjustments", stop)
        books.reconcile(datasets, store)

    # Without February's receipt, March's invoice exceeds receipts by two units; April adds one.
    assert collect_row_set(books.reconcile(datasets, store)) == {
        (2, "1-1", "2025-02", 1, 0, 30, 0, -30),
        (2, "1-1", "2025-03", 0, 0, 0, 20, 20),
        (2, "1-1", "2025-04", 0, 1, 0, 10, 10),
        (2, "1-2", "2025-01", 1, 0, 40, 20, -20),
    }
    expected_report = {
        "batch": 2,
        "postings": 1,
        "withdrawn": 2,
        "ledger_rows": 3,
        "balance_rows": 3,
    }
    assert store.current().reports[COST_LEDGER_SPEC.ledger] == expected_report

    commit_number = store.current().commit.number
    books.reconcile(datasets, store)
    balances_df = books.monthly_ledger_balances(
        spark, landing_store.root, store.root, batch_days=()
    )
    assert store.current().commit.number == commit_number
    assert collect_row_set(
        balances_df, "po_line_id", "posting_month", "closing_cost"
    ) == {
        ("1-1", "2025-01", 40),
        ("1-1", "2025-03", 60),
        ("1-1", "2025-04", 70),
        ("1-2", "2025-01", 20),
    }

    ingest_extracts(THIRD, gr_postings=[OTHER_POSTING, OTHER_POSTING, REDATED, JANUARY])
    assert (
        cli.main(["reconcile", "--data", landing_store.root, "--output", store.root])
        == 0
    )
    receipts_df = store.read(COST_LEDGER_SPEC.ledger).where("posting_type = 'GR'")
    expected_amounts = {(1, 40), (3, 20), (4, 20), (5, 10)}
    assert (
        collect_row_set(receipts_df, "source_seq", "cost_impact_amount")
        == expected_amounts
    )

    output_path = str(tmp_path / "second")
    assert (
        cli.main(
            [
                "postings",
                "--data",
                landing_store.root,
                "--on",
                str(SECOND),
                "--save",
                output_path,
            ]
        )
        == 0
    )
    expected_postings = {("GR", 1), ("GR", 3), ("GR", 5), ("IR", 1)}
    assert (
        collect_row_set(spark.read.parquet(output_path), "posting_type", "source_seq")
        == expected_postings
    )


def test_truncated_extract_is_rejected_and_archived_line_keeps_cost(
    spark, store, tmp_path
):
    def make_datasets(dir_name, lines, *receipts):
        return Datasets(
            spark,
            write_inputs(tmp_path / dir_name, po_lines=lines, gr_postings=receipts),
        )

    books.reconcile(
        make_datasets("whole", LINES, OTHER_POSTING, JANUARY, FEBRUARY), store
    )
    commit_number = store.current().commit.number
    truncated = make_datasets("cut", LINES, OTHER_POSTING)
    with pytest.raises(LoadStopped, match="2 of 3"):
        books.reconcile(truncated, store)
    books.reconcile(make_datasets("archived", LINES[1:], OTHER_POSTING), store)
    assert store.current().commit.number == commit_number

    books.reconcile(truncated, store, force=True)
    assert collect_row_set(
        store.read(COST_LEDGER_SPEC.balances), "po_line_id", "closing_cost"
    ) == {("1-2", 20)}


def test_ledger_matches_full_rebuild_after_edits_compaction_and_revert(
    skewed_spark, awkward_dir
):
    original = Datasets(skewed_spark, awkward_dir)
    store = TableStore(skewed_spark)
    target_line_id = original.kept_lines.agg(F.min("po_line_id")).first()[0]
    edits = {
        "po_line_id": expr(f"if(source_seq % 11 = 0, '{target_line_id}', po_line_id)"),
        "posting_date": expr("if(source_seq % 13 = 0, NULL, posting_date)"),
        "quantity": expr("if(source_seq % 17 = 0, 0, quantity)"),
    }
    edited = original.reading(
        **{
            table: original.table(table).where("source_seq % 7 != 0").withColumns(edits)
            for table in tracking.POSTING_TABLES
        }
    )
    books.reconcile(original, store)
    books.reconcile(edited, store)
    assert_ledger_matches_full_rebuild(store, edited)
    with store.transaction() as tx:
        tx.compact_all()
    assert_ledger_matches_full_rebuild(store, edited)
    books.reconcile(original, store)
    assert_ledger_matches_full_rebuild(store, original)
