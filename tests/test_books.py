"""Tests for incremental updates of the cost ledger and monthly balances."""

from datetime import date

import pytest

from spendloom.operators import balances
from spendloom.plans import books, sql
from spendloom.plans.books import COST_LEDGER_SPEC
from spendloom.sources.store import TableStore
from tests.support import (
    SIMPLE_LINE_ATTRS,
    collect_multiset,
    line,
    make_posting,
    collect_row_set,
    run_sql,
    session_with_scratch,
    stop,
    write_inputs,
)

FIRST = date(2025, 4, 7)
SECOND = date(2025, 4, 14)
THIRD = date(2025, 4, 21)

RECEIPTS = [
    make_posting("1-1", date(2025, 1, 5), 4, FIRST),
    make_posting("1-1", date(2025, 4, 1), 1, FIRST),
    make_posting("1-2", date(2025, 1, 7), 2, FIRST),
    make_posting("1-1", date(2025, 2, 10), 3, SECOND),
]
INVOICES = [
    make_posting("1-1", date(2025, 3, 3), 6, FIRST),
    make_posting("1-2", None, 5, THIRD),
]


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, tmp_path / "store")


@pytest.fixture
def post_week(spark, tmp_path, store):
    """Return a function that runs the job on the exports as of a date. Both lines have ten units."""

    def run(as_of, value=100, lines=None):
        data_dir = write_inputs(
            tmp_path / str(as_of),
            po_lines=lines
            or [line("1-1", value=value), line("1-2", **SIMPLE_LINE_ATTRS)],
            gr_postings=[row for row in RECEIPTS if row["first_seen"] <= as_of],
            ir_postings=[row for row in INVOICES if row["first_seen"] <= as_of],
        )
        return books.monthly_ledger_balances(spark, data_dir, store.root, batch_days=())

    return run


def get_write_counts(store):
    report = store.current().reports[COST_LEDGER_SPEC.ledger]
    return report["postings"], report["ledger_rows"], report["balance_rows"]


def test_backdated_receipt_restates_line_from_posting_month(
    store, post_week, monkeypatch
):
    post_week(FIRST)
    assert get_write_counts(store) == (4, 4, 4)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(balances, "monthly_balances", stop)
        post_week(SECOND)
    post_week(SECOND)
    assert get_write_counts(store) == (1, 3, 3)
    balances_df = post_week(THIRD)
    assert get_write_counts(store) == (1, 0, 1)

    # Columns: line, month, opening and closing GR/IR quantities, cost, cumulative cost, last batch.
    assert collect_row_set(balances_df) == {
        ("1-1", "2025-01", 0, 0, 4, 0, 40, 40, 1),
        ("1-1", "2025-02", 4, 0, 7, 0, 30, 70, 2),
        ("1-1", "2025-03", 7, 0, 7, 6, 0, 70, 2),
        ("1-1", "2025-04", 7, 6, 8, 6, 10, 80, 2),
        ("1-2", "2025-01", 0, 0, 2, 0, 20, 20, 1),
        ("1-2", "undated", 2, 0, 2, 5, 0, 20, 3),
    }
    commit_number = store.current().commit.number
    assert (
        collect_multiset(post_week(THIRD)) == collect_multiset(balances_df)
        and store.current().commit.number == commit_number
    )
    assert store.read(COST_LEDGER_SPEC.postings).count() == 6


def test_repriced_line_is_restated_from_first_month(store, post_week):
    post_week(FIRST)
    post_week(SECOND, value=200)
    ledger_df = store.read(COST_LEDGER_SPEC.ledger).where("po_line_id = '1-1'")
    assert collect_row_set(ledger_df, "quantity", "cost_impact_amount") == {
        (4, 80),
        (3, 60),
        (6, 0),
        (1, 20),
    }


def test_changed_lines_are_revalued_without_new_postings(
    spark, store, post_week, tmp_path
):
    post_week(FIRST, lines=[line("1-1")])
    post_week(FIRST, value=200)
    assert store.current().reports[COST_LEDGER_SPEC.revaluations] == {
        "number": 1,
        "lines": {"new_line": 1, "repriced": 1},
        "ledger_rows": 4,
        "balance_rows": 4,
    }
    # Reclassified as simple, line 1-1 no longer recognises the two units invoiced ahead of receipt.
    post_week(
        FIRST,
        lines=[
            line("1-1", value=200, **SIMPLE_LINE_ATTRS),
            line("1-2", **SIMPLE_LINE_ATTRS),
        ],
    )
    data_dir = str(tmp_path / str(FIRST))
    expected = run_sql(data_dir, sql.render_query("cost_impact_ledger"))
    assert collect_multiset(store.read(COST_LEDGER_SPEC.ledger)) == collect_multiset(
        expected
    )

    commit_number = store.current().commit.number
    assert collect_row_set(
        books.price_change_restatement(spark, data_dir, store.root)
    ) == {
        (1, "1-1", "2025-01", "repriced", 40, 80, 40),
        (1, "1-1", "2025-03", "repriced", 20, 40, 20),
        (1, "1-1", "2025-04", "repriced", 0, 0, 0),
        (1, "1-2", "2025-01", "new_line", 0, 20, 20),
        (2, "1-1", "2025-01", "reclassified", 80, 80, 0),
        (2, "1-1", "2025-03", "reclassified", 40, 0, -40),
        (2, "1-1", "2025-04", "reclassified", 0, 20, 20),
    }
    post_week(FIRST, lines=[line("1-2", **SIMPLE_LINE_ATTRS)])
    assert store.current().commit.number == commit_number


def test_postings_are_retained_while_line_is_missing_from_export(store, post_week):
    post_week(FIRST)
    post_week(SECOND, lines=[line("1-2", **SIMPLE_LINE_ATTRS)])
    balances_df = post_week(THIRD).where("po_line_id = '1-1'")
    assert collect_row_set(balances_df, "posting_month", "closing_cost") == {
        ("2025-01", 40),
        ("2025-02", 70),
        ("2025-03", 70),
        ("2025-04", 80),
    }


def test_weekly_batch_writes_incrementally_and_cleans_up_scratch(
    spark, medium_dir, store, tmp_path
):
    scratch_dir = tmp_path / "scratch"
    books.monthly_ledger_balances(
        session_with_scratch(spark, scratch_dir), medium_dir, store.root
    )
    expected = run_sql(medium_dir, sql.render_query("cost_impact_ledger"))
    assert collect_multiset(store.read(COST_LEDGER_SPEC.ledger)) == collect_multiset(
        expected
    )
    assert 0 < get_write_counts(store)[1] < 0.15 * expected.num_rows
    assert not list(scratch_dir.iterdir())
