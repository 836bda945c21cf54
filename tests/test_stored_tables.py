"""Tests for a loaded store: bucketing, monthly partitions, views and updates from partial runs."""

import shutil
from datetime import date

import pytest
from spendloom.operators.columns import conform_to_schema
from spendloom.plans import loaders
from spendloom.schemas import PREPARED_SCHEMAS
from spendloom.sources.store import TableStore, Transaction
from tests.support import (
    EARLIER,
    NOW,
    SIMPLE_LINE_ATTRS,
    collect_multiset,
    get_final_plan,
    line,
    make_posting,
    get_operators_above_scan,
    stop,
    write_inputs,
)

DECEMBER = date(2025, 12, 5)
JANUARY = date(2026, 1, 5)
FEBRUARY = date(2026, 2, 1)

EXPORTS = {
    "po_lines": [
        line("1-1", nis_line="Fuel"),
        line("1-2", wbs_number="C.1", **SIMPLE_LINE_ATTRS),
    ],
    "gr_postings": [
        make_posting("1-1", JANUARY, 4),
        make_posting("1-2", DECEMBER, 1),
        make_posting("1-2", FEBRUARY, 2),
    ],
    "ir_postings": [make_posting("1-1", FEBRUARY, 5)],
    "wbs_reports": [{"report_level": "Project", "wbs_cell": "J.31.000001"}],
    "stored_lines": [{"po_line_item_id": "id", "po_line_id": "1-1", "is_active": True}],
    "projects": [
        {
            "project_id": "p",
            "forecast_versions": [{"version_id": "v", "version_number": 1}],
        },
    ],
    "cost_breakdown": [
        {"cost_breakdown_id": "fuel", "project_id": "p", "forecasts": [("v", 500)]},
    ],
    "po_mappings": [
        {
            "mapping_id": "m",
            "po_line_item_id": "id",
            "cost_breakdown_id": "fuel",
            "mapped_amount": 100,
            "requires_confirmation": False,
        }
    ],
}
BACKDATED_POSTING = make_posting("1-1", JANUARY, 3, first_seen=NOW.date())


@pytest.fixture
def later_exports(tmp_path):
    receipts = [*EXPORTS["gr_postings"], BACKDATED_POSTING]
    return write_inputs(tmp_path / "in", **EXPORTS | {"gr_postings": receipts})


def test_second_load_does_not_shuffle_existing_rows(spark, tmp_path, monkeypatch):
    def capture_plan_and_write(tx, table, rows, *args, **kwargs):
        if table in batches:
            plans[table] = get_final_plan(rows)
        return original_write(tx, table, rows, *args, **kwargs)

    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(loaders, "bucket_count", lambda *_: 4)
    key_columns = ("po_line_id", "po_number", "transaction_id", "wbs_number")
    source_df = session.range(1_000).selectExpr(
        *(f"string(id) AS {key}" for key in key_columns),
        "'GR' transaction_type",
        "'Project' wbs_source",
    )
    tables = ("po_line_items", "po_transactions", "wbs_details")
    batches = {
        table: conform_to_schema(source_df, PREPARED_SCHEMAS[table]) for table in tables
    }
    store = TableStore(session, tmp_path)
    plans = {}
    original_write = Transaction.write
    for now in (EARLIER, NOW):
        with store.transaction() as tx:
            for table, batch_df in batches.items():
                loaders.load_table(tx, table, batch_df, now)
        monkeypatch.setattr(Transaction, "write", capture_plan_and_write)

    for table in tables:
        scan_marker = f"[{store.read(table).columns[0]}#"
        operators = get_operators_above_scan(plans[table], scan_marker)
        assert any("Join" in operator for operator in operators)
        assert not any("Exchange" in operator for operator in operators)
        assert collect_multiset(
            store.read(table).select("created_at", "updated_at")
        ) == {(EARLIER, NOW): 1_000}
