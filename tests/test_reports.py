"""Boundary tests for business rules, checked against hand-calculated expected values."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from spendloom.operators import allocation, audits, orders, spend
from spendloom.plans import cost_reports, line_reports, quality
from spendloom.schemas import STORED_SCHEMAS
from tests.support import (
    EARLIER,
    NOW,
    collect_by_key,
    make_df,
    line,
    make_posting,
    write_inputs,
)


def test_open_balances_and_lifecycle_status(spark, tmp_path):
    blocked_attrs = {"po_gts_status": "GTS Blocked", "po_approval_status": " blocked\t"}
    lines = [
        line("1-1"),
        line("1-2", value=0),
        line("1-3", value=0, po_receipt_status="CLOSED PO"),
        line("1-4", po_receipt_status="closed po"),
        line("1-5", **blocked_attrs),
        line("1-6", **blocked_attrs),
        line(
            "1-7", po_gts_status="PO Not blocked by GTS", po_approval_status="Blocked"
        ),
    ]
    receipts = [make_posting("1-1", 1, 12), make_posting("1-5", 1, 10)]
    data_dir = write_inputs(tmp_path, po_lines=lines, gr_postings=receipts)
    balances_df = line_reports.line_open_balances(spark, data_dir)
    joined_df = balances_df.join(
        line_reports.line_status_flags(spark, data_dir), "po_line_id"
    )
    columns = ("open_po_value", "cost_impact_pct", "po_lifecycle_status")
    assert collect_by_key(joined_df, "po_line_id", *columns) == {
        "1-1": (-20, 1, "open"),
        "1-2": (0, None, "open"),
        "1-3": (0, 1, "closed"),
        "1-4": (100, 0, "closed"),
        "1-5": (0, 1, "closed"),
        "1-6": (100, 0, "gts_blocked"),
        "1-7": (100, 0, "pending_approval"),
    }


def test_match_rules_prefers_most_specific_then_oldest_rule(spark):
    def make_rule(rule_id, pr_line, created_at, status="active"):
        keys = {"rule_id": rule_id, "pr_number": "1", "pr_line": pr_line}
        return {**keys, "created_at": created_at, "rule_status": status}

    rules = [
        make_rule("a: undated", None, None),
        make_rule("b: newer", None, NOW),
        make_rule("c: older", None, EARLIER),
        make_rule("d: as old", None, EARLIER),
        make_rule("e: line 10", 10, NOW),
        make_rule("f: line 20", 20, EARLIER, "closed"),
    ]
    lines = [
        {"po_line_id": str(n), "pr_number": "1", "pr_line": n} for n in (10, 20, None)
    ]
    candidates_df = make_df(
        spark,
        STORED_SCHEMAS["po_line_items"],
        [*lines, {"po_line_id": "no requisition"}],
    )
    matches_df = allocation.match_rules(
        candidates_df, make_df(spark, "pr_pre_mappings", rules)
    )
    expected = {"10": "e: line 10", "20": "c: older", "None": "c: older"}
    assert collect_by_key(matches_df, "po_line_id", "rule_id") == expected


def build_budget_and_allocations(spark, mappings, lines, forecasts=None):
    budget_line = {"cost_breakdown_id": "b", "project_id": "p", "forecasts": forecasts}
    budget_df = make_df(spark, "cost_breakdown", [budget_line])
    stored_df = make_df(spark, STORED_SCHEMAS["po_line_items"], lines)
    return budget_df, spend.build_allocations(
        make_df(spark, "po_mappings", mappings), budget_df, stored_df
    )


def test_project_financials_include_inactive_spend_and_ignore_older_forecasts(spark):
    mappings = [
        {"po_line_item_id": "1", "cost_breakdown_id": "b", "mapped_amount": 100},
        {"po_line_item_id": "2", "cost_breakdown_id": "b", "mapped_amount": 200},
        {"po_line_item_id": "3", "project_id": "p", "mapped_amount": 50},
    ]
    lines = [
        {
            "po_line_item_id": "1",
            "po_number": "7",
            "is_active": True,
            "cost_impact_pct": "0.25",
        },
        {"po_line_item_id": "2", "po_number": "8", "is_active": False},
    ]
    versions = [
        {"version_id": str(number), "version_number": number} for number in (1, 2)
    ]
    projects_df = make_df(
        spark, "projects", [{"project_id": "p", "forecast_versions": versions}]
    )
    forecasts = [{"version_id": "1", "forecasted_cost": Decimal(500)}]
    financials_df = spend.project_financials(
        projects_df, *build_budget_and_allocations(spark, mappings, lines, forecasts)
    )
    assert spend.select_financials_view(financials_df).first()[3:] == (
        0,
        300,
        145,
        155,
        1,
        1,
    )


def test_latest_decided_cancellation_determines_status(spark, tmp_path):
    def make_stored_line(line_id, *statuses):
        timestamps = (EARLIER + timedelta(days) for days in range(len(statuses)))
        requests = [
            {
                "operation_type": "cancel",
                "request_status": status,
                "requested_at": requested_at,
            }
            for status, requested_at in zip(statuses, timestamps, strict=True)
        ]
        return {"po_line_id": line_id, "change_requests": requests[::-1]}

    data_dir = write_inputs(
        tmp_path,
        po_lines=[line(f"1-{number}") for number in (1, 2, 3, 4)],
        stored_lines=[
            make_stored_line("1-1", "rejected", "approved"),
            make_stored_line("1-2", "approved", "rejected", "pending"),
            make_stored_line("1-3", "pending"),
        ],
    )
    statuses_df = line_reports.line_cancellation_status(spark, data_dir)
    assert collect_by_key(
        statuses_df, "po_line_id", "effective_status", "cancellation_pending"
    ) == {
        "1-1": ("cancelled", False),
        "1-2": ("cancellation_rejected", True),
        "1-3": ("open", True),
        "1-4": ("open", False),
    }


def test_reversed_invoice_is_not_counted_as_duplicate(spark, tmp_path):
    days_and_quantities = [
        (1, -2),
        *[(1, 2)] * 4,
        (2, 2),
        (2, -2),
        (2, 2),
        (3, 1),
        (3, 4),
    ]
    invoices = [make_posting("1-1", *entry) for entry in days_and_quantities]
    data_dir = write_inputs(tmp_path, po_lines=[line("1-1")], ir_postings=invoices)
    duplicates_df = cost_reports.repeated_invoices(spark, data_dir)
    assert collect_by_key(duplicates_df, "posting_date", "copies", "surplus_value") == {
        date(2025, 1, 1): (3, 40)
    }
    assert duplicates_df.first().first_source_seq == 2


def test_reservation_lines_differing_only_in_zero_padding_violate_uniqueness(
    spark, tmp_path
):
    modified_at_by_id = {"8-1": NOW, "8-01": NOW, "8-001": EARLIER, "9-1": NOW}
    rows = [
        {
            "reservation_line_id": line_id,
            "file_name": "a",
            "file_modified_at": modified_at,
        }
        for line_id, modified_at in modified_at_by_id.items()
    ]
    audit_df = quality.fact_constraint_audit(
        spark, write_inputs(tmp_path, reservations=rows)
    )
    counts_by_constraint = collect_by_key(
        audit_df.where("checked_rows > 0"),
        "constraint_name",
        "checked_rows",
        "failing_rows",
    )
    assert counts_by_constraint == {
        "reservation_id_unique": (3, 0),
        "reservation_line_unique": (3, 2),
        "stored_reservation_line_unique": (4, 3),
    }


def test_null_and_unparseable_valuation_classes_stay_in_scope(spark):
    valuation_classes = ["7800", "7800.0", " 7.9e3 ", "3021", "abc", None]
    rows = [
        line(f"1-{index}", valuation_class=text)
        for index, text in enumerate(valuation_classes)
    ]
    nis_line_by_class = collect_by_key(
        orders.kept_lines(make_df(spark, "po_lines", rows)),
        "valuation_class",
        "nis_line",
    )
    assert nis_line_by_class == {
        "3021": "Materials and Supplies",
        "abc": None,
        None: None,
    }


@pytest.mark.parametrize(
    ("rows", "nulls", "levels"),
    [
        (1010, 303, {"row_count": "ok", "value": "ok"}),
        (1200, 480, {"row_count": "notice", "value": "notice"}),
        (1201, 481, {"row_count": "alert", "value": "alert"}),
        (799, 0, {"row_count": "alert", "value": "notice"}),
    ],
)
def test_drift_thresholds_are_exclusive(spark, rows, nulls, levels):
    def make_version_df(version, num_rows, num_nulls):
        value_expr = f"if(id < {num_nulls}, NULL, id) AS value"
        return spark.range(num_rows).selectExpr(f"{version} AS version", value_expr)

    versions_df = make_version_df(0, 1000, 300).union(make_version_df(1, rows, nulls))
    drift_df = audits.detect_drift(
        "sample", audits.profile_nulls(versions_df, ["value"], ["version"]), ["version"]
    )
    assert collect_by_key(drift_df, "metric", "drift_level") == levels


@pytest.mark.parametrize(("days", "is_stale"), [(7, False), (8, True)])
def test_load_is_stale_after_seven_days(spark, tmp_path, days, is_stale):
    data_dir = write_inputs(
        tmp_path, stored_lines=[{"updated_at": NOW - timedelta(days)}]
    )
    signals = collect_by_key(
        quality.staleness_report(spark, data_dir), "signal_name", "observed", "is_stale"
    )
    assert signals["days_since_load"] == (days, is_stale)
