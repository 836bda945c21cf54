"""Test time-series reports on small scenarios with hand-computed expected values."""

from datetime import date
from decimal import Decimal

import pytest

from spendloom.plans import cost_reports, line_reports, mappings, project_reports
from tests.support import (
    EARLIER,
    NOW,
    SIMPLE_LINE_ATTRS,
    TODAY,
    collect_multiset,
    collect_by_key,
    line,
    make_posting,
    write_inputs,
)

JANUARY, FEBRUARY, MARCH, APRIL, MAY, JUNE = (
    date(2026, month, 1) for month in range(1, 7)
)


def make_history_inputs(**overrides):
    """Build input tables with three PO lines of ten units at 10 each, mapped to one project.

    The simple line (1-1) is invoiced ahead of receipt in January, then cleared by a receipt and
    invoiced ahead again in February. The complex line (1-2) has a receipt in February and a
    late-arriving January invoice that is first exported in March.
    """
    lines = [
        line(
            "1-1", promised_date="2026-04-15", vendor_name="Acme", **SIMPLE_LINE_ATTRS
        ),
        line("1-2", promised_date="2027-01-01", vendor_name="Bolt"),
        line("2-1", po_receipt_status="CLOSED PO", vendor_name="Bolt"),
    ]
    versions = [
        {"version_id": "v1", "version_number": 1},
        {"version_id": "v2", "version_number": 2},
    ]
    forecasts = [
        {"version_id": f"v{n}", "forecasted_cost": Decimal(500 * n)} for n in (1, 2)
    ]
    line_ids = [row["po_line_id"] for row in lines]
    return {
        "po_lines": lines,
        "gr_postings": [
            make_posting("1-1", date(2026, 2, 3), 5),
            make_posting("1-2", FEBRUARY, 4),
        ],
        "ir_postings": [
            make_posting("1-1", date(2026, 1, 21), 5),
            make_posting("1-1", date(2026, 2, 20), 2),
            make_posting("1-2", date(2026, 1, 10), 3, first_seen=TODAY),
        ],
        "stored_lines": [
            {"po_line_item_id": key, "po_line_id": key} for key in line_ids
        ],
        "projects": [
            {"project_id": name, "forecast_versions": versions}
            for name in ("p", "idle")
        ],
        "cost_breakdown": [
            {
                "cost_breakdown_id": "b",
                "project_id": "p",
                "cost_line": "Fuel",
                "forecasts": forecasts,
            }
        ],
        "po_mappings": [
            {
                **dict.fromkeys(("mapping_id", "po_line_item_id"), key),
                "cost_breakdown_id": "b",
                "mapped_amount": 100,
                "is_amortised": key == "1-1",
            }
            for key in line_ids
        ],
        **overrides,
    }


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("story"), **make_history_inputs())


def collect_metrics_by_key(df, key):
    """Collect a dict from ``key`` to the values of all columns that follow it."""
    return collect_by_key(df, *df.columns[df.columns.index(key) :])


def test_exposure_episodes(spark, data):
    episodes_df = cost_reports.exposure_episodes(spark, data)
    columns = ("start_date", "end_date", "peak_qty", "days_open")
    assert collect_by_key(episodes_df, "episode_number", *columns) == {
        1: (date(2026, 1, 21), date(2026, 2, 3), 5, 13),
        2: (date(2026, 2, 20), None, 2, 10),
    }


def test_month_end_exposure_history(spark, data):
    history_df = cost_reports.month_end_exposure_history(spark, data)
    exposures_df = history_df.where("line_count > 0 AND time_bucket != 'ALL'")
    assert collect_by_key(
        exposures_df, "snapshot_date", "time_bucket", "total_value"
    ) == {
        date(2026, 1, 31): ("<1 month", 50),
        date(2026, 2, 28): ("<1 month", 20),
    }


def test_exposure_roll_forward_classifies_movements(spark, tmp_path):
    quantities_by_line = {
        "1-1": (0, 3),
        "1-2": (2, 1),
        "1-3": (5, -1),
        "1-4": (6, -6),
        "1-5": (7, 0),
    }
    invoices = [
        make_posting(key, 1, quantity, first_seen)
        for key, quantities in quantities_by_line.items()
        for quantity, first_seen in zip(
            quantities, (EARLIER.date(), TODAY), strict=True
        )
    ]
    lines = [line(key, **SIMPLE_LINE_ATTRS) for key in quantities_by_line]
    movements_df = cost_reports.exposure_roll_forward(
        spark, write_inputs(tmp_path, po_lines=lines, ir_postings=invoices)
    )
    assert collect_by_key(
        movements_df, "movement", "opening_value", "closing_value"
    ) == {
        "new": (0, 30),
        "grown": (20, 30),
        "reduced": (50, 40),
        "cleared": (60, 0),
        "unchanged": (70, 70),
    }


def test_late_arriving_invoice_moves_cost_to_earlier_month(spark, data):
    assert collect_metrics_by_key(
        cost_reports.late_posting_restatement(spark, data), "month_start"
    ) == {
        JANUARY: (0, 1, 30, 0, 0, 30),
        FEBRUARY: (90, 0, 0, 1, -30, 60),
    }


def test_running_totals_and_three_way_match(spark, data):
    totals_df = cost_reports.posting_running_totals(spark, data).where(
        "po_line_id = '1-1'"
    )
    totals = collect_by_key(
        totals_df, "posting_date", "received_so_far", "invoiced_so_far"
    )
    assert [totals[day] for day in sorted(totals)] == [(0, 5), (5, 5), (5, 7)]
    assert collect_metrics_by_key(
        cost_reports.three_way_match(spark, data), "po_line_id"
    ) == {
        "1-1": (10, 5, 7, "invoiced_ahead"),
        "1-2": (10, 4, 3, "received_ahead"),
        "2-1": (10, 0, 0, "untouched"),
    }


def test_order_summary_aggregates_lines(spark, data):
    orders_df = line_reports.order_summary(spark, data)
    assert collect_by_key(
        orders_df, "po_number", "po_value_usd", "cost_impact_value", "open_po_value"
    ) == {
        "1": (200, 90, 110),
        "2": (100, 100, 0),
    }


def test_latest_budget_per_project_and_budget_vs_spend(spark, data):
    budgets_df = project_reports.latest_budget(spark, data)
    assert collect_metrics_by_key(budgets_df, "project_id") == {
        "p": (2, 1000),
        "idle": (2, 0),
    }
    matrix_df = project_reports.financial_control_matrix(spark, data)
    assert collect_metrics_by_key(matrix_df, "cost_line") == {
        "Fuel": (1000, 300, 190, 110, 700)
    }


def test_pl_timeline_fills_gaps_and_ends_at_horizon(spark, data):
    assert collect_metrics_by_key(
        project_reports.pl_timeline(spark, data), "month_start"
    ) == {
        APRIL: (50, 50, 100),
        MAY: (0, 0, 100),
        JUNE: (40, 60, 200),
    }


def test_single_month_amortisation_matches_pl_timeline(spark, data):
    amortised_df = project_reports.amortised_spend_timeline(
        spark, data, amortisation_months=1
    )
    assert collect_multiset(amortised_df) == collect_multiset(
        project_reports.pl_timeline(spark, data)
    )


def test_amortisation_uses_latest_terms_and_preserves_total(spark, tmp_path):
    terms = [
        {"mapping_id": "1-1", "period_months": 24},
        {"mapping_id": "1-1", "period_months": 3, "start_date": date(2026, 3, 9)},
        {"mapping_id": "1-2", "period_months": 6},
    ]
    data_dir = write_inputs(tmp_path, **make_history_inputs(amortisation_terms=terms))
    low, high = Decimal("16.66"), Decimal("16.67")
    assert collect_metrics_by_key(
        project_reports.amortised_spend_timeline(spark, data_dir), "month_start"
    ) == {
        MARCH: (low, low, 2 * low),
        APRIL: (high, high, 2 * (low + high)),
        MAY: (high, high, 100),
        JUNE: (40, 60, 200),
    }


def test_budget_burn_down_subtracts_posted_cost(spark, data):
    assert collect_metrics_by_key(
        project_reports.budget_burn_down(spark, data), "month_start"
    ) == {
        JANUARY: (30, 30, 1000, 970),
        FEBRUARY: (60, 90, 1000, 910),
        MARCH: (100, 190, 1000, 810),
    }


def test_rollup_picks_most_frequent_vendor_and_breaks_ties_by_name(spark, data):
    rollup_df = project_reports.majority_rollup(spark, data)
    assert collect_by_key(
        rollup_df, "po_number", "line_count", "mapped_amount", "vendor_name"
    ) == {
        "1": (2, 200, "Acme"),
        "2": (1, 100, "Bolt"),
        "": (3, 300, "Bolt"),
    }


def test_overdue_rule_is_applied_before_being_expired(spark, tmp_path):
    stale_attrs = {
        "rule_status": "active",
        "pending_confirmation_count": 9,
        "confirmed_count": 9,
    }
    data_dir = write_inputs(
        tmp_path,
        po_lines=[line("1-1")],
        po_details=[{"po_number": "1", "po_line_item": 1, "requisition_number": "4"}],
        pr_pre_mappings=[
            {
                "rule_id": "overdue",
                "pr_number": "4",
                "expires_at": EARLIER,
                **stale_attrs,
            },
            {"rule_id": "due now", "pr_number": "5", "expires_at": NOW, **stale_attrs},
        ],
    )
    assert collect_metrics_by_key(
        mappings.pre_mapping_upkeep(spark, data_dir), "rule_id"
    ) == {
        "overdue": ("expired", 1, 1, 0),
        "due now": ("active", 0, 9, 9),
    }
