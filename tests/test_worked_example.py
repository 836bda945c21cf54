"""Tests audits, profiles and reports against hand-calculated results for a small fictional company."""

from datetime import date
from decimal import Decimal

import pytest

from spendloom.plans import catalog
from tests.support import (
    EARLIER,
    NOW,
    SIMPLE_LINE_ATTRS,
    collect_by_key,
    line,
    make_posting,
    collect_row_set,
    write_inputs,
)

LINES = [
    line(
        "1-1",
        10,
        100,
        plant_code="51",
        sub_business_line="PUMP",
        wbs_number="J.31.000001",
    )
    | {
        "po_creation_date": "2026-03-02",
        "promised_date": "2026-04-01",
        **SIMPLE_LINE_ATTRS,
    },
    line("1-2", 5, 250, plant_code="52", sub_business_line="PUMP", wbs_number="C.1")
    | {"po_creation_date": "2026-01-01", "promised_date": "2026-02-01"}
    | {"po_receipt_status": "CLOSED PO"},
    line(
        "1-3",
        1,
        30,
        plant_code="52",
        sub_business_line="INSP",
        po_creation_date="2025-03-02",
    )
    | {"po_approval_status": "Blocked", "po_gts_status": "GTS Blocked"},
    line(
        "1-4",
        None,
        5,
        plant_code="53",
        po_creation_date="2026-02-02",
        valuation_class="7800",
    )
    | {"nis_line": "Compensation Business Delivery"},
    line("2-1", 4, 40, po_creation_date="2025-03-01", promised_date="2025-06-01"),
]
RECEIPTS = [("1-1", 2), ("1-1", 0), ("9-9", 1), ("1-4", 3), ("2-1", 1)]
INVOICES = [("1-1", 5), (None, -2)]

REPORT_COLUMNS = ("report_level", "wbs_cell", "sbl_cell", "ops_district", "wbs_name")
REPORTS = [
    ("Project", "J.31.000001(PUMP), J.31.000002", None, "North", "Alpha"),
    ("Operation", "J.31.000003", "PUMP, INSP, PUMP", "north", "Beta"),
    ("Operation Activity", "J.31.000001", "Pumping", "north", "Outranked"),
    ("Operation Activity", "junk", "Unknown", "South", "Unparsed"),
    ("Operation", "J.31.000004", "pump", None, "Gamma"),
]
LOOKUP_COLUMNS = ("lookup_kind", "lookup_key", "lookup_value", "unit_rules")
LOOKUPS = [
    ("district", "North", "Bay", None),
    ("plant", "51", "Bay", None),
    ("business_unit", "local", "Local pumps", [("PUMP", "Bay"), ("PUMP", "Bay")]),
    ("business_unit", "wide", "All pumps", [("PUMP", None), ("INSP", "Bay")]),
]
RESERVATION_COLUMNS = (
    "reservation_line_id",
    "wbs_number",
    "pegged_po_line",
    "open_value",
)
RESERVATIONS = [
    (
        ("0-1", None, None, 99),
        {"file_modified_at": EARLIER, "reservation_status": "Late"},
    ),
    (
        ("8-1", "J.31.000001", "2-00001", 10),
        {"reservation_status": "Open", "asset_num": "A|1"},
    ),
    (("8-1", "J.31.999999", "7-00002", 5), {"reservation_status": "Open"}),
    (("8-2", "J.31.999999", None, None), {}),
    (("8-3", None, None, 1), {"profit_center_line": "wcm ", "cost_center_line": "WCM"}),
    ((None, None, None, None), {}),
]
# Change request fields: type, status, requester, timestamp, old value, new value.
REQUESTS = {
    "1-1": [
        ("change_quantity", "pending", "ann", EARLIER, None, '{"quantity": 12}'),
        ("change_quantity", "approved", "ann", NOW, None, '{"quantity": 6}'),
        ("change_quantity", "pending", "bo", NOW, None, '{"quantity": "7"}'),
        ("change_date", "pending", "bo", NOW, None, '{"delivery_date": "2026-02-30"}'),
        ("cancel", "rejected", "bo", NOW, None, None),
    ],
    "1-3": [
        ("cancel", "pending", "ann", NOW, None, None),
        ("change_date", "pending", "bo", None, None, '{"delivery_date": "2026-05-05"}'),
    ],
}
BUDGET_COLUMNS = ("project_id", "spend_type", "budget_cost", "forecasts", "edited_cost")
BUDGET = {
    "fuel": ("p", "Goods", 100, [("v1", 80), ("v3a", 150), ("v3b", 50)], None),
    "hire": ("p", "Services", 60, [("v1", 70)], None),
    "more hire": ("p", "Services", 40, None, 0),
    "spares": ("q", "Goods", 7, None, None),
}
FORECAST_VERSIONS = {"v1": 1, "v3a": 3, "v3b": 3}
MAPPINGS = {"1-1": ("fuel", 100), "1-2": ("hire", 50), "2-1": ("more hire", 40)}


def make_row_dict(columns, values):
    return dict(zip(columns, values, strict=True))


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Return a function that runs the named job on the sample company's tables."""
    versions = [
        {"version_id": name, "version_number": n}
        for name, n in FORECAST_VERSIONS.items()
    ]
    inputs = write_inputs(
        tmp_path_factory.mktemp("company"),
        po_lines=LINES,
        gr_postings=[make_posting(key, 5, quantity) for key, quantity in RECEIPTS],
        ir_postings=[make_posting(key, 6, quantity) for key, quantity in INVOICES],
        po_details=[
            {"po_number": po, "po_line_item": n}
            for po in ("1", None)
            for n in (None, 0)
        ],
        wbs_reports=[make_row_dict(REPORT_COLUMNS, row) for row in REPORTS],
        code_lookups=[make_row_dict(LOOKUP_COLUMNS, row) for row in LOOKUPS],
        reservations=[
            {
                "file_name": "open.xlsx",
                "file_modified_at": NOW,
                "pegged_po": row[2] and row[2][0],
            }
            | make_row_dict(RESERVATION_COLUMNS, row)
            | overrides
            for row, overrides in RESERVATIONS
        ],
        stored_lines=[
            {
                "po_line_item_id": key,
                "po_line_id": key,
                "change_requests": REQUESTS.get(key),
            }
            | {"is_active": key != "2-1", "po_receipt_status": "CLOSED PO"}
            for key in (row["po_line_id"] for row in LINES)
        ],
        projects=[
            {
                "project_id": "p",
                "sub_business_line": "PUMP",
                "forecast_versions": versions,
            },
            {
                "project_id": "q",
                "sub_business_line": "INSP",
                "start_date": date(2026, 4, 1),
            },
        ],
        cost_breakdown=[
            {
                "cost_breakdown_id": key,
                "cost_line": "Field",
                "spend_sub_category": "General",
            }
            | make_row_dict(BUDGET_COLUMNS, row)
            for key, row in BUDGET.items()
        ],
        po_mappings=[
            {
                "mapping_id": key,
                "po_line_item_id": key,
                "cost_breakdown_id": breakdown_id,
                "mapped_amount": amount,
            }
            for key, (breakdown_id, amount) in MAPPINGS.items()
        ],
    )
    return lambda job_name: catalog.discover_jobs()[job_name](spark, inputs)


def test_reservation_on_inactive_line_is_not_an_orphan(run):
    assert collect_row_set(run("reservation_orphans")) == {
        ("wbs", "J.31.999999", 2),
        ("po_line", "7-2", 1),
    }


def test_unmapped_lookup_values_use_exact_match_and_skip_dropped_rows(run):
    assert collect_row_set(run("unmapped_lookup_values")) == {
        ("district", "north", 2),
        ("sbl_name", "Pumping", 1),
        ("plant", "52", 2),
    }


def test_duplicate_keys_treat_null_item_as_zero_and_skip_null_po_number(run):
    assert collect_row_set(run("duplicate_keys")) == {
        ("po_details", "1-0", 2, 1),
        ("reservations", "8-1", 2, 2),
        ("wbs", "J.31.000001", 2, 1),
    }


def test_rows_are_attributed_to_first_filter_and_dropping_exactly_half_does_not_alert(
    run,
):
    assert collect_row_set(run("filter_attribution")) == {
        ("po_lines", "valuation_class", 1, False),
        ("po_lines", "nis_line", 0, False),
        ("po_lines", "kept", 4, False),
        ("gr_postings", "zero_quantity", 1, True),
        ("gr_postings", "no_line", 2, True),
        ("gr_postings", "kept", 2, True),
        ("ir_postings", "no_line", 1, False),
        ("ir_postings", "kept", 1, False),
        ("reservations", "internal_transfer", 1, False),
        ("reservations", "null_id", 1, False),
        ("reservations", "kept", 3, False),
    }


def test_stale_stored_lines_violate_four_business_rules(run):
    violations = collect_by_key(run("business_rule_audit"), "rule_name", "violations")
    violated_rules = {
        "exposure_closed",
        "excluded_class",
        "excluded_nis",
        "transaction_orphans",
    }
    assert len(violations) == 10
    assert {
        name: count for name, count in violations.items() if count
    } == dict.fromkeys(violated_rules, 1)


def test_value_distributions(run):
    assert collect_row_set(run("value_distributions")) == {
        ("po_lifecycle_status", "open", 2, 50),
        ("po_lifecycle_status", "closed", 1, 25),
        ("po_lifecycle_status", "gts_blocked", 1, 25),
        ("transaction_type", "GR", 2, 100),
        ("wbs_source", "Project", 2, 50),
        ("wbs_source", "Operation", 2, 50),
        ("location", "Bay", 2, 50),
        ("location", "<NULL>", 2, 50),
        ("reservation_status", "Open", 2, Decimal("66.7")),
        ("reservation_status", "<NULL>", 1, Decimal("33.3")),
        ("reservation_source", "<NULL>", 3, 100),
    }


def test_fill_rates(run):
    assert collect_row_set(run("fill_rates")) == {
        ("wbs_details", "location", 4, 2, 50, None),
        ("wbs_details", "sub_business_lines", 4, 3, 75, None),
        ("reservations", "wbs_number", 3, 3, 100, 15),
        ("reservations", "po_number", 3, 2, Decimal("66.7"), 15),
        ("reservations", "asset_code", 3, 1, Decimal("33.3"), 10),
        ("reservations", "open_reservation_value", 3, 2, Decimal("66.7"), 15),
    }


def test_every_raw_column_is_profiled(run):
    profile = collect_row_set(run("profile_table"))
    assert len(profile) == 25 + 5 + 5
    assert profile >= {
        ("po_lines", "ordered_qty", "decimal(18,4)", 5, 1, 20, 4),
        ("po_lines", "plant_code", "string", 5, 1, 20, 3),
        ("po_lines", "description", "string", 5, 5, 100, 0),
        ("gr_postings", "posting_date", "date", 5, 0, 0, 1),
        ("ir_postings", "po_line_id", "string", 2, 1, 50, 1),
    }


def test_median_is_interpolated_for_even_counts(run):
    assert collect_row_set(run("profile_numeric_columns")) == {
        ("po_lines", "line_item_number", 5, 1, 4, Decimal("2.2"), 2),
        ("po_lines", "ordered_qty", 4, 1, 10, 5, 4.5),
        ("po_lines", "po_value_usd", 5, 5, 250, 85, 40),
        ("gr_postings", "quantity", 5, 0, 3, Decimal("1.4"), 1),
        ("ir_postings", "quantity", 2, -2, 5, 1.5, 1.5),
    }


def test_first_values_are_distinct_and_in_file_order(run):
    samples_df = run("profile_first_values").where("column_name RLIKE 'line_id|source'")
    assert collect_by_key(
        samples_df, "sample_rank", "sample_value", "first_source_seq"
    ) == {
        1: ("0-1", 1),
        2: ("8-1", 2),
        3: ("8-2", 4),
        4: ("8-3", 5),
    }


def test_top_sbl_codes_count_occurrences_and_wbs_rows_separately(run):
    expected = {(1, "PUMP", 3, 2), (2, "INSP", 1, 1), (3, "pump", 1, 1)}
    assert collect_row_set(run("top_sbl_codes")) == expected


def test_code_search_is_exact_and_case_sensitive(run):
    matches = collect_by_key(run("wbs_with_codes"), "wbs_number", "has_all")
    assert matches == {"J.31.000001": False, "J.31.000003": True}


def test_line_summary_flags_can_overlap(run):
    assert run("line_summary").first().asDict() == {
        "line_count": 4,
        "closed_lines": 1,
        "open_lines": 3,
        "known_wbs_lines": 1,
        "orphan_wbs_lines": 1,
        "capex_lines": 1,
        "opex_lines": 3,
        "capex_value": 250,
        "gts_blocked_lines": 1,
        "approval_blocked_lines": 1,
        "effectively_closed_lines": 1,
    }


def test_line_with_null_location_matches_only_rules_without_location(run):
    unit_lines = collect_row_set(run("business_unit_lines"), "unit_key", "po_line_id")
    assert unit_lines == {("local", "1-1"), ("wide", "1-1"), ("wide", "1-2")}


def test_worklist_covers_exactly_one_year_of_opex_lines(run):
    worklist_df = run("mapping_worklist")
    assert collect_by_key(
        worklist_df, "po_line_id", "list_position", "wbs_name", "is_mapped"
    ) == {
        "1-1": (1, "Alpha", True),
        "1-3": (2, None, False),
    }


def test_burn_rate_uses_first_order_date_when_start_date_is_null(run):
    # Spend is 100 / 5 + 50 + 40 / 4 = 80, against a total of 200 from two tied forecast versions.
    kpis_df = run("project_kpis")
    elapsed_months = 366 / 30.4375
    assert collect_by_key(kpis_df, *kpis_df.columns) == {
        "p": (
            120,
            40,
            date(2025, 3, 1),
            pytest.approx(elapsed_months),
            pytest.approx(80 / elapsed_months),
        ),
        "q": (0, None, date(2026, 4, 1), None, None),
    }


def test_budget_lines_with_same_names_roll_up_to_one_node(run):
    nodes_df = run("budget_hierarchy").where("project_id = 'p'").drop("project_id")
    assert collect_row_set(nodes_df) == {
        (1, "PUMP", "", "", "", 3, 200, 190),
        (2, "PUMP", "Field", "", "", 3, 200, 190),
        (3, "PUMP", "Field", "Goods", "", 1, 100, 100),
        (3, "PUMP", "Field", "Services", "", 2, 100, 90),
        (4, "PUMP", "Field", "Goods", "General", 1, 100, 100),
        (4, "PUMP", "Field", "Services", "General", 2, 100, 90),
    }


def test_compare_forecasts_sums_tied_versions(run):
    expected = {("fuel", "p", 1, 3, 80, 200, 120), ("hire", "p", 1, 3, 70, 0, -70)}
    assert collect_row_set(run("compare_forecasts")) == expected


def test_effective_forecast_applies_zero_edit_and_ignores_older_versions(run):
    assert collect_row_set(run("effective_forecast")) == {
        ("fuel", "p", 4, 200, "forecast"),
        ("hire", "p", 4, 60, "baseline"),
        ("more hire", "p", 4, 0, "edit"),
        ("spares", "q", 1, 7, "baseline"),
    }


def test_promise_dates_include_only_dates_with_future_spend(run):
    expected = {("p", 1, date(2025, 6, 1), 1, 30), ("p", 2, date(2026, 4, 1), 1, 80)}
    assert collect_row_set(run("promise_dates")) == expected


def test_change_request_impact_uses_latest_valid_request(run):
    assert collect_row_set(run("change_request_impact")) == {
        ("1-1", 2, False, 6, date(2026, 4, 1), 80, 40),
        ("1-3", 2, True, 1, date(2026, 5, 5), 30, 0),
    }
