"""Small input tables packed with edge cases. All values are synthetic.

Nulls appear in every nullable column, duplicate keys are common, and the data is skewed: one line,
requisition, WBS number and project each account for about a third of their table.
"""

import random
from datetime import date, timedelta
from decimal import Decimal

from tests.support import EARLIER, NOW, TODAY

NBSP = "\N{NO-BREAK SPACE}"
EM_SPACE = "\N{EM SPACE}"
EDGE_CASE_STRINGS = [
    "",
    " ",
    "N/A",
    "<NULL>",
    'a, "b"',
    "two\nlines",
    " padded ",
    "Ø",
    "z",
    "\N{ROCKET}",
    "ｚ",
]
DATE_STRINGS = [
    "2024-12-31 00:00:00.000",
    "2025-03-01",
    "2025-03-02",
    "2025-08-15T10:00",
    "2026-03-02",
    "2026-06-30",
    "2099-12-31 00:00:00.000",
    "2025-02-30",
    "2025-3-2",
    " 2025-03-02",
    "0000-00-00",
    "tba",
    "",
]
WBS_NUMBERS = [f"J.31.{number:06d}" for number in range(14)]
REQUISITIONS = ["4000000001", "40000000012", "17", "0", "SC1", "SC2", "7001", "p" * 21]
EDGE_CASE_RESERVATION_IDS = ["8.0-02", "A-B-7", "8", "8-x", "-1", " ", "8-99999999999"]
SPEND_TYPES = ["Services", "Spares", ""]


def generate_edge_case_tables(seed):
    rng = random.Random(seed)

    def one_of(*values):
        return rng.choice([*values, None])

    def pick_biased(default, *alternatives):
        return default if rng.random() < 0.6 else one_of(*alternatives)

    def pick_skewed(values):
        return values[0] if rng.random() < 0.33 else rng.choice(values)

    def make_array(factory, max_size=4):
        return pick_biased(
            [
                pick_biased(factory(), factory())
                for _ in range(rng.randint(1, max_size))
            ],
            [],
        )

    def pick_first_seen():
        return rng.choice([date(2025, 1, 6), EARLIER.date(), TODAY, date(2026, 3, 9)])

    keys = [
        (str(order), item)
        for order in [*range(7001, 7036), "X9"]
        for item in (1, 2, 10, 0)
    ]
    line_ids = [f"{order}-{item}" for order, item in keys]
    vendors = [f"V{number}" for number in range(150)]
    po_lines = [
        {
            "po_line_id": f"{order}-{item}",
            "po_number": order,
            "line_item_number": item or -1,
            "po_creation_date": one_of(*DATE_STRINGS),
            "plant_code": one_of("5101", "5102", "X51", "", "5101\n", "+7"),
            "sub_business_line": one_of("PUMP", "INSP", "pump"),
            "vendor_id": pick_biased(pick_skewed(vendors), "v0", ""),
            "vendor_name": one_of(*EDGE_CASE_STRINGS),
            "vendor_category": pick_biased("GLD", "OPS", "EXT", "gld", "<NULL>"),
            "ultimate_vendor_id": one_of(rng.choice(vendors)),
            "ultimate_vendor_name": one_of(*EDGE_CASE_STRINGS),
            "part_number": one_of("007", ""),
            "description": one_of(
                *EDGE_CASE_STRINGS, "back\\slash\\", "\r\n", "lone\rreturn", '"', "#1"
            ),
            "ordered_qty": one_of(0, 1, 3, 8, 400, -4, "0.0007", 75_000_000),
            "order_unit": one_of("EA"),
            "po_value_usd": one_of(0, 1, "0.25", "100.01", -36, "27812500.00"),
            "account_assignment_category": pick_biased("K", "V", "A", "k"),
            "valuation_class": pick_biased(
                "3021.0", " 7800 ", "7.9e3", "5008", "78000", "unset", "7800d"
            ),
            "nis_line": one_of(
                *EDGE_CASE_STRINGS[:4],
                "Lease and Rent Total",
                "Compensation Business Delivery",
            ),
            "wbs_number": pick_biased(
                pick_skewed(WBS_NUMBERS), "C.QA1", "c.qa1", "CX", "", "J.99.000000"
            ),
            "promised_date": one_of(*DATE_STRINGS),
            "requested_date": one_of(*DATE_STRINGS),
            "po_approval_status": one_of("Approved", f"{NBSP}BLOCKED\t", "Not blocked"),
            "po_receipt_status": pick_biased(
                "OPEN PO", "CLOSED PO", "CLOSED PO", f"closed po{EM_SPACE}"
            ),
            "po_gts_status": one_of("PO Not blocked by GTS", "was GTS BLOCKED"),
        }
        for order, item in keys
    ]
    in_scope = {"valuation_class": None, "nis_line": None, "po_receipt_status": None}
    po_lines[0] |= {
        **in_scope,
        "vendor_category": "EXT",
        "ordered_qty": 8,
        "po_value_usd": 1,
    }
    po_lines[1] |= {
        **in_scope,
        "vendor_category": "GLD",
        "account_assignment_category": "K",
    }

    def make_postings():
        ages = (-9, 0, 2, 30, 31, 90, 91, 180, 181, 365, 366, 1300)
        posting_dates = [date(1900, 1, 1), *(TODAY - timedelta(age) for age in ages)]
        return [
            {
                "source_seq": source_seq,
                "po_line_id": rng.choice(
                    [
                        line_ids[0],
                        pick_skewed(line_ids[1:]),
                        one_of(*line_ids, "7001-01"),
                    ]
                ),
                "posting_date": one_of(*posting_dates),
                "quantity": one_of(0, 1, 1, -1, 2, -2, 3, "0.5", "0.0001", 1500, -1500),
                "first_seen": pick_first_seen(),
            }
            for source_seq in rng.sample(range(-50, 2000), 700)
        ]

    po_details = [
        {
            "po_number": pick_biased(order, order, order, "9"),
            "po_line_item": item or None,
            "requisition_number": pick_biased(
                pick_skewed(REQUISITIONS), "017.0", "17.00", "", "1e3", "17\n"
            ),
            "requisition_item": one_of(10, 20),
            "cart_number": one_of("SC1", "", f"SC{rng.randint(3, 40)}", "4000000002"),
            "cart_creator": one_of("A", ""),
        }
        for order, item in rng.choices(keys, k=130)
    ]

    def make_wbs_entry():
        number = pick_skewed(WBS_NUMBERS)
        suffix = rng.choice(["", "(PUMP)", " (x) (INSP)", "9", "()"])
        return rng.choice(
            [number + suffix, f"(VALV) {number}", number.lower(), NBSP, ""]
        )

    wbs_reports = [
        {
            "report_level": rng.choice(
                ["Project", "project", *["Operation", "Operation Activity"] * 4]
            ),
            "project_number": one_of("P1", "P2"),
            "operation_number": one_of("O1", "O2", "P1"),
            "ops_activity_number": one_of("A1"),
            "wbs_name": one_of(*EDGE_CASE_STRINGS, "<b>&amp;", "_x0041_", "return\r\n"),
            "client_name": one_of(*EDGE_CASE_STRINGS),
            "rig": one_of("Rig 1", "", f"\t{EM_SPACE}"),
            "wbs_cell": one_of(
                make_wbs_entry(), ",".join(make_wbs_entry() for _ in range(4))
            ),
            "ops_district": one_of("North", "north", "", "5101"),
            "sbl_cell": one_of(
                "Pumping", f"PUMP,{NBSP}INSP, ,PUMP", ",", 'a "b",{c}', "null"
            ),
            "first_seen": pick_first_seen(),
        }
        for _ in range(90)
    ]
    for report in wbs_reports:
        report["project_type"] = (
            one_of("Onshore") if report["report_level"] == "Project" else None
        )

    workbooks = [(EARLIER, "z.xlsx"), (NOW, "a.xlsx"), (NOW, "b.xlsx"), (NOW, "b.xlsx")]
    reservations = [
        {
            "file_modified_at": modified_at,
            "file_name": name,
            "reservation_line_id": pick_biased(
                f"8{rng.randint(1, 50)}-1", *EDGE_CASE_RESERVATION_IDS
            ),
            "creation_date": one_of(*DATE_STRINGS),
            "requirement_date": one_of(*DATE_STRINGS),
            "description": one_of(*EDGE_CASE_STRINGS),
            "reservation_source": one_of("Work order", "<NULL>"),
            "wbs_number": one_of(*WBS_NUMBERS, ""),
            "plant": one_of("5101.0", "0051.75", "00", "YARD", "5e3", " 5101"),
            "pegged_po_line": pick_biased(
                pick_skewed(["7001-00001", *line_ids]), "7002-000", "7.0-0x", "77", ""
            ),
            "pegged_po": one_of("7001.0", "7.0.0", "7001"),
            "asset_num": one_of(f" A{NBSP}| 1 ", "A|1|B", " A ", "|", ""),
            "profit_center_line": pick_biased("RPX", f" wcm{NBSP}", "WCF"),
            "cost_center_line": one_of("WCM\t", "wcf", "RPX", ""),
            "open_qty": one_of(1, -2, "0.5"),
            "open_value": one_of("9.99", 0),
            "reservation_status": one_of("Covered", ""),
        }
        for modified_at, name in rng.choices(workbooks, k=260)
    ]

    def make_unit_rule(code, location):
        return {"sub_business_line": code, "only_location": location}

    lookups = [
        ("vendor", "V0", "House name", None),
        ("plant", "5101", "Bay", None),
        ("plant", "5102", "Unassigned", None),
        ("district", "North", "Bay", None),
        ("sbl_name", "Pumping", "PUMP", None),
        (
            "business_unit",
            "a",
            "A",
            [make_unit_rule("PUMP", None), make_unit_rule("PUMP", "Bay"), None],
        ),
        (
            "business_unit",
            "b",
            "B",
            [make_unit_rule("INSP", "Bay"), make_unit_rule(None, None)],
        ),
        ("business_unit", "c", "C", []),
    ]
    lookup_columns = ("lookup_kind", "lookup_key", "lookup_value", "unit_rules")

    def make_change_request():
        return {
            "operation_type": pick_biased("cancel", "change_date", "<NULL>"),
            "request_status": one_of("pending", "approved", "completed", "rejected"),
            "requested_at": one_of(EARLIER, NOW),
        }

    stored_lines = [
        {
            "po_line_item_id": f"id-{po_line['po_line_id']}",
            "po_line_id": po_line["po_line_id"] + rng.choice(["", "", "", "", "0000"]),
            "po_number": pick_biased(po_line["po_number"]) or "1",
            "ordered_qty": po_line["ordered_qty"] or 0,
            "po_value_usd": pick_biased(po_line["po_value_usd"]) or 0,
            "wbs_number": pick_biased(po_line["wbs_number"]),
            "po_receipt_status": pick_biased(po_line["po_receipt_status"], "CLOSED PO"),
            "asset_code": one_of("AS-1"),
            "is_active": rng.random() < 0.8,
            "created_at": one_of(EARLIER),
            "updated_at": one_of(EARLIER),
            "change_requests": make_array(make_change_request),
        }
        for po_line in po_lines[:115]
    ]
    stored_lines[0] |= {"po_line_id": line_ids[0], "is_active": True}

    def make_forecast_version():
        return {
            "version_id": one_of("v1", "v2", "v3"),
            "version_number": one_of(1, 2, 2, 5),
        }

    def make_rule_request():
        return {
            "pr_number": pick_biased(rng.choice(["new", "newer"]), *REQUISITIONS, ""),
            "pr_line": one_of(10, 20, 0),
            "spend_type": pick_biased("Services", *SPEND_TYPES),
            "spend_sub_category": pick_biased("Fuel", "Fuel"),
            "expires_in_days": one_of(1, 30, 365, 366, 0),
        }

    project_ids = [f"project-{number}" for number in range(14)]
    projects = [
        {
            "project_id": project_id,
            "project_name": "Upkeep",
            "sub_business_line": rng.choice(["PUMP", ""]),
            "start_date": one_of(date(2025, 1, 31), TODAY, None),
            "forecast_versions": make_array(make_forecast_version, 6),
            "rule_requests": make_array(make_rule_request, 20),
        }
        for project_id in project_ids[:-1]
    ]

    def make_forecast():
        return {
            "version_id": one_of("v1", "v2", "v9"),
            "forecasted_cost": one_of(Decimal("10.50")),
        }

    budget_ids = [f"budget-{number}" for number in range(60)]
    cost_breakdown = [
        {
            "cost_breakdown_id": budget_id,
            "project_id": pick_skewed(project_ids),
            "cost_line": rng.choice(["Materials", ""]),
            "spend_type": rng.choice(SPEND_TYPES),
            "spend_sub_category": rng.choice(["Fuel", "Hire"]),
            "budget_cost": rng.choice([0, 1000]),
            "forecasts": make_array(make_forecast),
            "edited_cost": pick_biased(None, 0, 5),
        }
        for budget_id in budget_ids[:-4]
    ]

    def make_decision():
        return {
            "verdict": one_of("confirm", "change", "change", "reject", "Confirm"),
            "new_cost_breakdown_id": one_of(budget_ids[1], "gone"),
            "close_rule": one_of(True, False),
        }

    rule_ids = [f"rule-{number}" for number in range(40)]
    po_mappings = [
        {
            "mapping_id": f"mapping-{line_id}",
            "po_line_item_id": f"id-{line_id}",
            "cost_breakdown_id": pick_biased(pick_skewed(budget_ids), budget_ids[0]),
            "mapped_amount": rng.choice([0, "0.01", "-0.25", "100.05", "27812500.00"]),
            "project_id": one_of(rng.choice(project_ids)),
            "spend_type": one_of(*SPEND_TYPES),
            "mapping_source": "bulk",
            "rule_id": one_of(pick_skewed(rule_ids), "gone"),
            "requires_confirmation": rng.random() < 0.4,
            "is_amortised": rng.random() < 0.3,
            "created_at": one_of(EARLIER, NOW - timedelta(days=1)),
            "decision": one_of(make_decision()),
        }
        for line_id in rng.sample(line_ids, 90)
    ]
    pr_pre_mappings = [
        {
            "rule_id": rule_id,
            "pr_number": pick_skewed([*REQUISITIONS, "new", ""]),
            "pr_line": one_of(10, 30),
            "cost_breakdown_id": pick_skewed(budget_ids),
            "rule_status": rng.choice(["active", "active", "closed", "Active"]),
            "pending_confirmation_count": 9,
            "confirmed_count": 9,
            "expires_at": rng.choice([EARLIER, NOW]),
            "created_at": one_of(EARLIER, NOW),
        }
        for rule_id in rule_ids
    ]

    return {
        "po_lines": po_lines,
        "gr_postings": make_postings(),
        "ir_postings": make_postings(),
        "po_details": po_details,
        "wbs_reports": wbs_reports,
        "reservations": reservations,
        "code_lookups": [
            dict(zip(lookup_columns, entry, strict=True)) for entry in lookups
        ],
        "stored_lines": stored_lines,
        "projects": projects,
        "cost_breakdown": cost_breakdown,
        "po_mappings": po_mappings,
        "pr_pre_mappings": pr_pre_mappings,
        "amortisation_terms": [
            {
                "mapping_id": rng.choice(po_mappings)["mapping_id"],
                "start_date": one_of(date(2025, 1, 31), date(2027, 5, 1)),
                "period_months": one_of(1, 7, 120, 121, 0, -12),
            }
            for _ in range(120)
        ],
    }
