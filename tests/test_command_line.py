"""End-to-end CLI tests, from raw export files to the store and a database."""

import json
import shutil
from decimal import Decimal

import pytest

from spendloom.cli import main
from spendloom.plans.streams import STREAMS
from spendloom.sources import exports
from spendloom.sources.store import TableStore
from spendloom.sources.tables import find_table
from tests.support import EARLIER, collect_multiset, collect_by_key, line
from tests.workbook_files import make_row_xml, write_workbook

# Synthetic rows for each raw export.
EXPORT_ROWS = [
    (
        exports.ORDER_LINES,
        [
            line(
                "7-1",
                plant_code="51",
                vendor_category="GLD",
                account_assignment_category="K",
            ),
            line("7-2", wbs_number="J.31.000002", nis_line="N/A"),
            line("7-3", valuation_class="7800.0"),
        ],
    ),
    (
        exports.RECEIPTS,
        [{"po_line_id": "7-1", "posting_date": "2026-01-05", "quantity": 2}],
    ),
    (
        exports.INVOICES,
        [{"po_line_id": "7-1", "posting_date": "2026-01-06", "quantity": 5}],
    ),
    (
        exports.ORDER_DETAILS,
        [{"po_number": 7, "po_line_item": 2, "requisition_number": 4000000001}],
    ),
    (exports.PROJECT_REPORT, [{"wbs_cell": "J.31.000001(PUMP), J.31.000002"}]),
    (exports.OPERATION_REPORT, [{"wbs_cell": "J.31.000003", "sbl_cell": "PUMP, INSP"}]),
    (exports.ACTIVITY_REPORT, []),
    (
        exports.RESERVATIONS,
        [{"reservation_line_id": "8-1", "pegged_po_line": "7-00002"}],
    ),
]


def deliver(raw_dir):
    for export, rows in EXPORT_ROWS:
        path = raw_dir / export.pattern.replace("*", "1")
        table = [list(export.headers.values())]
        table += [[str(row.get(name, "")) for name in export.headers] for row in rows]
        if path.suffix == ".xlsx":
            write_workbook(path, [make_row_xml(*cells) for cells in table])
        else:
            path.write_text("".join(",".join(cells) + "\n" for cells in table))


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """Land the exports, run one weekly refresh, and return the ``--data``/``--output`` options."""
    root = tmp_path_factory.mktemp("delivery")
    deliver(root)
    lookups_path = root / "lookups.json"
    lookups_path.write_text(
        json.dumps(
            [{"lookup_kind": "plant", "lookup_key": "51", "lookup_value": "Bay"}]
        )
    )
    options = ["--data", str(root / "tables"), "--output", str(root / "store")]
    assert (
        main(["land", "--raw", str(root), "--lookups", str(lookups_path), *options[:2]])
        == 0
    )
    assert main(["refresh", *options, "--now", EARLIER.isoformat(), "--force"]) == 0
    return options


def test_raw_exports_are_loaded_into_store(spark, folders):
    store = TableStore(spark, folders[-1])
    columns = ("location", "requester", "nis_line", "wbs_validated", "open_po_value")
    assert collect_by_key(store.read("po_line_items"), "po_line_id", *columns) == {
        "7-1": ("Bay", None, None, False, 80),
        "7-2": (None, "M&S Prime", None, True, 100),
    }
    assert collect_by_key(store.read("grir_exposures"), "grir_value", "days_open") == {
        Decimal(30): 27
    }
    assert collect_by_key(
        store.read("reservations"), "reservation_line_id", "po_line_id"
    ) == {"8-1": "7-2"}
    assert store.read("wbs_details").count() == 3


def test_rerunning_land_overwrites_tables(spark, tmp_path):
    deliver(tmp_path)
    command = [
        "land",
        "--raw",
        str(tmp_path),
        "--data",
        str(tmp_path / "tables"),
        "--strict",
    ]
    assert main(command) == main(command) == 0
    # Deliberately malformed row: the quantity has a thousands separator.
    with next(tmp_path.glob("gr table*")).open("a") as receipts_file:
        receipts_file.write('7-1,2026-01-07,"1,200"\n')
    assert main(command) == 1
    assert (
        TableStore(spark, tmp_path / "tables").read("landed/gr_postings").count() == 1
    )


def test_verify_and_rules_commands_report_issues(folders, tmp_path, capsys):
    (tmp_path / "actions.json").write_text('{"rule_id": "r", "rule_action": "close"}')
    assert main(["verify", *folders]) == 0
    assert main(["rules", str(tmp_path / "actions.json"), *folders]) == 0
    stdout = capsys.readouterr().out
    assert "stale_snapshot" in stdout and "unknown_rule" in stdout


def test_rejects_missing_model_and_unused_output_option(folders, capsys):
    assert main(["score", *folders]) == main(["run", "three_way_match", *folders]) == 1
    stderr = capsys.readouterr().err
    assert "models/nis_line" in stderr and "--output" in stderr


def test_default_job_is_aging_summary(folders, capsys):
    assert main([*folders[:2], "--set", "snapshot_date=2026-06-01"]) == 0
    assert "3-6 months" in capsys.readouterr().out


def test_sql_command_queries_store(spark, folders, tmp_path):
    query = "SELECT po_line_id FROM po_line_items ANTI JOIN v_po_mapping_detail USING (po_line_id)"
    assert main(["sql", query, *folders[2:], "--save", str(tmp_path / "result")]) == 0
    assert spark.read.parquet(str(tmp_path / "result")).count() == 2


def test_failed_guard_aborts_command_unless_forced(spark, folders, capsys):
    store = TableStore(spark, folders[-1])
    before = collect_multiset(store.read("wbs_details"))
    csv_dir = store.current().export_folder("csv/wbs_details")
    command = [
        "load",
        "wbs_details",
        *folders,
        "--csv",
        csv_dir,
        "--now",
        EARLIER.isoformat(),
    ]
    assert main(command) == 1
    assert "min_rows" in capsys.readouterr().err
    assert main(["run", "load_wbs_details", *folders]) == 1
    assert main([*command, "--force"]) == 0
    assert collect_multiset(store.read("wbs_details")) == before


@pytest.mark.parametrize("name", STREAMS)
def test_stream_commits_first_batch(spark, folders, tmp_path, name):
    for table in ("po_lines", "gr_postings", "ir_postings"):
        landed_path = find_table(spark, folders[1], table).removeprefix("file:")
        shutil.copytree(landed_path, tmp_path / "new" / table)
    (tmp_path / "new/rule_changes").mkdir()
    shutil.copytree(folders[-1], tmp_path / "live")
    path_args = [
        "--arrivals",
        str(tmp_path / "new"),
        "--output",
        str(tmp_path / "live"),
    ]
    assert main(["stream", name, *folders[:2], *path_args]) == 0
    assert list((tmp_path / "live").rglob("commits/0"))


def test_ad_hoc_commands_run_after_weekly_refresh(folders, tmp_path, capsys):
    data_args = folders[:2]
    store_args = ["--output", str(shutil.copytree(folders[-1], tmp_path / "store"))]
    cases = [
        (["changes", *data_args], "added"),
        (["corrections", *data_args], "new_posting_date"),
        (
            ["update", "reservations", *data_args, *store_args, "--force"],
            "changed_columns",
        ),
        (["compact", *store_args], ""),
        (["statement", *store_args, "--month", "2026-01"], "20.00"),
        (["reopened", *data_args, *store_args, "--since", "2026-02-01"], "2026-01"),
    ]
    for command, expected_output in cases:
        assert main(command) == 0
        assert expected_output in capsys.readouterr().out


def test_status_shows_exports_and_reports(folders, capsys):
    assert main(["status", *folders[2:]]) == 0
    status = json.loads(capsys.readouterr().out)
    assert "csv/po_line_items" in status["exports"]
    assert status["reports"]["clean/po_lines"]["valuation_class"] == 1


def test_list_shows_description_for_each_job(capsys):
    assert main(["list"]) == 0
    assert all(len(row.split()) > 3 for row in capsys.readouterr().out.splitlines())
