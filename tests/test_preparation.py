"""Tests for the outputs, reports and validation failures of the preparation jobs."""

from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from spendloom.errors import MissingInputError, DataValidationError
from spendloom.operators import checks
from spendloom.plans import preparation, sql, stages
from spendloom.schemas import PREPARED_SCHEMAS
from spendloom.sources.csv_files import read_prepared
from spendloom.sources.store import TableStore
from tests.support import (
    SIMPLE_LINE_ATTRS,
    collect_multiset,
    collect_by_key,
    make_df,
    line,
    make_posting,
    run_sql,
    write_inputs,
)


def read_csv_lines(spark, output_dir, table):
    export_dir = TableStore(spark, output_dir).current().export_folder(f"csv/{table}")
    files = sorted(Path(export_dir.removeprefix("file:")).glob("*.csv"))
    return [file.read_text().splitlines() for file in files]


def drop_column(data_dir, table, column):
    path = Path(data_dir, f"{table}.parquet")
    pq.write_table(pq.read_table(path).drop_columns(column), path)


def test_restart_after_failure_produces_same_tables(
    spark, small_dir, tmp_path, monkeypatch
):
    def simulate_failure(*_, **__):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(stages, "enrich_lines", simulate_failure)
        preparation.prepare_all_tables(spark, small_dir, tmp_path)
    partial_snapshot = TableStore(spark, tmp_path).current()
    assert partial_snapshot.has("clean/po_lines") and not partial_snapshot.has(
        "transform/cost_ledger"
    )

    preparation.prepare_all_tables(spark, small_dir, tmp_path)
    snapshot = TableStore(spark, tmp_path).current()
    for table, schema in PREPARED_SCHEMAS.items():
        written_df = snapshot.read(f"prepared/{table}").select(schema.names)
        assert collect_multiset(written_df) == collect_multiset(
            run_sql(small_dir, sql.render_query(f"build_{table}"))
        )
        expected_report = run_sql(
            small_dir, sql.render_query(f"check_{table}")
        ).to_pylist()
        assert sorted(snapshot.reports[f"prepared/{table}"], key=str) == sorted(
            expected_report, key=str
        )
        exported_df = read_prepared(
            spark, snapshot.export_folder(f"csv/{table}"), schema
        )
        assert collect_multiset(
            exported_df.select(schema.names[0])
        ) == collect_multiset(written_df.select(schema.names[0]))


def test_run_stops_after_requested_stage(spark, tmp_path):
    lines = [
        line("1-1"),
        line("1-2", valuation_class="7800", nis_line="Compensation Business Delivery"),
    ]
    receipts = [
        make_posting("1-1", 1, 2),
        make_posting("1-1", 1, 0),
        make_posting("1-2", 1, 1),
        make_posting(None, 1, 1),
    ]
    data_dir = write_inputs(tmp_path / "in", po_lines=lines, gr_postings=receipts)
    totals_df = preparation.prepare_all_tables(
        spark, data_dir, tmp_path / "out", last_stage="clean"
    )

    assert collect_by_key(totals_df, "table_name", "row_count", "control_total")[
        "gr_postings"
    ] == (1, 20)
    snapshot = TableStore(spark, tmp_path / "out").current()
    assert snapshot.reports["clean/po_lines"] == {
        "valuation_class": 1,
        "nis_line": 0,
        "kept": 1,
    }
    assert snapshot.reports["clean/gr_postings"] == {
        "zero_quantity": 1,
        "no_line": 2,
        "kept": 1,
    }
    assert not snapshot.has("transform/cost_ledger")


@pytest.mark.parametrize(
    ("job", "tables", "complaint"),
    [
        (
            preparation.build_po_line_items,
            {"po_lines": [line("1-1", None)]},
            "ordered_qty_filled",
        ),
        (
            preparation.build_grir_exposures,
            {
                "po_lines": [line("1-1", 0, **SIMPLE_LINE_ATTRS)],
                "ir_postings": [make_posting("1-1", 1, 1)],
            },
            "grir_value_filled",
        ),
        (
            preparation.enrich_po_lines,
            {"po_lines": [line("1-0")], "po_details": [{"po_number": "1"}] * 2},
            "more than once",
        ),
        (
            preparation.build_wbs_details,
            {"wbs_reports": [{"report_level": "Operation", "wbs_cell": "J.31.000001"}]},
            "project report",
        ),
    ],
)
def test_strict_mode_publishes_nothing_on_validation_failure(
    spark, tmp_path, job, tables, complaint
):
    with pytest.raises(DataValidationError, match=complaint):
        job(
            spark,
            write_inputs(tmp_path / "in", **tables),
            tmp_path / "out",
            strict=True,
        )
    commit = TableStore(spark, tmp_path / "out").current().commit
    assert not commit.tables and not commit.exports


def test_one_invalid_table_blocks_all_prepared_tables_but_keeps_reports(
    spark, tmp_path
):
    wbs_report = {"report_level": "Project", "wbs_cell": "J.31.000001"}
    data_dir = write_inputs(
        tmp_path / "in", po_lines=[line("1-1", None)], wbs_reports=[wbs_report]
    )
    with pytest.raises(DataValidationError, match="ordered_qty_filled"):
        preparation.prepare_all_tables(spark, data_dir, tmp_path / "out", strict=True)
    assert (
        not (tmp_path / "out/prepared").exists() and not (tmp_path / "out/csv").exists()
    )
    reports = TableStore(spark, tmp_path / "out").current().reports
    assert all(f"prepared/{table}" in reports for table in PREPARED_SCHEMAS)


def test_strict_mode_accepts_valid_data(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path / "in", po_lines=[line("1-1")], gr_postings=[make_posting("1-1", 2, 3)]
    )
    preparation.build_po_transactions(spark, data_dir, tmp_path / "out", strict=True)
    records = [
        row
        for file in read_csv_lines(spark, tmp_path / "out", "po_transactions")
        for row in file[1:]
    ]
    assert records == [
        "1-1-GR-20250102-001,1-1,GR,2025-01-02,3.0000,3.0000,30.00,30.00"
    ]


def test_empty_snapshot_export_includes_csv_header(spark, empty_dir, tmp_path):
    preparation.build_grir_exposures(spark, empty_dir, tmp_path)
    assert read_csv_lines(spark, tmp_path, "grir_exposures") == [
        [",".join(PREPARED_SCHEMAS["grir_exposures"].names)]
    ]


def test_sorted_export_is_globally_ordered_across_files(spark, small_dir, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    position_by_line_id = collect_by_key(
        preparation.export_sorted_lines(session, small_dir, tmp_path),
        "po_line_id",
        "export_position",
    )
    files = read_csv_lines(spark, tmp_path, "sorted_lines")
    assert len(files) > 1
    written_positions = [
        position_by_line_id[row.split(",")[0]] for file in files for row in file[1:]
    ]
    assert written_positions == list(range(1, len(position_by_line_id) + 1))


def test_rules_file_in_data_dir_overrides_defaults(spark, tmp_path):
    lines = [line("1-1", valuation_class="7800"), line("1-2", valuation_class="42")]
    data_dir = write_inputs(tmp_path, po_lines=lines)
    (tmp_path / "rules.json").write_text('{"excluded_valuation_classes": [42]}')
    assert [
        row.po_line_id for row in preparation.clean_po_lines(spark, data_dir).collect()
    ] == ["1-1"]


def test_missing_table_or_required_column_raises(spark, tmp_path):
    data_dir = write_inputs(tmp_path / "in", po_lines=[line("1-1")])
    drop_column(data_dir, "po_lines", "description")
    cleaned_df = preparation.clean_po_lines(spark, data_dir)
    assert collect_by_key(cleaned_df, "po_line_id", "description") == {"1-1": None}
    drop_column(data_dir, "po_lines", "ordered_qty")
    with pytest.raises(MissingInputError, match="ordered_qty"):
        preparation.clean_po_lines(spark, data_dir)
    with pytest.raises(MissingInputError, match="not found"):
        preparation.cost_impact_ledger(spark, tmp_path)


@pytest.mark.parametrize(
    ("check", "table", "rows"),
    [
        (
            checks.check_line_items,
            "po_line_items",
            [
                {
                    "po_line_id": "x",
                    "po_number": "x",
                    "line_item_number": -1,
                    "plant_code": "x",
                },
                {
                    "po_line_id": "x",
                    "open_po_qty": "-1000.0001",
                    "open_po_value": "-1000000.01",
                },
            ],
        ),
        (
            checks.check_transactions,
            "po_transactions",
            [
                {
                    "transaction_type": "gr",
                    "posting_date": checks.MISSING_DATE_PLACEHOLDER,
                }
            ],
        ),
        (
            checks.check_exposures,
            "grir_exposures",
            [{"grir_qty": -1, "grir_value": Decimal("-0.01"), "days_open": -1}, {}],
        ),
        (checks.check_wbs_details, "wbs_details", [{"wbs_number": "J.31.0000011"}] * 2),
        (checks.check_reservations, "reservations", [{"reservation_line_id": " "}] * 2),
    ],
)
def test_every_validation_rule_detects_violations(spark, check, table, rows):
    invalid_df = make_df(spark, PREPARED_SCHEMAS[table], rows)
    assert all(collect_by_key(check(invalid_df), "rule_name", "failing_rows").values())
    with pytest.raises(MissingInputError):
        check(invalid_df.drop(PREPARED_SCHEMAS[table].names[1]))
