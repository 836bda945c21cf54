"""Tests for drift detection against saved profiles and for quarantining invalid rows."""

from datetime import date

import pytest

from spendloom.errors import SpendloomError
from spendloom.operators import drift
from spendloom.plans import monitoring, quarantine, sql
from spendloom.schemas import PREPARED_SCHEMAS, TEXT, build_schema
from spendloom.sources.store import TableStore
from tests.support import (
    collect_multiset,
    collect_by_key,
    make_df,
    line,
    make_posting,
    collect_row_set,
    run_sql,
    stop,
    write_inputs,
)

FIRST = date(2026, 2, 2)
SECOND = date(2026, 2, 9)
THIRD = date(2026, 2, 16)
METRIC_COLUMNS = (
    "baseline_value",
    "current_value",
    "delta",
    "drift_level",
    "distinct_estimate",
)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, tmp_path / "store")


def test_drift_is_computed_from_new_rows_and_saved_profiles(spark, store, monkeypatch):
    def run_profiling(run_date, *codes):
        df = make_df(spark, build_schema(code=TEXT), [{"code": code} for code in codes])
        report_df = monitoring.profile_arrivals(
            spark, store.root, run_date, {"parts": df}
        )
        return collect_by_key(report_df, "metric", *METRIC_COLUMNS)

    assert run_profiling(FIRST, "a", "A", "", None) == {}
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(drift, "report", stop)
        run_profiling(SECOND, "a", None, None, None)
    expected = {
        "row_count": (4, 8, 1, "alert", None),
        "code": (0.25, 0.5, 0.25, "alert", 3),
    }
    for _ in range(2):
        assert run_profiling(SECOND, "a", None, None, None) == expected
    assert run_profiling(THIRD) == {
        "row_count": (8, 8, 0, "ok", None),
        "code": (0.5, 0.5, 0, "ok", 3),
    }
    assert monitoring.read_drift_reports(spark, store.root).count() == 4
    with pytest.raises(SpendloomError, match="already profiled"):
        run_profiling(date(2026, 2, 10), "b")


def test_incremental_run_needs_no_old_rows_and_counts_early_arrivals_once(
    spark, tmp_path, store
):
    old_postings = [make_posting(f"1-{n}", 5, 1, FIRST) for n in range(8)]
    early_posting = make_posting("2-1", 5, None, THIRD)
    new_posting = make_posting("1-1", 5, 1, THIRD)
    data_dir = write_inputs(
        tmp_path / "then", gr_postings=[*old_postings, early_posting]
    )
    monitoring.export_drift_history(spark, data_dir, store.root, (FIRST, SECOND))
    data_dir = write_inputs(tmp_path / "now", gr_postings=[early_posting, new_posting])
    history_df = monitoring.export_drift_history(
        spark, data_dir, store.root, (FIRST, SECOND, THIRD)
    )

    receipt_metrics_df = history_df.where("dataset = 'gr_postings'")
    assert collect_by_key(
        receipt_metrics_df.where("metric = 'row_count'"), "run_date", *METRIC_COLUMNS
    ) == {
        SECOND: (8, 9, 0.125, "notice", None),
        THIRD: (9, 10, pytest.approx(1 / 9), "notice", None),
    }
    line_counts = collect_by_key(
        receipt_metrics_df.where("metric = 'po_line_id'"),
        "run_date",
        "distinct_estimate",
    )
    assert line_counts == {SECOND: 9, THIRD: 9}


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir", "empty_dir"])
def test_drift_history_matches_full_recomputation(request, spark, tables):
    def get_distinct_counts(table):
        rows = (
            row for row in table.to_pylist() if row["distinct_estimate"] is not None
        )
        return {
            (r["run_date"], r["dataset"], r["metric"]): r["distinct_estimate"]
            for r in rows
        }

    data_dir = request.getfixturevalue(tables)
    actual = monitoring.export_drift_history(spark, data_dir).toArrow()
    expected = run_sql(data_dir, sql.render_query("exact_drift_history"))
    assert collect_multiset(actual.drop("distinct_estimate")) == collect_multiset(
        expected.drop("distinct_estimate")
    )
    assert get_distinct_counts(actual) == pytest.approx(
        get_distinct_counts(expected), rel=0.05, abs=2
    )


def test_invalid_rows_are_quarantined_until_fixed(spark, tmp_path, store):
    def run_quarantine(dir_name, **tables):
        data_dir = write_inputs(tmp_path / dir_name, **tables)
        invalid_df = quarantine.quarantine_failing_rows(spark, data_dir, store.root)
        keyed_df = invalid_df.selectExpr("dataset || ' ' || row_key AS name", "*")
        return collect_by_key(keyed_df, "name", "broken_rules", "severity")

    def make_reservation(line_id, quantity=1):
        file_metadata = {"file_name": "open.xlsx", "file_modified_at": 0}
        return {
            **file_metadata,
            "reservation_line_id": line_id,
            "open_qty": quantity,
            "open_value": 1,
        }

    cells = ("J.31.000001, J.31.000001", "junk", " ")
    assert run_quarantine(
        "damaged",
        po_lines=[line("1-1"), line("X-1", plant_code="P1")],
        gr_postings=[make_posting("1-1", None, 2), make_posting("1-1", 5, 2)],
        wbs_reports=[{"report_level": "Project", "wbs_cell": cell} for cell in cells],
        reservations=[
            make_reservation("8-1"),
            make_reservation("8-1", None),
            make_reservation("8-2", None),
        ],
    ) == {
        "po_line_items X-1": (["plant_integer", "po_number_integer"], "error"),
        "po_transactions 1-1-GR-19000101-001": (["posting_date_filled"], "error"),
        "wbs_entries 1-2": (["entry_unique"], "warning"),
        "wbs_reports 2": (["cell_parsed"], "warning"),
        "wbs_reports 3": (["cell_filled"], "warning"),
        "reservations 1": (["id_unique"], "error"),
        "reservations 2": (["id_unique", "qty_filled"], "error"),
        "reservations 3": (["qty_filled"], "warning"),
    }
    assert collect_by_key(
        store.read("quarantine/po_line_items"), "row_key", "plant_code"
    ) == {"X-1": "P1"}
    assert collect_row_set(store.read("sound/po_line_items"), "po_line_id") == {
        ("1-1",)
    }
    assert collect_row_set(store.read("sound/reservations"), "reservation_line_id") == {
        ("8-2",)
    }

    assert (
        run_quarantine("mended", po_lines=[line("1-1"), line("2-1", plant_code="51")])
        == {}
    )
    assert store.read("sound/po_line_items").count() == 2


def test_quarantine_counts_match_sql_checks(skewed_spark, awkward_dir, store):
    quarantine.quarantine_failing_rows(skewed_spark, awkward_dir, store.root)
    for table in PREPARED_SCHEMAS:
        expected = run_sql(awkward_dir, sql.render_query(f"check_{table}")).to_pylist()
        actual = store.current().reports[f"check/{table}"]
        assert {row["rule_name"]: row for row in actual} == {
            r["rule_name"]: r for r in expected
        }


def test_cases_close_per_rule_and_recurring_violation_opens_new_case(
    spark, store, tmp_path
):
    def update_cases(run_date, plant_code):
        data_dir = write_inputs(
            tmp_path / str(run_date), po_lines=[line("X-1", plant_code=plant_code)]
        )
        return quarantine.quarantine_cases(
            spark, data_dir, store.root, run_date, earlier_runs=()
        )

    update_cases(FIRST, "P1")
    update_cases(SECOND, "51")
    assert collect_row_set(update_cases(THIRD, "P2")) == {
        ("po_line_items", "X-1", "po_number_integer", FIRST, None, 14),
        ("po_line_items", "X-1", "plant_integer", FIRST, SECOND, 7),
        ("po_line_items", "X-1", "plant_integer", THIRD, None, 0),
    }
