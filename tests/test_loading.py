"""Tests for load guards, upserts, reruns and dry runs, and for the weekly run."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from spendloom.errors import EmptyBatchError, LoadStopped, DataValidationError
from spendloom.operators import guards
from spendloom.plans import loaders, loading, mappings, sql
from spendloom.plans.loaders import LoadOptions
from spendloom.schemas import PREPARED_SCHEMAS
from spendloom.sources.store import TableStore
from tests.support import (
    EARLIER,
    NOW,
    SIMPLE_LINE_ATTRS,
    TODAY,
    collect_by_key,
    make_df,
    line,
    make_posting,
    run_sql,
    stop,
    write_inputs,
)

FORCE_OPTIONS = LoadOptions(force=True)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, tmp_path / "store")


def load(store, table, rows, now=NOW, options=FORCE_OPTIONS):
    batch_df = (
        make_df(store.spark, PREPARED_SCHEMAS[table], rows)
        if isinstance(rows, list)
        else rows
    )
    with store.transaction() as tx:
        loaders.load_table(tx, table, batch_df, now, options)
    return tx.reports[f"load/{table}"]


def make_lines_df(spark, num_rows):
    return spark.range(num_rows).selectExpr(
        "string(id) AS po_line_id", "true AS is_active"
    )


@pytest.mark.parametrize(
    ("stored", "exported", "passed"), [(100, 95, True), (100, 94, False), (0, 0, True)]
)
def test_deactivation_guard_at_threshold(spark, stored, exported, passed):
    result_df = guards.check_deactivation_rate(
        make_lines_df(spark, stored), make_lines_df(spark, exported)
    )
    assert result_df.first().passed is passed


@pytest.mark.parametrize(
    ("stored", "exported", "passed"), [(100, 50, True), (100, 49, False), (0, 0, True)]
)
def test_row_count_drop_guard_at_threshold(spark, stored, exported, passed):
    result_df = guards.check_row_count_drop(
        "po_transactions", spark.range(stored), spark.range(exported)
    )
    assert result_df.first().passed is passed


def test_upsert_overwrites_deactivates_and_reactivates_lines(store):
    load(
        store,
        "po_line_items",
        [line("1-1", wbs_number="J"), line("1-2"), line("1-3")],
        EARLIER,
    )
    original_ids = collect_by_key(
        store.read("po_line_items"), "po_line_id", "po_line_item_id"
    )
    second_load_time = EARLIER + timedelta(days=7)
    load(store, "po_line_items", [line("1-1")], second_load_time)
    report = load(store, "po_line_items", [line("1-1", None), line("1-2"), line("1-4")])

    stored_df = store.read("po_line_items")
    columns = ("ordered_qty", "wbs_number", "is_active", "created_at", "updated_at")
    assert collect_by_key(stored_df, "po_line_id", *columns) == {
        "1-1": (0, None, True, EARLIER, NOW),
        "1-2": (10, None, True, EARLIER, NOW),
        "1-3": (10, None, False, EARLIER, second_load_time),
        "1-4": (10, None, True, NOW, NOW),
    }
    assert (
        original_ids.items()
        <= collect_by_key(stored_df, "po_line_id", "po_line_item_id").items()
    )
    assert (report["active"], report["inactive"]) == (3, 1)


@pytest.mark.parametrize(
    ("rows", "options", "error"),
    [
        ([line("1-1")], LoadOptions(), LoadStopped),
        ([line("-1")], LoadOptions(force=True, strict=True), DataValidationError),
        ([line("1-1")] * 2, FORCE_OPTIONS, DataValidationError),
    ],
    ids=["too few rows", "empty order number", "repeated key"],
)
def test_rejected_batch_leaves_store_unchanged(store, rows, options, error):
    with pytest.raises(error):
        load(store, "po_line_items", rows, options=options)
    assert not store.current().has("po_line_items")


def test_orphan_rows_are_excluded_from_batch_row_count(store):
    def make_batch(num_orphans):
        line_ids = ["9-9"] * num_orphans + ["1-1"] * (1000 - num_orphans)
        return [
            {
                "transaction_id": str(index),
                "po_line_id": line_id,
                "transaction_type": "GR",
            }
            for index, line_id in enumerate(line_ids)
        ]

    load(store, "po_line_items", [line("1-1")])
    load(store, "po_transactions", make_batch(num_orphans=0), options=LoadOptions())
    with pytest.raises(LoadStopped, match="shrink guard: 499 against 1000"):
        load(
            store, "po_transactions", make_batch(num_orphans=501), options=LoadOptions()
        )
    report = load(
        store, "po_transactions", make_batch(num_orphans=500), options=LoadOptions()
    )
    assert (report["orphan_lines"], report["orphan_rows"]) == (1, 500)
    assert store.read("po_transactions").count() == 1000


def test_snapshot_load_writes_only_its_date_partition(store):
    def make_exposure(line_id, snapshot_date):
        return {
            "po_line_id": line_id,
            "grir_qty": 1,
            "time_bucket": ">1 year",
            "snapshot_date": snapshot_date,
        }

    load(store, "po_line_items", [line("1-1")])
    load(store, "grir_exposures", [make_exposure("1-1", EARLIER.date())], EARLIER)
    original_folders = store.current().folders("grir_exposures")
    report = load(
        store,
        "grir_exposures",
        [make_exposure("1-1", TODAY), make_exposure("9-9", TODAY)],
    )

    assert (
        store.current().folders("grir_exposures", str(EARLIER.date()))
        == original_folders
    )
    assert (report["orphan_lines"], len(report["stored_totals"])) == (1, 2)
    rejected_df = store.read("set_aside/grir_exposures")
    assert collect_by_key(rejected_df, "po_line_id", "reason") == {"9-9": "unknown"}
    with pytest.raises(EmptyBatchError):
        load(store, "grir_exposures", [])


def test_code_lists_are_parsed_from_array_literals_and_json(spark, store):
    rows = [
        {"wbs_number": text, "wbs_source": "Project"}
        for text in ("{A,B}", '["B", "A"]', "none")
    ]
    batch_df = make_df(spark, PREPARED_SCHEMAS["wbs_details"], rows)
    load(
        store,
        "wbs_details",
        batch_df.withColumn("sub_business_lines", col("wbs_number")),
    )
    code_lists = collect_by_key(
        store.read("wbs_details"), "wbs_number", "sub_business_lines"
    )
    assert code_lists == {"{A,B}": ["A", "B"], '["B", "A"]': ["B", "A"], "none": None}


def test_reservations_with_invalid_or_duplicate_keys_are_rejected(store):
    keys = [("8-1", "8", 1), ("8-1", "8", 1), ("-1", "", 1), ("8", "8", None)]
    key_columns = (
        "reservation_line_id",
        "reservation_number",
        "reservation_line_number",
    )
    rows = [dict(zip(key_columns, key, strict=True)) for key in keys]
    with pytest.raises(DataValidationError):
        load(store, "reservations", rows, options=LoadOptions(force=True, strict=True))
    load(store, "reservations", rows)
    assert store.read("reservations").count() == 1
    reasons = collect_by_key(
        store.read("set_aside/reservations"), "source_seq", "rejection"
    )
    assert reasons == {2: "repeated_id", 3: "no_number", 4: "no_line_number"}


def test_footer_only_workbook_fails_row_count_guard(spark, tmp_path):
    older_file = {"file_name": "a.xlsx", "file_modified_at": EARLIER}
    rows = [
        {**older_file, "reservation_line_id": f"8-{number}"} for number in range(120)
    ]
    data_dir = write_inputs(
        tmp_path, reservations=[*rows, {"file_name": "b", "file_modified_at": NOW}]
    )
    with pytest.raises(LoadStopped, match="0 against 100"):
        loading.load_reservations(spark, data_dir, force=False)


def test_single_historical_snapshot_excludes_postings_exported_later(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        po_lines=[line("1-1", **SIMPLE_LINE_ATTRS)],
        stored_lines=[
            {"po_line_item_id": "id", "po_line_id": "1-1", "is_active": True}
        ],
        ir_postings=[
            make_posting("1-1", 1, 1),
            make_posting("1-1", 2, 5, first_seen=TODAY),
        ],
    )
    history_df = loading.load_grir_exposures(
        spark, data_dir, loads=loading.SNAPSHOT_LOADS[:1]
    )
    assert collect_by_key(history_df, "snapshot_date", "grir_qty") == {
        EARLIER.date(): 1
    }


def test_match_pre_mappings_is_idempotent(spark, small_dir, store):
    added_count = mappings.match_pre_mappings(spark, small_dir, store.root).count()
    assert (
        added_count
        and mappings.match_pre_mappings(spark, small_dir, store.root).isEmpty()
    )
    mapped_by = collect_by_key(
        store.read("po_mappings"), "po_line_item_id", "mapped_by"
    )
    assert list(mapped_by.values()).count("system") == added_count


def test_accepted_rules_are_stored_once(spark, small_dir, store):
    def admit_and_count():
        outcomes_df = mappings.admit_pre_mappings(spark, small_dir, store.root)
        return outcomes_df.where("outcome = 'accepted'").count()

    accepted_count = admit_and_count()
    assert accepted_count > 0 and admit_and_count() == 0
    rules = collect_by_key(store.read("pr_pre_mappings"), "rule_id", "rule_status")
    assert (
        len(rules)
        == run_sql(small_dir, "FROM pr_pre_mappings").num_rows + accepted_count
    )


def test_decisions_update_rule_counts_and_close_rules(spark, tmp_path, store):
    def make_rule(rule_id):
        counts = {"pending_confirmation_count": 9, "confirmed_count": 9}
        return {"rule_id": rule_id, "rule_status": "active", **counts}

    decisions = [
        ("recounted", {"verdict": "confirm"}),
        ("recounted", {"verdict": "change", "new_cost_breakdown_id": "known"}),
        ("recounted", None),
        ("closed", {"verdict": "reject", "close_rule": True}),
        (
            "untouched",
            {"verdict": "change", "new_cost_breakdown_id": "gone", "close_rule": True},
        ),
    ]
    data_dir = write_inputs(
        tmp_path / "in",
        cost_breakdown=[{"cost_breakdown_id": "known"}],
        pr_pre_mappings=[
            make_rule("recounted"),
            make_rule("closed"),
            make_rule("untouched"),
        ],
        po_mappings=[
            {
                "mapping_id": str(n),
                "rule_id": rule_id,
                "requires_confirmation": True,
                "decision": decision,
            }
            for n, (rule_id, decision) in enumerate(decisions)
        ],
    )
    for now in (EARLIER, NOW):
        mappings.apply_confirmations(spark, data_dir, store.root, now)

    columns = ("rule_status", "pending_confirmation_count", "confirmed_count")
    assert collect_by_key(store.read("pr_pre_mappings"), "rule_id", *columns) == {
        "recounted": ("active", 1, 1),
        "closed": ("closed", 0, 0),
        "untouched": ("active", 9, 9),
    }
    confirmed_at = collect_by_key(
        store.read("po_mappings"), "mapping_id", "confirmed_at"
    )
    assert confirmed_at == {"0": EARLIER, "1": EARLIER, "2": None, "4": None}
