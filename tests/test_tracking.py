"""Tests for tracking posting changes across full extracts that have no primary key."""

import gzip
import os
import re
from datetime import UTC, date, datetime, time

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from spendloom.errors import LoadStopped
from spendloom.operators import extracts
from spendloom.operators.columns import empty_table
from spendloom.plans import cost_reports, ingestion, tracking
from spendloom.schemas import DATE, TEXT, build_schema
from spendloom.sources import exports
from spendloom.sources.store import TableStore, Transaction
from tests.support import (
    collect_multiset,
    collect_by_key,
    get_final_plan,
    make_df,
    line,
    make_posting,
    collect_row_set,
    stop,
)

FIRST = date(2026, 2, 2)
SECOND = date(2026, 2, 9)
THIRD = date(2026, 2, 16)

BOOKED = make_posting("1-1", 5, 4)
LATER = make_posting("1-1", 6, 4)
OTHER = make_posting("1-2", 5, 4)
NULL_POSTING = make_posting(None, None, None)
WEEKLY_EXTRACTS = {
    FIRST: [BOOKED, BOOKED, LATER, NULL_POSTING],
    SECOND: [OTHER, NULL_POSTING, LATER, BOOKED],
    THIRD: [BOOKED, BOOKED, BOOKED, OTHER, LATER],
}


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, tmp_path / "store")


def deliver(store, delivery_date, rows, force=False):
    with store.transaction() as tx:
        extract_df = make_df(store.spark, "gr_postings", rows)
        tracking.ingest_extract(tx, "gr_postings", extract_df, delivery_date, force)
    return tx.reports["tracked/gr_postings"]


def save(path, export, rows, modified_date):
    """Write rows to a CSV export file and set its modification time to the given date."""
    records = [[str(row.get(name, "")) for name in export.headers] for row in rows]
    content = "".join(
        ",".join(record) + "\n" for record in [export.headers.values(), *records]
    ).encode()
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)
    os.utime(path, (datetime.combine(modified_date, time(9), UTC).timestamp(),) * 2)


def test_posting_seq_is_stable_when_postings_are_removed_and_restored(spark, store):
    reports = [deliver(store, day, rows) for day, rows in WEEKLY_EXTRACTS.items()]
    counts = [
        tuple(report[change] for change in extracts.CHANGE_TYPES) for report in reports
    ]
    assert counts == [(4, 0, 0), (1, 1, 0), (1, 1, 1)]

    tracked_df = tracking.read_tracked_postings(spark, store.root)
    columns = (
        "po_line_id",
        "occurrence",
        "first_delivered",
        "last_delivered",
        "is_vanished",
    )
    assert collect_by_key(tracked_df, "posting_seq", *columns) == {
        1: ("1-1", 1, FIRST, THIRD, False),
        2: ("1-1", 2, FIRST, THIRD, False),
        3: ("1-1", 1, FIRST, THIRD, False),
        4: (None, 1, FIRST, SECOND, True),
        5: ("1-2", 1, SECOND, THIRD, False),
        6: ("1-1", 3, THIRD, THIRD, False),
    }
    changes_df = store.read("posting_changes/gr_postings")
    later_changes_df = changes_df.where(col("delivered_on") > FIRST)
    assert collect_row_set(
        later_changes_df, "delivered_on", "change", "posting_seq"
    ) == {
        (SECOND, "added", 5),
        (SECOND, "vanished", 2),
        (THIRD, "returned", 2),
        (THIRD, "added", 6),
        (THIRD, "vanished", 4),
    }
    current_postings = collect_by_key(
        store.read("landed/gr_postings"), "source_seq", "first_seen"
    )
    assert current_postings == {1: FIRST, 2: FIRST, 3: FIRST, 5: SECOND, 6: THIRD}

    def get_seqs_as_of(day):
        return set(
            collect_by_key(
                extracts.get_postings_as_of(gr_changes_df, day),
                "source_seq",
                "first_seen",
            )
        )

    gr_changes_df = changes_df.withColumn("posting_type", lit("GR"))
    as_of_dates = (date(2026, 2, 1), FIRST, date(2026, 2, 12), THIRD)
    assert list(map(get_seqs_as_of, as_of_dates)) == [
        set(),
        {1, 2, 3, 4},
        {1, 3, 4, 5},
        set(current_postings),
    ]

    deliver(store, THIRD, WEEKLY_EXTRACTS[THIRD])
    assert collect_multiset(
        tracking.read_tracked_postings(spark, store.root)
    ) == collect_multiset(tracked_df)
    assert collect_multiset(
        store.read("posting_changes/gr_postings")
    ) == collect_multiset(changes_df)


def test_similar_values_are_not_treated_as_duplicates(spark):
    line_ids = [None, "", "|", "||", "4.0000|", "1-1", "1-1 "]
    rows = [
        make_posting(key, day, qty)
        for key in line_ids
        for day in (None, 5)
        for qty in (None, 0, 4)
    ]
    numbered_df = extracts.with_occurrence(make_df(spark, "gr_postings", rows))
    assert set(collect_by_key(numbered_df, "source_seq", "occurrence").values()) == {1}


def test_skewed_duplicates_are_numbered_in_file_order(skewed_spark):
    rows = [NULL_POSTING if n % 3 else make_posting("1-1", 5, n) for n in range(300)]
    numbered_df = extracts.with_occurrence(make_df(skewed_spark, "gr_postings", rows))
    null_occurrences = collect_by_key(
        numbered_df.where("po_line_id IS NULL"), "source_seq", "occurrence"
    )
    assert [null_occurrences[seq] for seq in sorted(null_occurrences)] == list(
        range(1, 201)
    )


def make_change_log(spark, *deliveries):
    """Build a goods receipt change log from (date, removed postings, added postings) tuples."""
    rows = [
        {**row, "posting_type": "GR", "delivered_on": day, "change": change}
        for day, removed, added in deliveries
        for change, postings in {"vanished": removed, "added": added}.items()
        for row in postings
    ]
    schema = build_schema(
        extracts.TRACKED_POSTINGS_SCHEMA, posting_type=TEXT, delivered_on=DATE
    )
    return make_df(
        spark, schema, [{**row, "posting_seq": n} for n, row in enumerate(rows, 1)]
    )


def test_corrections_are_distinguished_from_deletions(spark):
    removed = [
        BOOKED,
        BOOKED,
        BOOKED,
        OTHER,
        NULL_POSTING,
        make_posting("1-3", None, 2),
    ]
    added = [
        make_posting("1-1", 5, 9),
        LATER,
        make_posting(None, 5, None),
        make_posting("1-3", None, None),
    ]
    changes_df = make_change_log(
        spark, (SECOND, removed, added), (THIRD, [], [make_posting("1-2", 6, 4)])
    )
    assert collect_by_key(
        extracts.detect_corrections(changes_df),
        "posting_seq",
        "outcome",
        "new_posting_seq",
    ) == {
        1: ("date_corrected", 8),
        2: ("quantity_corrected", 7),
        3: ("deleted", None),
        4: ("deleted", None),
        5: ("deleted", None),
        6: ("quantity_corrected", 10),
    }
    assert extracts.detect_corrections(
        make_change_log(spark, (FIRST, [], added))
    ).isEmpty()


def test_skewed_corrections_are_matched_one_to_one_in_order(skewed_spark):
    corrections_df = extracts.detect_corrections(
        make_change_log(skewed_spark, (SECOND, [BOOKED] * 150, [LATER] * 100))
    )
    expected = {n: n + 150 if n <= 100 else None for n in range(1, 151)}
    assert collect_by_key(corrections_df, "posting_seq", "new_posting_seq") == expected


def test_truncated_stale_or_interrupted_delivery_is_not_committed(
    spark, store, monkeypatch
):
    deliver(store, SECOND, WEEKLY_EXTRACTS[SECOND])
    with pytest.raises(LoadStopped, match="1 against 4"):
        deliver(store, THIRD, [BOOKED])
    with pytest.raises(LoadStopped, match="older"):
        deliver(store, FIRST, WEEKLY_EXTRACTS[FIRST])
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(Transaction, "append", stop)
        deliver(store, THIRD, WEEKLY_EXTRACTS[THIRD])
    assert store.current().commit.number == 1
    assert deliver(store, THIRD, [BOOKED], force=True)["vanished"] == 3


def test_only_latest_csv_extract_is_ingested(spark, tmp_path, store):
    files = {
        "gr table 2026-02-02.csv": ([BOOKED], FIRST),
        "gr table.part-002.csv.gz": ([OTHER], SECOND),
        "gr table.part-001.csv": ([BOOKED, LATER], SECOND),
        "gr table.part-001.csv.gz": ([BOOKED, LATER], FIRST),
        "gr table.csv.bak": ([BOOKED], THIRD),
    }
    for name, file_spec in files.items():
        save(tmp_path / name, exports.RECEIPTS, *file_spec)
    report = ingestion.land_exports(
        spark, tmp_path, store.root, exports=[exports.RECEIPTS]
    )

    landed_df = store.read("landed/gr_postings").withColumn(
        "day", F.day("posting_date")
    )
    assert collect_by_key(landed_df, "source_seq", "po_line_id", "day") == {
        1: ("1-1", 5),
        2: ("1-1", 6),
        3: ("1-2", 5),
    }
    assert report["gr_postings"]["files"]["gr_postings"] == {
        "chosen": ["gr table.part-001.csv", "gr table.part-002.csv.gz"],
        "skipped": [
            "gr table 2026-02-02.csv",
            "gr table.csv.bak",
            "gr table.part-001.csv.gz",
        ],
    }


def test_only_new_postings_in_second_delivery_count_as_late(spark, tmp_path, store):
    export_specs = [exports.ORDER_LINES, exports.RECEIPTS, exports.INVOICES]
    save(tmp_path / "po line items.csv", exports.ORDER_LINES, [line("1-1")], FIRST)
    deliveries = {
        FIRST: ([BOOKED, LATER], []),
        SECOND: ([LATER, BOOKED], [make_posting("1-1", 1, 9)]),
    }
    for day, (receipts, invoices) in deliveries.items():
        save(tmp_path / "gr table.csv", exports.RECEIPTS, receipts, day)
        save(tmp_path / "invoice table.csv", exports.INVOICES, invoices, day)
        ingestion.land_exports(spark, tmp_path, store.root, exports=export_specs)

    restated_df = cost_reports.late_posting_restatement(
        spark, store.root, last_load=FIRST
    )
    # The late invoice of 90 predates both receipts, so each receipt's cost impact drops from 40 to 0.
    assert collect_row_set(restated_df) == {(date(2025, 1, 1), 80, 1, 90, 2, -80, 90)}


def test_extract_shuffle_omits_columns_encoded_in_composite_key(spark):
    keys = [None, "", "|", "a|b|", "1-1\n"]
    days = [None, 5, date(1969, 12, 31)]
    rows = [
        make_posting(key, day, qty)
        for key in keys
        for day in days
        for qty in (None, 0, -0.0001)
    ]
    extract_df = make_df(spark, "gr_postings", rows)
    diff_df = extracts.diff_extract(
        empty_table(spark, extracts.TRACKED_POSTINGS_SCHEMA), extract_df, FIRST
    )
    columns = ("source_seq", "po_line_id", "posting_date", "quantity")
    assert collect_by_key(diff_df, *columns) == collect_by_key(extract_df, *columns)
    shuffle_input_node = get_final_plan(diff_df).split("Exchange")[-1].splitlines()[1]
    assert not re.search(r"quantity#\d+[,\]]", shuffle_input_node.split("concat_ws")[0])


@pytest.mark.parametrize("step", [1, 2])
def test_landed_rows_are_sorted_only_when_source_row_numbers_have_gaps(
    spark, monkeypatch, step
):
    export_df = spark.range(60, numPartitions=3).selectExpr(
        "string(id) AS po_line_id",
        "'file-' || (id DIV 30) AS source_file",
        "timestamp_seconds(0) AS source_modified_at",
        "id DIV 10 AS source_offset",
        f"1000 - 100 * (id DIV 10) + {step} * (id % 10) AS source_row",
        f"string(NULL) AS {exports.UNPARSEABLE_COLUMN}",
    )
    if step == 1:
        monkeypatch.setattr(type(export_df), "repartitionByRange", None)
    landed_df = exports.build_input_table("gr_postings", [export_df])
    assert collect_by_key(landed_df, "source_seq", "po_line_id") == {
        n + 1: str(n) for n in range(60)
    }
