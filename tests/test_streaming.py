"""Tests that streaming results match batch results across restarts and micro-batch replays."""

import shutil
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from spendloom.operators.exposure import IN_SCOPE
from spendloom.plans import mappings, sql
from spendloom.plans.datasets import Datasets
from spendloom.schemas import INPUT_SCHEMAS, RULE_CHANGES_SCHEMA
from spendloom.sources.store import TableStore
from spendloom.streaming import ledger, matching, postings
from spendloom.streaming.runner import COMPACT_EVERY_SETTING, read_input_stream
from tests.support import (
    EARLIER,
    NOW,
    SIMPLE_LINE_ATTRS,
    make_arrow_table,
    collect_multiset,
    collect_by_key,
    make_df,
    line,
    make_posting,
    run_sql,
    session_with_scratch,
    write_inputs,
)


class StreamFeeder:
    """Feeds input tables to a streaming query in two batches, each with half of the rows."""

    def __init__(self, spark, data_dir, folder):
        self.data = Datasets(spark, data_dir)
        self.folder = folder
        self.output = folder / "output"
        self.store = TableStore(spark, self.output)

    def run(self, start_query, *tables):
        for batch_index in (0, 1):
            start_query(
                *(self.deliver(table, batch_index) for table in tables)
            ).awaitTermination()
            if batch_index == 0:
                # Simulate a crash just before the first batch commits, so Spark replays it.
                for commit_file in self.output.glob("_checkpoint*/**/commits/*0*"):
                    commit_file.unlink()

    def deliver(self, table, batch_index):
        arrow_table = pq.read_table(Path(self.data.data_dir, f"{table}.parquet"))
        (self.folder / table).mkdir(exist_ok=True)
        pq.write_table(
            arrow_table[batch_index::2], self.folder / table / f"{batch_index}.parquet"
        )
        return read_input_stream(self.data.spark, self.folder / table, table)

    def expected(self, query_name):
        return run_sql(self.data.data_dir, sql.render_query(query_name))


@pytest.fixture
def deliveries(spark, awkward_dir, tmp_path):
    return StreamFeeder(spark, awkward_dir, tmp_path)


def write_file_atomically(folder, name, schema, rows):
    """Write a Parquet file and rename it into place so a stream never reads a partial file."""
    folder.mkdir(exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), folder / "_writing")
    (folder / "_writing").replace(folder / f"{name}.parquet")


def test_priced_receipts_match_batch_job(spark, deliveries):
    lines_df = deliveries.data.kept_lines
    output_path = str(deliveries.output)
    deliveries.run(
        lambda stream_df: postings.price_receipts(
            stream_df, lines_df, output_path, ("7001-1",)
        ),
        "gr_postings",
    )
    assert collect_multiset(spark.read.parquet(output_path)) == collect_multiset(
        deliveries.expected("receipt_outcomes")
    )


def test_stored_transactions_match_batch_job_after_each_micro_batch(spark, deliveries):
    lines_df = deliveries.data.kept_lines
    store = deliveries.store
    tables = ("gr_postings", "ir_postings")

    def run_and_verify(*streams):
        query = ledger.track_transactions(*streams, lines_df, store)
        query.awaitTermination()
        input_dfs = {
            table: spark.read.parquet(str(deliveries.folder / table))
            for table in tables
        }
        expected = run_sql(
            deliveries.data.data_dir,
            sql.render_query("build_po_transactions"),
            **input_dfs,
        )
        assert collect_multiset(
            store.read(ledger.TRANSACTIONS_TABLE)
        ) == collect_multiset(expected)
        return query

    deliveries.run(run_and_verify, *tables)


def test_backdated_invoice_rewrites_only_its_line_and_store_is_compacted(
    spark, tmp_path
):
    def process_batch(name, *rows_per_table):
        for table, rows in zip(tables, rows_per_table, strict=True):
            write_file_atomically(tmp_path / table, name, INPUT_SCHEMAS[table], rows)
        streams = (
            read_input_stream(session, tmp_path / table, table) for table in tables
        )
        query = ledger.track_transactions(
            *streams, Datasets(session, data_dir).kept_lines, store
        )
        query.awaitTermination()
        return store.current()

    scratch_dir = tmp_path / "scratch"
    line_ids = [f"1-{number}" for number in range(20)]
    session = session_with_scratch(spark, scratch_dir)
    session.conf.set(COMPACT_EVERY_SETTING, 3)
    data_dir = write_inputs(
        tmp_path / "in", po_lines=[line(line_id) for line_id in line_ids]
    )
    store = TableStore(session, tmp_path / "store")
    tables = ("gr_postings", "ir_postings")

    first_snapshot = process_batch(
        "first", [make_posting(line_id, 5, 4) for line_id in line_ids], []
    )
    second_snapshot = process_batch("second", [], [make_posting("1-7", 1, 4)])
    assert (
        len(list(scratch_dir.iterdir())) == 2
    ), "only each start's line terms outlast a batch"
    assert second_snapshot.reports[ledger.TRANSACTIONS_TABLE]["ledger_rows"] == 2
    assert second_snapshot.folders(ledger.TRANSACTIONS_TABLE) == first_snapshot.folders(
        ledger.TRANSACTIONS_TABLE
    )

    third_snapshot = process_batch(
        "third", [], [make_posting("9-9", 1, 4) | {"source_seq": 2}]
    )
    amounts = collect_by_key(
        third_snapshot.read(ledger.TRANSACTIONS_TABLE), "transaction_id", "amount"
    )
    assert len(third_snapshot.commit.folders()) == 3 and len(amounts) == 21
    assert (amounts["1-7-IR-20250101-001"], amounts["1-7-GR-20250105-001"]) == (40, 0)


def test_restart_revalues_changed_lines_without_new_postings(spark, tmp_path):
    postings_by_table = {
        "gr_postings": [make_posting("1-1", 5, 4)],
        "ir_postings": [make_posting("1-1", 1, 6)],
    }
    for table, rows in postings_by_table.items():
        write_file_atomically(tmp_path / table, "only", INPUT_SCHEMAS[table], rows)
    store = TableStore(spark, tmp_path / "store")

    def run_and_get_amounts(export_name, po_line):
        lines_df = Datasets(
            spark, write_inputs(tmp_path / export_name, po_lines=[po_line])
        ).kept_lines
        streams = (
            read_input_stream(spark, tmp_path / table, table)
            for table in postings_by_table
        )
        ledger.track_transactions(*streams, lines_df, store).awaitTermination()
        return collect_by_key(
            store.read(ledger.TRANSACTIONS_TABLE), "transaction_type", "amount"
        )

    assert run_and_get_amounts("first", line("1-1")) == {"IR": 60, "GR": 0}
    assert run_and_get_amounts(
        "second", line("1-1", value=200, **SIMPLE_LINE_ATTRS)
    ) == {"GR": 80}


def test_open_exposures_match_batch_job_and_keep_state_only_for_in_scope_lines(
    deliveries,
):
    datasets = deliveries.data
    store = deliveries.store
    queries = []

    def start_query(*streams):
        queries.append(
            postings.track_open_exposures(*streams, datasets.kept_lines, store)
        )
        return queries[-1]

    deliveries.run(start_query, "gr_postings", "ir_postings")
    expected = deliveries.expected("exposed_quantities")
    assert collect_multiset(
        store.read(postings.OPEN_EXPOSURES_TABLE)
    ) == collect_multiset(expected)
    (state_metrics,) = queries[-1].lastProgress["stateOperators"]
    assert (
        0 < state_metrics["numRowsTotal"] <= datasets.line_terms.where(IN_SCOPE).count()
    )


def test_weekly_invoice_volume_matches_batch_job(deliveries):
    store = deliveries.store
    deliveries.run(
        lambda stream_df: postings.track_weekly_invoices(stream_df, store),
        "ir_postings",
    )
    assert collect_multiset(
        store.read(postings.WEEKLY_INVOICES_TABLE)
    ) == collect_multiset(deliveries.expected("weekly_invoice_volume"))


def test_incoming_lines_are_matched_once_and_added_to_confirmation_inbox(
    spark, deliveries
):
    datasets = deliveries.data
    store = deliveries.store
    with store.transaction() as tx:
        mappings.ingest_dumps(tx, datasets)

    def start_query(stream_df):
        static_dfs = datasets.table("po_details"), datasets.table("stored_lines")
        return matching.match_arriving_lines(stream_df, *static_dfs, store, NOW)

    def count_pending():
        inbox_df = mappings.confirmation_inbox(spark, datasets.data_dir, store.root)
        return sum(collect_by_key(inbox_df, "rule_id", "pending_count").values())

    pending_before = count_pending()
    deliveries.run(start_query, "po_lines")
    input_dir = deliveries.folder / "po_lines"
    shutil.copy(
        Path(deliveries.data.data_dir, "po_lines.parquet"),
        input_dir / "all again.parquet",
    )
    start_query(read_input_stream(spark, input_dir, "po_lines")).awaitTermination()
    expected = deliveries.expected("pending_matches").drop_columns("po_line_id")
    new_mappings_df = store.read("po_mappings").where("mapped_by = 'system'")
    assert collect_multiset(
        new_mappings_df.select(expected.column_names)
    ) == collect_multiset(expected)
    assert count_pending() - pending_before == expected.num_rows > 0


def test_rule_changes_take_effect_while_stream_runs(spark, tmp_path):
    def start_query():
        streams = (
            read_input_stream(spark, tmp_path / table, table) for table in schemas
        )
        return matching.match_with_live_rules(
            *streams,
            details_df,
            stored_lines_df,
            store,
            lambda _: NOW,
            every="100 milliseconds",
        )

    def process_batch(table, *rows):
        write_file_atomically(
            tmp_path / table, store.current().commit.number, schemas[table], rows
        )
        query.processAllAvailable()
        return collect_by_key(store.read("po_mappings"), "po_line_item_id", "rule_id")

    def make_rule(
        rule_id, pr_number, status="active", expires_at=NOW + timedelta(days=1)
    ):
        return {
            "rule_id": rule_id,
            "pr_number": pr_number,
            "rule_status": status,
            "expires_at": expires_at,
        }

    requisitions = {"1-1": "10", "1-2": "10", "1-3": "20", "1-4": "20"}
    lookup_rows = [
        {
            "po_number": "1",
            "po_line_item": int(line_id[2:]),
            "requisition_number": pr_number,
        }
        | {"po_line_item_id": line_id, "po_line_id": line_id}
        for line_id, pr_number in requisitions.items()
    ]
    details_df, stored_lines_df = (
        make_df(spark, table, lookup_rows) for table in ("po_details", "stored_lines")
    )
    schemas = {
        "po_lines": INPUT_SCHEMAS["po_lines"],
        "rule_changes": RULE_CHANGES_SCHEMA,
    }
    store = TableStore(spark, tmp_path / "store")
    for table in schemas:
        (tmp_path / table).mkdir()

    query = start_query()
    try:
        assert process_batch("po_lines", line("1-1"), line("1-3")) == {}
        expected_matches = {"1-1": "first", "1-3": "overdue"}
        overdue_rule = make_rule("overdue", "20", expires_at=EARLIER)
        assert (
            process_batch("rule_changes", make_rule("first", "10"), overdue_rule)
            == expected_matches
        )
        process_batch("rule_changes", make_rule("first", "10", "cancelled"))
        assert (
            process_batch("po_lines", line("1-2"), line("1-4"), line("1-1"))
            == expected_matches
        )
        query.stop()
        query = start_query()
        assert process_batch(
            "rule_changes", make_rule("second", "10")
        ) == expected_matches | {"1-2": "second"}
    finally:
        query.stop()
    rules_df = store.read("pr_pre_mappings")
    assert collect_by_key(
        rules_df, "rule_id", "rule_status", "pending_confirmation_count"
    ) == {
        "first": ("cancelled", 1),
        "overdue": ("expired", 1),
        "second": ("active", 1),
    }


def test_query_fails_when_store_is_ahead_of_checkpoint(deliveries):
    with deliveries.store.transaction() as tx:
        tx.report(f"stream/{postings.WEEKLY_INVOICES_TABLE}", {"batch": 5})
    query = postings.track_weekly_invoices(
        deliveries.deliver("ir_postings", 0), deliveries.store
    )
    with pytest.raises(StreamingQueryException, match="out of step"):
        query.awaitTermination()
