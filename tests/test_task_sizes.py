"""Tests that large tables are partitioned into tasks of bounded size."""

import re

import pytest

from spendloom.operators import balances, extracts, merge
from spendloom.operators.columns import conform_to_schema
from spendloom.operators.skew import HOT_KEY_ROWS_SETTING, TASK_ROWS_SETTING
from spendloom.plans import books, loaders, quality, stages, tracking
from spendloom.plans.datasets import Datasets
from spendloom.schemas import PREPARED_SCHEMAS
from spendloom.sources.arrangement import TableLayout, bucket_count
from spendloom.sources.store import TableStore, Transaction
from tests.support import (
    NOW,
    TODAY,
    collect_multiset,
    get_final_plan,
    line,
    make_posting,
    write_inputs,
)

NUM_LINES = 200


@pytest.fixture(scope="module")
def narrow_spark(spark):
    """Return a session that targets four rows per task and disables automatic broadcast joins."""
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, 4)
    session.conf.set(HOT_KEY_ROWS_SETTING, 100)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture(scope="module")
def inputs(tmp_path_factory):
    line_ids = [f"1-{n}" for n in range(NUM_LINES)]
    return write_inputs(
        tmp_path_factory.mktemp("inputs"),
        po_lines=[line(key) for key in line_ids],
        gr_postings=[make_posting(key, 5, 2) for key in line_ids],
        ir_postings=[make_posting(key, 6, 3) for key in line_ids],
    )


def parse_shuffles(plan):
    """Return the first partition key and the partition count of each hash shuffle in the plan."""
    matches = re.findall(r"Exchange hashpartitioning\((\w+).*?, (\d+)\)", plan)
    return [(key, int(num_partitions)) for key, num_partitions in matches]


def test_ledger_partitions_scale_with_posting_count(spark, narrow_spark, inputs):
    ledger_df = Datasets(narrow_spark, inputs).ledger
    assert set(parse_shuffles(get_final_plan(ledger_df))) == {
        ("po_line_id", 2 * NUM_LINES // 4)
    }
    assert collect_multiset(ledger_df) == collect_multiset(
        Datasets(spark, inputs).ledger
    )


def test_key_check_partitions_scale_with_transaction_count(spark, narrow_spark, inputs):
    report_df = quality.check_po_transactions(narrow_spark, inputs)
    assert ("transaction_id", 2 * NUM_LINES // 4) in parse_shuffles(
        get_final_plan(report_df)
    )
    assert collect_multiset(report_df) == collect_multiset(
        quality.check_po_transactions(spark, inputs)
    )


def test_monthly_balances_shuffle_once_into_bounded_partitions(
    narrow_spark, inputs, monkeypatch
):
    original_monthly_balances = balances.monthly_balances
    captured_dfs = []

    def spy_monthly_balances(restated_df):
        captured_dfs.append(original_monthly_balances(restated_df))
        return captured_dfs[-1]

    monkeypatch.setattr(balances, "monthly_balances", spy_monthly_balances)
    datasets = Datasets(narrow_spark, inputs)
    with TableStore(narrow_spark).transaction() as tx:
        books.post_batch(tx, datasets.postings, datasets.line_terms)
    balances_df = tx.read(books.COST_LEDGER_SPEC.balances)
    assert collect_multiset(
        balances_df.select("closing_received_qty", "closing_invoiced_qty")
    ) == {(2, 3): NUM_LINES}
    assert parse_shuffles(get_final_plan(captured_dfs[0])) == [
        ("po_line_id", 2 * NUM_LINES // 4)
    ]


def test_diff_postings_uses_bounded_partitions(narrow_spark, inputs):
    old_df = balances.to_posting_history(Datasets(narrow_spark, inputs).postings, 1)
    new_df = balances.to_posting_history(old_df.where("source_seq != 7"), 2)
    diff_df = balances.diff_postings(old_df, new_df, 2 * NUM_LINES)
    assert {
        num_partitions for _, num_partitions in parse_shuffles(get_final_plan(diff_df))
    } == {2 * NUM_LINES // 4}
    deleted_df = diff_df.where("new IS NULL").select("old.*")
    assert collect_multiset(deleted_df) == collect_multiset(
        old_df.where("source_seq = 7")
    )
    assert diff_df.count() == 2


def test_diff_extract_shuffles_once(narrow_spark, spark, inputs):
    store = TableStore(spark)
    initial_df = Datasets(spark, inputs).table("gr_postings")
    with store.transaction() as tx:
        tracking.ingest_extract(tx, "gr_postings", initial_df, TODAY)
    tracked_df = TableStore(narrow_spark, store.root).read("tracked/gr_postings")
    receipts_df = Datasets(narrow_spark, inputs).table("gr_postings")
    duplicate_df = receipts_df.where("source_seq = 1").withColumn(
        "source_seq", receipts_df.source_seq + NUM_LINES
    )
    diff_df = extracts.diff_extract(
        tracked_df, receipts_df.where("source_seq != 2").union(duplicate_df), TODAY
    )
    assert parse_shuffles(get_final_plan(diff_df)) == [("spelling", 2 * NUM_LINES // 4)]
    assert collect_multiset(diff_df.select("change", "occurrence")) == {
        (None, 1): NUM_LINES - 1,
        ("vanished", 1): 1,
        ("added", 2): 1,
    }


@pytest.mark.parametrize("step", [balances.outdated, balances.reopened])
def test_lines_are_matched_to_balances_in_bounded_partitions(
    spark, narrow_spark, inputs, step
):
    store = TableStore(spark)
    datasets = Datasets(spark, inputs)
    with store.transaction() as tx:
        books.post_batch(tx, datasets.postings, datasets.line_terms)
    snapshot = TableStore(narrow_spark, store.root).current()
    history_df = snapshot.read(books.COST_LEDGER_SPEC.postings)
    balances_df = snapshot.read(books.COST_LEDGER_SPEC.balances)
    terms_df = Datasets(narrow_spark, inputs).line_terms
    repriced_df = terms_df.withColumn(
        "po_value_usd", terms_df.ordered_qty.cast("decimal(18,2)")
    )
    lines_df = step(history_df, repriced_df, balances_df, 2 * NUM_LINES)
    plan = get_final_plan(lines_df)
    assert parse_shuffles(plan)[0] == ("po_line_id", 2 * NUM_LINES // 4)
    assert "AQEShuffleRead" not in plan.split("Exchange")[0]
    assert lines_df.count() == NUM_LINES and collect_multiset(
        lines_df
    ) == collect_multiset(step(history_df, repriced_df, balances_df))


def test_hot_key_does_not_force_shuffle_of_stored_lines(skewed_spark):
    lines_df = skewed_spark.range(50).selectExpr(
        "string(id) AS po_line_id",
        "concat('id-', id) AS po_line_item_id",
        "id != 1 AS is_active",
    )
    layout = TableLayout(["po_line_id"], 8)
    with TableStore(skewed_spark).transaction() as tx:
        stored_df = tx.write("lines", layout.dealt(lines_df), arrangement=layout)
    facts_df = skewed_spark.range(200).selectExpr(
        "id", "string(if(id < 60, id, 0)) AS po_line_id"
    )
    resolved_df = merge.resolve_stored_line_ids(facts_df, stored_df, True)
    assert parse_shuffles(get_final_plan(resolved_df)) == [("po_line_id", 8)]
    expected = [
        (n, f"id-{n if n < 60 else 0}")
        for n in range(200)
        if n != 1 and not 50 <= n < 60
    ]
    assert collect_multiset(resolved_df) == dict.fromkeys(expected, 1)


def test_requisitions_are_bucketed_like_lines(skewed_spark, inputs):
    datasets = Datasets(skewed_spark, inputs)
    with TableStore(skewed_spark).transaction() as tx:
        requisitions_df = stages.enrich_lines(datasets, tx)
    assert tx.arrangement("transform/requisitions") == datasets.line_buckets
    assert requisitions_df.count() == NUM_LINES


@pytest.mark.parametrize("rows", [4 * 10**6, 10**8, 10**10])
def test_bucket_size_stays_bounded_as_table_grows(spark, rows):
    assert 250_000 <= rows / bucket_count(spark, rows) < 500_000
    assert 500_000 <= rows / bucket_count(spark, rows, by_month=True) < 1_000_000


def test_load_bucket_count_scales_with_row_count(narrow_spark):
    df = narrow_spark.range(100).selectExpr(
        "string(id) AS wbs_number", "'Project' AS wbs_source"
    )
    with TableStore(narrow_spark).transaction() as tx:
        loaders.load_wbs_details(
            tx, conform_to_schema(df, PREPARED_SCHEMAS["wbs_details"]), NOW
        )
    assert tx.arrangement("wbs_details").buckets == 16
    assert collect_multiset(
        tx.read("wbs_details").select(df.columns)
    ) == collect_multiset(df)


def test_staged_run_shuffles_by_line_only_in_clean_stage(
    skewed_spark, tmp_path, monkeypatch
):
    original_write = Transaction.write
    bucketed_dfs = {}

    def spy_write(tx, table, df, part=None, arrangement=None):
        if arrangement:
            bucketed_dfs[table] = df
        return original_write(tx, table, df, part, arrangement)

    monkeypatch.setattr(Transaction, "write", spy_write)
    monkeypatch.setattr("spendloom.sources.arrangement._MIN_BUCKET_ROWS", 1)
    line_ids = [f"1-{n}" for n in range(20)]
    posting_keys = [*line_ids, *["1-0", "9-9", None] * 15, "9-8"]
    inputs = write_inputs(
        tmp_path,
        po_lines=list(map(line, line_ids)),
        gr_postings=[make_posting(key, 5, 2) for key in posting_keys],
        ir_postings=[make_posting(key, 6, 3) for key in posting_keys],
    )
    datasets = Datasets(skewed_spark, inputs)
    store = TableStore(skewed_spark)
    prepared = stages.run_stages(datasets, store)
    reports = store.current().reports
    assert reports["clean/gr_postings"] == {
        "zero_quantity": 0,
        "no_line": 31,
        "kept": 35,
    }
    assert reports["transform/cost_ledger"] == {
        "rows": 70,
        "total_cost_impact": "1050.00",
    }
    assert collect_multiset(store.read("prepared/po_transactions")) == collect_multiset(
        datasets.transactions
    )

    stored_line_exprs = (
        "po_line_id",
        "po_line_id AS po_line_item_id",
        "true AS is_active",
    )
    lines_df = prepared["po_line_items"].selectExpr(*stored_line_exprs)
    resolved_df = merge.resolve_stored_line_ids(
        prepared["po_transactions"], lines_df, True
    )
    assert collect_multiset(resolved_df.select("po_line_item_id")) == collect_multiset(
        datasets.transactions.select("po_line_id")
    )
    assert parse_shuffles(get_final_plan(bucketed_dfs["clean/gr_postings"])) == [
        ("po_line_id", 8)
    ]
    assert parse_shuffles(get_final_plan(bucketed_dfs["transform/cost_ledger"])) == []
    # The only shuffle builds the list of hot keys.
    assert len(parse_shuffles(get_final_plan(resolved_df))) == 1


def test_row_counts_are_reported_when_all_lines_are_filtered_out(spark, tmp_path):
    inputs = write_inputs(
        tmp_path,
        po_lines=[line("1-1", valuation_class="7800")],
        gr_postings=[make_posting("1-1", 5, 2)],
    )
    store = TableStore(spark)
    assert stages.run_stages(Datasets(spark, inputs), store, "clean")[
        "po_lines"
    ].isEmpty()
    reports = store.current().reports
    assert reports["clean/po_lines"] == {"valuation_class": 1, "nis_line": 0, "kept": 0}
    assert reports["clean/gr_postings"] == {"zero_quantity": 0, "no_line": 1, "kept": 0}
