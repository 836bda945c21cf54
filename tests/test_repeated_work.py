"""Tests that expensive steps run only once and use code generation."""

from spendloom.operators import checks, ledger
from spendloom.operators.checks import WARNING, DataContract, ValidationRule
from spendloom.plans import quarantine
from spendloom.sources.store import TableStore
from tests.support import (
    collect_multiset,
    collect_by_key,
    get_final_plan,
    line,
    make_posting,
    get_operators_above_scan,
    write_inputs,
)


def test_quarantine_computes_ledger_once(spark, tmp_path, monkeypatch):
    original_cost_ledger = ledger.cost_ledger
    calls = []

    def cost_ledger_spy(*args):
        calls.append(args)
        return original_cost_ledger(*args)

    monkeypatch.setattr(ledger, "cost_ledger", cost_ledger_spy)
    data_dir = write_inputs(
        tmp_path / "in",
        po_lines=[line("1-1"), line("1-2", po_receipt_status="CLOSED PO")],
        gr_postings=[make_posting("1-1", 5, 2), make_posting("1-2", 5, 2)],
        ir_postings=[make_posting("1-1", None, 3)],
    )
    store = TableStore(spark, tmp_path / "store")
    quarantine.quarantine_failing_rows(spark, data_dir, store.root)
    assert len(calls) == 1
    valid_lines_df = store.read("sound/po_line_items")
    assert collect_by_key(valid_lines_df, "po_line_id", "cost_impact_value") == {
        "1-1": 30,
        "1-2": 100,
    }
    assert "is_closed" not in store.read("quarantine/po_transactions").columns


def test_filtering_valid_rows_does_not_compute_broken_rules_array(spark):
    rules = [
        ValidationRule("a_odd", "id % 2 = 1", WARNING),
        ValidationRule("b_high", "nullif(id, 0) > 1"),
    ]
    validated_df = checks.with_broken_rules(spark.range(4), DataContract(rules))
    assert collect_by_key(validated_df, "id", "broken_rules", "severity") == {
        0: ([], None),
        1: (["a_odd"], "warning"),
        2: (["b_high"], "error"),
        3: (["a_odd", "b_high"], "error"),
    }
    assert "lambda" not in get_final_plan(
        validated_df.where("severity IS NULL").select("id")
    )


def test_upserted_rows_are_sorted_only_after_shuffle(skewed_spark):
    with TableStore(skewed_spark).transaction() as tx:
        for version in range(3):
            updates_df = skewed_spark.range(version, 4).selectExpr(
                "id", f"'v{version}' AS version"
            )
            tx.amend("versions", updates_df, ["id"])
    assert collect_by_key(tx.read("versions"), "id", "version") == {
        0: "v0",
        1: "v1",
        2: "v2",
        3: "v2",
    }
    plan_nodes = get_operators_above_scan(
        get_final_plan(tx.read("versions")), "amendment#"
    )
    assert sum(" Sort [" in node for node in plan_nodes) == 1


def test_large_upsert_is_written_without_repartitioning_and_read_back(spark):
    with TableStore(spark).transaction() as tx:
        tx.write("numbers", spark.range(4))
        updates_df = spark.range(2, 8, numPartitions=3)
        written_df = tx.amend(
            "numbers", updates_df, ["id"], removed=spark.range(1, 3), gather=False
        )
    assert collect_multiset(written_df) == collect_multiset(updates_df)
    assert written_df.selectExpr("input_file_name()").distinct().count() == 3
    assert sorted(row.id for row in tx.read("numbers").collect()) == [
        0,
        2,
        3,
        4,
        5,
        6,
        7,
    ]
