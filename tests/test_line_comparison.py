"""Merging prepared and stored lines needs no shuffle and uses a single null-safe comparison."""

from spendloom.operators import merge
from spendloom.plans import stages
from spendloom.plans.datasets import Datasets
from spendloom.schemas import STORED_SCHEMAS
from spendloom.sources import arrangement
from spendloom.sources.store import TableStore
from tests.support import (
    NOW,
    collect_by_key,
    get_final_plan,
    make_df,
    line,
    get_operators_above_scan,
    write_inputs,
)

NUM_LINES = 200


def test_change_detection_uses_single_null_safe_comparison(spark):
    schema = "id int, a int, b string"
    stored_df = spark.createDataFrame(
        [(1, None, None), (2, None, "x"), (3, 0, "")], schema
    )
    batch_df = spark.createDataFrame(
        [(1, None, None), (2, 0, "x"), (3, 0, None), (4, None, None)], schema
    )
    changed_df = merge.get_changed_rows(stored_df, batch_df, ["id"], ["a", "b"])
    assert {
        row.id: (row.load_action, row.changed_columns) for row in changed_df.collect()
    } == {
        2: ("update", ["a"]),
        3: ("update", ["b"]),
        4: ("insert", []),
    }
    filters = [
        node for node in get_final_plan(changed_df).splitlines() if "Filter" in node
    ]
    assert sum(node.count("<=>") for node in filters) == 1


def test_prepared_lines_are_loaded_without_a_shuffle(
    skewed_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(arrangement, "_MIN_BUCKET_ROWS", 1)
    data_dir = write_inputs(
        tmp_path / "in", po_lines=[line(f"1-{n}") for n in range(NUM_LINES)]
    )
    datasets = Datasets(skewed_spark, data_dir)
    store = TableStore(skewed_spark, tmp_path)
    (prepared_df,) = stages.prepare_tables(datasets, store, ["po_line_items"]).values()
    partition_by_bucket = store.current().arrangement("prepared/po_line_items").dealt
    stored_df = make_df(
        skewed_spark, "stored_lines", [line("1-0", po_line_item_id="known")]
    )
    merged_df = merge.merge_lines(
        partition_by_bucket(stored_df), partition_by_bucket(prepared_df), NOW
    )
    plan_nodes = get_operators_above_scan(get_final_plan(merged_df), "Bucketed: true")
    assert merged_df.columns == STORED_SCHEMAS["po_line_items"].names
    ids = collect_by_key(merged_df, "po_line_id", "po_line_item_id")
    assert ids["1-0"] == "known" and len(set(ids.values())) == NUM_LINES
    assert not any("Exchange" in node for node in plan_nodes)
