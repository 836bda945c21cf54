"""Tests for the query plan and partitioning properties that keep jobs fast on large, skewed tables."""

import random
import re
from bisect import bisect_right
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, spark_partition_id, upper

from spendloom.operators import components, skew, spend
from spendloom.operators.ordering import with_global_row_number
from spendloom.operators.skew import HOT_KEY_ROWS_SETTING, HotKeys, RunningSum
from spendloom.plans import profiles
from spendloom.plans.datasets import Datasets
from spendloom.schemas import TEXT, build_schema
from tests.support import (
    collect_multiset,
    collect_by_key,
    get_final_plan,
    make_df,
    get_operators_above_scan,
)

NUM_ROWS = 30_000


@pytest.fixture(scope="module")
def large_spark(spark):
    """Return a session with auto-broadcast disabled and a hot key threshold of 500 rows."""
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS_SETTING, 500)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


@pytest.fixture(scope="module")
def facts(large_spark):
    """Return skewed rows: a third share one key and day, and another third have a null key."""
    return large_spark.range(NUM_ROWS).selectExpr(
        "id * 3 AS source_seq",
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 1000) END AS key",
        "if(id % 3 = 0, 1, id % 7) AS day",
        "id % 11 - 5 AS change",
    )


def largest_task_share(df):
    """Return the fraction of rows in the largest partition.

    All columns are collected so that Spark cannot optimize away the step being measured.
    """
    partition_sizes = Counter(
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def running(df, hot_keys):
    running_sum = RunningSum("total", col("change"), col("day"))
    return hot_keys.in_lanes(
        df, lambda subset_df, strategy: strategy.running(subset_df, running_sum)
    )


def compute_single_window_totals(df):
    total = F.sum("change").over(Window.partitionBy("key").orderBy("day", "source_seq"))
    return collect_by_key(df.dropna().withColumn("total", total), "source_seq", "total")


def test_detects_hot_keys(facts):
    assert HotKeys.find(facts, "key") == HotKeys("key", ("hot",), nulls=True)


def test_salted_join_is_balanced_and_matches_plain_join(facts):
    lookup_df = facts.dropna().select("key").distinct().withColumn("name", upper("key"))
    plain_df = facts.join(lookup_df, "key", "left")
    salted_df = HotKeys.find(facts, "key").join(facts, lookup_df, ["source_seq"])
    assert collect_multiset(salted_df) == collect_multiset(plain_df)
    assert largest_task_share(salted_df) < 0.25 < largest_task_share(plain_df)


def test_running_sum_is_balanced_within_single_day(facts):
    totals_df = running(facts, HotKeys.find(facts, "key"))
    assert collect_by_key(
        totals_df, "source_seq", "total"
    ) == compute_single_window_totals(facts)
    assert largest_task_share(totals_df) < 0.2


def test_running_sum_is_balanced_with_large_uneven_sequence_gaps(facts):
    sparse_df = facts.withColumn(
        "source_seq", expr("source_seq * if(source_seq < 80000, 1, 1000000)")
    )
    totals_df = running(sparse_df, HotKeys.find(sparse_df, "key"))
    assert collect_by_key(
        totals_df, "source_seq", "total"
    ) == compute_single_window_totals(sparse_df)
    assert largest_task_share(totals_df) < 0.2


def test_hot_key_block_lookup_avoids_interpreted_lambdas(facts):
    assert "lambda" not in get_final_plan(running(facts, HotKeys.find(facts, "key")))


@pytest.mark.parametrize("cuts", [[], [3], [1, 1, 4, 9], list(range(0, 16_382, 2))])
def test_block_index_matches_binary_search(spark, cuts):
    values = range(-2, max(cuts, default=0) + 3)
    indexed_df = skew._with_block_index(
        spark.range(values.start, values.stop).toDF("source_seq"), cuts
    )
    assert collect_by_key(indexed_df, "source_seq", "block") == {
        n: bisect_right(cuts, n) for n in values
    }


def test_detects_all_keys_with_significant_row_share(large_spark):
    df = large_spark.range(200_000).selectExpr(
        "if(id < 100000, id % 50, 50 + id % 150) AS key"
    )
    assert HotKeys.find(df, "key").values == tuple(range(50))


def test_global_row_numbers_are_contiguous_across_partitions(large_spark):
    numbered_df = with_global_row_number(
        large_spark.range(NUM_ROWS).repartition(5), [desc("id")], "position"
    )
    assert collect_by_key(numbered_df, "id", "position") == {
        number: NUM_ROWS - number for number in range(NUM_ROWS)
    }
    assert largest_task_share(numbered_df) < 0.3


def test_connected_components_of_long_chain_ring_and_star(skewed_spark):
    nodes = [f"n{number}" for number in range(2130)]
    random.Random(1).shuffle(nodes)
    chain = nodes[:2000]
    ring = nodes[2000:2050]
    star = nodes[2050:]
    pairs = [
        *zip(chain, chain[1:], strict=False),
        *zip(ring, [*ring[1:], ring[0]], strict=True),
        *((leaf, star[0]) for leaf in star * 2),
        ("alone", "alone"),
        ("half", None),
    ]
    edges_df = make_df(
        skewed_spark, build_schema(a=TEXT, b=TEXT), [{"a": a, "b": b} for a, b in pairs]
    )
    labels = collect_by_key(
        components.connected_components(edges_df), "node", "component"
    )
    groups = {
        frozenset(n for n in labels if labels[n] == label) for label in labels.values()
    }
    assert groups == {frozenset(chain), frozenset(ring), frozenset(star)}


def test_ledger_shuffles_each_join_side_once(large_spark, small_dir):
    datasets = Datasets(large_spark, small_dir)
    for result_df in (datasets.transactions, datasets.cost_totals, datasets.exposures):
        plan = get_final_plan(result_df)
        assert (
            re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["po_line_id"] * 2
        )
        assert (
            "Python" not in plan
            and "Cartesian" not in plan
            and "NestedLoop" not in plan
        )
        assert "description" not in plan


def test_bloom_filter_prunes_large_posting_scans_to_in_scope_lines(
    large_spark, small_dir
):
    session = large_spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold", 0
    )
    exposures_df = Datasets(session, small_dir).exposures
    assert "might_contain" in get_final_plan(exposures_df)
    assert collect_multiset(exposures_df) == collect_multiset(
        Datasets(large_spark, small_dir).exposures
    )


def test_wide_line_items_are_shuffled_once(large_spark, small_dir):
    operators = get_operators_above_scan(
        get_final_plan(Datasets(large_spark, small_dir).line_items), "description"
    )
    assert sum("Exchange" in operator for operator in operators) == 1


def test_mapping_detail_is_balanced_for_skewed_project(large_spark, medium_dir):
    datasets = Datasets(large_spark, medium_dir)
    budget_lines_df = datasets.table("cost_breakdown").withColumn(
        "project_id", lit("busy")
    )
    lines_df = datasets.stored_lines_after(datasets.kept_lines)
    mappings_df = datasets.table("po_mappings")
    projects_df = datasets.table("projects")
    assert (
        largest_task_share(
            spend.mapping_detail(mappings_df, budget_lines_df, projects_df, lines_df)
        )
        < 0.35
    )


def test_top_values_applies_partial_limit_before_shuffle(large_spark, small_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_final_plan(profiles.profile_top_values(large_spark, small_dir)),
    )
