"""Mergeable data profiles for tracking a table's drift incrementally from its new rows.

A profile has one row per ``metric``. For ``row_count``, ``count`` is the number of rows. For a
column, ``count`` is the number of nulls and ``sketch`` is a HyperLogLog sketch of the non-null
values. Summing the counts and unioning the sketches gives the profile of the combined data.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    when,
)

from spendloom.operators import audits

ROW_COUNT = "row_count"

# 2^14 registers take at most 16 KiB and have a standard error of 0.8%.
_SKETCH_BITS = 14


def profile(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Profile ``columns`` in a single pass, optionally grouped by the ``by`` columns."""
    # Hash the values first: HLL sketches do not support dates or decimals and ignore empty strings.
    sketch_sql = (
        f"hll_sketch_agg(nvl2(`{{0}}`, xxhash64(`{{0}}`), NULL), {_SKETCH_BITS})".format
    )
    metrics = [(ROW_COUNT, "count(*)", "binary(NULL)")]
    metrics += [
        (name, f"count_if(`{name}` IS NULL)", sketch_sql(name)) for name in columns
    ]
    metric_structs = [
        struct(
            lit(name).alias("metric"),
            expr(f"{count_expr} count"),
            expr(f"{sketch_expr} sketch"),
        )
        for name, count_expr, sketch_expr in metrics
    ]
    aggregated = rows.groupBy(*by).agg(array(*metric_structs).alias("entries"))
    return aggregated.select(*by, inline("entries"))


def merge_profiles(profiles: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge the profiles in each group by summing counts and unioning sketches."""
    return profiles.groupBy(*by, "metric").agg(
        F.sum("count").alias("count"), hll_union_agg("sketch", True).alias("sketch")
    )


def report(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Report drift from the baseline per ``dataset`` and metric, with approximate distinct counts."""
    join_keys = ["dataset", "metric"]
    old_metrics = merge_profiles(baseline, ["dataset"]).selectExpr(
        *join_keys, "count AS old_count"
    )
    new_metrics = merge_profiles(current, ["dataset"]).selectExpr(
        *join_keys, "count AS new_count", "sketch"
    )
    is_row_count = col("metric") == ROW_COUNT
    dataset_window = Window.partitionBy("dataset")
    row_counts = {
        f"{side}_rows": F.max(when(is_row_count, col(f"{side}_count"))).over(
            dataset_window
        )
        for side in ("old", "new")
    }
    distinct_estimate = when(~is_row_count, hll_sketch_estimate("sketch"))
    counts = new_metrics.join(old_metrics, join_keys, "left").withColumns(
        row_counts | {"distinct_estimate": distinct_estimate}
    )
    return audits.classify_drift(counts, "distinct_estimate")
