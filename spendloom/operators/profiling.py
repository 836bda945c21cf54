"""Data profiling: null and distinct counts, frequencies, quantiles and approximate statistics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
)
from pyspark.sql.types import StringType

from spendloom.functions.money import divide_half_even, percentage, total
from spendloom.functions.text import shown
from spendloom.operators.columns import explode_rows, create_literal_df, union_all
from spendloom.operators.ordering import sort_into_partitions, top_n_per_group
from spendloom.session import materialize

# HyperLogLog sketches of 2**14 buckets have a standard error of about 0.8%.
_SKETCH_BITS = 14
# The rank error of an approximate quantile is at most the group size divided by this value.
_QUANTILE_ACCURACY = 2_000


def get_string_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], *id_columns: str, value_type: str = "string"
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name``, ``value`` (as ``value_type``) and ``id_columns``.

    In long format a single aggregation profiles all columns, and partial aggregation collapses
    duplicates before the shuffle.
    """
    stack_args = ", ".join(
        f"'{name}', CAST(`{name}` AS {value_type})" for name in columns
    )
    return df.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (column_name, value)", *id_columns
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the data type, null count and exact distinct count of every column in ``tables``."""
    column_metadata, values = _unpivot_with_column_index(tables, "string")
    stats = (
        values.groupBy("number", "value")
        .count()
        .groupBy("number")
        .agg(
            expr("sum(count) AS row_count"),
            expr("sum(if(value IS NULL, count, 0)) AS null_count"),
            expr("count(value) AS distinct_count"),
        )
    )
    null_pct = percentage(col("null_count"), col("row_count"), 2).alias("null_pct")
    metadata_fields = ("table_name", "column_name", "data_type")
    return (
        column_metadata.join(stats, "number", "left")
        .fillna(0)
        .select(*metadata_fields, "row_count", "null_count", null_pct, "distinct_count")
    )


def numeric_profiles(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the exact count, min, max, mean and median of every column. All must be numeric.

    Spark's ``median`` holds a column's distinct values in a single task's memory. To avoid that,
    the values are sorted across partitions and only those containing the middle ranks are searched.
    """
    column_metadata, values = _unpivot_with_column_index(tables, "decimal(20,4)")
    counts = values.dropna().groupBy("number", "value").agg(expr("count(*) AS copies"))
    sorted_counts = sort_into_partitions(counts, ["number", "value"])

    # The ranks of the two middle values, which are the same for an odd count.
    low_rank = "(n + 1) div 2"
    high_rank = "n div 2 + 1"
    partition_sizes = sorted_counts.groupBy("number", "slice").agg(
        expr("sum(copies) AS size")
    )
    median_partitions = partition_sizes.selectExpr(
        "*",
        "sum(size) OVER (PARTITION BY number ORDER BY slice) - size AS before",
        "sum(size) OVER (PARTITION BY number) AS n",
    ).where(f"before < {high_rank} AND before + size >= {low_rank}")
    value_at_rank = (
        "max(if({} BETWEEN last_rank - copies + 1 AND last_rank, value, NULL))".format
    )
    medians = (
        # Safe to broadcast: at most two rows per profiled column.
        sorted_counts.join(broadcast(median_partitions), ["number", "slice"])
        .selectExpr(
            "*",
            "before + sum(copies) OVER (PARTITION BY number, slice ORDER BY place) AS last_rank",
        )
        .groupBy("number")
        .agg(
            expr(
                f"double(({value_at_rank(low_rank)} + {value_at_rank(high_rank)}) / 2) AS median_value"
            )
        )
    )
    stats = sorted_counts.groupBy("number").agg(
        expr("sum(copies) AS value_count"),
        expr("CAST(min(value) AS decimal(38,4)) AS min_value"),
        expr("CAST(max(value) AS decimal(38,4)) AS max_value"),
        expr(
            "CAST(sum(value * CAST(copies AS decimal(15,0))) AS decimal(33,4)) AS value_sum"
        ),
    )
    mean = divide_half_even(
        col("value_sum"), expr("CAST(value_count AS decimal(15,0))"), 4, 20
    )
    return column_metadata.join(stats.join(medians, "number"), "number", "left").select(
        "table_name",
        "column_name",
        expr("coalesce(value_count, 0) AS value_count"),
        "min_value",
        "max_value",
        mean.cast("decimal(38,4)").alias("mean_value"),
        "median_value",
    )


def get_top_values(df: DataFrame, columns: Sequence[str], limit: int) -> DataFrame:
    """Return the most frequent values per column, including null. Ties go to the lower value."""
    counts = (
        unpivot_columns(df, columns)
        .groupBy("column_name", shown("value").alias("shown_value"))
        .agg(count("*").alias("row_count"))
    )
    order_by = [desc("row_count"), "shown_value"]
    return top_n_per_group(
        counts, ["column_name"], order_by, limit, "value_rank"
    ).select("column_name", "value_rank", "shown_value", "row_count")


def get_first_distinct_values(
    df: DataFrame, columns: Sequence[str], limit: int
) -> DataFrame:
    """Return the first ``limit`` distinct non-null values of each column in export order."""
    first_occurrences = (
        unpivot_columns(df, columns, "source_seq")
        .where("value IS NOT NULL")
        .groupBy("column_name", col("value").alias("sample_value"))
        .agg(F.min("source_seq").alias("first_source_seq"))
    )
    ranked = top_n_per_group(
        first_occurrences, ["column_name"], ["first_source_seq"], limit, "sample_rank"
    )
    return ranked.select(
        "column_name", "sample_rank", "sample_value", "first_source_seq"
    )


def compute_value_frequencies(unpivoted_df: DataFrame) -> DataFrame:
    """Compute the frequency table of each column from the output of ``unpivot_columns``."""
    counts = unpivoted_df.groupBy(
        "column_name", shown("value").alias("column_value")
    ).agg(count("*").alias("row_count"))
    totals = counts.groupBy("column_name").agg(F.sum("row_count").alias("all_rows"))
    pct = percentage(col("row_count"), col("all_rows"), 1).alias("pct")
    # Safe to broadcast: one row per profiled column.
    return counts.join(broadcast(totals), "column_name").select(
        "column_name", "column_value", "row_count", pct
    )


def fill_rates(
    table_name: str,
    df: DataFrame,
    columns: Sequence[str],
    amount_col: str | None = None,
) -> DataFrame:
    """Compute each column's fill rate and, optionally, sum ``amount_col`` over its non-null rows."""

    def build_metrics(name: str) -> tuple:
        filled_amount = (
            total(when(isnotnull(name), col(amount_col)))
            if amount_col
            else lit(None).cast("decimal(38,2)")
        )
        return table_name, name, count("*"), count(name), filled_amount

    base_columns = ("table_name", "column_name", "row_count", "filled_rows")
    pct = percentage(col("filled_rows"), col("row_count"), 1).alias("filled_pct")
    report = df.select(
        explode_rows((*base_columns, "filled_open_value"), map(build_metrics, columns))
    )
    return report.select(*base_columns, pct, "filled_open_value")


def estimate_distinct_counts(
    df: DataFrame, group_col: str, scope: str, columns: Sequence[str]
) -> DataFrame:
    """Estimate distinct counts per ``group_col`` and overall from one set of HyperLogLog sketches.

    Values are hashed first because the sketch would otherwise skip empty strings.
    """
    sketches = df.groupBy(group_col).agg(
        expr("count(*) AS row_count"),
        *(
            expr(
                f"hll_sketch_agg(nvl2({c}, xxhash64({c}), NULL), {_SKETCH_BITS}) AS {c}"
            )
            for c in columns
        ),
    )
    union_exprs = [f"hll_union_agg({name}) AS {name}" for name in columns]
    overall = sketches.selectExpr(
        "'all' AS scope",
        f"'' AS {group_col}",
        "coalesce(sum(row_count), 0) AS row_count",
        *union_exprs,
    )
    grouped = sketches.where(f"{group_col} IS NOT NULL").withColumn("scope", lit(scope))
    stack_args = ", ".join(f"'{name}', hll_sketch_estimate({name})" for name in columns)
    return (
        union_all([overall, grouped])
        .selectExpr(
            "*",
            f"stack({len(columns)}, {stack_args}) AS (column_name, distinct_estimate)",
        )
        .select("scope", group_col, "column_name", "row_count", "distinct_estimate")
    )


def estimate_quantiles(
    df: DataFrame, group_col: str, column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of ``column`` per ``group_col``. Each estimate is a value in the input.

    The sketch stores doubles, which lose precision for very large amounts, so a second pass joins
    each estimate back to its exact value.
    """
    values = df.where(isnotnull(column)).select(
        shown(group_col).alias(group_col),
        col(column).alias("value"),
        expr(f"double({column}) AS rounded"),
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    approx_quantiles = percentile_approx("rounded", probabilities, _QUANTILE_ACCURACY)
    estimates = (
        values.groupBy(group_col)
        .agg(
            count("*").alias("value_count"),
            map_from_arrays(lit(list(percentiles)), approx_quantiles).alias(
                "estimates"
            ),
        )
        .selectExpr(
            group_col, "value_count", "explode(estimates) AS (percentile, rounded)"
        )
    )
    return (
        values.join(materialize(estimates), [group_col, "rounded"])
        .groupBy(group_col, "percentile", "value_count")
        .agg(F.min("value").alias("value_estimate"))
    )


def find_heavy_hitters(df: DataFrame, column: str, min_support: float) -> DataFrame:
    """Find values in at least a ``min_support`` fraction of non-null rows with a fixed-size sketch.

    The frequency error is at most ``min_support / 10``. A cutoff of ``0.75 * min_support`` therefore
    includes every value that reaches ``min_support`` and none below half of it.
    """
    top_k = int(2 / min_support)
    max_items_tracked = int(35 / min_support)
    return (
        df.where(isnotnull(column))
        .selectExpr(
            f"approx_top_k({column}, {top_k}, {max_items_tracked}) AS top",
            "count(*) AS total_rows",
        )
        .selectExpr(f"inline(top) AS ({column}, rows_estimate)", "total_rows")
        .where(col("rows_estimate") >= col("total_rows") * (0.75 * min_support))
    )


def _unpivot_with_column_index(
    tables: Mapping[str, DataFrame], value_type: str
) -> tuple[DataFrame, DataFrame]:
    """Return the column metadata and the unpivoted values, both keyed by column index (``number``).

    With columnar files, one scan per column reads no more data than a single full scan, and each
    task's aggregation only has to hold the values of one column.
    """
    fields = [
        (table_name, field) for table_name, df in tables.items() for field in df.schema
    ]
    values = union_all(
        tables[table_name].selectExpr(
            f"{index} AS number", f"CAST(`{field.name}` AS {value_type}) AS value"
        )
        for index, (table_name, field) in enumerate(fields)
    )
    metadata_rows = [
        (index, table_name, field.name, field.dataType.simpleString())
        for index, (table_name, field) in enumerate(fields)
    ]
    metadata_fields = ("number", "table_name", "column_name", "data_type")
    return (
        create_literal_df(values.sparkSession, metadata_fields, metadata_rows),
        values,
    )
