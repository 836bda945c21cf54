"""Ranking and global row numbering without shuffling a table into a single partition."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    count,
    expr,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    when,
)

from spendloom.session import materialize

# ``monotonically_increasing_id`` stores a row's index within its partition in the low 33 bits.
_ROWS_PER_PARTITION = 2**33

SaveFn = Callable[[DataFrame], DataFrame]


def sort_into_partitions(
    df: DataFrame, order_by: Sequence[Column | str], save: SaveFn = materialize
) -> DataFrame:
    """Range-partition and sort, adding the partition id (``slice``) and local row number (``place``).

    The result is materialized because Spark resamples the range boundaries on every evaluation.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    local_row_number = monotonically_increasing_id() % _ROWS_PER_PARTITION + 1
    return save(
        sorted_df.withColumns(
            {"slice": spark_partition_id(), "place": local_row_number}
        )
    )


def with_global_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    save: SaveFn = materialize,
) -> DataFrame:
    """Add a 1-based global row number in ``order_by`` order, which should have no ties.

    Only one row count per shuffle partition is collected to the driver. If ``save`` is a
    checkpoint, the result also preserves the sort order.
    """
    sorted_df = sort_into_partitions(df, order_by, save)
    partition_sizes = dict(sorted_df.groupBy("slice").count().collect())
    offsets = [0]
    for partition_id in range(max(partition_sizes, default=0)):
        offsets.append(offsets[-1] + partition_sizes.get(partition_id, 0))
    offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[slice]")
    return sorted_df.withColumn(output_col, offset + col("place")).drop(
        "slice", "place"
    )


def with_row_number_by_block(
    df: DataFrame, block_cols: Sequence[str], position_col: str, output_col: str
) -> DataFrame:
    """Add a global row number to rows that have a position within a block, such as a file split.

    If positions are contiguous in every block, row numbers are derived from the block sizes without
    shuffling the rows; only one row per block goes to a single task. Otherwise, this falls back to
    ``with_global_row_number``. The block and position columns must not be null.
    """
    block_stats_df = df.groupBy(*block_cols).agg(
        count("*").alias("size"),
        F.min(position_col).alias("first"),
        F.max(position_col).alias("last"),
    )
    blocks_df = materialize(block_stats_df)
    if not blocks_df.where("last - first + 1 != size").isEmpty():
        return with_global_row_number(df, [*block_cols, position_col], output_col)
    cumulative_window = Window.orderBy(*block_cols).rowsBetween(
        Window.unboundedPreceding, 0
    )
    offsets_df = blocks_df.select(
        *block_cols,
        (F.sum("size").over(cumulative_window) - col("last")).alias(output_col),
    )
    joined_df = df.join(broadcast(offsets_df), list(block_cols))
    return joined_df.select(
        *df.columns, (col(output_col) + col(position_col)).alias(output_col)
    )


def search_sorted(boundaries: Sequence[int], value: Column) -> Column:
    """Count the ascending ``boundaries`` that are at or below ``value``, using binary search."""
    boundary_array = from_json(lit(str(list(boundaries))), "array<bigint>")
    steps = lit([2**n for n in range(len(boundaries).bit_length(), -1, -1)])

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(boundary_array, index + step - 1) <= value, index + step
        ).otherwise(index)

    return aggregate(steps, lit(0), advance)


def top_n_per_group(
    df: DataFrame,
    partition_by: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, ranked from 1.

    For limits of up to 1,000, Spark applies the rank filter within each input partition before the
    shuffle, so a large group is already reduced when it reaches its task.
    """
    rank = row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    return df.withColumn(rank_col, rank).where(col(rank_col) <= n)
