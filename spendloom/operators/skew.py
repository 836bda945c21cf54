"""Skew-aware joins and running sums for tables where one key holds a large share of the rows.

A blanket order can account for a third of all postings, and a standing requisition for a third of
all lines. These hot keys are detected from a small sample of the key column. Sampling affects only
the query plan: every row is processed, and the result does not depend on which keys are deemed hot.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    when,
)

from spendloom.operators.columns import create_literal_df
from spendloom.session import materialize, get_target_parallelism

# Minimum row count for a key to be split across multiple tasks.
HOT_KEY_ROWS_SETTING = "spark.spendloom.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

# A hot key must also hold at least 1 / _KEYS_PER_TASK of an average task's rows.
_KEYS_PER_TASK = 16

# Target row count per task when sorting or aggregating a large table.
TASK_ROWS_SETTING = "spark.spendloom.taskRows"
DEFAULT_TASK_ROWS = 250_000

# Flags the hot split of a pre-split table whose non-hot keys are bucketed.
_HOT_SPLIT_COLUMN = "in_hot_lane"

_SAMPLED_ROWS_PER_HOT_KEY = 100
_SALTS_PER_TASK, _MAX_SALTS = 4, 8_192


def get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def compute_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Return the number of partitions needed to stay within the target rows per task."""
    return ceil(row_count / get_rows_per_task(spark))


def repartition_by_row_count(
    df: DataFrame, expected_rows: int, *keys: str
) -> DataFrame:
    """Repartition a large table by ``keys``, scaling the partition count with ``expected_rows``.

    Spark sizes partitions by compressed bytes, but narrow rows need many times that in a sort or a
    hash table. A table that fits in a single wave of tasks is left for Spark to size.
    """
    spark = df.sparkSession
    num_partitions = compute_num_partitions(spark, expected_rows)
    if num_partitions <= spark.sparkContext.defaultParallelism:
        return df
    return df.repartition(max(num_partitions, get_target_parallelism(spark)), *keys)


def union_skew_splits(non_hot_df: DataFrame, hot_df: DataFrame) -> DataFrame:
    """Union the non-hot and hot splits, adding a flag column that identifies the split."""
    # A union preserves its inputs' bucketing only if their columns have no table qualifier.
    flagged_df = non_hot_df.toDF(*non_hot_df.columns).withColumn(
        _HOT_SPLIT_COLUMN, lit(False)
    )
    return flagged_df.unionByName(hot_df.withColumn(_HOT_SPLIT_COLUMN, lit(True)))


def get_skew_split_columns(df: DataFrame) -> list[str]:
    """Return the columns added by ``union_skew_splits``, if any."""
    return [name for name in df.columns if name == _HOT_SPLIT_COLUMN]


def get_skew_splits(df: DataFrame) -> list[DataFrame]:
    """Undo ``union_skew_splits``, preserving partitioning. Return ``[df]`` for any other table."""
    if not get_skew_split_columns(df):
        return [df]
    return [
        df.where(col(_HOT_SPLIT_COLUMN) == is_hot).drop(_HOT_SPLIT_COLUMN)
        for is_hot in (False, True)
    ]


@dataclass(frozen=True)
class RunningSum:
    """A cumulative sum of ``value`` per key, ordered by ``step``, then ``source_seq``.

    Neither expression may be null, values have at most four decimal places, and ``source_seq`` must
    be unique within a step. If ``restart`` is set, the sum resets at every step.
    """

    name: str
    value: Column
    step: Column
    restart: bool = False


@dataclass(frozen=True)
class SkewSplit:
    """One split of a skewed table: the ``hot`` keys if given, otherwise all non-hot keys."""

    key: str
    hot: DataFrame | None = None

    def join(self, df: DataFrame, parent_df: DataFrame) -> DataFrame:
        """Join each row to its parent. One parent row per key bounds the broadcast size."""
        if self.hot is not None:
            parent_df = broadcast(parent_df.join(self.hot, self.key, "left_semi"))
        return df.join(parent_df, self.key)

    def running(self, df: DataFrame, *specs: RunningSum) -> DataFrame:
        """Add the running sums as columns."""
        if self.hot is not None:
            return _parallel_prefix_sum(materialize(df), self.key, specs)
        return df.withColumns(
            {spec.name: _window_running_sum(self.key, spec) for spec in specs}
        )


@dataclass(frozen=True)
class HotKeys:
    """The values of ``column`` that are too frequent to process in a single task."""

    column: str
    values: tuple = ()
    nulls: bool = False  # whether null is also a hot key
    rows: int = field(
        default=0, compare=False
    )  # table row count estimated by sampling; 0 if small

    @classmethod
    def find(
        cls,
        df: DataFrame,
        column: str,
        derive_key: Callable[[DataFrame], DataFrame] | None = None,
    ) -> "HotKeys":
        """Detect hot keys by sampling ``column``. Pass the cheapest table with its distribution.

        A hot key holds a minimum share of the table, so their number is bounded by the task count
        and all of them are found. If the column requires a lookup, ``derive_key`` performs it on
        the sampled rows only.
        """
        spark = df.sparkSession
        threshold = get_hot_key_threshold(spark)
        max_keys = _KEYS_PER_TASK * get_target_parallelism(spark)
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
        sample_df = df.sample(fraction=fraction, seed=0)
        # The first row is the grand total, and at most ``max_keys`` keys can reach the minimum share.
        counts = (
            (derive_key(sample_df) if derive_key else sample_df)
            .rollup(column)
            .agg(expr("count(*) AS hits"), expr("grouping_id() AS is_total"))
            .where(f"hits >= {round(threshold * fraction)}")
            .orderBy(desc("is_total"), desc("hits"))
            .take(max_keys + 1)
        )
        keys = [row[0] for row in counts[1:] if row.hits * max_keys >= counts[0].hits]
        values = tuple(sorted(key for key in keys if key is not None))
        return cls(
            column,
            values,
            None in keys,
            round(counts[0].hits / fraction) if counts else 0,
        )

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        salt_by: Sequence[str],
        how: str = "left",
        also_on: Sequence[str] = (),
    ) -> DataFrame:
        """Join ``df`` many-to-one to ``lookup_df``, salting the hot keys.

        Rows with a hot or null key are salted by the hash of ``salt_by``, which should uniquely
        identify a row. Only the lookup rows for hot keys are replicated.
        """
        join_keys = [self.column, *also_on]
        if not self.values and not self.nulls:
            return df.join(lookup_df, join_keys, how)
        num_salts = _get_salt_count(df.sparkSession)
        is_hot = col("is_hot")
        salt = when(
            isnull(self.column) | is_hot, pmod(F.hash(*salt_by), lit(num_salts))
        )
        salt_range = sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0))
        salted_df = (
            self._marked(df).withColumn("salt", salt.otherwise(0)).drop("is_hot")
        )
        replicated_df = (
            self._marked(lookup_df)
            .withColumn("salt", explode(salt_range))
            .drop("is_hot")
        )
        return salted_df.join(replicated_df, [*join_keys, "salt"], how).drop("salt")

    def attach(self, df: DataFrame, parent_df: DataFrame) -> DataFrame:
        """Left join each row to its parent. Unlike ``join``, this does not shuffle bucketed parents.

        Rows with a hot or null key are not shuffled either; their few parents are broadcast. The
        two splits are combined with ``union_skew_splits``.
        """
        is_hot = col(self.column).isin(*self.values)
        is_hot_or_null = isnull(self.column) | is_hot
        non_hot_df = df.where(~is_hot_or_null).join(parent_df, self.column, "left")
        hot_df = df.where(is_hot_or_null).join(
            broadcast(parent_df.where(is_hot)), self.column, "left"
        )
        return union_skew_splits(non_hot_df, hot_df)

    def in_lanes(
        self, df: DataFrame, transform: Callable[[DataFrame, SkewSplit], DataFrame]
    ) -> DataFrame:
        """Apply a per-key transform to the non-hot and hot splits separately and union the results.

        Non-hot keys need a single shuffle, shared by the join, windows and aggregation. Rows with a
        null key are dropped. A table built by ``union_skew_splits`` reuses its existing splits and
        avoids that shuffle.
        """
        non_null_df = df.where(isnotnull(self.column))
        if get_skew_split_columns(df):
            bucketed_df, hot_df = get_skew_splits(non_null_df)
            hot_split = SkewSplit(
                self.column, broadcast(hot_df.select(self.column).distinct())
            )
            return union_skew_splits(
                transform(bucketed_df, SkewSplit(self.column)),
                transform(hot_df, hot_split),
            )

        def transform_non_hot(df: DataFrame) -> DataFrame:
            return transform(
                repartition_by_row_count(df, self.rows, self.column),
                SkewSplit(self.column),
            )

        if not self.values:
            return transform_non_hot(non_null_df)
        hot_keys_df = self._table(df.sparkSession)
        return transform_non_hot(
            non_null_df.join(hot_keys_df, self.column, "left_anti")
        ).unionByName(
            transform(
                non_null_df.join(hot_keys_df, self.column, "left_semi"),
                SkewSplit(self.column, hot_keys_df),
            )
        )

    def _table(self, spark: SparkSession) -> DataFrame:
        hot_key_rows = ((value, True) for value in self.values)
        return broadcast(
            create_literal_df(spark, [self.column, "is_hot"], hot_key_rows)
        )

    def _marked(self, df: DataFrame) -> DataFrame:
        if not self.values:
            return df.withColumn("is_hot", lit(False))
        return df.join(self._table(df.sparkSession), self.column, "left")


def _get_salt_count(spark: SparkSession) -> int:
    """Return the number of salt values used to distribute a hot key's rows."""
    return min(_SALTS_PER_TASK * get_target_parallelism(spark), _MAX_SALTS)


def _window_running_sum(key: str, spec: RunningSum) -> Column:
    if spec.restart:
        window = Window.partitionBy(key, spec.step).orderBy("source_seq")
    else:
        window = Window.partitionBy(key).orderBy(spec.step, "source_seq")
    return F.sum(spec.value).over(window.rowsBetween(Window.unboundedPreceding, 0))


def _parallel_prefix_sum(
    df: DataFrame, key: str, specs: Sequence[RunningSum]
) -> DataFrame:
    """Compute running sums in parallel by summing each block of rows on top of its offset.

    Block boundaries are quantiles of ``source_seq``, so blocks are evenly sized despite gaps in the
    sequence, even if all of a key's rows fall on one day. The offset for each block and step is
    unioned in as an extra row, so the data is shuffled once regardless of the number of sums.
    """
    num_blocks = _get_salt_count(df.sparkSession)
    boundaries = df.approxQuantile(
        "source_seq", [i / num_blocks for i in range(1, num_blocks)], 0.1 / num_blocks
    )
    temp_columns = {}
    for index, spec in enumerate(specs):
        temp_columns |= {f"step_{index}": spec.step, f"value_{index}": spec.value}
    indexed_df = _with_block_index(
        df, [int(boundary) for boundary in boundaries]
    ).withColumns(temp_columns)

    def block_running_sum(index: int) -> Column:
        # Offset rows have a null ``source_seq``, so they sort first.
        window = Window.partitionBy(key, "block", f"step_{index}").orderBy("source_seq")
        return F.sum(f"value_{index}").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )

    return (
        indexed_df.unionByName(
            _compute_block_offsets(indexed_df, key, specs), allowMissingColumns=True
        )
        # A single key's rows compress so well that AQE would coalesce them into too few partitions.
        .repartition(get_target_parallelism(df.sparkSession), key, "block")
        .withColumns(
            {spec.name: block_running_sum(index) for index, spec in enumerate(specs)}
        )
        .where("source_seq IS NOT NULL")
        .drop("block", *temp_columns)
    )


def _with_block_index(df: DataFrame, boundaries: list[int]) -> DataFrame:
    """Add ``block``, the count of ascending ``boundaries`` <= ``source_seq``, using binary search.

    Each iteration is a separate projection because Spark generates code for projections but would
    interpret a fold. Do not filter on ``block``: Spark would inline them into one huge expression.
    """
    boundary_array = from_json(lit(str(boundaries)), "array<bigint>")
    block = col("block")
    indexed_df = df.withColumn("block", lit(0))
    for stride in (2**n for n in reversed(range(len(boundaries).bit_length()))):
        reaches_boundary = get(boundary_array, block + (stride - 1)) <= col(
            "source_seq"
        )
        indexed_df = indexed_df.withColumn(
            "block", block + when(reaches_boundary, stride).otherwise(0)
        )
    return indexed_df


def _compute_block_offsets(
    indexed_df: DataFrame, key: str, specs: Sequence[RunningSum]
) -> DataFrame:
    """Compute the offset per sum, block and step: earlier steps plus the step's earlier blocks.

    Both windows run on aggregated data: one row per step of a key, and one row per block of a step.
    """
    indices = range(len(specs))
    totals_df = indexed_df.groupBy(key, "block", *(f"step_{i}" for i in indices)).agg(
        *(F.sum(f"value_{i}").alias(f"value_{i}") for i in indices)
    )
    # Unpivot so that each sum has its own rows, identified by the ``number`` column.
    stack_args = ", ".join(
        f"{i}, step_{i}, CAST(value_{i} AS decimal(38,4))" for i in indices
    )
    group_keys = ["number", key]
    dtypes = dict(totals_df.dtypes)
    block_totals_df = (
        totals_df.selectExpr(
            key,
            "block",
            f"stack({len(specs)}, {stack_args}) AS (number, step, subtotal)",
        )
        .groupBy(*group_keys, "step", "block")
        .agg(F.sum("subtotal").alias("subtotal"))
    )
    step_totals_df = block_totals_df.groupBy(*group_keys, "step").agg(
        F.sum("subtotal").alias("subtotal")
    )
    should_restart = lit([spec.restart for spec in specs])[col("number")]
    step_offset = (
        when(should_restart, 0)
        .otherwise(_sum_preceding(group_keys, "step"))
        .alias("earlier")
    )
    return (
        block_totals_df.withColumn(
            "same_step", _sum_preceding([*group_keys, "step"], "block")
        )
        .join(
            step_totals_df.select(*group_keys, "step", step_offset),
            [*group_keys, "step"],
        )
        .selectExpr(
            key,
            "block",
            *(f"step AS step_{i}" for i in indices),
            *(
                f"CAST(if(number = {i}, earlier + same_step, 0) AS {dtypes[f'value_{i}']}) value_{i}"
                for i in indices
            ),
        )
    )


def _sum_preceding(partition_by: list[str], order_by: str) -> Column:
    window = (
        Window.partitionBy(partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum("subtotal").over(window), lit(0))
