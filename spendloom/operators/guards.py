"""Data quality checks that act as circuit breakers against loading a truncated or corrupt export.

Each check returns one row: ``table_name``, ``guard``, ``observed``, ``baseline`` and ``passed``.
"""

from pyspark.sql import DataFrame

# Minimum row count expected in a valid export of each table.
MIN_ROWS = {
    "po_line_items": 1_000,
    "po_transactions": 1_000,
    "grir_exposures": 1,
    "wbs_details": 100,
    "reservations": 100,
}
MAX_DEACTIVATED_PERCENT = 5
MAX_DELETED_PERCENT = 5
MIN_RETAINED_PERCENT = 50


def min_rows(table_name: str, batch_df: DataFrame) -> DataFrame:
    """Check that the batch meets the minimum row count for ``table_name``."""
    counts_df = batch_df.selectExpr(
        "count(*) AS observed", f"{MIN_ROWS[table_name]}L AS baseline"
    )
    return _build_guard_result(
        counts_df, table_name, "min_rows", "observed >= baseline"
    )


def check_min_rows_per_batch(
    table_name: str, df: DataFrame, batch_keys_df: DataFrame
) -> DataFrame:
    """Check that every batch in ``batch_keys_df`` meets the minimum row count; empty ones count as 0."""
    batch_sizes_df = df.groupBy(batch_keys_df.columns).count()
    counts_df = batch_keys_df.join(
        batch_sizes_df, batch_keys_df.columns, "left"
    ).selectExpr(
        "coalesce(min(coalesce(count, 0)), 0) AS observed",
        f"{MIN_ROWS[table_name]}L AS baseline",
    )
    return _build_guard_result(
        counts_df, table_name, "min_rows", "observed >= baseline"
    )


def check_deactivation_rate(
    stored_lines_df: DataFrame,
    batch_df: DataFrame,
    max_percent: int = MAX_DEACTIVATED_PERCENT,
) -> DataFrame:
    """Check that at most ``max_percent`` of the active lines are missing from the batch."""
    batch_keys_df = batch_df.selectExpr("po_line_id", "true AS in_batch")
    counts_df = (
        stored_lines_df.where("is_active")
        .join(batch_keys_df, "po_line_id", "left")
        .selectExpr("count_if(in_batch IS NULL) AS observed", "count(*) AS baseline")
    )
    pass_condition = f"100 * observed <= {max_percent} * baseline"
    return _build_guard_result(
        counts_df, "po_line_items", "deactivation", pass_condition
    )


def check_deletion_rate(
    table_name: str, delivered_df: DataFrame, max_percent: int = MAX_DELETED_PERCENT
) -> DataFrame:
    """Check that at most ``max_percent`` of the previously delivered rows are now missing."""
    counts_df = delivered_df.selectExpr(
        "count_if(is_missing) AS observed", "count(*) AS baseline"
    )
    return _build_guard_result(
        counts_df, table_name, "deletion", f"100 * observed <= {max_percent} * baseline"
    )


def check_retirement_rate(
    table_name: str,
    stored_df: DataFrame,
    retired_df: DataFrame,
    max_percent: int = MAX_DELETED_PERCENT,
) -> DataFrame:
    """Check that at most ``max_percent`` of the stored rows would be retired."""
    flagged_df = retired_df.selectExpr("true AS is_retired").union(
        stored_df.selectExpr("false")
    )
    counts_df = flagged_df.selectExpr(
        "count_if(is_retired) observed", "count_if(NOT is_retired) baseline"
    )
    return _build_guard_result(
        counts_df,
        table_name,
        "retirement",
        f"100 * observed <= {max_percent} * baseline",
    )


def check_row_count_drop(
    table_name: str,
    stored_df: DataFrame,
    batch_df: DataFrame,
    skipped_count: int = 0,
    min_percent: int = MIN_RETAINED_PERCENT,
) -> DataFrame:
    """Check that the batch, excluding skipped rows, is at least ``min_percent`` of the stored count."""
    flagged_df = stored_df.selectExpr("false AS in_batch").union(
        batch_df.selectExpr("true AS in_batch")
    )
    counts_df = flagged_df.selectExpr(
        f"count_if(in_batch) - {skipped_count} AS observed",
        "count_if(NOT in_batch) AS baseline",
    )
    return _build_guard_result(
        counts_df, table_name, "shrink", f"100 * observed >= {min_percent} * baseline"
    )


def _build_guard_result(
    counts_df: DataFrame, table_name: str, guard_name: str, pass_condition: str
) -> DataFrame:
    return counts_df.selectExpr(
        f"'{table_name}' AS table_name",
        f"'{guard_name}' AS guard",
        "observed",
        "baseline",
        f"{pass_condition} AS passed",
    )
