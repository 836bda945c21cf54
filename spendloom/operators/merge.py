"""Upserts as pure functions that take the stored table and a batch and return the updated table."""

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, max_by, struct, when

from spendloom.functions.identifiers import deterministic_uuid
from spendloom.functions.money import total
from spendloom.operators.columns import explode_rows, conform_to_schema
from spendloom.operators.skew import HotKeys, get_skew_split_columns
from spendloom.schemas import STORED_SCHEMAS

# Columns compared to detect whether a reloaded line has changed.
COMPARED_COLUMNS = (
    "po_number",
    "ordered_qty",
    "po_value_usd",
    "wbs_number",
    "po_receipt_status",
)
TRANSACTION_MEASURES = ("quantity", "cost_impact_qty", "cost_impact_amount", "amount")
LOAD_ACTIONS = ("insert", "reactivate", "change", "same", "deactivate", "stay_inactive")


def with_audit_timestamps(batch: DataFrame, now: datetime | Column) -> DataFrame:
    """Set ``created_at`` and ``updated_at`` to the load time on every row of a batch."""
    load_time = lit(now)
    return batch.withColumns({"created_at": load_time, "updated_at": load_time})


def fill_nulls_with_zero(batch: DataFrame, *columns: str) -> DataFrame:
    """Replace nulls with 0 in numeric columns that the stored table requires."""
    return batch.withColumns({name: expr(f"coalesce({name}, 0)") for name in columns})


def upsert(
    stored: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    keep: Collection[str] = ("created_at",),
) -> DataFrame:
    """Insert new keys from ``batch`` and update existing ones. Nulls also overwrite stored values.

    An existing row retains its ``keep`` columns and any columns missing from the batch. No rows
    are deleted. Keys must be unique within the batch.
    """
    return _merge_rows(stored, batch, key, keep, "full").drop("in_batch", "is_new")


def get_changed_rows(
    stored: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    compare_cols: Collection[str],
    keep: Collection[str] = ("created_at",),
) -> DataFrame:
    """Return the merged rows that ``upsert`` would insert or change in any of ``compare_cols``.

    Each row has a ``load_action`` and a sorted ``changed_columns`` array, which is empty for
    inserts. Comparison is null-safe. Batch-only columns are passed through, and ``compare_cols``
    must have the same types as in the stored table.
    """
    changed_col_exprs = (
        f"if(stored.{name} <=> batch.{name}, NULL, '{name}')"
        for name in sorted(compare_cols)
    )

    def pack_into_structs(df: DataFrame, side: str) -> DataFrame:
        # The generated code for a very wide join is too large for the JVM to compile.
        others_struct = struct(
            *(name for name in df.columns if name not in compare_cols)
        )
        values_struct = struct(*sorted(compare_cols))
        return df.select(
            *key,
            values_struct.alias(f"{side}_values"),
            others_struct.alias(f"{side}_others"),
        )

    return (
        pack_into_structs(stored, "stored")
        .join(pack_into_structs(batch, "batch"), list(key), "right")
        .where("NOT stored_values <=> batch_values")
        .selectExpr(
            *key,
            *(
                f"struct({side}_values.*, {side}_others.*) AS {side}"
                for side in ("stored", "batch")
            ),
            "stored_others IS NOT NULL AS is_stored",
            "true AS in_batch",
        )
        .selectExpr(
            *_build_merge_exprs(stored, batch, key, keep),
            *(f"batch.{name}" for name in batch.columns if name not in stored.columns),
            "if(is_stored, 'update', 'insert') AS load_action",
            f"if(is_stored, array_compact(array({', '.join(changed_col_exprs)})), array()) AS changed_columns",
        )
    )


def merge_lines(
    stored: DataFrame, batch: DataFrame, now: datetime, insert: bool = True
) -> DataFrame:
    """Upsert a full export of lines, soft-deleting missing lines and reactivating returning ones.

    With ``insert=False``, only stored lines are updated; a mapping cannot reference any others.
    """
    merged_df = _merge_rows(
        conform_to_schema(stored, STORED_SCHEMAS["po_line_items"]),
        to_stored_lines(batch, now).drop("po_line_item_id"),
        key=["po_line_id"],
        keep=("created_at",),
        how="full" if insert else "left",
    )
    updated_at = when(expr("in_batch OR is_active"), now).otherwise(col("updated_at"))
    updated_df = merged_df.withColumns(
        {"updated_at": updated_at, "is_active": col("in_batch")}
    )
    return with_new_ids(updated_df, "is_new").drop("in_batch", "is_new")


def with_new_ids(lines_df: DataFrame, is_new_sql: str) -> DataFrame:
    """Generate ids only for lines matching ``is_new_sql``, as ids are costly to compute and shuffle."""
    line_id = when(expr(is_new_sql), generate_line_id()).otherwise(
        col("po_line_item_id")
    )
    return lines_df.withColumn("po_line_item_id", line_id)


def to_stored_lines(batch: DataFrame, now: datetime) -> DataFrame:
    """Convert prepared lines to their stored form, treating every line as an insert."""
    filled_df = fill_nulls_with_zero(batch, "ordered_qty", "po_value_usd")
    return with_audit_timestamps(filled_df, now).withColumn(
        "po_line_item_id", generate_line_id()
    )


def generate_line_id() -> Column:
    """Return the deterministic surrogate key assigned to a line on first insert."""
    return deterministic_uuid("po_line_items", "po_line_id")


def collapse_batches(
    batches_df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Collapse successive timestamped batches into a single equivalent batch.

    Each key takes its values from the last batch in ``order_by`` and the earliest ``created_at``.
    """
    value_cols = [
        name for name in batches_df.columns if name not in (key, "created_at")
    ]
    return (
        batches_df.groupBy(key)
        .agg(
            max_by(struct(*value_cols), struct(*order_by)).alias("latest"),
            F.min("created_at").alias("created_at"),
        )
        .select(key, "latest.*", "created_at")
    )


def resolve_stored_line_ids(
    facts_df: DataFrame, stored_lines_df: DataFrame, many_per_line: bool = False
) -> DataFrame:
    """Replace ``po_line_id`` with the active stored line's surrogate key, dropping unmatched facts.

    With ``many_per_line``, facts with hot keys are resolved without being shuffled. The rest are
    joined using the existing bucketing of the stored lines.
    """
    active_lines_df = (
        stored_lines_df.where("is_active")
        .groupBy("po_line_id")
        .agg(expr("min(po_line_item_id) AS po_line_item_id"))
    )
    key = "po_line_id"
    split_cols = get_skew_split_columns(facts_df)
    hot_keys = (
        HotKeys.find(facts_df, key)
        if many_per_line and not split_cols
        else HotKeys(key)
    )
    return hot_keys.in_lanes(
        facts_df, lambda df, strategy: strategy.join(df, active_lines_df)
    ).drop(key, *split_cols)


def find_facts_missing_from_batch(
    stored: DataFrame, batch: DataFrame, key: Sequence[str], stored_lines_df: DataFrame
) -> DataFrame:
    """Return stored facts of active lines that are missing from a full batch, with ``po_line_id``.

    Inactive lines are excluded: their facts drop out of the export along with the line, which does
    not make them invalid.
    """
    missing_df = stored.join(batch, list(key), "left_anti")
    active_lines_df = stored_lines_df.where("is_active").select(
        "po_line_item_id", "po_line_id"
    )
    return HotKeys.find(stored, "po_line_item_id").join(
        missing_df, active_lines_df, key, "inner"
    )


def summarize_orphan_facts(
    facts_df: DataFrame, stored_lines_df: DataFrame, amount_col: str
) -> DataFrame:
    """Return one row per inactive or unknown line, summarizing the facts that a load skips."""
    line_totals_df = facts_df.groupBy("po_line_id").agg(
        count("*").alias("skipped_rows"), total(amount_col).alias("skipped_amount")
    )
    line_status_df = stored_lines_df.groupBy("po_line_id").agg(
        expr("any(is_active) AS is_active")
    )
    return (
        line_totals_df.join(line_status_df, "po_line_id", "left")
        .where("is_active IS NOT TRUE")
        .selectExpr(
            "po_line_id",
            "if(is_active IS NULL, 'unknown', 'inactive') AS reason",
            "skipped_rows",
            "skipped_amount",
        )
    )


def classify_load_actions(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the load ``action`` for each line, with the line's value ``before`` and ``after``."""
    is_unchanged_sql = " AND ".join(
        f"stored.{name} <=> batch.{name}" for name in COMPARED_COLUMNS
    )
    action_sql = f"""
        CASE WHEN in_batch IS NULL THEN if(stored.is_active, 'deactivate', 'stay_inactive')
             WHEN is_stored IS NULL THEN 'insert'
             WHEN NOT stored.is_active THEN 'reactivate'
             WHEN {is_unchanged_sql} THEN 'same'
             ELSE 'change' END"""
    incoming_df = fill_nulls_with_zero(batch, "ordered_qty", "po_value_usd")
    return _join_stored_and_batch(
        stored, incoming_df, ["po_line_id"], "full"
    ).selectExpr(
        f"{action_sql} AS action",
        "stored.po_value_usd AS before",
        "batch.po_value_usd AS after",
    )


def preview_line_load(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Summarize a dry run of a load, with the line count and total values for each load action."""
    summary_rows = [
        (
            action,
            expr(f"count_if(action = '{action}')"),
            total(expr(f"if(action = '{action}', before, NULL)")),
            total(expr(f"if(action = '{action}', after, NULL)")),
        )
        for action in LOAD_ACTIONS
    ]
    output_cols = ("load_action", "line_count", "value_before", "value_in_batch")
    return classify_load_actions(stored, batch).select(
        explode_rows(output_cols, summary_rows)
    )


def diff_fields(
    stored: DataFrame, batch: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return one row per matched key and differing column, with both values cast to string."""
    stack_args = ", ".join(
        f"'{name}', string(stored.{name}), string(batch.{name}), stored.{name} <=> batch.{name}"
        for name in columns
    )
    return (
        _join_stored_and_batch(stored, batch, [key], "inner")
        .where(
            " OR ".join(
                f"stored.{name} IS DISTINCT FROM batch.{name}" for name in columns
            )
        )
        .selectExpr(
            key,
            f"stack({len(columns)}, {stack_args}) AS (column_name, stored_value, new_value, same)",
        )
        .where("NOT same")
        .drop("same")
    )


def _join_stored_and_batch(
    stored: DataFrame, batch: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join on ``key``, adding presence flags to distinguish a missing row from null values."""
    left_df = stored.selectExpr("*", "true AS is_stored").alias("stored")
    right_df = batch.selectExpr("*", "true AS in_batch").alias("batch")
    return left_df.join(right_df, list(key), how)


def _merge_rows(
    stored: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    keep: Collection[str],
    how: str,
) -> DataFrame:
    flag_exprs = "in_batch IS NOT NULL AS in_batch", "is_stored IS NULL AS is_new"
    update_cols = [
        name
        for name in stored.columns
        if name in batch.columns and name not in (*key, *keep)
    ]
    if how != "full" or not update_cols:
        # Reports read few of these columns, and packing them into a struct would prevent pruning.
        merge_exprs = _build_merge_exprs(stored, batch, key, keep)
        return _join_stored_and_batch(stored, batch, key, how).selectExpr(
            *merge_exprs, *flag_exprs
        )

    # Pack into a struct: the generated code for a very wide join is too large for the JVM to compile.
    packed_stored_df, packed_batch_df = (
        df.withColumn("replaced", struct(*update_cols)).drop(*update_cols)
        for df in (stored, batch)
    )
    return (
        _join_stored_and_batch(packed_stored_df, packed_batch_df, key, how)
        .selectExpr(
            *_build_merge_exprs(packed_stored_df, packed_batch_df, key, keep),
            *flag_exprs,
        )
        .select("*", "replaced.*")
        .select(*stored.columns, "in_batch", "is_new")
    )


def _build_merge_exprs(
    stored: DataFrame, batch: DataFrame, key: Sequence[str], keep: Collection[str]
) -> list[str]:
    batch_cols = set(batch.columns)

    def build_column_expr(name: str) -> str:
        if name in key:
            return name
        if name not in batch_cols:
            return f"stored.{name}"
        if name in keep:
            return f"if(is_stored, stored.{name}, batch.{name}) AS {name}"
        return f"if(in_batch, batch.{name}, stored.{name}) AS {name}"

    return [build_column_expr(name) for name in stored.columns]
