"""Validated upserts of the five prepared tables into a store.

Every loader validates its batch, evaluates its guards, merges, and reports under ``load/<table>``.
Loaders run in a transaction, so a failure at any point leaves the stored table unchanged. A batch
is read several times; pass one that is materialized or cheap to compute.

Tables are bucketed by key, so subsequent loads shuffle only the incoming batch. Transactions are
also partitioned by posting month.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType

from spendloom.errors import EmptyBatchError, LoadStopped, DataValidationError
from spendloom.functions.codes import codes_from_text
from spendloom.operators import checks, exposure, guards, merge, reservations
from spendloom.operators.checks import (
    ValidationRule,
    UniqueKeyRule,
    any_null_or_empty_sql,
    any_null_sql,
    is_not_in,
)
from spendloom.operators.columns import records, require_columns, union_all
from spendloom.operators.skew import get_skew_splits
from spendloom.rules import DEFAULT_RULES, BusinessRules
from spendloom.schemas import POSTING_TYPES, PREPARED_SCHEMAS, STORED_KEYS, WBS_SOURCES
from spendloom.session import run_concurrently
from spendloom.sources.arrangement import TableLayout, bucket_count
from spendloom.sources.store import Transaction

log = logging.getLogger(__name__)

RETIRED_TRANSACTIONS = "retired_transactions"

_UNIQUE_KEY_RULE = "key_unique"
_MONTH_PARTITION_COLUMNS = {"po_transactions": "posting_date"}


@dataclass(frozen=True)
class LoadOptions:
    """``force`` overrides failed guards and rules; ``strict`` enforces the rules even when forced.

    Missing or duplicate keys always fail, as they would corrupt the stored table. Transactions are
    only inserted and updated, unless ``retire`` is set to archive those missing from the batch.
    """

    force: bool = False
    strict: bool = False
    retire: bool = False


DEFAULT_LOAD_OPTIONS = LoadOptions()


def load_table(
    tx: Transaction,
    table: str,
    batch: DataFrame,
    now: datetime,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
    business: BusinessRules = DEFAULT_RULES,
) -> None:
    """Load a prepared table by name. Fact rows are joined to the line items visible in ``tx``."""
    match table:
        case "po_line_items":
            load_line_items(tx, batch, now, options)
        case "po_transactions":
            load_transactions(tx, batch, tx.read("po_line_items"), now, options)
        case "grir_exposures":
            load_exposures(tx, batch, tx.read("po_line_items"), now, options, business)
        case "wbs_details":
            load_wbs_details(tx, batch, now, options)
        case "reservations":
            load_reservations(tx, batch, now, options)
        case _:
            raise ValueError(
                f"table must be one of {', '.join(PREPARED_SCHEMAS)}, not {table!r}"
            )


def load_line_items(
    tx: Transaction,
    batch: DataFrame,
    now: datetime,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
) -> None:
    """Upsert a full export of line items and soft-delete the stored lines missing from it."""
    table = "po_line_items"
    require_columns(table, batch.columns, PREPARED_SCHEMAS[table].names)
    guard_dfs = [
        guards.min_rows(table, batch),
        guards.check_deactivation_rate(tx.read(table), batch),
    ]
    report = validate_batch(table, batch, guard_dfs, options)

    merged_df = _merge_into(
        tx, table, batch, _get_batch_size(report), partial(merge.merge_lines, now=now)
    )
    counts_df = merged_df.selectExpr(
        "count_if(is_active) AS active", "count_if(NOT is_active) AS inactive"
    )
    tx.report(f"load/{table}", report | counts_df.first().asDict())


def load_transactions(
    tx: Transaction,
    batch: DataFrame,
    stored_lines: DataFrame,
    now: datetime,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
) -> None:
    """Upsert on the transaction ID, so that a restated row replaces the stored version."""
    table = "po_transactions"
    require_columns(table, batch.columns, PREPARED_SCHEMAS[table].names)
    orphan_counts = set_aside_orphans(
        tx, table, batch, stored_lines, "cost_impact_amount"
    )
    row_drop_df = guards.check_row_count_drop(
        table, tx.read(table), batch, orphan_counts["orphan_rows"]
    )
    report = validate_batch(
        table, batch, [guards.min_rows(table, batch), row_drop_df], options
    )
    if options.retire:
        retire_transactions(tx, batch, stored_lines, now, options)

    resolved_df = merge.resolve_stored_line_ids(batch, stored_lines, many_per_line=True)
    incoming_df = merge.with_audit_timestamps(
        merge.fill_nulls_with_zero(resolved_df, *merge.TRANSACTION_MEASURES), now
    )
    _merge_into(tx, table, incoming_df, _get_batch_size(report))
    tx.report(f"load/{table}", report | orphan_counts)


def retire_transactions(
    tx: Transaction,
    batch: DataFrame,
    stored_lines: DataFrame,
    now: datetime,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
) -> None:
    """Move active lines' transactions missing from a full batch to ``RETIRED_TRANSACTIONS``.

    The ID includes the posting date, so a redated posting gets a new ID and an upsert alone would
    count it in both months. Retiring more than 5% of the table requires ``force``.
    """
    table = "po_transactions"
    stored_df = tx.read(table)
    key = STORED_KEYS[table]
    missing_df = merge.find_facts_missing_from_batch(
        stored_df, batch, key, stored_lines
    )
    retired_df = tx.append(
        RETIRED_TRANSACTIONS, missing_df.withColumn("retired_at", lit(now))
    )
    (guard_result,) = records(
        guards.check_retirement_rate(table, stored_df, retired_df)
    )
    enforce_guards([guard_result], options)
    if guard_result["observed"]:
        tx.amend(table, stored_df.limit(0), key, removed=retired_df)
    tx.report(RETIRED_TRANSACTIONS, guard_result)


def load_exposures(
    tx: Transaction,
    batch: DataFrame,
    stored_lines: DataFrame,
    now: datetime,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
    business: BusinessRules = DEFAULT_RULES,
) -> None:
    """Upsert on line and snapshot date, rewriting only the snapshot partitions in the batch."""
    table = "grir_exposures"
    require_columns(table, batch.columns, PREPARED_SCHEMAS[table].names)
    snapshot_dates = [
        row.snapshot_date for row in batch.select("snapshot_date").distinct().collect()
    ]
    if not snapshot_dates:
        raise EmptyBatchError(f"the batch of {table} is empty")
    report = validate_batch(table, batch, [], options, business)

    resolved_df = merge.resolve_stored_line_ids(batch, stored_lines)
    incoming_df = merge.with_audit_timestamps(
        merge.fill_nulls_with_zero(resolved_df, "grir_value"), now
    )

    def load_snapshot(snapshot_date: date) -> None:
        snapshot_df = incoming_df.where(col("snapshot_date") == snapshot_date)
        merged_df = merge.upsert(
            tx.read(table, str(snapshot_date)), snapshot_df, STORED_KEYS[table]
        )
        tx.write(table, merged_df, str(snapshot_date))

    orphan_counts, *_ = run_concurrently(
        tx.spark,
        partial(set_aside_orphans, tx, table, batch, stored_lines, "grir_value"),
        *(partial(load_snapshot, snapshot_date) for snapshot_date in snapshot_dates),
    )
    totals = records(exposure.sum_by_age_bucket(tx.read(table)))
    tx.report(f"load/{table}", report | orphan_counts | {"stored_totals": totals})


def load_wbs_details(
    tx: Transaction,
    batch: DataFrame,
    now: datetime,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
) -> None:
    """Upsert on the WBS number. Code lists may be arrays, JSON strings or ``{A,B}`` strings."""
    table = "wbs_details"
    require_columns(table, batch.columns, PREPARED_SCHEMAS[table].names)
    if isinstance(batch.schema["sub_business_lines"].dataType, StringType):
        batch = batch.withColumn(
            "sub_business_lines", codes_from_text("sub_business_lines")
        )
    report = validate_batch(table, batch, [guards.min_rows(table, batch)], options)

    _merge_into(
        tx, table, merge.with_audit_timestamps(batch, now), _get_batch_size(report)
    )
    tx.report(f"load/{table}", report)


def load_reservations(
    tx: Transaction,
    batch: DataFrame,
    now: datetime,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
) -> None:
    """Upsert one prepared workbook on the reservation line ID, as of ``now``."""
    workbook_df = batch.withColumns(
        {"file_modified_at": lit(now), "file_name": lit("")}
    )
    load_reservation_workbooks(tx, workbook_df, workbook_df, options)


def load_reservation_workbooks(
    tx: Transaction,
    workbooks_df: DataFrame,
    raw: DataFrame,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
) -> None:
    """Upsert any number of prepared workbooks, oldest first, each as of its modification time.

    The workbooks are collapsed into one batch, so the stored table is rewritten only once. Rows
    without a valid key are written to ``set_aside/reservations`` with a rejection reason. The
    workbook list comes from ``raw``, so the row count guard also checks those with no usable rows.
    """
    table, key = "reservations", "reservation_line_id"
    require_columns(
        table,
        workbooks_df.columns,
        [*PREPARED_SCHEMAS[table].names, *reservations.WORKBOOK_COLUMNS],
    )
    validated_df = reservations.with_rejection_reason(
        workbooks_df, reservations.WORKBOOK_COLUMNS
    )
    rejected_df = validated_df.where("rejection IS NOT NULL")
    source_files_df = raw.select(reservations.WORKBOOK_COLUMNS).distinct()
    guard_results, rejection_counts = run_concurrently(
        tx.spark,
        partial(
            records,
            guards.check_min_rows_per_batch(table, workbooks_df, source_files_df),
        ),
        lambda: dict(rejected_df.groupBy("rejection").count().collect()),
    )
    if rejection_counts and options.strict:
        raise DataValidationError(
            f"{table} has rows that cannot be loaded: {rejection_counts}"
        )
    enforce_guards(guard_results, options)

    valid_df = validated_df.where("rejection IS NULL").drop("rejection")
    batch = merge.collapse_batches(
        merge.with_audit_timestamps(valid_df, col("file_modified_at")),
        key,
        reservations.WORKBOOK_COLUMNS,
    )
    run_concurrently(
        tx.spark,
        partial(tx.write, f"set_aside/{table}", rejected_df),
        partial(_merge_into, tx, table, batch, guard_results[0]["observed"]),
    )
    tx.report(f"load/{table}", {"guards": guard_results, "set_aside": rejection_counts})


def enforce_guards(guard_results: list[dict], options: LoadOptions) -> None:
    """Raise on the first failed guard, or only log warnings if the load is forced."""
    for result in guard_results:
        if result["passed"]:
            continue
        message_template = (
            "{table_name} fails the {guard} guard: {observed} against {baseline}"
        )
        if not options.force:
            raise LoadStopped(message_template.format(**result))
        log.warning("%s; the load is forced", message_template.format(**result))


def validate_batch(
    table: str,
    batch: DataFrame,
    guard_dfs: list[DataFrame],
    options: LoadOptions,
    business: BusinessRules = DEFAULT_RULES,
) -> dict:
    """Enforce the table's validation rules and the given guards, and return the results of both."""
    key, rules = _get_table_constraints(business)[table]
    rule_results, guard_results = run_concurrently(
        batch.sparkSession,
        partial(
            records,
            checks.evaluate_rules(batch, rules, UniqueKeyRule(_UNIQUE_KEY_RULE, key)),
        ),
        lambda: records(union_all(guard_dfs)) if guard_dfs else [],
    )
    checks.enforce_rules(
        table,
        [row for row in rule_results if row["rule_name"] == _UNIQUE_KEY_RULE],
        strict=True,
    )
    checks.enforce_rules(
        table, rule_results, strict=options.strict or not options.force
    )
    enforce_guards(guard_results, options)
    return {"rules": rule_results, "guards": guard_results}


def _merge_into(
    tx: Transaction,
    table: str,
    batch: DataFrame,
    size: int,
    combine: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Merge about ``size`` rows into the bucketed table, using ``combine`` or a plain upsert."""
    key = STORED_KEYS[table]
    required_buckets = bucket_count(tx.spark, size, table in _MONTH_PARTITION_COLUMNS)
    existing_layouts = filter(None, map(tx.arrangement, (table, f"prepared/{table}")))
    num_buckets = max(
        [required_buckets, *(existing.buckets for existing in existing_layouts)]
    )
    layout = TableLayout(key, num_buckets, _MONTH_PARTITION_COLUMNS.get(table))
    bucketed_dfs = layout.dealt(tx.read(table)), layout.dealt(batch)
    merged_df = combine(*bucketed_dfs) if combine else merge.upsert(*bucketed_dfs, key)
    return tx.write(table, merged_df, arrangement=layout)


def _get_batch_size(validation_report: dict) -> int:
    return validation_report["rules"][0]["checked_rows"]


def _get_table_constraints(
    business: BusinessRules,
) -> dict[str, tuple[tuple[str, ...], list[ValidationRule]]]:
    """Return each table's key and validation rules. Reservations are validated separately."""
    return {
        "po_line_items": (
            ("po_line_id",),
            [
                ValidationRule(
                    "keys_filled", any_null_or_empty_sql("po_line_id", "po_number")
                )
            ],
        ),
        "po_transactions": (
            ("transaction_id",),
            [
                ValidationRule(
                    "keys_filled", any_null_or_empty_sql("transaction_id", "po_line_id")
                ),
                ValidationRule(
                    "type_valid", is_not_in("transaction_type", POSTING_TYPES)
                ),
            ],
        ),
        "grir_exposures": (
            ("po_line_id", "snapshot_date"),
            [
                ValidationRule(
                    "required_filled",
                    f"{any_null_or_empty_sql('po_line_id')} OR {any_null_sql('grir_qty')}",
                ),
                ValidationRule(
                    "bucket_valid", is_not_in("time_bucket", business.bucket_labels)
                ),
            ],
        ),
        "wbs_details": (
            ("wbs_number",),
            [
                ValidationRule("number_filled", any_null_or_empty_sql("wbs_number")),
                ValidationRule("source_valid", is_not_in("wbs_source", WBS_SOURCES)),
            ],
        ),
    }


def set_aside_orphans(
    tx: Transaction, table: str, batch: DataFrame, stored_lines: DataFrame, amount: str
) -> dict:
    """Write a per-line summary of skipped orphan rows, and return the line and row counts."""
    orphans_df = union_all(
        merge.summarize_orphan_facts(split_df, stored_lines, amount)
        for split_df in get_skew_splits(batch)
    )
    written_df = tx.write(f"set_aside/{table}", orphans_df)
    count_exprs = (
        "count(*) AS orphan_lines",
        "coalesce(sum(skipped_rows), 0) AS orphan_rows",
    )
    return written_df.selectExpr(*count_exprs).first().asDict()
