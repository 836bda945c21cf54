"""Quarantine rows that violate a data contract so they can be fixed while valid rows load."""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit

from spendloom.operators import cases, checks, ledger, wbs
from spendloom.operators.checks import DataContract
from spendloom.operators.columns import empty_table, records, union_all
from spendloom.plans.datasets import Datasets
from spendloom.plans.defaults import EXPORT_DAY, PREVIOUS_RUN_TIME
from spendloom.schemas import CASES_SCHEMA, PREPARED_SCHEMAS
from spendloom.session import materialize, run_concurrently, scratch_scope
from spendloom.sources.store import Snapshot, TableStore, Transaction

CASE_LOG, _OPEN = "quarantine_cases", "open"

# The other datasets are keyed by row position in the file, which is not stable across exports.
_CASE_TRACKED_TABLES = (
    "po_line_items",
    "po_transactions",
    "grir_exposures",
    "wbs_details",
)


class _ValidationTarget(NamedTuple):
    """A dataset to validate, its contract, its key columns and the table it is reported under."""

    rows: DataFrame
    contract: DataContract
    key: list[str]
    table: str


def quarantine_failing_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    snapshot_date: date = EXPORT_DAY,
) -> DataFrame:
    """Validate the five prepared tables and return each failing row with the rules it violates.

    Failing rows are written with all columns to ``quarantine/<dataset>``, and prepared rows with
    no error-level violation to ``sound/<table>``. The ``check/<table>`` reports are aggregated from
    the quarantined rows, so the two are always consistent. A single commit overwrites the previous
    run's output and updates ``quarantine_cases``.
    """
    return _validate_and_quarantine(
        Datasets(spark, data_dir, snapshot_date), TableStore(spark, output_dir)
    )


def quarantine_cases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    snapshot_date: date = EXPORT_DAY,
    earlier_runs: Sequence[date] = (PREVIOUS_RUN_TIME.date(),),
) -> DataFrame:
    """Validate the prepared tables and return open and close dates per row and violated rule.

    A case closes on the first run that no longer detects the violation; a recurrence opens a new
    case. A store with no case log is first backfilled from the rows first seen by each date in
    ``earlier_runs``. Backfill runs also age exposures as of the snapshot date, so only data changes
    open or close a case.
    """
    store = TableStore(spark, output_dir)
    if not store.current().has(CASE_LOG):
        for run_date in sorted(
            run_date for run_date in earlier_runs if run_date < snapshot_date
        ):
            _validate_and_quarantine(
                Datasets(spark, data_dir, snapshot_date, seen_by=run_date), store
            )
    _validate_and_quarantine(Datasets(spark, data_dir, snapshot_date), store)
    return cases.with_days_open(
        store.read(CASE_LOG), _get_last_run_date(store.current())
    )


def _validate_and_quarantine(data: Datasets, store: TableStore) -> DataFrame:
    with scratch_scope(), store.transaction() as tx:
        spark = data.spark
        targets = _build_validation_targets(data)
        tasks = (
            partial(_quarantine_dataset, tx, name, target)
            for name, target in targets.items()
        )
        reports = list(
            zip(targets.values(), run_concurrently(spark, *tasks), strict=True)
        )
        for table in PREPARED_SCHEMAS:
            table_reports = (
                report for target, report in reports if target.table == table
            )
            tx.report(
                f"check/{table}",
                [result for report in table_reports for result in report],
            )
        _update_cases(tx, data.seen_by or data.snapshot_date)
    return _read_quarantined_rows(tx, targets)


def _update_cases(tx: Transaction, day: date) -> None:
    """Overwrite open cases and append closed ones. No-op if ``day`` precedes the last run date."""
    if day < _get_last_run_date(tx):
        return
    prior_open_df = (
        tx.read(CASE_LOG, _OPEN)
        if tx.has(CASE_LOG)
        else empty_table(tx.spark, CASES_SCHEMA)
    )
    updated_df = materialize(
        cases.update_cases(
            prior_open_df, _read_quarantined_rows(tx, _CASE_TRACKED_TABLES), day
        )
    )
    open_df = tx.write(CASE_LOG, updated_df.where("closed_on IS NULL"), _OPEN)
    closed_df = tx.append(CASE_LOG, updated_df.where("closed_on IS NOT NULL"))
    tx.report(
        CASE_LOG,
        {"day": str(day), "open": open_df.count(), "closed": closed_df.count()},
    )


def _get_last_run_date(snapshot: Snapshot) -> date:
    report = snapshot.reports.get(CASE_LOG)
    return date.fromisoformat(report["day"]) if report else date.min


def _read_quarantined_rows(
    snapshot: Snapshot, dataset_names: Iterable[str]
) -> DataFrame:
    output_cols = ("row_key", "broken_rules", "severity")
    return union_all(
        snapshot.read(f"quarantine/{name}").select(
            lit(name).alias("dataset"), *output_cols
        )
        for name in dataset_names
    )


def _build_validation_targets(data: Datasets) -> dict[str, _ValidationTarget]:
    """Build the validation targets, materializing each dataset because it is read several times."""
    data = data.using(journal=data.journal, wbs_entries=data.wbs_entries)
    (
        (lines_df, transactions_df),
        exposures_df,
        reports_df,
        entries_df,
        details_df,
        reservations_df,
    ) = run_concurrently(
        data.spark,
        partial(_build_lines_and_transactions, data),
        lambda: materialize(data.exposures),
        lambda: materialize(wbs.filter_known_levels(data.table("wbs_reports"))),
        lambda: materialize(wbs.with_outranked_flag(data.wbs_entries)),
        lambda: materialize(data.wbs_details),
        lambda: materialize(data.reservations),
    )
    exposures_contract = partial(checks.exposures_contract, business=data.rules)
    target_specs = {
        "po_line_items": (lines_df, checks.line_items_contract, "po_line_id"),
        "po_transactions": (
            transactions_df,
            checks.transactions_contract,
            "transaction_id",
        ),
        "grir_exposures": (exposures_df, exposures_contract, "po_line_id"),
        "wbs_reports": (reports_df, checks.wbs_cells_contract, "source_seq"),
        "wbs_entries": (
            entries_df,
            checks.wbs_entries_contract,
            "source_seq",
            "entry_position",
        ),
        "wbs_details": (details_df, checks.wbs_details_contract, "wbs_number"),
        "reservations": (reservations_df, checks.reservations_contract, "source_seq"),
    }
    return {
        name: _ValidationTarget(
            df,
            build_contract(df),
            key_cols,
            name if name in PREPARED_SCHEMAS else "wbs_details",
        )
        for name, (df, build_contract, *key_cols) in target_specs.items()
    }


def _build_lines_and_transactions(data: Datasets) -> tuple[DataFrame, DataFrame]:
    """Build transactions and derive PO line balances from them to avoid recomputing the ledger."""
    transactions_df = materialize(ledger.transactions(data.ledger, "is_closed"))
    totals_df = ledger.cost_totals(transactions_df.where("NOT is_closed"))
    return materialize(
        data.using(cost_totals=totals_df).line_items
    ), transactions_df.drop("is_closed")


def _quarantine_dataset(
    tx: Transaction, dataset: str, subject: _ValidationTarget
) -> list[dict]:
    """Write failing rows, plus valid rows for a prepared table, and return the failure summary."""
    validated_df = checks.with_broken_rules(subject.rows, subject.contract)
    row_key = concat_ws("-", *subject.key).alias("row_key")
    failing_df = validated_df.where("severity IS NOT NULL").select(row_key, "*")
    actions = [
        partial(tx.write, f"quarantine/{dataset}", failing_df),
        subject.rows.count,
    ]
    if dataset in PREPARED_SCHEMAS:
        valid_df = validated_df.where(f"severity IS DISTINCT FROM '{checks.ERROR}'")
        actions.append(
            partial(
                tx.write,
                f"sound/{dataset}",
                valid_df.select(PREPARED_SCHEMAS[dataset].names),
            )
        )
    quarantined_df, row_count, *_ = run_concurrently(tx.spark, *actions)
    return records(
        checks.summarize_failures(quarantined_df, subject.contract, row_count)
    )
