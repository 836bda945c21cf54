"""Jobs that load the exports into a store, or preview such a load.

Line item history comes from the dump of stored lines. The other tables are rebuilt by replaying the
exports as of each of ``run_times``. Replays are forced by default, because early exports are small.
Use ``load_prepared`` for a single load of a prepared table with guards enforced.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spendloom.errors import EmptyBatchError
from spendloom.operators import exposure, guards, ledger, merge, reservations
from spendloom.operators.columns import union_all
from spendloom.plans import loaders
from spendloom.plans.datasets import Datasets
from spendloom.plans.defaults import EXPORT_DAY, PREVIOUS_RUN_TIME, RUN_TIME
from spendloom.plans.loaders import LoadOptions
from spendloom.plans.mappings import match_stored_lines, ingest_dumps
from spendloom.schemas import PREPARED_SCHEMAS
from spendloom.session import materialize, run_concurrently
from spendloom.sources.csv_files import read_prepared
from spendloom.sources.headers import count_unparseable_cells
from spendloom.sources.store import TableStore

log = logging.getLogger(__name__)


class SnapshotLoad(NamedTuple):
    """A snapshot built from the postings exported up to ``seen_by`` and loaded at ``now``."""

    snapshot_date: date
    seen_by: date
    now: datetime


RUN_TIMES = (PREVIOUS_RUN_TIME, RUN_TIME)

# The previous snapshot, an early run of the current one before new exports arrived, and its rerun.
SNAPSHOT_LOADS = (
    SnapshotLoad(PREVIOUS_RUN_TIME.date(), PREVIOUS_RUN_TIME.date(), PREVIOUS_RUN_TIME),
    SnapshotLoad(EXPORT_DAY, PREVIOUS_RUN_TIME.date(), RUN_TIME - timedelta(hours=1)),
    SnapshotLoad(EXPORT_DAY, EXPORT_DAY, RUN_TIME),
)


def load_prepared(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    table: str,
    now: datetime,
    csv_pattern: str | None = None,
    force: bool = False,
    strict: bool = False,
    dry_run: bool = False,
    sound_only: bool = False,
) -> dict:
    """Load one table from the store's prepared copy or prepared CSV files, and return the report.

    Unparseable cells fail the load just as rule violations do. Line items are matched to the
    pre-mapping rules after loading. With ``sound_only``, the batch contains only the rows that
    passed the last quarantine run.
    """
    data = Datasets(spark, data_dir)
    with TableStore(spark, output_dir).transaction(dry_run) as tx:
        data.seed(tx, "po_line_items")
        if csv_pattern:
            batch = materialize(
                read_prepared(spark, csv_pattern, PREPARED_SCHEMAS[table])
            )
            tx.report(
                f"unreadable/{table}",
                count_unparseable_cells(table, batch, strict or not force),
            )
        else:
            batch = tx.read(f"sound/{table}" if sound_only else f"prepared/{table}")
        loaders.load_table(
            tx, table, batch, now, LoadOptions(force, strict), data.rules
        )
        if table == "po_line_items":
            ingest_dumps(tx, data, force)
            match_stored_lines(tx, now)
    return tx.reports[f"load/{table}"]


def load_po_line_items(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = RUN_TIME,
    force: bool = True,
    dry_run: bool = False,
) -> DataFrame:
    """Merge the exported line items into the stored table and return its main columns."""
    data = Datasets(spark, data_dir)
    with TableStore(spark, output_dir).transaction(dry_run) as tx:
        data.seed(tx, "po_line_items")
        loaders.load_line_items(
            tx, materialize(data.line_items), now, LoadOptions(force)
        )
    return tx.read("po_line_items").selectExpr(
        "po_line_id",
        "po_line_item_id",
        *merge.COMPARED_COLUMNS,
        "open_po_value",
        "po_lifecycle_status",
        "asset_code",
        "is_active",
        "created_at",
        "updated_at",
    )


def load_po_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_times: Sequence[datetime] = RUN_TIMES,
    force: bool = True,
    dry_run: bool = False,
    as_of: date = EXPORT_DAY,
) -> DataFrame:
    """Upsert each run's transactions in order, so late-arriving postings restate earlier rows."""
    data = Datasets(spark, data_dir)
    store = TableStore(spark, output_dir)
    run_dates = [now.date() for now in run_times]
    batches = _replay_dataset(
        data, run_dates, as_of, lambda snapshot: snapshot.transactions
    )
    with store.transaction(dry_run) as tx:
        stored_lines = data.over(tx).table("stored_lines")
        for batch, now in zip(batches, run_times, strict=True):
            loaders.load_transactions(tx, batch, stored_lines, now, LoadOptions(force))
    return tx.read("po_transactions")


def load_grir_exposures(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loads: Sequence[SnapshotLoad] = SNAPSHOT_LOADS,
    force: bool = True,
    dry_run: bool = False,
    as_of: date = EXPORT_DAY,
) -> DataFrame:
    """Build the history of exposure snapshots. Empty snapshots are skipped with a warning."""
    data = Datasets(spark, data_dir)
    cutoff_dates = sorted({load.seen_by for load in loads})
    exposure_dfs = _replay_dataset(
        data, cutoff_dates, as_of, lambda snapshot: snapshot.exposures
    )
    exposures_by_cutoff = dict(zip(cutoff_dates, exposure_dfs, strict=True))
    with TableStore(spark, output_dir).transaction(dry_run) as tx:
        stored_lines = data.over(tx).table("stored_lines")
        for load in loads:
            batch = exposure.age_exposures(
                exposures_by_cutoff[load.seen_by], load.snapshot_date, data.rules
            )
            try:
                loaders.load_exposures(
                    tx, batch, stored_lines, load.now, LoadOptions(force), data.rules
                )
            except EmptyBatchError as exc:
                log.warning("snapshot of %s refused: %s", load.snapshot_date, exc)
    return tx.read("grir_exposures")


def load_wbs_details(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_times: Sequence[datetime] = RUN_TIMES,
    force: bool = True,
    dry_run: bool = False,
    as_of: date = EXPORT_DAY,
) -> DataFrame:
    """Upsert each run's WBS master data in order, preserving each WBS number's creation time."""
    run_dates = [now.date() for now in run_times]
    batches = _replay_dataset(
        Datasets(spark, data_dir),
        run_dates,
        as_of,
        lambda snapshot: snapshot.wbs_details,
    )
    with TableStore(spark, output_dir).transaction(dry_run) as tx:
        for batch, now in zip(batches, run_times, strict=True):
            loaders.load_wbs_details(tx, batch, now, LoadOptions(force))
    return tx.read("wbs_details")


def load_reservations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    force: bool = True,
    strict: bool = False,
    dry_run: bool = False,
) -> DataFrame:
    """Upsert all reservation workbooks in order, retaining rows missing from later workbooks."""
    data = Datasets(spark, data_dir)
    raw_df = data.table("reservations")
    workbooks_df = materialize(
        reservations.prepare_reservations(reservations.clean(raw_df, data.rules))
    )
    with TableStore(spark, output_dir).transaction(dry_run) as tx:
        loaders.load_reservation_workbooks(
            tx, workbooks_df, raw_df, LoadOptions(force, strict)
        )
    return tx.read("reservations")


def load_dry_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Preview what a line item load would insert, update, reactivate and deactivate."""
    data = Datasets.of(spark, data_dir, output_dir)
    return merge.preview_line_load(data.table("stored_lines"), data.kept_lines)


def load_guard_verdicts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    last_load: date = PREVIOUS_RUN_TIME.date(),
) -> DataFrame:
    """Evaluate every guard against the current exports, without loading anything."""
    data = Datasets.of(spark, data_dir, output_dir)
    stored_lines = data.table("stored_lines")
    batches = {
        "po_line_items": data.kept_lines,
        "po_transactions": ledger.filter_ledger_postings(data.journal),
        "grir_exposures": data.exposures,
        "wbs_details": data.wbs_details,
        "reservations": data.reservations,
    }
    active_terms_df = data.line_terms.join(
        stored_lines.where("is_active"), "po_line_id", "left_semi"
    )
    current_postings_df = ledger.filter_ledger_postings(
        replace(data.journal, terms=active_terms_df)
    )
    previous_postings_df = current_postings_df.where(col("first_seen") <= last_load)
    return union_all(
        [
            *(guards.min_rows(table, batch) for table, batch in batches.items()),
            guards.check_deactivation_rate(stored_lines, data.kept_lines),
            guards.check_row_count_drop(
                "po_transactions", previous_postings_df, current_postings_df
            ),
        ]
    )


def orphan_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the lines whose transactions a load would skip because no active stored line matches."""
    data = Datasets.of(spark, data_dir, output_dir)
    return merge.summarize_orphan_facts(
        data.ledger, data.table("stored_lines"), "cost_impact_amount"
    )


def line_value_diff(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return a field-level diff between the stored lines and the newly cleaned lines."""
    data = Datasets.of(spark, data_dir, output_dir)
    return merge.diff_fields(
        data.table("stored_lines"),
        data.kept_lines,
        "po_line_id",
        merge.COMPARED_COLUMNS,
    )


def _replay_dataset(
    data: Datasets,
    days: Sequence[date],
    as_of: date,
    dataset: Callable[[Datasets], DataFrame],
) -> list[DataFrame]:
    """Materialize a point-in-time snapshot of a dataset for each of ``days``, concurrently.

    The exports were taken on ``as_of``, so from that date on all rows are included, regardless of
    ``first_seen``.
    """

    def build_snapshot(day: date) -> DataFrame:
        cutoff_date = day if day < as_of else None
        return materialize(
            dataset(Datasets(data.spark, data.data_dir, seen_by=cutoff_date))
        )

    return run_concurrently(data.spark, *(partial(build_snapshot, day) for day in days))
