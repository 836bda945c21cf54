"""Incrementally update the cost ledger and monthly balances from batches of postings.

The posting history is append-only. Each batch recomputes the ledger and balances of its lines,
starting from the earliest affected month of each line. When a new order line export changes a
line's terms, that line is recomputed from its first month.

The source system can also delete or correct a posting. Reconciliation against a full extract
records such a posting as withdrawn and recomputes its line in the same way as for a new posting.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, count, expr, lit
from pyspark.sql.types import StructType

from spendloom.errors import LoadStopped
from spendloom.functions.identifiers import MISSING_DATE_PLACEHOLDER
from spendloom.operators import balances, ledger
from spendloom.operators.columns import empty_table, union_all
from spendloom.operators.postings import Journal
from spendloom.operators.skew import HotKeys, repartition_by_row_count
from spendloom.plans.datasets import Datasets
from spendloom.plans.defaults import LAST_WEEK, PREVIOUS_RUN_TIME
from spendloom.schemas import ADJUSTMENTS_SCHEMA, BALANCES_SCHEMA, REVALUATIONS_SCHEMA
from spendloom.session import (
    materialize,
    materialize_densely,
    run_concurrently,
    scratch_scope,
)
from spendloom.sources.store import Snapshot, TableStore, Transaction


@dataclass(frozen=True)
class LedgerSpec:
    """A stored ledger's table name (``ledger``), projection (``shape``) and primary ``key``."""

    ledger: str
    shape: Callable[[DataFrame], DataFrame]
    key: tuple[str, ...]

    @property
    def postings(self) -> str:
        return f"{self.ledger}_postings"

    @property
    def balances(self) -> str:
        return f"{self.ledger}_balances"

    @property
    def revaluations(self) -> str:
        return f"{self.ledger}_revaluations"

    @property
    def withdrawals(self) -> str:
        return f"{self.ledger}_withdrawals"

    @property
    def adjustments(self) -> str:
        return f"{self.ledger}_adjustments"

    def history(self, snapshot: Snapshot) -> DataFrame:
        """Return the posting history, excluding withdrawn postings."""
        all_postings = snapshot.read(self.postings)
        if not snapshot.has(self.withdrawals):
            return all_postings
        return balances.get_active_postings(
            all_postings, snapshot.read(self.withdrawals)
        )


COST_LEDGER_SPEC = LedgerSpec(
    "cost_ledger", lambda df: df.select(*ledger.LEDGER_COLUMNS), balances.POSTING_KEY
)
_WATERMARK_KEY = "posted_up_to"
_MAX_BROADCAST_LINES = 100_000


def monthly_ledger_balances(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_days: Sequence[date] = (PREVIOUS_RUN_TIME.date(), LAST_WEEK),
) -> DataFrame:
    """Load new postings into the stored ledger and return each line's monthly balances.

    Postings are batched by ``first_seen``, using the ascending ``batch_days`` as inclusive cutoffs,
    with a final batch for the remainder. Each batch commits its cutoff as the watermark, so a rerun
    or later run only processes postings first seen after it. Lines whose terms have changed since
    the previous run are revalued first.
    """
    data = Datasets(spark, data_dir)
    store = TableStore(spark, output_dir)
    with scratch_scope():
        terms = get_effective_terms(store, data.line_terms)
        revalue_ledger(store, terms)
        _post_pending_batches(store, data.postings, terms, [*batch_days, date.max])
    return store.read(COST_LEDGER_SPEC.balances).drop("pricing")


def price_change_restatement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    last_load: date = PREVIOUS_RUN_TIME.date(),
) -> DataFrame:
    """Report how order line changes restated previously booked cost, by line and month.

    Revalues the stored ledger against the exported lines and returns all revaluations to date. If
    the store has no ledger, one is first bootstrapped from the postings first seen on or before
    ``last_load``, using the quantities and values of the active stored lines.
    """
    data = Datasets(spark, data_dir)
    store = TableStore(spark, output_dir)
    with scratch_scope():
        terms = materialize(data.line_terms)
        if not store.current().has(COST_LEDGER_SPEC.postings):
            stored_terms = _get_stored_line_terms(terms, data.table("stored_lines"))
            _post_pending_batches(store, data.postings, stored_terms, [last_load])
        revalue_ledger(store, terms)
    return _table(store.current(), COST_LEDGER_SPEC.revaluations, REVALUATIONS_SCHEMA)


def reconcile(data: Datasets, store: TableStore, force: bool = False) -> DataFrame:
    """Reconcile the stored ledger with the full extracts and return all adjustments to date.

    A single batch withdraws deleted or changed postings and adds new, corrected and reinstated
    ones. Only the affected lines are restated, each from its earliest affected month, and nothing
    is committed if the ledger already matches. Unless ``force`` is set, extracts that would
    withdraw over half of the postings are rejected as truncated, leaving the store unchanged.
    """
    with scratch_scope():
        terms = get_effective_terms(store, data.line_terms)
        snapshot = store.current()
        batch_id = _get_next_batch_id(snapshot, COST_LEDGER_SPEC)
        incoming = balances.to_posting_history(data.postings, batch_id)
        booked = (
            COST_LEDGER_SPEC.history(snapshot) if batch_id > 1 else incoming.limit(0)
        )
        diff = materialize(
            balances.diff_postings(booked, incoming, data.postings.count())
        )
        withdrawn = materialize(balances.get_postings_to_withdraw(diff, terms))
        added = diff.where("new IS NOT NULL").select("new.*")
        n_booked, n_withdrawn, n_added = run_concurrently(
            data.spark, booked.count, withdrawn.count, added.count
        )
        if 2 * n_withdrawn > n_booked and not force:
            raise LoadStopped(
                f"the extracts would withdraw {n_withdrawn} of {n_booked} booked postings"
            )
        revalue_ledger(store, terms)
        if n_withdrawn or n_added:
            with store.transaction() as tx:
                write_counts = _apply_adjustments(tx, batch_id, withdrawn, added, terms)
                batch_stats = {
                    "batch": batch_id,
                    "postings": n_added,
                    "withdrawn": n_withdrawn,
                }
                tx.report(COST_LEDGER_SPEC.ledger, batch_stats | write_counts)
                watermark = str(_get_latest_arrival_date(data.postings))
                tx.report(
                    _WATERMARK_KEY,
                    max(watermark, tx.reports.get(_WATERMARK_KEY, watermark)),
                )
    return _table(store.current(), COST_LEDGER_SPEC.adjustments, ADJUSTMENTS_SCHEMA)


def get_effective_terms(
    store: TableStore, terms: DataFrame, spec: LedgerSpec = COST_LEDGER_SPEC
) -> DataFrame:
    """Return the exported terms plus the last known terms of booked lines missing from the export.

    This keeps a missing line's ledger complete, so it needs no backfill if the line reappears.
    """
    stored_balances = _table(store.current(), spec.balances, BALANCES_SCHEMA)
    return materialize(balances.with_departed_lines(terms, stored_balances))


def post_batch(
    tx: Transaction,
    batch: DataFrame,
    terms: DataFrame,
    spec: LedgerSpec = COST_LEDGER_SPEC,
) -> None:
    """Apply typed postings to the ledger using the given line terms, and report the row counts."""
    batch_id = _get_next_batch_id(tx, spec)
    # Sort by month so that later batches can skip the row groups of unaffected months.
    history = balances.to_posting_history(batch, batch_id).sortWithinPartitions(
        "posting_month"
    )
    new_postings = tx.append(spec.postings, history)
    write_counts, _ = _restate_lines(tx, new_postings, terms, spec)
    tx.report(
        spec.ledger,
        {"batch": batch_id, "postings": new_postings.count(), **write_counts},
    )


def revalue_ledger(
    store: TableStore, terms: DataFrame, spec: LedgerSpec = COST_LEDGER_SPEC
) -> None:
    """Restate the lines that are outdated under ``terms`` and log the resulting cost changes.

    Nothing is committed if no line is outdated. Lines missing from ``terms`` keep their ledger rows
    and balances, just as a load keeps the transactions of a deactivated line.
    """
    snapshot = store.current()
    if not snapshot.has(spec.postings):
        return
    with scratch_scope():
        old_balances = snapshot.read(spec.balances)
        history = snapshot.read(spec.postings)
        outdated_lines = materialize(
            balances.outdated(history, terms, old_balances, history.count())
        )
        if not (
            reason_counts := dict(outdated_lines.groupBy("reason").count().collect())
        ):
            return
        with store.transaction() as tx:
            revaluation_id = (
                tx.reports.get(spec.revaluations, {"number": 0})["number"] + 1
            )
            write_counts, _ = _restate_lines(tx, outdated_lines, terms, spec)
            changes = balances.compute_cost_changes(
                outdated_lines, old_balances, tx.read(spec.balances)
            )
            tx.append(
                spec.revaluations,
                changes.selectExpr(f"{revaluation_id} AS revaluation", "*"),
            )
            tx.report(
                spec.revaluations,
                {"number": revaluation_id, "lines": reason_counts, **write_counts},
            )


def _post_pending_batches(
    store: TableStore, postings: DataFrame, terms: DataFrame, days: Sequence[date]
) -> None:
    """Commit one batch for each ascending cutoff in ``days`` that is past the watermark."""
    first_seen = col("first_seen")
    latest_arrival = _get_latest_arrival_date(postings)
    watermark = store.current().reports.get(_WATERMARK_KEY)
    start = date.fromisoformat(watermark) if watermark else None
    cutoffs = [min(day, latest_arrival) for day in days]
    for prev_end, end in pairwise(
        [start, *(end for end in cutoffs if start is None or end > start)]
    ):
        in_batch = (first_seen <= end) & (first_seen > prev_end if prev_end else True)
        with scratch_scope(), store.transaction() as tx:
            post_batch(tx, postings.where(in_batch), terms)
            tx.report(_WATERMARK_KEY, str(end))


def _get_next_batch_id(snapshot: Snapshot, spec: LedgerSpec) -> int:
    return snapshot.reports.get(spec.ledger, {"batch": 0})["batch"] + 1


def _get_latest_arrival_date(postings: DataFrame) -> date:
    return postings.agg(F.max("first_seen")).first()[0] or MISSING_DATE_PLACEHOLDER


def _apply_adjustments(
    tx: Transaction,
    batch: int,
    withdrawn: DataFrame,
    added: DataFrame,
    terms: DataFrame,
) -> dict[str, int]:
    """Withdraw and add postings, restate their lines, and log the adjustment to each month."""
    old_balances = _table(tx, COST_LEDGER_SPEC.balances, BALANCES_SCHEMA)
    tx.append(
        COST_LEDGER_SPEC.withdrawals,
        withdrawn.withColumn("withdrawn_by_batch", lit(batch)),
    )
    added = tx.append(
        COST_LEDGER_SPEC.postings, added.sortWithinPartitions("posting_month")
    )
    write_counts, new_balances = _restate_lines(
        tx, added.unionByName(withdrawn), terms, COST_LEDGER_SPEC, withdrawn
    )
    changes = balances.adjustments(withdrawn, added, old_balances, new_balances)
    tx.append(
        COST_LEDGER_SPEC.adjustments, changes.selectExpr(f"{batch} AS batch", "*")
    )
    return write_counts


def _restate_lines(
    tx: Transaction,
    affected_df: DataFrame,
    terms: DataFrame,
    spec: LedgerSpec,
    withdrawn: DataFrame | None = None,
) -> tuple[dict[str, int], DataFrame]:
    """Recompute and upsert the ledger and balances for the lines and months in ``affected_df``.

    Returns the written row counts and the balances of the restated months.
    Ledger and balance rows of ``withdrawn`` postings are deleted unless the restatement emits them.
    """
    old_balances = _table(tx, spec.balances, BALANCES_SCHEMA)
    posting_count = tx.read(spec.postings).count()
    lines = materialize(
        balances.reopened(affected_df, terms, old_balances, posting_count)
    )
    stats = lines.agg(F.min("first_month"), bool_or("turned_simple"), count("*"))
    first_month, any_turned_simple, line_count = stats.first()
    is_small_batch = line_count <= _MAX_BROADCAST_LINES

    def prune_history(history: DataFrame) -> DataFrame:
        recent = history.where(col("posting_month") >= first_month)
        if not is_small_batch:
            return recent
        # Use a broadcast semi join so a small batch doesn't shuffle the history of unaffected lines.
        return recent.join(
            broadcast(lines.select("po_line_id")), "po_line_id", "left_semi"
        )

    # Hot keys also show up in the raw history, so sampling it avoids a join to the withdrawals.
    hot_keys = HotKeys.find(prune_history(tx.read(spec.postings)), "po_line_id")
    journal = Journal(prune_history(spec.history(tx)), lines, hot_keys)
    restated = materialize_densely(balances.restated_postings(journal))
    ledger_entries = restated.where("is_entered")
    deletes = [] if withdrawn is None else [withdrawn]
    if any_turned_simple:
        deletes.append(spec.shape(restated.where("turned_simple AND NOT is_entered")))

    def upsert_ledger() -> None:
        delete_keys = (
            union_all(df.select(*spec.key) for df in deletes) if deletes else None
        )
        tx.amend(
            spec.ledger,
            spec.shape(ledger_entries),
            spec.key,
            removed=delete_keys,
            gather=is_small_batch,
        )

    def upsert_balances() -> DataFrame:
        monthly_balances = journal.hot.in_lanes(
            restated, lambda df, _: balances.monthly_balances(df)
        )
        key = ("po_line_id", "posting_month")
        return tx.amend(
            spec.balances,
            monthly_balances,
            key,
            removed=withdrawn,
            gather=is_small_batch,
        )

    _, entry_count, new_balances = run_concurrently(
        tx.spark, upsert_ledger, ledger_entries.count, upsert_balances
    )
    return {
        "ledger_rows": entry_count,
        "balance_rows": new_balances.count(),
    }, new_balances


def _get_stored_line_terms(terms: DataFrame, stored_lines: DataFrame) -> DataFrame:
    """Return the terms of active stored lines at their stored price.

    Duplicate lines are resolved by keeping the smallest ``po_line_item_id``.
    """
    row_count, active_lines = stored_lines.count(), stored_lines.where("is_active")
    active_lines, terms = (
        repartition_by_row_count(df, row_count, "po_line_id")
        for df in (active_lines, terms)
    )
    prices = (
        active_lines.groupBy("po_line_id")
        .agg(
            expr("min_by(struct(ordered_qty, po_value_usd), po_line_item_id) AS price")
        )
        .select("po_line_id", "price.*")
    )
    return terms.drop("ordered_qty", "po_value_usd").join(prices, "po_line_id")


def _table(snapshot: Snapshot, name: str, schema: StructType) -> DataFrame:
    return (
        snapshot.read(name)
        if snapshot.has(name)
        else empty_table(snapshot.spark, schema)
    )
