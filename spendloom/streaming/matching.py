"""Match streaming order lines against pre-mapping rules that can change over time.

State is kept in three tables: the rules, the mappings and the unmatched lines waiting for a rule.
A state store keyed by requisition would be skewed, since a standing requisition would put a third
of all lines into one task. Tables can use the batch job's salted joins, and any changes that other
jobs make to rules or mappings between micro-batches take effect in the next one.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spendloom.operators import allocation, orders
from spendloom.operators.columns import deduplicate_by_key
from spendloom.plans.mappings import MAPPINGS, RULES, store_matches
from spendloom.rules import DEFAULT_RULES, BusinessRules
from spendloom.session import materialize
from spendloom.sources.store import TableStore, Transaction
from spendloom.streaming.runner import write_stream_to_store

WAITING_LINES_TABLE = "waiting_lines"


class _Matcher:
    """Matches lines to rules using a requisition and stored-ID lookup from the details report."""

    def __init__(
        self, details_df: DataFrame, stored_lines: DataFrame, store: TableStore
    ):
        requisitions_df = orders.deduplicate_requisitions(details_df).where(
            "pr_number IS NOT NULL"
        )
        unmapped_df = allocation.get_unmapped_lines(
            requisitions_df, stored_lines, store.read(MAPPINGS)
        )
        self._hot = orders.find_hot_requisitions(details_df)
        self._expected = materialize(
            unmapped_df.select("po_line_id", "po_line_item_id", "pr_number", "pr_line")
        )

    def candidates(self, lines_df: DataFrame) -> DataFrame:
        """Deduplicate incoming lines and keep those that have a requisition."""
        deduplicated_df = deduplicate_by_key(lines_df, ["po_line_id"], ["po_value_usd"])
        return deduplicated_df.join(self._expected, "po_line_id")

    def of_requisitions(
        self, candidates_df: DataFrame, pr_numbers_df: DataFrame
    ) -> DataFrame:
        return self._hot.join(candidates_df, pr_numbers_df, ["po_line_id"], "left_semi")

    def mappings(
        self, tx: Transaction, candidates_df: DataFrame, now: datetime
    ) -> DataFrame:
        """Build a pending mapping for each unmapped candidate that matches an active rule."""
        unmapped_df = candidates_df.join(
            tx.read(MAPPINGS), "po_line_item_id", "left_anti"
        )
        matches_df = allocation.match_rules(unmapped_df, tx.read(RULES), self._hot)
        return allocation.build_pending_mappings(matches_df, now)


def match_arriving_lines(
    raw_lines_df: DataFrame,
    details_df: DataFrame,
    stored_lines: DataFrame,
    store: TableStore,
    now: datetime,
    rules: BusinessRules = DEFAULT_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Append a pending mapping for each incoming line that matches an active rule in the store.

    Lines already mapped by an earlier micro-batch or another job are skipped. This query does not
    expire rules, and unmatched lines are left for the weekly run.
    """
    matcher = _Matcher(details_df, stored_lines, store)

    def append_mappings(tx: Transaction, batch_df: DataFrame, _batch_id: int) -> None:
        new_mappings_df = tx.append(
            MAPPINGS, matcher.mappings(tx, matcher.candidates(batch_df), now)
        )
        if not new_mappings_df.isEmpty():
            rule_ids_df = new_mappings_df.select("rule_id").distinct()
            tx.write(
                RULES,
                allocation.refresh_rule_counters(
                    tx.read(RULES), tx.read(MAPPINGS), rule_ids_df
                ),
            )

    return write_stream_to_store(
        _filter_in_scope_lines(raw_lines_df, rules),
        store,
        "matches",
        append_mappings,
        every=every,
    )


def match_with_live_rules(
    raw_lines_df: DataFrame,
    rule_changes_df: DataFrame,
    details_df: DataFrame,
    stored_lines: DataFrame,
    store: TableStore,
    clock: Callable[[int], datetime],
    rules: BusinessRules = DEFAULT_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Match incoming lines while a second stream creates, updates and deactivates rules.

    ``clock`` maps a batch ID to that micro-batch's processing time. Each micro-batch upserts the
    rule changes, matches lines, then expires overdue rules. Unmatched lines are kept in
    ``WAITING_LINES_TABLE`` and retried whenever an active rule arrives for their requisition.
    Existing matches are never revised.
    """
    matcher = _Matcher(details_df, stored_lines, store)

    def process_batch(tx: Transaction, batch_df: DataFrame, batch_id: int) -> None:
        events_df = materialize(batch_df)
        now = clock(batch_id)
        changes_df = events_df.where("change IS NOT NULL").select("change.*")
        incoming_df = matcher.candidates(
            events_df.where("line IS NOT NULL").select("line.*")
        )
        candidates_df = incoming_df
        if not changes_df.isEmpty():
            tx.write(RULES, allocation.upsert_rule_changes(tx.read(RULES), changes_df))
            if tx.has(WAITING_LINES_TABLE):
                pr_numbers_df = (
                    changes_df.where("rule_status = 'active'")
                    .select("pr_number")
                    .distinct()
                )
                retry_df = matcher.of_requisitions(
                    tx.read(WAITING_LINES_TABLE), pr_numbers_df
                )
                candidates_df = incoming_df.unionByName(
                    retry_df.join(incoming_df, "po_line_id", "left_anti")
                )
        store_matches(tx, matcher.mappings(tx, candidates_df, now), now)
        unmatched_df = incoming_df.join(
            tx.read(MAPPINGS), "po_line_item_id", "left_anti"
        )
        tx.amend(WAITING_LINES_TABLE, unmatched_df, ["po_line_id"])

    lines_df = _filter_in_scope_lines(raw_lines_df, rules).selectExpr(
        "struct(*) AS line"
    )
    combined_df = lines_df.unionByName(
        rule_changes_df.selectExpr("struct(*) AS change"), True
    )
    return write_stream_to_store(
        combined_df, store, "live_matches", process_batch, every=every
    )


def _filter_in_scope_lines(raw_lines_df: DataFrame, rules: BusinessRules) -> DataFrame:
    return orders.kept_lines(raw_lines_df, rules).select("po_line_id", "po_value_usd")
