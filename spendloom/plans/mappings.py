"""Pre-mapping rule jobs: validating new rules, matching lines and applying user confirmations.

Jobs read from the store in ``output_dir`` and fall back to the dumps for tables not yet stored.
Every job that writes first ingests the latest user inserts, updates, deletes and decisions.
"""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, lit, struct, to_json, xxhash64

from spendloom.operators import (
    allocation,
    deliveries,
    guards,
    orders,
    rule_actions,
    wbs,
)
from spendloom.operators.columns import conform_to_schema, empty_table, require_columns
from spendloom.operators.skew import HotKeys
from spendloom.plans.datasets import Datasets
from spendloom.plans.defaults import EXPORT_DAY, RUN_TIME
from spendloom.schemas import INPUT_SCHEMAS, OPTIONAL_COLUMNS, RULE_ACTIONS_SCHEMA
from spendloom.session import materialize, run_concurrently
from spendloom.sources.store import TableStore, Transaction

log = logging.getLogger(__name__)

MAPPINGS, RULES = "po_mappings", "pr_pre_mappings"
DECISION_LOG = "decision_log"
ACTION_LOG = "rule_action_log"
DELETION_LOG = "deleted_mappings"
DUMP_REPORT = "mapping_dump"

# The primary key of each user-edited table, and the columns that a dump cannot overwrite.
_DUMP_TABLE_SPECS = {
    MAPPINGS: ("mapping_id", ()),
    RULES: ("rule_id", deliveries.RULE_STATE),
}


def ingest_dumps(tx: Transaction, data: Datasets, force: bool = False) -> Datasets:
    """Ingest the mapping and rule dumps, and return ``data`` backed by the updated store.

    The first dump seeds its table. From later dumps, new and updated rows are merged in: a user's
    mapping replaces an automatic match of its line, and an existing rule keeps its stored status.
    Previously ingested mappings missing from this dump move to ``DELETION_LOG``. If they exceed 5%
    of the ingested mappings, the dump is treated as truncated and nothing is merged unless forced.
    """
    _merge_dumps(
        tx,
        {table: data.table(table) for table in _DUMP_TABLE_SPECS if data.has(table)},
        force,
    )
    return data.over(tx)


def sync_mappings(dump: DataFrame, output_dir: str, force: bool = False) -> dict:
    """Ingest one full mapping dump as in ``ingest_dumps``, and return its missing-rows report."""
    require_columns(
        MAPPINGS,
        dump.columns,
        INPUT_SCHEMAS[MAPPINGS].names,
        OPTIONAL_COLUMNS[MAPPINGS],
    )
    with TableStore(dump.sparkSession, output_dir).transaction() as tx:
        _merge_dumps(
            tx, {MAPPINGS: conform_to_schema(dump, INPUT_SCHEMAS[MAPPINGS])}, force
        )
    return tx.reports[DUMP_REPORT]


def match_pre_mappings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = RUN_TIME,
) -> DataFrame:
    """Map the unmapped lines that match an active rule, and return the new mappings."""
    with TableStore(spark, output_dir).transaction() as tx:
        data = ingest_dumps(tx, Datasets(spark, data_dir))
        new_mappings_df = materialize(_build_new_mappings(data, now))
        tx.append("po_mappings", new_mappings_df)
    return new_mappings_df.drop(
        "mapping_id", "po_line_item_id", "is_amortised", "created_at"
    )


def pre_mapping_upkeep(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = RUN_TIME,
) -> DataFrame:
    """Match lines, refresh matched rules' counters, expire overdue rules, and return all rules."""
    with TableStore(spark, output_dir).transaction() as tx:
        data = ingest_dumps(tx, Datasets(spark, data_dir))
        rules_df = store_matches(tx, _build_new_mappings(data, now), now)
    return rules_df.select(
        "rule_id",
        "rule_status",
        "matched_count",
        "pending_confirmation_count",
        "confirmed_count",
    )


def match_stored_lines(tx: Transaction, now: datetime) -> None:
    """Match active, unmapped lines to rules and update the rules. Runs after a line item load."""
    lines_df = tx.read("po_line_items").where("is_active AND pr_number IS NOT NULL")
    unmapped_df = lines_df.join(tx.read("po_mappings"), "po_line_item_id", "left_anti")
    hot_keys = HotKeys.find(lines_df, "pr_number")
    matches_df = allocation.match_rules(
        unmapped_df, tx.read("pr_pre_mappings"), hot_keys
    )
    store_matches(tx, allocation.build_pending_mappings(matches_df, now), now)


def store_matches(
    tx: Transaction, new_mappings_df: DataFrame, now: datetime
) -> DataFrame:
    """Append new mappings, update their rules, and return the rules with their new match counts."""
    existing_mappings_df = tx.read("po_mappings")
    rules_df = tx.read("pr_pre_mappings").withColumn(
        "status_before", col("rule_status")
    )
    updated_rules_df = allocation.update_rules_after_matching(
        rules_df, existing_mappings_df, tx.append("po_mappings", new_mappings_df), now
    )
    metrics_df = updated_rules_df.selectExpr(
        "coalesce(sum(matched_count), 0) AS matches",
        "count_if(rule_status != status_before) AS rules_expired",
    )
    _, report = run_concurrently(
        tx.spark,
        lambda: tx.write("pr_pre_mappings", updated_rules_df),
        metrics_df.first,
    )
    tx.report("pre_mapping", report.asDict())
    return updated_rules_df


def admit_pre_mappings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = RUN_TIME,
) -> DataFrame:
    """Validate requests for new rules, store the accepted ones, and return every result."""
    with TableStore(spark, output_dir).transaction() as tx:
        data = ingest_dumps(tx, Datasets(spark, data_dir))
        rules_df = data.table("pr_pre_mappings")
        validated_df = allocation.validate_rule_requests(
            data.table("projects"),
            data.table("cost_breakdown"),
            rules_df,
            _get_candidate_lines(data),
        )
        results_df = allocation.accept_rule_requests(materialize(validated_df), now)
        tx.append("pr_pre_mappings", allocation.build_new_rules(results_df, now))
    return results_df


def apply_confirmations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = RUN_TIME,
) -> DataFrame:
    """Apply users' confirm, change and reject decisions, and return the remaining mappings.

    Each decision is logged once in ``decision_log``, with its outcome.
    """
    with TableStore(spark, output_dir).transaction() as tx:
        data = ingest_dumps(tx, Datasets(spark, data_dir))
        decisions_df = materialize(
            allocation.evaluate_decisions(
                data.table("po_mappings"), data.table("cost_breakdown")
            )
        )
        mappings_df = allocation.apply_decisions_to_mappings(decisions_df, now)
        rules_df = allocation.apply_decisions_to_rules(
            data.table("pr_pre_mappings"), decisions_df, mappings_df
        )
        run_concurrently(
            spark,
            lambda: tx.write("po_mappings", mappings_df),
            lambda: tx.write("pr_pre_mappings", rules_df),
            lambda: _log_decisions(tx, decisions_df, now),
        )
    return mappings_df.selectExpr(
        "mapping_id",
        "po_line_item_id",
        "cost_breakdown_id",
        "mapped_amount",
        "mapping_source",
        "rule_id",
        "requires_confirmation",
        "confirmed_at",
        "outcome",
    )


def apply_rule_actions(
    actions_df: DataFrame,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = RUN_TIME,
) -> DataFrame:
    """Cancel, close or edit rules, or confirm all their matches, and return each action's outcome.

    ``actions_df`` has the columns of ``RULE_ACTIONS_SCHEMA``. Every action is logged in
    ``rule_action_log``, with the reason if refused. Batches are idempotent: a replay changes
    nothing and returns the original outcomes, with ``is_replay`` set and nothing newly confirmed.
    To apply the same actions again, add any column, such as a request number.
    """
    spark = actions_df.sparkSession
    checksum = F.sum(xxhash64(to_json(struct("*"))).cast("decimal(38,0)"))
    batch_id = "{}:{}".format(*actions_df.agg(count("*"), checksum).first())
    with TableStore(spark, output_dir).transaction() as tx:
        if not (is_replay := tx.has(ACTION_LOG, batch_id)):
            data = ingest_dumps(tx, Datasets(spark, data_dir))
            requests_df = conform_to_schema(actions_df, RULE_ACTIONS_SCHEMA)
            budget_df = data.table_or_empty("cost_breakdown")
            rules_df = tx.read(RULES)
            existing_mappings_df = tx.read(MAPPINGS)
            validated_df = rule_actions.validate_actions(
                requests_df, rules_df, existing_mappings_df, budget_df
            )
            action_log_df = tx.write(
                ACTION_LOG, validated_df.withColumn("judged_at", lit(now)), batch_id
            )
            mappings_df = tx.write(
                MAPPINGS,
                rule_actions.apply_actions_to_mappings(
                    existing_mappings_df, action_log_df, now
                ),
            )
            tx.write(
                RULES,
                rule_actions.apply_actions_to_rules(
                    rules_df, action_log_df, mappings_df
                ),
            )
    outcomes_df = tx.read(ACTION_LOG, batch_id).join(tx.read(RULES), "rule_id", "left")
    return outcomes_df.selectExpr(
        "rule_id",
        "rule_action",
        "if(refusal IS NULL, 'applied', 'refused') AS outcome",
        "rule_status",
        "cost_breakdown_id",
        "expires_at",
        f"if({is_replay}, 0, newly_confirmed) AS newly_confirmed",
        "bigint(pending_confirmation_count)",
        "bigint(confirmed_count)",
        "refusal",
        f"{is_replay} AS is_replay",
    )


def confirmation_inbox(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the automatic mappings pending confirmation, per rule."""
    tables = ("po_mappings", "pr_pre_mappings", "cost_breakdown", "stored_lines")
    data = Datasets.of(spark, data_dir, output_dir)
    return allocation.build_confirmation_inbox(*map(data.table, tables))


def pre_mapping_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count rules and their confirmed and pending matches, by rule status."""
    data = Datasets.of(spark, data_dir, output_dir)
    return rule_actions.count_by_status(
        data.table("pr_pre_mappings"), data.table("po_mappings")
    )


def mapping_worklist(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = EXPORT_DAY,
    months: int = 12,
) -> DataFrame:
    """List opex lines from the last ``months`` months, newest first, for manual mapping."""
    data = Datasets.of(spark, data_dir, output_dir)
    is_recent = col("po_creation_date").between(add_months(lit(as_of), -months), as_of)
    recent_opex_df = data.kept_lines.where(is_recent & ~orders.is_capex(data.rules))
    return allocation.build_worklist(
        orders.with_vendor_name(recent_opex_df, data.lookups),
        wbs.master(data.wbs_mentions),
        allocation.get_mapping_state(
            data.table("stored_lines"), data.table("po_mappings")
        ),
    )


def _merge_dumps(tx: Transaction, dumps: dict[str, DataFrame], force: bool) -> None:
    deleted_df = (
        _handle_missing_mappings(tx, dumps[MAPPINGS], force)
        if MAPPINGS in dumps
        else None
    )
    if deleted_df is not None and tx.reports[DUMP_REPORT]["refused"]:
        log.warning("the dump of %s looks cut off and is not taken over", MAPPINGS)
        return
    changes_by_table = {}
    for table, dump in dumps.items():
        (key, protected_columns), previous_dump = _DUMP_TABLE_SPECS[
            table
        ], _read_previous_dump(tx, table)
        if tx.has(table):
            changed_df = materialize(
                deliveries.changed_rows(
                    tx.read(table), previous_dump, dump, key, protected_columns
                )
            )
            if not changed_df.isEmpty():
                changes_by_table[table] = changed_df
        tx.seed(table, dump)
        if table == MAPPINGS and deleted_df is not None:
            # Drop deleted mappings from the dump history so that a later dump can restore them.
            previous_dump = previous_dump.join(deleted_df, key, "left_anti")
        tx.write(
            f"delivered/{table}",
            previous_dump.join(dump, key, "left_anti").unionByName(dump),
        )
    if changes_by_table or deleted_df is not None:
        upsert_dfs = (
            changes_by_table.get(table, tx.read(table).limit(0))
            for table in (MAPPINGS, RULES)
        )
        _merge_changes(tx, *upsert_dfs, deleted_df)


def _read_previous_dump(tx: Transaction, table: str) -> DataFrame:
    history_table = f"delivered/{table}"
    return (
        tx.read(history_table)
        if tx.has(history_table)
        else empty_table(tx.spark, INPUT_SCHEMAS[table])
    )


def _handle_missing_mappings(
    tx: Transaction, dump: DataFrame, force: bool
) -> DataFrame | None:
    """Report mappings missing from a dump; log them as deleted, or set them aside if refused."""
    dump_number = tx.reports.get(DUMP_REPORT, {"dump": -1})["dump"] + 1
    table_exists = tx.has(MAPPINGS)
    previous_dump = _read_previous_dump(tx, MAPPINGS)
    ingested_df = deliveries.delivered_rows(
        tx.read(MAPPINGS), previous_dump, dump, "mapping_id"
    )
    guard_df = guards.check_deletion_rate(MAPPINGS, ingested_df).select(
        "observed", "baseline", "passed"
    )
    missing_count, expected_count, passed = (
        guard_df.first() if table_exists else (0, 0, True)
    )
    is_refused = not (passed or force)
    report = {
        "dump": dump_number,
        "expected": expected_count,
        "missing": missing_count,
        "refused": is_refused,
    }
    tx.report(DUMP_REPORT, report)
    tx.forget(f"set_aside/{MAPPINGS}")
    if not missing_count:
        return None
    missing_df = (
        ingested_df.where("is_missing")
        .drop("is_missing")
        .withColumn("dump", lit(dump_number))
    )
    return (
        tx.write(f"set_aside/{MAPPINGS}", missing_df)
        if is_refused
        else tx.append(DELETION_LOG, missing_df)
    )


def _merge_changes(
    tx: Transaction,
    new_mappings_df: DataFrame,
    new_rules_df: DataFrame,
    deleted_df: DataFrame | None,
) -> None:
    """Upsert new and updated rows, drop deleted ones, and refresh the affected rules' counters."""
    removed_df = deliveries.displaced_mappings(tx.read(MAPPINGS), new_mappings_df)
    if deleted_df is not None:
        removed_df = removed_df.union(deleted_df.select(removed_df.columns))
    removed_df = materialize(removed_df)
    retained_df = tx.read(MAPPINGS).join(removed_df, "mapping_id", "left_anti")
    mappings_df = tx.write(MAPPINGS, retained_df.unionByName(new_mappings_df))
    rules_df = (
        tx.read(RULES)
        .join(new_rules_df, "rule_id", "left_anti")
        .unionByName(new_rules_df)
    )
    affected_rule_ids_df = (
        removed_df.select("rule_id").union(new_mappings_df.select("rule_id")).distinct()
    )
    tx.write(
        RULES,
        allocation.refresh_rule_counters(rules_df, mappings_df, affected_rule_ids_df),
    )
    tx.report(
        "delivery", {"mappings": new_mappings_df.count(), "rules": new_rules_df.count()}
    )


def _log_decisions(tx: Transaction, decisions_df: DataFrame, now: datetime) -> None:
    entries_df = decisions_df.where("outcome != 'none'").select(
        "mapping_id", "decision", "outcome", "rule_id"
    )
    if tx.has(DECISION_LOG):
        # A refused decision stays on its mapping and is re-evaluated on every run; log it once.
        refused_df = tx.read(DECISION_LOG).where("outcome = 'refused'")
        entries_df = entries_df.join(
            refused_df, ["mapping_id", "decision", "outcome"], "left_anti"
        )
    tx.append(DECISION_LOG, entries_df.withColumn("judged_at", lit(now)))


def _get_candidate_lines(data: Datasets) -> DataFrame:
    lines_df = data.requisitioned_lines.where("pr_number IS NOT NULL")
    return allocation.get_unmapped_lines(
        lines_df, data.table("stored_lines"), data.table("po_mappings")
    )


def _build_new_mappings(data: Datasets, now: datetime) -> DataFrame:
    hot_keys = orders.find_hot_requisitions(data.table("po_details"))
    matches_df = allocation.match_rules(
        _get_candidate_lines(data), data.table("pr_pre_mappings"), hot_keys
    )
    return allocation.build_pending_mappings(matches_df, now)
