"""Allocation of order lines to budgets using pre-mapping rules, and the life cycle of those rules.

A pre-mapping rule assigns a requisition's future order lines to a budget line. Each matched line
gets a pending mapping that a user must confirm.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    isnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from spendloom.functions.identifiers import deterministic_uuid
from spendloom.functions.money import total
from spendloom.operators.columns import conform_to_schema, deduplicate_by_key
from spendloom.operators.merge import generate_line_id, upsert
from spendloom.operators.ordering import with_global_row_number
from spendloom.operators.skew import HotKeys
from spendloom.schemas import STORED_SCHEMAS

DEFAULT_RULE_DAYS = 90
MAX_RULE_DAYS = 365
MAX_PR_NUMBER_LENGTH = 20


def get_mapping_state(stored_lines: DataFrame, mappings: DataFrame) -> DataFrame:
    """Return the ``po_line_item_id`` and ``is_mapped`` flag for each stored ``po_line_id``."""
    mapped_ids = mappings.selectExpr("po_line_item_id", "true AS is_mapped").distinct()
    return (
        stored_lines.join(mapped_ids, "po_line_item_id", "left")
        .groupBy("po_line_id")
        .agg(
            expr("min(po_line_item_id) AS po_line_item_id"),
            expr("count(is_mapped) > 0 AS is_mapped"),
        )
    )


def get_unmapped_lines(
    lines: DataFrame, stored_lines: DataFrame, mappings: DataFrame
) -> DataFrame:
    """Return unmapped exported lines with their stored or generated ``po_line_item_id``."""
    return (
        lines.join(get_mapping_state(stored_lines, mappings), "po_line_id", "left")
        .where("is_mapped IS NOT TRUE")
        .withColumn("po_line_item_id", coalesce("po_line_item_id", generate_line_id()))
        .drop("is_mapped")
        # An earlier run may have mapped a line before it was first loaded.
        .join(mappings, "po_line_item_id", "left_anti")
    )


def build_worklist(
    lines: DataFrame, wbs_details: DataFrame, mapping_state: DataFrame
) -> DataFrame:
    """Number the lines newest first and join their WBS details and mapping state."""
    display_cols = [
        "po_line_id",
        "po_creation_date",
        "vendor_name",
        "po_value_usd",
        "wbs_number",
    ]
    newest_first = [desc("po_creation_date"), "po_line_id"]
    numbered = with_global_row_number(
        lines.select(display_cols), newest_first, "list_position"
    )
    enriched = HotKeys.find(numbered, "wbs_number").join(
        numbered,
        wbs_details.select("wbs_number", "wbs_name", "project_number"),
        ["po_line_id"],
    )
    return enriched.join(mapping_state, "po_line_id", "left").selectExpr(
        "list_position",
        *display_cols,
        "wbs_name",
        "project_number",
        "is_mapped IS TRUE AS is_mapped",
    )


def match_rules(
    candidates: DataFrame, rules: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return candidates matching an active rule, with the best rule's ``rule_id`` and budget line.

    A line-level rule takes precedence over a requisition-level rule. Ties go to the oldest rule,
    then the lowest id. Rules are deduplicated before the join to avoid a many-to-many fan-out on
    requisitions with many lines and many rules.
    """
    active_rules = rules.where("rule_status = 'active'").selectExpr(
        "pr_number",
        "pr_line",
        "struct(rule_id, cost_breakdown_id) AS target",
        "created_at",
    )
    oldest_first = [isnull("created_at"), "created_at", "target.rule_id"]
    best_rules = deduplicate_by_key(
        active_rules, ["pr_number", "pr_line"], oldest_first
    )
    exact_rules = best_rules.where("pr_line IS NOT NULL").selectExpr(
        "pr_number", "pr_line", "target AS exact"
    )
    general_rules = best_rules.where("pr_line IS NULL").selectExpr(
        "pr_number", "target AS general"
    )

    lines_with_pr = candidates.where("pr_number IS NOT NULL")
    hot_keys = hot_keys or HotKeys.find(lines_with_pr, "pr_number")
    with_exact = hot_keys.join(
        lines_with_pr, exact_rules, ["po_line_id"], also_on=["pr_line"]
    )
    return (
        hot_keys.join(with_exact, general_rules, ["po_line_id"])
        .withColumn("target", coalesce("exact", "general"))
        .where("target IS NOT NULL")
        .select("*", "target.*")
        .drop("exact", "general", "target")
    )


def build_pending_mappings(matches: DataFrame, now: datetime) -> DataFrame:
    """Build an unconfirmed mapping for the full line value of each match.

    A line that is matched again after a rejection gets a new mapping id, so earlier decisions do
    not apply to it.
    """
    mapping_id = deterministic_uuid(
        "po_mappings", "po_line_item_id", unix_micros(lit(now))
    )
    return matches.withColumns(
        {"mapping_id": mapping_id, "created_at": lit(now)}
    ).selectExpr(
        "mapping_id",
        "po_line_item_id",
        "po_line_id",
        "rule_id",
        "cost_breakdown_id",
        "coalesce(po_value_usd, 0) AS mapped_amount",
        "'pre-mapping' AS mapping_source",
        "'system' AS mapped_by",
        "'Auto-matched from PR ' || pr_number AS mapping_notes",
        "true AS requires_confirmation",
        "false AS is_amortised",
        "created_at",
    )


def update_rules_after_matching(
    rules: DataFrame,
    existing_mappings: DataFrame,
    new_mappings: DataFrame,
    now: datetime,
) -> DataFrame:
    """Add ``matched_count``, refresh counters of rules with new matches, and expire overdue rules.

    Expiry runs after matching, so an overdue rule can still match in the run that expires it.
    """
    match_counts = new_mappings.groupBy("rule_id").agg(
        expr("count(*) AS matched_count")
    )
    count_cols = ["rule_id", "requires_confirmation"]
    mappings = existing_mappings.select(count_cols).union(
        new_mappings.select(count_cols)
    )
    is_overdue = expr("rule_status = 'active'") & (col("expires_at") < now)
    return refresh_rule_counters(rules, mappings, match_counts).withColumns(
        {
            "matched_count": expr("coalesce(matched_count, 0)"),
            "rule_status": when(is_overdue, "expired").otherwise(col("rule_status")),
        }
    )


def upsert_rule_changes(rules: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert the latest change for each rule, preserving the counters of existing rules.

    If changes have the same timestamp, one that deactivates the rule takes precedence.
    """
    sort_key = "struct(changed_at, rule_status != 'active', struct(*))"
    latest_changes = (
        changes.where("rule_id IS NOT NULL")
        .groupBy("rule_id")
        .agg(expr(f"max_by(struct(*), {sort_key}) AS latest"))
        .select("latest.*")
    )
    counters = dict.fromkeys(("pending_confirmation_count", "confirmed_count"), lit(0))
    return upsert(
        rules, latest_changes.withColumns(counters), ["rule_id"], keep=counters
    )


def evaluate_decisions(mappings: DataFrame, budget_lines: DataFrame) -> DataFrame:
    """Add the ``outcome`` of each mapping's decision, without applying it yet."""
    with_target = mappings.withColumn(
        "new_budget_line", col("decision.new_cost_breakdown_id")
    )
    valid_targets = budget_lines.selectExpr(
        "cost_breakdown_id AS new_budget_line", "true AS is_known"
    )
    outcome_sql = """
        CASE WHEN decision IS NULL THEN 'none'
             WHEN decision.verdict = 'confirm' THEN 'confirmed'
             WHEN decision.verdict = 'change' AND is_known THEN 'changed'
             WHEN decision.verdict = 'reject' THEN 'rejected'
             ELSE 'refused' END"""
    return (
        HotKeys.find(with_target, "new_budget_line")
        .join(with_target, valid_targets, ["mapping_id"])
        .withColumn("outcome", expr(outcome_sql))
        .drop("new_budget_line", "is_known")
    )


def apply_decisions_to_mappings(evaluated: DataFrame, now: datetime) -> DataFrame:
    """Apply evaluated decisions. A changed mapping becomes manual and is unlinked from its rule.

    Applied decisions are cleared to make reruns idempotent; refused ones are kept for review.
    """
    is_applied = "outcome IN ('confirmed', 'changed')"
    is_changed = "outcome = 'changed'"
    budget_line_sql = (
        f"if({is_changed}, decision.new_cost_breakdown_id, cost_breakdown_id)"
    )
    return evaluated.where("outcome != 'rejected'").withColumns(
        {
            "requires_confirmation": expr(
                f"requires_confirmation AND NOT {is_applied}"
            ),
            "confirmed_at": when(expr(is_applied), now).otherwise(col("confirmed_at")),
            "cost_breakdown_id": expr(budget_line_sql),
            "mapping_source": expr(f"if({is_changed}, 'manual', mapping_source)"),
            "rule_id": expr(f"if({is_changed}, NULL, rule_id)"),
            "decision": expr(f"if({is_applied}, NULL, decision)"),
        }
    )


def apply_decisions_to_rules(
    rules: DataFrame, evaluated: DataFrame, mappings: DataFrame
) -> DataFrame:
    """Refresh the counters of rules with an applied decision, and close them if requested."""
    affected_rules = (
        evaluated.where("outcome IN ('confirmed', 'changed', 'rejected')")
        .groupBy("rule_id")
        .agg(expr("any(decision.close_rule) AS is_closing"))
    )
    return (
        refresh_rule_counters(rules, mappings, affected_rules)
        .withColumn("rule_status", expr("if(is_closing, 'closed', rule_status)"))
        .drop("is_closing")
    )


def build_confirmation_inbox(
    mappings: DataFrame,
    rules: DataFrame,
    budget_lines: DataFrame,
    stored_lines: DataFrame,
) -> DataFrame:
    """Summarise unconfirmed mappings per rule, without relying on the stored counters."""
    order_numbers = stored_lines.select("po_line_item_id", "po_number")
    pending = (
        mappings.where("requires_confirmation")
        .join(order_numbers, "po_line_item_id", "left")
        .groupBy("rule_id")
        .agg(
            expr("count(*) AS pending_count"),
            total("mapped_amount").alias("pending_amount"),
            expr("count(DISTINCT po_number) AS po_count"),
            expr("min(created_at) AS oldest_created_at"),
        )
    )
    projects = budget_lines.select("cost_breakdown_id", "project_id")
    return (
        HotKeys.find(rules, "cost_breakdown_id")
        .join(rules.join(pending, "rule_id"), projects, ["rule_id"])
        .selectExpr(
            "rule_id", "pr_number", "rule_status", "project_id", *pending.columns[1:]
        )
    )


def validate_rule_requests(
    projects: DataFrame,
    budget_lines: DataFrame,
    rules: DataFrame,
    candidates: DataFrame,
) -> DataFrame:
    """Validate each new rule request against the stored tables, but not against other requests.

    Rules are intended for future lines, so a request is rejected if its requisition already has
    unmapped lines in ``candidates``.
    """
    requests = projects.selectExpr(
        "project_id", "posexplode(rule_requests) AS (place, request)"
    ).selectExpr(
        "project_id",
        "place + 1 AS request_position",
        "request.*",
        f"coalesce(request.expires_in_days, {DEFAULT_RULE_DAYS}) AS days",
        "coalesce(string(request.pr_line), 'all') AS line_key",
    )
    unmapped_prs = candidates.selectExpr("pr_number", "true AS has_lines").distinct()
    existing_keys = (
        rules.where("pr_line IS NOT NULL OR rule_status = 'active'")
        .selectExpr(
            "pr_number",
            "coalesce(string(pr_line), 'all') AS line_key",
            "true AS is_taken",
        )
        .distinct()
    )
    category_cols = ["spend_type", "spend_sub_category"]
    targets = budget_lines.groupBy("project_id", *category_cols).agg(
        expr("min(cost_breakdown_id) AS cost_breakdown_id")
    )

    request_key = ["project_id", "request_position"]
    hot_requisitions = HotKeys.find(requests, "pr_number")
    enriched = hot_requisitions.join(requests, unmapped_prs, request_key)
    enriched = hot_requisitions.join(
        enriched, existing_keys, request_key, also_on=["line_key"]
    )
    enriched = HotKeys.find(requests, "project_id").join(
        enriched, targets, request_key, also_on=category_cols
    )
    outcome_sql = f"""
        CASE WHEN coalesce(length(pr_number), 0) NOT BETWEEN 1 AND {MAX_PR_NUMBER_LENGTH}
                  OR pr_line < 1 OR days NOT BETWEEN 1 AND {MAX_RULE_DAYS} THEN 'invalid'
             WHEN has_lines THEN 'has_unmapped_lines'
             WHEN cost_breakdown_id IS NULL THEN 'no_budget_line'
             WHEN is_taken THEN 'duplicate'
             ELSE 'accepted' END"""
    return enriched.selectExpr(
        *request_key,
        "pr_number",
        "pr_line",
        f"{outcome_sql} AS outcome",
        "cost_breakdown_id",
        "days",
    )


def accept_rule_requests(validated: DataFrame, now: datetime) -> DataFrame:
    """Accept the first valid request per requisition line, set its expiry, and flag duplicates."""
    request_key = ["project_id", "request_position"]
    first_requests = (
        validated.where("outcome = 'accepted'")
        .groupBy("pr_number", "pr_line")
        .agg(F.min(struct(*request_key)).alias("request"))
        .selectExpr("request.*", "true AS is_first")
    )
    expiry = timestamp_micros(unix_micros(lit(now)) + expr("days * 86400000000L"))
    return validated.join(first_requests, request_key, "left").select(
        *request_key,
        "pr_number",
        "pr_line",
        expr(
            "if(outcome = 'accepted' AND is_first IS NULL, 'duplicate', outcome) AS outcome"
        ),
        expr("if(is_first, cost_breakdown_id, NULL) AS cost_breakdown_id"),
        when(col("is_first"), expiry).alias("expires_at"),
    )


def build_new_rules(requests: DataFrame, now: datetime) -> DataFrame:
    """Convert accepted requests into active rules."""
    accepted = requests.where("outcome = 'accepted'").withColumn("created_at", lit(now))
    created_micros = unix_micros("created_at").alias("created")
    rules = accepted.withColumns(
        {
            "rule_id": deterministic_uuid(
                "pr_pre_mappings", "pr_number", "pr_line", created_micros
            ),
            "rule_status": lit("active"),
            "pending_confirmation_count": lit(0),
            "confirmed_count": lit(0),
        }
    )
    return conform_to_schema(rules, STORED_SCHEMAS["pr_pre_mappings"])


def count_mappings_by_rule(mappings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count ``pending`` and ``confirmed`` mappings per rule, and compute any ``extra_aggs``."""
    return mappings.groupBy("rule_id").agg(
        expr("count_if(requires_confirmation) AS pending"),
        expr("count_if(NOT requires_confirmation) AS confirmed"),
        *extra_aggs,
    )


def refresh_rule_counters(
    rules: DataFrame, mappings: DataFrame, affected_rules: DataFrame
) -> DataFrame:
    """Join ``affected_rules`` (one row per rule) to ``rules`` and recompute only their counters."""
    counts = count_mappings_by_rule(mappings)
    new_counts = affected_rules.join(counts, "rule_id", "left").fillna(
        0, ["pending", "confirmed"]
    )
    return (
        rules.join(new_counts, "rule_id", "left")
        .withColumns(
            {
                "pending_confirmation_count": coalesce(
                    "pending", "pending_confirmation_count"
                ),
                "confirmed_count": coalesce("confirmed", "confirmed_count"),
            }
        )
        .drop("pending", "confirmed")
    )
