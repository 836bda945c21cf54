"""Validate and apply user actions on pre-mapping rules, and summarize rules by status."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, when

from spendloom.functions.money import total
from spendloom.operators.allocation import count_mappings_by_rule, refresh_rule_counters
from spendloom.operators.columns import create_literal_df
from spendloom.operators.skew import HotKeys

RULE_STATUSES = ("active", "closed", "expired", "cancelled")

_REJECTION_REASON_SQL = """
    CASE WHEN rule_status IS NULL THEN 'unknown_rule'
         WHEN (rule_action IN ('cancel', 'close', 'confirm_all', 'edit')) IS NOT TRUE
             THEN 'unknown_action'
         WHEN actions > 1 THEN 'conflicting_actions'
         WHEN rule_action = 'confirm_all' THEN if(pending > 0, NULL, 'nothing_pending')
         WHEN rule_status != 'active' THEN 'not_active'
         WHEN rule_action = 'cancel' AND pending + confirmed > 0 THEN 'has_mappings'
         WHEN rule_action = 'edit' AND is_budgeted IS NULL THEN 'unknown_budget_line' END"""


def validate_actions(
    actions: DataFrame, rules: DataFrame, mappings: DataFrame, budget_lines: DataFrame
) -> DataFrame:
    """Deduplicate actions and add a ``refusal`` reason (null if valid) and ``newly_confirmed`` count.

    ``confirm_all`` requires a pending mapping. ``close``, ``cancel`` and ``edit`` require an active
    rule. ``cancel`` also requires that the rule has no mappings, and ``edit`` that the resulting
    budget line exists. If a batch has conflicting actions for a rule, all of them are rejected.
    """
    distinct_actions = actions.distinct()
    rule_state = (
        rules.select("rule_id", "rule_status", "cost_breakdown_id")
        .join(count_mappings_by_rule(mappings), "rule_id", "left")
        .join(
            distinct_actions.groupBy("rule_id").agg(expr("count(*) AS actions")),
            "rule_id",
        )
    )
    enriched_actions = distinct_actions.join(rule_state, "rule_id", "left").withColumn(
        "cost_breakdown_id", coalesce("new_cost_breakdown_id", "cost_breakdown_id")
    )
    budget_line_ids = budget_lines.selectExpr(
        "cost_breakdown_id", "true AS is_budgeted"
    )
    return (
        HotKeys.find(enriched_actions, "cost_breakdown_id")
        .join(enriched_actions, budget_line_ids, ["rule_id"])
        .selectExpr(
            *actions.columns,
            f"{_REJECTION_REASON_SQL} AS refusal",
            "if(refusal IS NULL AND rule_action = 'confirm_all', pending, 0) AS newly_confirmed",
        )
    )


def apply_actions_to_mappings(
    mappings: DataFrame, validated_actions: DataFrame, now: datetime
) -> DataFrame:
    """Confirm pending mappings of rules with a valid ``confirm_all``. Edits don't affect mappings."""
    rules_to_confirm = validated_actions.where("newly_confirmed > 0").selectExpr(
        "rule_id", "true AS is_confirming"
    )
    should_confirm = expr("requires_confirmation AND is_confirming IS NOT NULL")
    return (
        HotKeys.find(mappings, "rule_id")
        .join(mappings, rules_to_confirm, ["mapping_id"])
        .withColumn(
            "confirmed_at", when(should_confirm, now).otherwise(col("confirmed_at"))
        )
        .withColumn(
            "requires_confirmation", col("requires_confirmation") & ~should_confirm
        )
        .drop("is_confirming")
    )


def apply_actions_to_rules(
    rules: DataFrame, validated_actions: DataFrame, mappings: DataFrame
) -> DataFrame:
    """Cancel, close and edit rules, and refresh the counters of each rule with an accepted action."""
    accepted_actions = validated_actions.where("refusal IS NULL").select(
        "rule_id", "rule_action", "new_cost_breakdown_id", "new_expires_at"
    )
    status_sql = (
        "decode(rule_action, 'cancel', 'cancelled', 'close', 'closed', rule_status)"
    )
    edited_columns = {
        name: expr(f"coalesce(if(rule_action = 'edit', new_{name}, NULL), {name})")
        for name in ("cost_breakdown_id", "expires_at")
    }
    updated_rules = refresh_rule_counters(
        rules, mappings, accepted_actions
    ).withColumns({"rule_status": expr(status_sql)} | edited_columns)
    return updated_rules.select(rules.columns)


def count_by_status(rules: DataFrame, mappings: DataFrame) -> DataFrame:
    """Count rules and mappings per status, including unused statuses. Ignores the stored counters."""
    all_statuses = create_literal_df(
        rules.sparkSession, ["rule_status"], zip(RULE_STATUSES)
    )
    pending_amount = expr(
        "sum(if(requires_confirmation, mapped_amount, NULL)) AS pending_amount"
    )
    return (
        rules.join(count_mappings_by_rule(mappings, pending_amount), "rule_id", "left")
        .unionByName(all_statuses, allowMissingColumns=True)
        .groupBy("rule_status")
        .agg(
            expr("count(rule_id) AS rule_count"),
            expr("count(rule_id) - count(pending) AS unmatched_rules"),
            expr("count_if(pending > 0) AS pending_rules"),
            expr("coalesce(sum(pending), 0) AS pending_count"),
            expr("coalesce(sum(confirmed), 0) AS confirmed_count"),
            total("pending_amount").alias("pending_amount"),
        )
    )
