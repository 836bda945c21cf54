"""Cross-table data quality audits: business rules, key constraints, dropped rows and drift."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit

from spendloom.functions.dates import to_utc_date
from spendloom.operators import merge, orders
from spendloom.operators.checks import any_null_sql, is_not_in
from spendloom.operators.columns import union_all
from spendloom.rules import DEFAULT_RULES, BusinessRules
from spendloom.schemas import POSTING_TYPES

# Drift thresholds: percent change for row counts, percentage points for null rates.
ROW_COUNT_ALERT_THRESHOLD = 20
NULL_RATE_ALERT_THRESHOLD = 10
NOTICE_THRESHOLD = 1

STALE_AFTER_DAYS = 7


def check_business_rules(
    raw_lines: DataFrame,
    stored_lines: DataFrame,
    transactions: DataFrame,
    exposures: DataFrame,
    rules: BusinessRules = DEFAULT_RULES,
) -> DataFrame:
    """Count the violations of ten invariants between prepared facts and the active stored lines.

    Each table is projected to boolean flags, which are unioned and counted per line in a single
    aggregation.
    """
    exclusions = orders.build_exclusion_conditions(rules)
    table_flags = [
        (
            raw_lines,
            {
                "bad_class": exclusions["valuation_class"],
                "bad_nis": exclusions["nis_line"],
                "bad_vendor": is_not_in(
                    "vendor_category", [rules.simple_vendor_category]
                ),
                "bad_account": is_not_in(
                    "account_assignment_category", rules.simple_account_categories
                ),
            },
        ),
        (
            stored_lines.where("is_active"),
            {"active": lit(True), "closed": orders.is_closed(rules)},
        ),
        (
            transactions,
            {
                "posted": lit(True),
                "bad_type": is_not_in("transaction_type", POSTING_TYPES),
            },
        ),
        (
            exposures,
            {
                "exposed": lit(True),
                "bad_qty": F.expr("(grir_qty > 0) IS NOT TRUE"),
                "bad_bucket": is_not_in("time_bucket", rules.bucket_labels),
            },
        ),
    ]
    flag_names = [name for _, flags in table_flags for name in flags]
    default = lit(False)
    line_counts = (
        union_all(
            df.select(
                "po_line_id",
                *(flags.get(name, default).alias(name) for name in flag_names),
            )
            for df, flags in table_flags
        )
        .groupBy("po_line_id")
        .agg(*(F.expr(f"count_if({name}) AS {name}") for name in flag_names))
    )
    violations = {
        "exposure_closed": "if(closed > 0, exposed, 0)",
        "exposure_vendor": "if(bad_vendor > 0, exposed, 0)",
        "exposure_account": "if(bad_account > 0, exposed, 0)",
        "exposure_positive": "bad_qty",
        "exposure_bucket": "bad_bucket",
        "excluded_class": "if(bad_class > 0, active, 0)",
        "excluded_nis": "if(bad_nis > 0, active, 0)",
        "transaction_type": "bad_type",
        "exposure_orphans": "int(exposed > 0 AND active = 0)",
        "transaction_orphans": "int(posted > 0 AND active = 0)",
    }
    totals = [
        f"coalesce(sum({expr}), 0) AS {name}" for name, expr in violations.items()
    ]
    return line_counts.selectExpr(*totals).unpivot(
        [], list(violations), "rule_name", "violations"
    )


@dataclass(frozen=True)
class Constraint:
    """A unique key on ``rows``, or a foreign key to the same columns in ``parents`` if given."""

    name: str
    rows: DataFrame
    columns: tuple[str, ...]
    parents: DataFrame | None = None


def check_constraints(constraints: Sequence[Constraint]) -> DataFrame:
    """Count the rows that violate each constraint. As in SQL, keys containing a null are exempt.

    Keys are aggregated before they are compared, so a heavily skewed key costs no more than any
    other.
    """

    def select_keys(df: DataFrame, index: int, is_parent: bool) -> DataFrame:
        columns = constraints[index].columns
        key = (
            columns[0]
            if len(columns) == 1
            else f"to_json(struct({', '.join(columns)}))"
        )
        return df.where(f"NOT ({any_null_sql(*columns)})").selectExpr(
            f"{index} AS number", f"string({key}) AS key", f"{is_parent} AS is_parent"
        )

    key_dfs, stack_args = [], []
    for index, constraint in enumerate(constraints):
        key_dfs.append(select_keys(constraint.rows, index, False))
        if constraint.parents is not None:
            key_dfs.append(select_keys(constraint.parents, index, True))
        is_violation = "uses > 1" if constraint.parents is None else "NOT has_parent"
        stack_args.append(
            f"'{constraint.name}', coalesce(sum(uses) FILTER (WHERE number = {index}), 0),"
            f" coalesce(sum(uses) FILTER (WHERE number = {index} AND {is_violation}), 0)"
        )
    stack_sql = f"stack({len(constraints)}, {', '.join(stack_args)})"
    return (
        union_all(key_dfs)
        .groupBy("number", "key")
        .agg(
            F.expr("count_if(NOT is_parent) AS uses"),
            F.expr("any(is_parent) AS has_parent"),
        )
        .selectExpr(f"{stack_sql} AS (constraint_name, checked_rows, failing_rows)")
    )


def duplicate_keys(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Find duplicate keys within each dataset. Each needs ``business_key`` and ``source_seq``."""
    return (
        union_all(
            df.select(lit(name).alias("dataset"), "business_key", "source_seq")
            for name, df in datasets.items()
        )
        .where("business_key IS NOT NULL")
        .groupBy("dataset", "business_key")
        .agg(
            F.expr("count(*) AS occurrences"),
            F.expr("min(source_seq) AS first_source_seq"),
        )
        .where("occurrences > 1")
    )


def find_orphan_keys(df: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Return each non-null ``key`` value missing from ``parents``, with its row ``count``."""
    key_counts = df.where(f"{key} IS NOT NULL").groupBy(key).count()
    parent_keys = parents.select(key).distinct()
    return key_counts.join(parent_keys, key, "left_anti").withColumnRenamed(
        key, "missing_key"
    )


def count_outcomes(dataset: str, df: DataFrame, outcomes: Sequence[str]) -> DataFrame:
    """Count rows per ``outcome``, and set ``high_drop_rate`` if over half are not ``kept``."""
    stack_args = ", ".join(
        f"'{name}', count_if(outcome = '{name}')" for name in outcomes
    )
    return df.selectExpr(
        f"'{dataset}' AS dataset",
        f"stack({len(outcomes)}, {stack_args}) AS (outcome, row_count)",
        "2 * count_if(outcome != 'kept') > count(*) AS high_drop_rate",
    )


def profile_nulls(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return a ``profile`` struct per group with its ``row_count`` and each column's null count."""
    null_counts = ", ".join(f"count_if({name} IS NULL) AS {name}" for name in columns)
    return df.groupBy(*by).agg(
        F.expr(f"struct(count(*) AS row_count, {null_counts}) AS profile")
    )


def detect_drift(
    dataset: str, profiles: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Compare each metric between the first and last profiles produced by ``profile_nulls``."""
    sort_key = f"struct({', '.join(order_by)})"
    first_and_last = profiles.selectExpr(
        f"min_by(profile, {sort_key}) AS old", f"max_by(profile, {sort_key}) AS new"
    )
    metrics = profiles.schema["profile"].dataType.names
    stack_args = ", ".join(
        f"'{metric}', old.{metric}, new.{metric}" for metric in metrics
    )
    return classify_drift(
        first_and_last.selectExpr(
            f"'{dataset}' AS dataset",
            f"stack({len(metrics)}, {stack_args}) AS (metric, old_count, new_count)",
            "old.row_count AS old_rows",
            "new.row_count AS new_rows",
        )
    )


def classify_drift(counts: DataFrame, *extra_cols: str) -> DataFrame:
    """Classify each metric's drift from ``old_count``/``old_rows`` to ``new_count``/``new_rows``.

    Comparisons use exact integer arithmetic, so a change equal to a threshold never triggers it.
    """
    to_decimal = "CAST(coalesce({}, 0) AS decimal(17,0))".format
    # Each metric is the fraction value / base, and the change from old to new is moved / scale.
    fractions = counts.selectExpr(
        "*",
        "metric = 'row_count' AS is_size",
        f"{to_decimal('old_count')} AS old_value",
        f"{to_decimal('new_count')} AS new_value",
        f"{to_decimal('if(is_size, 1, greatest(old_rows, 1))')} AS old_base",
        f"{to_decimal('if(is_size, 1, greatest(new_rows, 1))')} AS new_base",
        "new_value * old_base - old_value * new_base AS moved",
        "if(is_size, old_value, old_base * new_base) AS scale",
    )
    level_sql = f"""
        CASE WHEN is_size AND 100 * abs(moved) > {ROW_COUNT_ALERT_THRESHOLD} * scale THEN 'alert'
             WHEN NOT is_size AND 100 * moved > {NULL_RATE_ALERT_THRESHOLD} * scale THEN 'alert'
             WHEN 100 * abs(moved) > {NOTICE_THRESHOLD} * scale THEN 'notice'
             ELSE 'ok' END"""
    return fractions.selectExpr(
        "dataset",
        "metric",
        "double(old_value) / double(old_base) AS baseline_value",
        "double(new_value) / double(new_base) AS current_value",
        "try_divide(double(moved), double(scale)) AS delta",
        f"{level_sql} AS drift_level",
        *extra_cols,
    )


def check_staleness(
    lines: DataFrame, stored_lines: DataFrame, as_of: date
) -> DataFrame:
    """Report three staleness signals for the store. Exported ``lines`` must include balances."""
    age_days = datediff(lit(as_of), to_utc_date(F.max("updated_at"))).cast("bigint")
    load_age_signal = stored_lines.agg(age_days.alias("observed")).selectExpr(
        "'days_since_load' AS signal_name",
        "observed",
        f"(observed <= {STALE_AFTER_DAYS}) IS NOT TRUE AS is_stale",
    )
    stale_lines = {
        "lines_never_validated": lines.join(stored_lines, "po_line_id", "left_anti"),
        "open_lines_without_share": lines.where("cost_impact_pct IS NULL"),
    }
    count_signals = [
        df.selectExpr(
            f"'{name}' AS signal_name",
            "count(*) AS observed",
            "count(*) > 0 AS is_stale",
        )
        for name, df in stale_lines.items()
    ]
    return union_all([load_age_signal, *count_signals])


def run_post_load_checks(
    store: Mapping[str, DataFrame],
    exported_lines: DataFrame,
    as_of: date,
    rules: BusinessRules = DEFAULT_RULES,
) -> DataFrame:
    """Run ten checks on the store's tables and return checked and flagged row counts for each."""
    is_closed, is_open = (
        col("is_active") & (orders.is_closed(rules) == flag) for flag in (True, False)
    )
    is_settled = (
        "cost_impact_pct = 1 AND open_po_value = 0 AND cost_impact_value = po_value_usd"
    )
    lines = store["po_line_items"].withColumns({"closed": is_closed, "open": is_open})
    pending_counts = (
        store["po_mappings"].where("requires_confirmation").groupBy("rule_id").count()
    )
    wbs_counts = store["wbs_details"].groupBy("wbs_number").count()

    def run_checks(
        df: DataFrame, weight: str = "1", **checks: tuple[str, str]
    ) -> DataFrame:
        count_where = (
            f"coalesce(sum({weight}) FILTER (WHERE ({{}}) AND ({{}})), 0)".format
        )
        stack_args = (
            f"'{name}', {count_where(scope, 'true')}, {count_where(scope, condition)}"
            for name, (scope, condition) in checks.items()
        )
        stack_sql = f"stack({len(checks)}, {', '.join(stack_args)})"
        return df.selectExpr(f"{stack_sql} AS (check_name, checked_rows, flagged_rows)")

    is_stale = f"datediff(DATE '{as_of}', snapshot_date) > {STALE_AFTER_DAYS}"
    return union_all(
        [
            run_checks(
                lines,
                negative_cost=("is_active", "cost_impact_value < 0"),
                negative_open_value=("is_active", "open_po_value < 0"),
                closed_unsettled=("closed", f"({is_settled}) IS NOT TRUE"),
                open_without_share=(
                    "open",
                    "(cost_impact_pct BETWEEN 0 AND 1) IS NOT TRUE",
                ),
                never_validated=("true", "wbs_validated IS NULL"),
            ),
            run_checks(
                merge.classify_load_actions(store["po_line_items"], exported_lines),
                reload_changes=(
                    "action != 'insert'",
                    "action NOT IN ('same', 'stay_inactive')",
                ),
            ),
            run_checks(store["grir_exposures"], stale_snapshot=("true", is_stale)),
            run_checks(wbs_counts, "count", wbs_repeated=("true", "count > 1")),
            run_checks(
                store["po_mappings"],
                awaiting_confirmation=("true", "requires_confirmation"),
            ),
            run_checks(
                store["pr_pre_mappings"].join(pending_counts, "rule_id", "left"),
                rule_in_inbox=("true", "count > 0"),
            ),
        ]
    )
