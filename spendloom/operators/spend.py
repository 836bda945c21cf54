"""Project spend reports, splitting mapped spend into actual and future profit and loss impact.

The reports start from ``build_allocations``, which joins each mapping to its budget and PO lines.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    datediff,
    expr,
    greatest,
    lead,
    lit,
    trunc,
    when,
)

from spendloom.functions.money import coalesce_to_zero, round_half_ceiling, total
from spendloom.operators import forecasts
from spendloom.operators.columns import deduplicate_by_key
from spendloom.operators.ordering import top_n_per_group
from spendloom.operators.skew import HotKeys
from spendloom.rules import DEFAULT_RULES, BusinessRules
from spendloom.schemas import INVOICE, RECEIPT
from spendloom.session import materialize

DETAIL_LINE_COLUMNS = (
    "po_line_id",
    "po_number",
    "vendor_name",
    "po_value_usd",
    "open_po_value",
    "cost_impact_value",
    "cost_impact_pct",
    "expected_delivery_date",
    "po_receipt_status",
    "location",
    "nis_line",
    "is_active",
)

_PROJECT_ID_SQL = "coalesce(budget_project_id, project_id)"
_IMPACT_COLUMNS = ("actual_amount", "future_amount")

DAYS_PER_MONTH = 30.4375
# Fallback burn rate start date for projects with neither a start date nor an order.
DEFAULT_BURN_START = date(2024, 1, 1)


def join_stored_lines(mappings_df: DataFrame, stored_lines_df: DataFrame) -> DataFrame:
    """Left join mappings to their stored PO lines. Line columns are null if there is no match."""
    lines_df = stored_lines_df.selectExpr(
        "po_line_item_id",
        *DETAIL_LINE_COLUMNS,
        "po_creation_date",
        "created_at AS po_created_at",
    )
    renamed_df = mappings_df.withColumnsRenamed(
        {"po_line_item_id": "mapped_line", "created_at": "mapping_created_at"}
    )
    return renamed_df.join(
        lines_df, expr("mapped_line = po_line_item_id"), "left"
    ).drop("mapped_line")


def build_allocations(
    mappings_df: DataFrame, budget_lines_df: DataFrame, stored_lines_df: DataFrame
) -> DataFrame:
    """Join each mapping to its PO line and budget line.

    A partial mapping has no budget line and supplies its own project and spend type.
    """
    budget_df = budget_lines_df.selectExpr(
        "cost_breakdown_id",
        "project_id AS budget_project_id",
        "spend_type AS budget_spend_type",
        "cost_line",
        "spend_sub_category",
        "budget_cost",
    )
    hot_keys = HotKeys.find(mappings_df, "cost_breakdown_id")
    return hot_keys.join(
        join_stored_lines(mappings_df, stored_lines_df), budget_df, ["mapping_id"]
    ).withColumns(
        {
            "cost_breakdown_id": expr(
                "if(budget_project_id IS NULL, NULL, cost_breakdown_id)"
            ),
            "project_id": expr(_PROJECT_ID_SQL),
            "spend_type": expr("coalesce(budget_spend_type, spend_type)"),
        }
    )


def mapping_detail(
    mappings_df: DataFrame,
    budget_lines_df: DataFrame,
    projects_df: DataFrame,
    stored_lines_df: DataFrame,
) -> DataFrame:
    """Build the denormalised reporting view of all mappings."""
    budget_df = budget_lines_df.selectExpr(
        "cost_breakdown_id", "project_id AS budget_project_id"
    )

    def resolve_project_id(sample_df: DataFrame) -> DataFrame:
        joined_df = sample_df.join(budget_df, "cost_breakdown_id", "left")
        return joined_df.selectExpr(f"{_PROJECT_ID_SQL} AS project_id")

    hot_keys = HotKeys.find(mappings_df, "project_id", resolve_project_id)
    allocations_df = build_allocations(mappings_df, budget_lines_df, stored_lines_df)
    project_names_df = projects_df.select("project_id", "project_name")
    return hot_keys.join(allocations_df, project_names_df, ["mapping_id"]).selectExpr(
        "mapping_id",
        "mapped_amount",
        "mapping_source",
        "requires_confirmation",
        "confirmed_at",
        "mapping_created_at",
        "cost_breakdown_id",
        "cost_line",
        "spend_type",
        "spend_sub_category",
        "budget_cost",
        "project_id",
        "project_name",
        "po_line_item_id",
        *DETAIL_LINE_COLUMNS,
        "po_created_at",
    )


def with_actual_future_split(
    mappings_df: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Split each mapped amount by its line's recognised share, rounding each part independently."""
    return mappings_df.withColumn("share", _recognised_share(rules)).withColumns(
        {
            "used_fallback": expr("cost_impact_pct IS NULL"),
            "actual_amount": round_half_ceiling(expr("mapped_amount * share")),
            "future_amount": round_half_ceiling(expr("mapped_amount * (1 - share)")),
        }
    )


def project_financials(
    projects_df: DataFrame,
    budget_lines_df: DataFrame,
    allocations_df: DataFrame,
    rules: BusinessRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute each project's latest budget, commitments, and unrounded actual and future impact.

    Mappings without a budget line are excluded. Amounts include inactive lines, whereas the counts
    and ``first_order_date`` cover active lines only.
    """
    spend_df = (
        allocations_df.where("budget_project_id IS NOT NULL")
        .withColumn("share", _recognised_share(rules))
        .groupBy("project_id")
        .agg(
            expr("sum(mapped_amount) AS committed"),
            expr("sum(mapped_amount * share) AS actual"),
            expr("sum(mapped_amount * (1 - share)) AS future"),
            expr("count(DISTINCT if(is_active, po_number, NULL)) AS po_count"),
            expr("count_if(is_active) AS line_item_count"),
            expr("min(if(is_active, po_creation_date, NULL)) AS first_order_date"),
        )
    )
    return (
        projects_df.join(
            forecasts.get_latest_budgets(projects_df, budget_lines_df),
            "project_id",
            "left",
        )
        .join(spend_df, "project_id", "left")
        .select(
            "project_id",
            "project_name",
            "sub_business_line",
            coalesce_to_zero("total_budget").alias("total_budget"),
            coalesce_to_zero("committed").alias("total_committed"),
            coalesce_to_zero("actual", 8).alias("actual_pl_impact"),
            coalesce_to_zero("future", 8).alias("future_pl_impact"),
            expr("coalesce(po_count, 0) AS po_count"),
            expr("coalesce(line_item_count, 0) AS line_item_count"),
            "start_date",
            "first_order_date",
        )
    )


def select_financials_view(financials_df: DataFrame) -> DataFrame:
    """Select the ``project_financials`` columns that are exposed to reports."""
    return financials_df.drop("start_date", "first_order_date")


def build_control_matrix(
    projects_df: DataFrame, budget_lines_df: DataFrame, impact_df: DataFrame
) -> DataFrame:
    """Compute the latest budget, committed spend and remaining budget per project and cost line."""
    group_keys = ["project_id", "cost_line"]
    amount_sources = {
        "committed_amount": "mapped_amount",
        "actual_amount": "actual_amount",
        "future_amount": "future_amount",
    }
    spend_df = impact_df.groupBy(group_keys).agg(
        *(F.sum(source).alias(name) for name, source in amount_sources.items())
    )
    return (
        forecasts.get_latest_budgets(projects_df, budget_lines_df, "cost_line")
        .join(spend_df, group_keys, "left")
        .select(
            *group_keys,
            "total_budget",
            *(coalesce_to_zero(name).alias(name) for name in amount_sources),
        )
        .withColumn("uncommitted_budget", expr("total_budget - committed_amount"))
    )


def project_kpis(financials_df: DataFrame, as_of: date) -> DataFrame:
    """Compute budget variance, utilisation and monthly burn rate, prorating partial months."""
    burn_start = coalesce("start_date", "first_order_date", lit(DEFAULT_BURN_START))
    days_elapsed = datediff(lit(as_of), burn_start)
    # With two operands of precision 38, Spark would reduce the scale of the result.
    variance_sql = (
        "CAST(total_budget AS decimal(37,8)) - CAST(actual_pl_impact AS decimal(37,8))"
    )
    return financials_df.withColumns(
        {
            "burn_start": burn_start,
            "months_elapsed": when(days_elapsed > 0, days_elapsed / DAYS_PER_MONTH),
        }
    ).selectExpr(
        "project_id",
        f"{variance_sql} AS budget_variance",
        "try_divide(100 * double(actual_pl_impact), double(total_budget)) AS utilisation_pct",
        "burn_start",
        "months_elapsed",
        "double(actual_pl_impact) / months_elapsed AS burn_rate",
    )


def build_timeline(impact_df: DataFrame, as_of: date, months_ahead: int) -> DataFrame:
    """Aggregate actual and future impact per project and delivery month, filling missing months.

    The timeline ends ``months_ahead`` after ``as_of``; later deliveries fall in its last month.
    """
    horizon = _month_start_after(as_of, months_ahead)
    return _aggregate_monthly(
        impact_df.withColumn("month_start", _capped_delivery_month(horizon)),
        _IMPACT_COLUMNS,
        horizon,
    )


def build_amortised_timeline(
    impact_df: DataFrame,
    terms_df: DataFrame,
    as_of: date,
    months_ahead: int,
    default_months: int,
    rules: BusinessRules = DEFAULT_RULES,
) -> DataFrame:
    """Like ``build_timeline``, but spread both impacts of amortised mappings over monthly instalments.

    Each mapping uses its latest record in ``terms_df``. A missing start date defaults to the
    delivery month, and a missing or out-of-range period to ``default_months``. Instalments differ
    by at most a cent, sum exactly to the total, and may run past the end of the unamortised timeline.
    """
    horizon = _month_start_after(as_of, months_ahead)
    terms_start_month = expr("if(is_amortised, trunc(start_date, 'month'), NULL)")
    instalment_count_sql = f"""
        CASE WHEN is_amortised IS NOT TRUE THEN 1
             WHEN is_plausible THEN period_months
             ELSE {default_months} END"""
    cumulative_cents_sql = "({} * 100 * {} div instalments)".format
    instalments_df = (
        impact_df.join(
            get_latest_amortisation_terms(terms_df, rules), "mapping_id", "left"
        )
        .withColumn(
            "first_month", coalesce(terms_start_month, _capped_delivery_month(horizon))
        )
        .withColumn("instalments", expr(instalment_count_sql))
        .withColumn("n", expr("explode(sequence(1, instalments))"))
        .selectExpr(
            "project_id",
            "add_months(first_month, n - 1) AS month_start",
            *(
                f"({cumulative_cents_sql(c, 'n')} - {cumulative_cents_sql(c, '(n - 1)')}) * 0.01 AS {c}"
                for c in _IMPACT_COLUMNS
            ),
        )
    )
    return _aggregate_monthly(instalments_df, _IMPACT_COLUMNS, horizon)


def get_latest_amortisation_terms(
    terms_df: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Return each mapping's latest terms; ``is_plausible`` flags whether a given period is in range."""
    is_plausible = col("period_months").between(1, rules.max_amortisation_months)
    latest_df = deduplicate_by_key(terms_df, ["mapping_id"], [-col("source_seq")])
    return latest_df.withColumn("is_plausible", is_plausible)


def aggregate_posted_cost(transactions_df: DataFrame, group_key: str) -> DataFrame:
    """Aggregate transaction count, receipt cost and invoice cost by ``group_key``."""
    cost_sql = "if(transaction_type = '{}', cost_impact_amount, NULL)".format
    return transactions_df.groupBy(group_key).agg(
        count("*").alias("transaction_count"),
        total(expr(cost_sql(RECEIPT))).alias("receipt_cost"),
        total(expr(cost_sql(INVOICE))).alias("invoice_cost"),
    )


def build_cost_statement(
    transactions_df: DataFrame,
    stored_lines_df: DataFrame,
    detail_df: DataFrame,
    financials_df: DataFrame,
) -> DataFrame:
    """Aggregate the given stored transactions per line and join its mapping and project financials.

    If a line has several mappings, the one with the lowest id is used.
    """
    costs_df = aggregate_posted_cost(transactions_df, "po_line_item_id")
    line_columns = ["nis_line", "is_capex"]
    project_columns = ["total_budget", "total_committed"]
    mapping_columns = ["project_id", "cost_breakdown_id", "requires_confirmation"]
    mappings_df = detail_df.select("po_line_id", "mapping_id", *mapping_columns).dropna(
        subset="po_line_id"
    )
    first_mappings_df = materialize(
        deduplicate_by_key(mappings_df, ["po_line_id"], ["mapping_id"])
    )
    mapping_financials_df = HotKeys.find(first_mappings_df, "project_id").join(
        first_mappings_df,
        financials_df.select("project_id", *project_columns),
        ["po_line_id"],
    )
    return (
        stored_lines_df.select("po_line_item_id", "po_line_id", *line_columns)
        .join(mapping_financials_df, "po_line_id", "left")
        .join(costs_df, "po_line_item_id")
        .select(
            "po_line_id",
            *costs_df.columns[1:],
            *line_columns,
            *mapping_columns,
            *project_columns,
        )
    )


def compute_burn_down(
    allocations_df: DataFrame, ledger_df: DataFrame, budgets_df: DataFrame, as_of: date
) -> DataFrame:
    """Compute recognised cost and remaining budget per project and posting month.

    A mapped line contributes its full recognised value. Any residual not covered by dated postings,
    such as when a line is closed early, is assigned to its last posting month, or to the ``as_of``
    month if it has no dated postings.
    """
    recognised_df = allocations_df.where(
        "cost_breakdown_id IS NOT NULL AND cost_impact_value > 0"
    )
    monthly_postings_df = (
        ledger_df.where("posting_date IS NOT NULL")
        .groupBy("po_line_id", trunc("posting_date", "month").alias("month_start"))
        .agg(F.sum("cost_impact_amount").alias("posted"))
    )
    line_window = Window.partitionBy("po_line_id", "mapping_id")
    residual = col("cost_impact_value") - F.sum("posted").over(line_window)
    is_last_month = col("month_start") == F.max("month_start").over(line_window)
    costs_df = (
        recognised_df.join(monthly_postings_df, "po_line_id", "left")
        .withColumn("month_start", coalesce("month_start", lit(as_of.replace(day=1))))
        .withColumn("posted", expr("coalesce(posted, 0)"))
        .withColumn(
            "cost_amount", col("posted") + when(is_last_month, residual).otherwise(0)
        )
    )
    return (
        _aggregate_monthly(costs_df, ("cost_amount",), horizon=col("month_start"))
        .withColumnRenamed("cumulative_amount", "cumulative_cost")
        .join(budgets_df.select("project_id", "total_budget"), "project_id")
        .withColumn("remaining_budget", expr("total_budget - cumulative_cost"))
    )


def promise_dates(impact_df: DataFrame, limit: int) -> DataFrame:
    """Return each project's earliest delivery dates with future spend, including overdue dates."""
    dates_df = (
        impact_df.where("project_id IS NOT NULL AND expected_delivery_date IS NOT NULL")
        .where("future_amount > 0")
        .groupBy("project_id", "expected_delivery_date")
        .agg(
            count("*").alias("mapping_count"),
            total("future_amount").alias("future_amount"),
        )
    )
    earliest_df = top_n_per_group(
        dates_df, ["project_id"], ["expected_delivery_date"], limit, "date_rank"
    )
    return earliest_df.select(
        "project_id",
        "date_rank",
        "expected_delivery_date",
        "mapping_count",
        "future_amount",
    )


def rollup_with_mode(allocations_df: DataFrame) -> DataFrame:
    """Roll up active mapped lines per PO and per project, with the mode of each attribute.

    Frequencies are counted by grouping, as ``mode`` would collect a project's values in one task.
    """
    attributes = ("vendor_name", "location", "nis_line")
    stack_args = ", ".join(f"'{name}', {name}" for name in attributes)
    group_keys = ("project_id", "rollup_level", "po_number")
    value_counts_df = (
        allocations_df.where("is_active AND project_id IS NOT NULL")
        .selectExpr(
            "project_id",
            "stack(2, 'po', po_number, 'project', '') AS (rollup_level, po_number)",
            "mapped_amount",
            *attributes,
        )
        .selectExpr(
            *group_keys,
            "mapped_amount",
            f"stack({len(attributes)}, {stack_args}) AS (topic, value)",
        )
        .groupBy(*group_keys, "topic", "value")
        .agg(expr("count(*) AS votes"), expr("sum(mapped_amount) AS amount"))
    )
    # Unpivoting repeats each line once per attribute, so any single attribute gives the totals.
    is_first_attribute = f"topic = '{attributes[0]}'"
    return value_counts_df.groupBy(*group_keys).agg(
        expr(f"sum(if({is_first_attribute}, votes, 0)) AS line_count"),
        total(expr(f"if({is_first_attribute}, amount, NULL)")).alias("mapped_amount"),
        *(
            expr(
                "min_by(value, struct(-votes, value))"
                f" FILTER (WHERE topic = '{name}' AND value IS NOT NULL) AS {name}"
            )
            for name in attributes
        ),
    )


def _recognised_share(rules: BusinessRules) -> Column:
    return coalesce("cost_impact_pct", lit(rules.fallback_share).cast("decimal(9,6)"))


def _month_start_after(base_date: date, months: int) -> Column:
    return add_months(lit(base_date.replace(day=1)), months)


def _capped_delivery_month(horizon: Column) -> Column:
    month = trunc("expected_delivery_date", "month")
    return when(month > horizon, horizon).otherwise(month)


def _aggregate_monthly(
    df: DataFrame, amount_columns: tuple[str, ...], horizon: Column
) -> DataFrame:
    """Sum amounts per project and month with a running total, zero-filling up to the horizon."""
    monthly_df = (
        df.where("project_id IS NOT NULL AND month_start IS NOT NULL")
        .groupBy("project_id", "month_start")
        .agg(*(total(name).alias(name) for name in amount_columns))
    )
    window = Window.partitionBy("project_id").orderBy("month_start")
    gap_end_month = add_months(lead("month_start").over(window), -1)
    return (
        monthly_df.withColumns(
            {
                "cumulative_amount": F.sum(expr(" + ".join(amount_columns))).over(
                    window
                ),
                "until": coalesce(gap_end_month, greatest(horizon, "month_start")),
            }
        )
        .selectExpr(
            "*",
            "explode(sequence(0, int(months_between(until, month_start)))) AS later",
        )
        .selectExpr(
            "project_id",
            "add_months(month_start, later) AS month_start",
            *(f"if(later = 0, {name}, 0) AS {name}" for name in amount_columns),
            "cumulative_amount",
        )
    )
