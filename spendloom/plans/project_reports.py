"""Reports on project budgets and the spend mapped to them.

Reports reflect the stored PO lines as they would be after loading the current exports. Lines and
mappings are read from the store in ``output_dir``, or from the dumps if it is not set.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendloom.operators import forecasts, orders, spend
from spendloom.plans.datasets import Datasets
from spendloom.plans.defaults import EXPORT_DAY
from spendloom.plans.views import MAPPING_DETAIL_VIEW, PROJECT_FINANCIALS_VIEW

log = logging.getLogger(__name__)


def mapping_detail(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each mapping to its budget line, project and PO line, and register a temp view."""
    data = Datasets.of(spark, data_dir, output_dir)
    lines_df = orders.with_balances(data.lines, data.mapped.cost_totals, data.rules)
    planning_dfs = map(data.table, ("po_mappings", "cost_breakdown", "projects"))
    detail_df = spend.mapping_detail(*planning_dfs, data.stored_lines_after(lines_df))
    detail_df.createOrReplaceTempView(MAPPING_DETAIL_VIEW)
    return detail_df


def project_financials(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return budget, commitments, actual and future impact per project; register a temp view."""
    financials_df = spend.select_financials_view(
        Datasets.of(spark, data_dir, output_dir).project_financials
    )
    financials_df.createOrReplaceTempView(PROJECT_FINANCIALS_VIEW)
    return financials_df


def project_kpis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = EXPORT_DAY,
) -> DataFrame:
    """Return each project's budget variance, utilisation and monthly burn rate."""
    return spend.project_kpis(
        Datasets.of(spark, data_dir, output_dir).project_financials, as_of
    )


def financial_control_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return budget, commitments, impact and uncommitted budget per project and cost line."""
    data = Datasets.of(spark, data_dir, output_dir)
    projects_df = data.table("projects")
    budget_lines_df = data.table("cost_breakdown")
    return spend.build_control_matrix(
        projects_df, budget_lines_df, data.split_allocations
    )


def split_mapped_amount(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split each mapped amount into actual and future P&L impact."""
    data = Datasets.of(spark, data_dir, output_dir)
    lines_df = data.stored_lines_after(data.mapped.balances)
    mapped_df = spend.join_stored_lines(data.table("po_mappings"), lines_df)
    return spend.with_actual_future_split(mapped_df, data.rules).select(
        "mapping_id",
        "mapped_amount",
        "share",
        "used_fallback",
        "actual_amount",
        "future_amount",
    )


def pl_timeline(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = EXPORT_DAY,
    months_ahead: int = 3,
) -> DataFrame:
    """Return each project's actual and future P&L impact by delivery month."""
    data = Datasets.of(spark, data_dir, output_dir)
    return spend.build_timeline(data.split_allocations, as_of, months_ahead)


def amortised_spend_timeline(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = EXPORT_DAY,
    months_ahead: int = 3,
    amortisation_months: int = 12,
) -> DataFrame:
    """Return the P&L timeline with amortised mappings spread over their user-entered periods."""
    data = Datasets.of(spark, data_dir, output_dir)
    allocations_df = data.split_allocations
    terms_df = data.table_or_empty("amortisation_terms")
    if (
        implausible_count := spend.get_latest_amortisation_terms(terms_df, data.rules)
        .where("NOT is_plausible")
        .count()
    ):
        log.warning(
            "%d implausible periods count as %d months",
            implausible_count,
            amortisation_months,
        )
    timeline_args = as_of, months_ahead, amortisation_months
    return spend.build_amortised_timeline(
        allocations_df, terms_df, *timeline_args, data.rules
    )


def budget_burn_down(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = EXPORT_DAY,
) -> DataFrame:
    """Return each project's burn-down of its latest budget by recognised cost per posting month."""
    data = Datasets.of(spark, data_dir, output_dir)
    budgets_df = forecasts.get_project_budgets(
        data.table("projects"), data.table("cost_breakdown")
    )
    allocations_df = data.allocations_of(data.mapped.balances)
    return spend.compute_burn_down(
        allocations_df, data.mapped.ledger, budgets_df, as_of
    )


def promise_dates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, count: int = 10
) -> DataFrame:
    """Return each project's earliest delivery dates that still have future spend."""
    return spend.promise_dates(
        Datasets.of(spark, data_dir, output_dir).split_allocations, count
    )


def majority_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Roll up mapped lines by PO and project, taking the mode of vendor, location and category."""
    data = Datasets.of(spark, data_dir, output_dir)
    return spend.rollup_with_mode(data.allocations_of(data.lines))


def budget_hierarchy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Roll up budgets and commitments by business line, cost line, spend type and sub-category."""
    data = Datasets.of(spark, data_dir, output_dir)
    return forecasts.rollup_budget_hierarchy(
        *map(data.table, ("projects", "cost_breakdown", "po_mappings"))
    )


def latest_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version number and total of each project's latest forecast."""
    data = Datasets(spark, data_dir)
    return forecasts.get_project_budgets(
        data.table("projects"), data.table("cost_breakdown")
    )


def compare_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each budget line across its project's two latest forecast versions."""
    data = Datasets(spark, data_dir)
    return forecasts.compare_versions(
        data.table("projects"), data.table("cost_breakdown")
    )


def effective_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft the next forecast by coalescing the user override, latest forecast and baseline."""
    data = Datasets(spark, data_dir)
    return forecasts.draft_next_version(
        data.table("projects"), data.table("cost_breakdown")
    )
