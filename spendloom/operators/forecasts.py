"""Project budgets: forecast versions and the budget hierarchy.

Versions and forecasts are small arrays nested in their project and budget line, so they are
evaluated per row after a single join. Versions with the same number are treated as one version.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from spendloom.functions.money import coalesce_to_zero, total
from spendloom.operators.skew import HotKeys

HIERARCHY_LEVELS = (
    "sub_business_line",
    "cost_line",
    "spend_type",
    "spend_sub_category",
)

_VERSION_NUMBERS = (
    "sort_array(array_distinct(array_compact(forecast_versions.version_number)), false)"
)


def get_latest_budgets(
    projects_df: DataFrame, budget_lines_df: DataFrame, *group_cols: str
) -> DataFrame:
    """Sum each project's latest version, even if it is empty, grouped by ``group_cols``."""
    return (
        _with_latest_versions(projects_df, budget_lines_df)
        .groupBy("project_id", *group_cols)
        .agg(total(expr(_sum_costs_sql("new_costs"))).alias("total_budget"))
    )


def get_project_budgets(
    projects_df: DataFrame, budget_lines_df: DataFrame
) -> DataFrame:
    """Return every project with its latest version number and total budget, which defaults to 0."""
    return projects_df.join(
        get_latest_budgets(projects_df, budget_lines_df), "project_id", "left"
    ).select(
        "project_id",
        expr(f"get({_VERSION_NUMBERS}, 0) AS latest_version"),
        coalesce_to_zero("total_budget").alias("total_budget"),
    )


def compare_versions(projects_df: DataFrame, budget_lines_df: DataFrame) -> DataFrame:
    """Compare each budget line across its project's two latest versions; a missing forecast is 0."""
    return (
        _with_latest_versions(projects_df, budget_lines_df)
        .where(
            "old_version IS NOT NULL AND array_size(old_costs) + array_size(new_costs) > 0"
        )
        .selectExpr(
            "cost_breakdown_id",
            "project_id",
            "old_version",
            "new_version",
            f"{_sum_costs_sql('old_costs')} AS old_cost",
            f"{_sum_costs_sql('new_costs')} AS new_cost",
        )
        .withColumn("delta", expr("new_cost - old_cost"))
    )


def draft_next_version(projects_df: DataFrame, budget_lines_df: DataFrame) -> DataFrame:
    """Draft each budget line's next forecast: the user's edit, else latest forecast, else baseline."""
    forecast_sql = f"if(exists(new_costs, cost -> cost IS NOT NULL), {_sum_costs_sql('new_costs')}, NULL)"
    cost_source_sql = """
        CASE WHEN edited_cost IS NOT NULL THEN 'edit'
             WHEN forecast IS NOT NULL THEN 'forecast'
             ELSE 'baseline' END"""
    return (
        _with_latest_versions(projects_df, budget_lines_df)
        .withColumn("forecast", expr(forecast_sql))
        .selectExpr(
            "cost_breakdown_id",
            "project_id",
            "coalesce(new_version, 0) + 1L AS next_version",
            "coalesce(edited_cost, forecast, budget_cost) AS effective_cost",
            f"{cost_source_sql} AS cost_source",
        )
    )


def rollup_budget_hierarchy(
    projects_df: DataFrame, budget_lines_df: DataFrame, mappings_df: DataFrame
) -> DataFrame:
    """Roll up each project's baseline budget and commitments at each of the ``HIERARCHY_LEVELS``."""
    committed_df = mappings_df.groupBy("cost_breakdown_id").agg(
        expr("sum(mapped_amount) AS committed")
    )
    leaves_df = HotKeys.find(budget_lines_df, "project_id").join(
        budget_lines_df.join(committed_df, "cost_breakdown_id", "left"),
        projects_df.select("project_id", "sub_business_line"),
        ["cost_breakdown_id"],
        "inner",
    )
    grouping_sets = [
        ["project_id", *HIERARCHY_LEVELS[:depth]]
        for depth in range(1, len(HIERARCHY_LEVELS) + 1)
    ]
    rollup_df = leaves_df.groupingSets(grouping_sets, *grouping_sets[-1]).agg(
        expr(f"{len(HIERARCHY_LEVELS)} - bit_count(grouping_id()) AS depth"),
        expr("count(*) AS budget_lines"),
        total("budget_cost").alias("budget_cost"),
        total("committed").alias("committed_amount"),
    )
    return rollup_df.fillna("", list(HIERARCHY_LEVELS)).selectExpr(
        "project_id",
        "depth",
        *HIERARCHY_LEVELS,
        "budget_lines",
        "budget_cost",
        "committed_amount",
    )


def _with_latest_versions(
    projects_df: DataFrame, budget_lines_df: DataFrame
) -> DataFrame:
    """Add the project's two highest version numbers to each budget line, with its costs in each."""
    versions_df = projects_df.selectExpr(
        "project_id",
        "forecast_versions",
        f"get({_VERSION_NUMBERS}, 0) AS new_version",
        f"get({_VERSION_NUMBERS}, 1) AS old_version",
    ).selectExpr(
        "project_id",
        "new_version",
        "old_version",
        "filter(forecast_versions, v -> v.version_number = new_version).version_id AS new_ids",
        "filter(forecast_versions, v -> v.version_number = old_version).version_id AS old_ids",
    )
    hot_keys = HotKeys.find(budget_lines_df, "project_id")
    build_costs_sql = "filter(forecasts, f -> array_contains({}, f.version_id)).forecasted_cost".format
    return hot_keys.join(
        budget_lines_df, versions_df, ["cost_breakdown_id"]
    ).selectExpr(
        "*",
        f"{build_costs_sql('new_ids')} AS new_costs",
        f"{build_costs_sql('old_ids')} AS old_costs",
    )


def _sum_costs_sql(costs_col: str) -> str:
    return f"aggregate(array_compact({costs_col}), CAST(0 AS decimal(38,2)), (sum, cost) -> sum + cost)"
