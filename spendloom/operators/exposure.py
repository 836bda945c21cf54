"""GRIR exposure: quantities invoiced but not yet received on simple lines.

A simple line recognises cost only on receipt, so an invoice posted before its receipt is a cost
that has not yet reached the income statement. An exposure starts at the latest posting that took
the line's net quantity (invoiced minus received) above zero, and resets once receipts catch up.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    expr,
    greatest,
    last_day,
    lead,
    lit,
    months_between,
    when,
)

from spendloom.functions.dates import age_bucket, days_open
from spendloom.functions.money import total, value_at_line_price
from spendloom.functions.text import shown
from spendloom.operators.columns import explode_rows
from spendloom.operators.ordering import top_n_per_group
from spendloom.operators.postings import (
    NET_CHANGE,
    PRICE_COLUMNS,
    Journal,
    posting_sort_key,
    running_net,
)
from spendloom.operators.skew import SkewSplit, RunningSum
from spendloom.rules import DEFAULT_RULES, BusinessRules
from spendloom.schemas import PREPARED_SCHEMAS

# Filter on line terms that selects the lines eligible for exposure.
IN_SCOPE = "is_simple AND NOT is_closed"

_EXPOSURE_COLUMNS = PREPARED_SCHEMAS["grir_exposures"].names
_OPENS_EXPOSURE = f"(net > 0 AND net - {NET_CHANGE} <= 0)"
_CLEARS_EXPOSURE = f"(net <= 0 AND net - {NET_CHANGE} > 0)"


def compute_open_exposures(
    journal: Journal,
    snapshot_date: date,
    rules: BusinessRules = DEFAULT_RULES,
    line_columns: tuple[str, ...] = (),
) -> DataFrame:
    """Return one row per exposed line, with its age and ``line_columns`` from the journal's terms.

    ``snapshot_date`` is used only to compute the age; postings dated after it are still included.
    """
    group_columns = (*PRICE_COLUMNS, *line_columns)
    # Undated postings sort last, so if one opens an exposure, the latest start date is unknown.
    start_date_sql = f"""
        if(any({_OPENS_EXPOSURE} AND posting_date IS NULL), NULL, max(if({_OPENS_EXPOSURE}, posting_date, NULL)))"""
    exposures = (
        journal.running(IN_SCOPE, running_net())
        .groupBy(*group_columns)
        .agg(
            expr(f"CAST(sum({NET_CHANGE}) AS decimal(18,4)) AS grir_qty"),
            expr(f"{start_date_sql} AS first_exposure_date"),
        )
        .where("grir_qty > 0")
        .withColumn("grir_value", value_at_line_price("grir_qty"))
    )
    return age_exposures(exposures, snapshot_date, rules).selectExpr(
        *_EXPOSURE_COLUMNS, *line_columns
    )


def age_exposures(
    exposures: DataFrame,
    snapshot_date: date | Column,
    rules: BusinessRules = DEFAULT_RULES,
) -> DataFrame:
    """Set ``snapshot_date`` and compute each exposure's age and aging bucket as of that date."""
    age_days = days_open("first_exposure_date", snapshot_date)
    snapshot = exposures.withColumns(
        {"snapshot_date": lit(snapshot_date), "days_open": age_days}
    )
    return snapshot.withColumn("time_bucket", age_bucket(col("days_open"), rules))


def summarize_aging(
    exposures: DataFrame, snapshot_date: date, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate one snapshot by aging bucket, always including an ``ALL`` grand total row."""

    def build_summary_row(label: str, in_bucket: Column) -> tuple:
        quantity, value = (
            when(in_bucket, col(name)) for name in ("grir_qty", "grir_value")
        )
        return (
            label,
            snapshot_date,
            count_if(in_bucket),
            total(quantity, 4),
            total(value),
        )

    bucket_rows = [
        build_summary_row(label, col("time_bucket") == label)
        for label in rules.bucket_labels
    ]
    column_names = (
        "time_bucket",
        "snapshot_date",
        "line_count",
        "total_qty",
        "total_value",
    )
    summary = exposures.select(
        explode_rows(column_names, [*bucket_rows, build_summary_row("ALL", lit(True))])
    )
    return summary.where("line_count > 0 OR time_bucket = 'ALL'")


def sum_by_age_bucket(exposures: DataFrame) -> DataFrame:
    """Aggregate exposures by snapshot date and aging bucket."""
    return exposures.groupBy("snapshot_date", "time_bucket").agg(
        count("*").alias("line_count"),
        total("grir_qty", 4).alias("total_qty"),
        total("grir_value").alias("total_value"),
    )


def compute_roll_forward(opening: DataFrame, closing: DataFrame) -> DataFrame:
    """Break down the change in exposure between two snapshots by movement type."""
    previous = opening.selectExpr(
        "po_line_id", "grir_qty AS old_qty", "grir_value AS old_value"
    )
    movement = """
        CASE WHEN old_qty IS NULL THEN 'new'
             WHEN grir_qty IS NULL THEN 'cleared'
             WHEN grir_qty > old_qty THEN 'grown'
             WHEN grir_qty < old_qty THEN 'reduced'
             ELSE 'unchanged' END AS movement"""
    return (
        previous.join(closing, "po_line_id", "full")
        .groupBy(expr(movement))
        .agg(
            count("*").alias("line_count"),
            total("old_value").alias("opening_value"),
            total("grir_value").alias("closing_value"),
        )
        .withColumn("value_change", expr("closing_value - opening_value"))
    )


def compute_month_end_exposures(
    journal: Journal,
    first_month_end: date,
    last_month_end: date,
    rules: BusinessRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute point-in-time exposures at each month end from the postings dated on or before it.

    Postings are sorted once for all months and aggregated to one balance per line and month with
    activity. Each exposed balance is then forward-filled until the line's next such month.
    """
    month_end = greatest(last_day("posting_date"), lit(first_month_end)).alias(
        "month_end"
    )
    monthly_changes = (
        journal.where(col("posting_date") <= last_month_end)
        .running(IN_SCOPE, running_net())
        .groupBy(*PRICE_COLUMNS, month_end)
        .agg(
            expr(f"sum({NET_CHANGE}) AS net_change"),
            expr(f"max(if({_OPENS_EXPOSURE}, posting_date, NULL)) AS opened"),
        )
    )
    line_window = Window.partitionBy("po_line_id").orderBy("month_end")
    next_change_date = coalesce(
        lead("month_end").over(line_window),
        last_day(add_months(lit(last_month_end), 1)),
    )
    balances = monthly_changes.withColumns(
        {
            "grir_qty": F.sum("net_change").over(line_window).cast("decimal(18,4)"),
            "first_exposure_date": F.max("opened").over(line_window),
            "months_held": months_between(next_change_date, "month_end").cast("int"),
        }
    )
    forward_filled = (
        balances.where("grir_qty > 0")
        .withColumn("grir_value", value_at_line_price("grir_qty"))
        .withColumn("months_later", expr("explode(sequence(0, months_held - 1))"))
    )
    snapshot_date = expr("last_day(add_months(month_end, months_later))")
    return age_exposures(forward_filled, snapshot_date, rules).selectExpr(
        *_EXPOSURE_COLUMNS
    )


def find_exposure_episodes(journal: Journal, as_of: date) -> DataFrame:
    """Find each period in which a simple line, open or closed, had more invoiced than received."""
    episode_number = RunningSum(
        "episode_number", expr(f"int({_OPENS_EXPOSURE})"), posting_sort_key()
    )

    def assign_episode_numbers(df: DataFrame, split: SkewSplit) -> DataFrame:
        with_net = split.running(df.where("is_simple"), running_net())
        return split.running(
            with_net.where(f"net > 0 OR {_CLEARS_EXPOSURE}"), episode_number
        )

    episodes = (
        journal.per_line(assign_episode_numbers)
        .groupBy("po_line_id", "episode_number")
        .agg(
            expr(f"max(if({_OPENS_EXPOSURE}, posting_date, NULL)) AS start_date"),
            expr(f"max(if({_CLEARS_EXPOSURE}, posting_date, NULL)) AS end_date"),
            expr(f"NOT any({_CLEARS_EXPOSURE}) AS is_open"),
            expr("CAST(max(net) AS decimal(38,4)) AS peak_qty"),
        )
    )
    effective_end_date = when(col("is_open"), as_of).otherwise(col("end_date"))
    return episodes.withColumn("days_open", datediff(effective_end_date, "start_date"))


def rank_vendors_by_exposure(exposures: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` vendors by exposure value for each ``location``."""
    vendor_totals = (
        exposures.where("vendor_id IS NOT NULL")
        .groupBy(shown("location", "Unassigned").alias("location"), "vendor_id")
        .agg(
            count("*").alias("line_count"),
            total("grir_value").alias("exposure_value"),
            F.max("days_open").alias("max_days_open"),
        )
    )
    order_by = [desc("exposure_value"), "vendor_id"]
    return top_n_per_group(
        vendor_totals, ["location"], order_by, top_n, "vendor_rank"
    ).select(
        "location",
        "vendor_rank",
        "vendor_id",
        "line_count",
        "exposure_value",
        "max_days_open",
    )
