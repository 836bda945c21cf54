"""Reports on recognised cost and exposure (value invoiced but not received)."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spendloom.operators import exposure, ledger, orders, postings
from spendloom.operators.postings import Journal
from spendloom.plans.datasets import Datasets
from spendloom.plans.defaults import EXPORT_DAY, FIRST_MONTH_END, PREVIOUS_RUN_TIME


def exposure_aging_summary(
    spark: SparkSession, data_dir: str, snapshot_date: date = EXPORT_DAY
) -> DataFrame:
    """Summarise invoiced but unreceived value by age."""
    data = Datasets(spark, data_dir, snapshot_date=snapshot_date)
    return exposure.summarize_aging(data.exposures, snapshot_date, data.rules)


def month_end_exposure_history(
    spark: SparkSession,
    data_dir: str,
    first_month_end: date = FIRST_MONTH_END,
    as_of: date = EXPORT_DAY,
) -> DataFrame:
    """Return aged exposure at each month end before ``as_of``, using current scope and prices."""
    data = Datasets(spark, data_dir)
    last_month_end = as_of.replace(day=1) - timedelta(days=1)
    return exposure.sum_by_age_bucket(
        exposure.compute_month_end_exposures(
            data.journal, first_month_end, last_month_end, data.rules
        )
    )


def exposure_roll_forward(
    spark: SparkSession, data_dir: str, last_load: date = PREVIOUS_RUN_TIME.date()
) -> DataFrame:
    """Classify exposure since the last load as new, grown, reduced, cleared or unchanged."""
    data = Datasets(spark, data_dir)
    previous_data = data.using(
        journal=data.journal.where(col("first_seen") <= last_load)
    )
    return exposure.compute_roll_forward(previous_data.exposures, data.exposures)


def exposure_episodes(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_DAY
) -> DataFrame:
    """List each period when a simple line was invoiced ahead of receipt, with its peak and end."""
    return exposure.find_exposure_episodes(Datasets(spark, data_dir).journal, as_of)


def vendor_exposure_ranking(
    spark: SparkSession,
    data_dir: str,
    snapshot_date: date = EXPORT_DAY,
    count: int = 10,
) -> DataFrame:
    """Return the top vendors by invoiced but unreceived value at each location."""
    data = Datasets(spark, data_dir)
    extra_columns = ("plant_code", "vendor_id")
    journal = Journal.of(
        data.postings, postings.line_terms(data.kept_lines, data.rules, *extra_columns)
    )
    exposures = exposure.compute_open_exposures(
        journal, snapshot_date, data.rules, extra_columns
    )
    return exposure.rank_vendors_by_exposure(
        orders.with_location(exposures, data.lookups), count
    )


def monthly_cost_by_nis_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly and year-to-date recognised operating cost by income statement category."""
    data = Datasets(spark, data_dir)
    opex_lines = data.kept_lines.where(~orders.is_capex(data.rules))
    journal = Journal.of(
        data.postings, postings.line_terms(opex_lines, data.rules, "nis_line")
    )
    return ledger.compute_monthly_cost(ledger.cost_ledger(journal, "nis_line"))


def late_posting_restatement(
    spark: SparkSession, data_dir: str, last_load: date = PREVIOUS_RUN_TIME.date()
) -> DataFrame:
    """Report how postings that arrived since the last load changed each month's recognised cost."""
    return ledger.compute_restatement(Datasets(spark, data_dir).journal, last_load)


def three_way_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ordered, received and invoiced quantity of every line."""
    data = Datasets(spark, data_dir)
    return postings.three_way_match(data.kept_lines, data.postings)


def posting_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's running received and invoiced totals, for auditing cost and exposure."""
    return postings.compute_running_totals(Datasets(spark, data_dir).journal)


def repeated_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices that seem to be booked more than once, and what the extra copies are worth."""
    data = Datasets(spark, data_dir)
    return postings.find_duplicate_invoices(data.table("ir_postings"), data.kept_lines)
