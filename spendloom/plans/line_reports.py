"""Reports on order lines and their related vendors, requisitions, WBS and reservations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spendloom.operators import (
    change_requests,
    components,
    lookups,
    orders,
    reservations,
    wbs,
)
from spendloom.operators.skew import HotKeys
from spendloom.plans.datasets import Datasets
from spendloom.session import materialize


def line_open_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's open quantity and value, and its recognised cost and share."""
    return Datasets(spark, data_dir).balances.select(
        "po_line_id", *orders.BALANCE_COLUMNS
    )


def line_status_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's blocking, closure, capex and WBS flags, and its lifecycle status."""
    statuses = Datasets(spark, data_dir).statuses
    return statuses.select("po_line_id", *orders.FLAG_COLUMNS, "po_lifecycle_status")


def line_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with counts of closed, blocked and capex lines and their WBS coverage."""
    data = Datasets(spark, data_dir)
    return orders.summarize_lines(data.statuses, data.rules)


def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's value, recognised cost, open value, unfinished lines and next delivery."""
    data = Datasets(spark, data_dir)
    return orders.compute_order_totals(orders.with_status(data.balances, data.rules))


def line_cancellation_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each line's lifecycle status, overridden by its latest decided cancellation request."""
    data = Datasets.of(spark, data_dir, output_dir)
    lines = orders.with_status(data.balances, data.rules)
    return change_requests.with_cancellations(lines, data.table("stored_lines"))


def change_request_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise user requests to cancel or change active lines, by type and status."""
    return change_requests.summarize_requests(
        Datasets.of(spark, data_dir, output_dir).table("stored_lines")
    )


def change_request_impact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the per-line impact of outstanding requests to cancel, resize or reschedule."""
    data = Datasets.of(spark, data_dir, output_dir)
    # Few lines have a request, so filter first and build the ledger only for those.
    requests = materialize(
        change_requests.get_outstanding_requests(data.table("stored_lines"))
    )
    affected_data = data.using(
        kept_lines=data.kept_lines.join(requests, "po_line_id", "left_semi")
    )
    return change_requests.compute_request_impact(
        affected_data.balances, requests, data.rules
    )


def business_unit_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign lines to business units using business line and location rules."""
    data = Datasets(spark, data_dir)
    lines = orders.with_location(data.kept_lines, data.lookups)
    return lookups.business_unit_lines(lines, data.lookups)


def vendor_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate spend by vendor family, resolving ownership chains, acquisitions and cycles."""
    return components.build_vendor_families(Datasets(spark, data_dir).table("po_lines"))


def requisition_order_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group orders connected by shared requisitions so they can be reviewed as one purchase."""
    return components.build_order_groups(Datasets(spark, data_dir).requisitioned_lines)


def wbs_cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up ordered, recognised and open value by WBS number, operation and field project."""
    data = Datasets(spark, data_dir)
    hot_keys = HotKeys.find(
        data.table("po_lines").where("wbs_number IS NOT NULL"), "wbs_number"
    )
    return wbs.rollup_costs(data.balances, wbs.master(data.wbs_mentions), hot_keys)


def wbs_with_codes(
    spark: SparkSession, data_dir: str, codes: Sequence[str] = ("PUMP", "INSP")
) -> DataFrame:
    """Return the WBS numbers that match any or all of the given business line codes."""
    return wbs.filter_by_business_lines(Datasets(spark, data_dir).wbs_details, codes)


def top_sbl_codes(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the most frequent business line codes in the WBS master."""
    return wbs.get_top_business_lines(Datasets(spark, data_dir).wbs_details, count)


def reservation_supply_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the lines supplying reservations have enough open quantity and arrive on time."""
    data = Datasets(spark, data_dir)
    return reservations.check_supply(data.reservations, data.balances)
