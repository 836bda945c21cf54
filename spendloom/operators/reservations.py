"""Open material reservations: workbook selection, cleaning and supply checks."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, isnull, lit, struct

from spendloom.functions import identifiers
from spendloom.functions.dates import date_sort_key, parse_date
from spendloom.functions.text import equals_ignore_case
from spendloom.operators.columns import first_matching_label
from spendloom.operators.skew import HotKeys, SkewSplit, RunningSum
from spendloom.rules import DEFAULT_RULES, BusinessRules
from spendloom.schemas import PREPARED_SCHEMAS

# These columns identify a workbook and sort workbooks from oldest to newest.
WORKBOOK_COLUMNS = ["file_modified_at", "file_name"]

CLEAN_COLUMNS = (
    "source_seq",
    "file_name",
    "reservation_line_id",
    "reservation_number",
    "reservation_line_number",
    "pegged_po_line",
    "pegged_po",
)


def newest_workbook(raw_df: DataFrame) -> DataFrame:
    """Return the rows of the most recently modified workbook. Ties go to the last file name."""
    latest_workbook = raw_df.agg(
        F.max(struct(*WORKBOOK_COLUMNS)).alias("workbook")
    ).select("workbook.*")
    return raw_df.join(broadcast(latest_workbook), WORKBOOK_COLUMNS, "left_semi")


def is_internal_transfer(rules: BusinessRules = DEFAULT_RULES) -> Column:
    """Return whether the profit centre and cost centre belong to the same internal business line.

    A null cost centre also matches if ``rules.internal_without_cost_center`` is set.
    """
    no_cost_center = isnull("cost_center_line") & rules.internal_without_cost_center
    conditions = (
        equals_ignore_case("profit_center_line", code)
        & (no_cost_center | equals_ignore_case("cost_center_line", code))
        for code in rules.internal_business_lines
    )
    return reduce(or_, conditions, lit(False))


def with_outcome(raw_df: DataFrame, rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    """Label each raw row with the first exclusion that applies, or as ``kept``."""
    exclusion_conditions = {
        "internal_transfer": is_internal_transfer(rules),
        "null_id": col("reservation_line_id").isNull(),
    }
    return raw_df.withColumn(
        "outcome", first_matching_label(exclusion_conditions, "kept")
    )


def clean(raw_df: DataFrame, rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    """Drop internal transfers, split the line ID, and normalize PO IDs to match the order export."""
    reservation_number, line_number = identifiers.split_line_id("reservation_line_id")
    return raw_df.where(~is_internal_transfer(rules)).withColumns(
        {
            "reservation_number": reservation_number,
            "reservation_line_number": line_number,
            "pegged_po_line": identifiers.normalize_line_id("pegged_po_line"),
            "pegged_po": identifiers.drop_float_suffix("pegged_po"),
        }
    )


def prepare_reservations(cleaned_df: DataFrame) -> DataFrame:
    """Map cleaned rows to the prepared schema, followed by the workbook columns.

    Rows without an ID are sheet footers and are dropped.
    """
    po_number, po_line_number = identifiers.split_line_id("pegged_po_line")
    asset_code, asset_serial_number = identifiers.split_asset(col("asset_num"))
    derived_columns = {
        "reservation_creation_date": parse_date("creation_date"),
        "reservation_requirement_date": parse_date("requirement_date"),
        "plant_code": identifiers.integer_part("plant"),
        "po_number": po_number,
        "po_line_number": po_line_number,
        "asset_code": asset_code,
        "asset_serial_number": asset_serial_number,
    }
    column_renames = {
        "open_qty": "open_reservation_qty",
        "open_value": "open_reservation_value",
        "pegged_po_line": "po_line_id",
    }
    return (
        cleaned_df.where("reservation_line_id IS NOT NULL")
        .withColumns(derived_columns)
        .withColumnsRenamed(column_renames)
        .selectExpr(*PREPARED_SCHEMAS["reservations"].names, *WORKBOOK_COLUMNS)
    )


def with_rejection_reason(
    prepared_df: DataFrame, batch_columns: list[str]
) -> DataFrame:
    """Add a ``rejection`` column with the reason a row cannot be loaded, or null if it is valid.

    For duplicate IDs within a batch, only the first row in export order is loaded. The first rows
    are joined back on the unique ``source_seq``, so a heavily duplicated ID causes no skew.
    """
    first_occurrences = (
        prepared_df.groupBy(*batch_columns, "reservation_line_id")
        .agg(expr("min(source_seq) AS source_seq"))
        .selectExpr("source_seq", "true AS is_first")
    )
    reason_sql = """
        CASE WHEN coalesce(reservation_number, '') = '' THEN 'no_number'
             WHEN reservation_line_number IS NULL THEN 'no_line_number'
             WHEN is_first IS NULL THEN 'repeated_id' END"""
    flagged_df = prepared_df.join(first_occurrences, "source_seq", "left")
    return flagged_df.withColumn("rejection", expr(reason_sql)).drop("is_first")


def check_supply(prepared_df: DataFrame, lines: DataFrame) -> DataFrame:
    """Check that each reservation's pegged order line has enough open quantity and is due in time.

    Supply is allocated in requirement date order. ``lines`` must include the balance columns.
    """
    pegged_df = prepared_df.where("po_line_id IS NOT NULL")
    hot_keys = HotKeys.find(pegged_df, "po_line_id")
    cumulative_demand = RunningSum(
        "demand_so_far",
        expr("coalesce(open_reservation_qty, 0)"),
        date_sort_key("reservation_requirement_date"),
    )

    def with_cumulative_demand(df: DataFrame, split: SkewSplit) -> DataFrame:
        return split.running(df, cumulative_demand)

    supply_df = lines.selectExpr(
        "po_line_id", "open_po_qty", "expected_delivery_date", "true AS kept"
    )
    status_sql = """
        CASE WHEN kept IS NULL THEN 'no_line'
             WHEN demand_so_far > coalesce(open_po_qty, 0) THEN 'short'
             WHEN expected_delivery_date > reservation_requirement_date THEN 'late'
             WHEN expected_delivery_date <= reservation_requirement_date THEN 'covered'
             ELSE 'undated' END"""
    return hot_keys.join(
        hot_keys.in_lanes(pegged_df, with_cumulative_demand), supply_df, ["source_seq"]
    ).selectExpr(
        "source_seq",
        "reservation_line_id",
        "po_line_id",
        "CAST(demand_so_far AS decimal(38,4)) AS demand_so_far",
        "open_po_qty",
        "expected_delivery_date",
        f"{status_sql} AS supply_status",
    )
