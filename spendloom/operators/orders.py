"""Purchase order line transformations: filtering, cleaning, requisitions, balances and status."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
)

from spendloom.functions.dates import parse_date
from spendloom.functions.identifiers import build_line_id, integer_text
from spendloom.functions.money import divide_half_even, total
from spendloom.functions.text import (
    empty_as_null,
    fully_matches,
    is_true,
    contains_ignore_case,
    equals_ignore_case,
)
from spendloom.operators import lookups as lookup
from spendloom.operators.columns import first_matching_label
from spendloom.operators.skew import HotKeys
from spendloom.rules import DEFAULT_RULES, BusinessRules
from spendloom.schemas import MONEY, QUANTITY, RATIO

CLEAN_COLUMNS = (
    "po_line_id",
    "po_number",
    "line_item_number",
    "po_creation_date",
    "plant_code",
    "location",
    "sub_business_line",
    "vendor_id",
    "vendor_name",
    "vendor_category",
    "ultimate_vendor_name",
    "part_number",
    "description",
    "ordered_qty",
    "order_unit",
    "po_value_usd",
    "account_assignment_category",
    "nis_line",
    "wbs_number",
    "expected_delivery_date",
    "po_approval_status",
    "po_receipt_status",
    "po_gts_status",
)
REQUISITION_COLUMNS = ("pr_number", "pr_line", "requester", "detail_rows")
BALANCE_COLUMNS = (
    "open_po_qty",
    "open_po_value",
    "cost_impact_value",
    "cost_impact_pct",
)
FLAG_COLUMNS = (
    "fmt_po",
    "wbs_validated",
    "is_capex",
    "is_gts_blocked",
    "is_approval_blocked",
    "is_effectively_closed",
)


def build_exclusion_conditions(
    rules: BusinessRules = DEFAULT_RULES,
) -> dict[str, Column]:
    """Return the exclusion conditions for raw lines, keyed by name. Null values never match."""
    return {
        "valuation_class": is_true(
            _valuation_class().isin(*rules.excluded_valuation_classes)
        ),
        "nis_line": is_true(col("nis_line").isin(*rules.excluded_nis_lines)),
    }


def with_outcome(
    raw_lines: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Label each raw line with the first exclusion that applies, or as ``kept``."""
    return raw_lines.withColumn(
        "outcome", first_matching_label(build_exclusion_conditions(rules), "kept")
    )


def kept_lines(raw_lines: DataFrame, rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    """Return the in-scope lines with normalized categories and parsed dates."""
    return normalize_lines(
        with_outcome(raw_lines, rules).where("outcome = 'kept'").drop("outcome"), rules
    )


def normalize_lines(
    raw_lines: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Normalize the income statement category and parse the date columns.

    The delivery date falls back to the requested date only when the promised date is null or
    empty, not when it fails to parse.
    """
    nis_line = col("nis_line")
    is_material = _valuation_class() == rules.materials_valuation_class
    normalized_nis_line = when(
        is_material & empty_as_null(nis_line).isNull(), rules.materials_nis_line
    )
    for old, new in rules.nis_line_renames:
        normalized_nis_line = normalized_nis_line.when(nis_line == old, new)
    delivery_date = coalesce(empty_as_null("promised_date"), "requested_date")
    return raw_lines.withColumns(
        {
            "nis_line": normalized_nis_line.otherwise(nis_line),
            "po_creation_date": parse_date("po_creation_date"),
            "expected_delivery_date": parse_date(delivery_date),
        }
    )


def with_location(lines: DataFrame, lookups: DataFrame) -> DataFrame:
    return lookup.with_lookup_value(
        lines, lookups, lookup.PLANT, "plant_code", "location"
    )


def with_vendor_name(lines: DataFrame, lookups: DataFrame) -> DataFrame:
    return lookup.override_from_lookup(
        lines, lookups, lookup.VENDOR, "vendor_id", "vendor_name"
    )


def with_lookup_names(lines: DataFrame, lookups: DataFrame) -> DataFrame:
    """Add the plant location and override vendor and ultimate vendor names found in the lookup."""
    enriched_lines = with_vendor_name(with_location(lines, lookups), lookups)
    return lookup.override_from_lookup(
        enriched_lines,
        lookups,
        lookup.VENDOR,
        "ultimate_vendor_id",
        "ultimate_vendor_name",
    )


def is_simple(rules: BusinessRules = DEFAULT_RULES) -> Column:
    """Return whether a line recognises cost on receipt only. False if either category is null."""
    is_simple_vendor = col("vendor_category") == rules.simple_vendor_category
    is_simple_account = col("account_assignment_category").isin(
        *rules.simple_account_categories
    )
    return is_true(is_simple_vendor & is_simple_account)


def is_closed(rules: BusinessRules = DEFAULT_RULES) -> Column:
    """Return whether the receipt status is exactly the closed status, which zeroes open balances."""
    return col("po_receipt_status").eqNullSafe(rules.closed_status)


def is_capex(rules: BusinessRules = DEFAULT_RULES) -> Column:
    """Return whether a line is capital expenditure, which is excluded from the income statement."""
    return is_true(col("wbs_number").startswith(rules.capex_wbs_prefix))


def find_hot_requisitions(details: DataFrame) -> HotKeys:
    """Find skewed requisition numbers, such as standing requisitions with many lines."""
    return HotKeys.find(details.select(_pr_number()).dropna(), "pr_number")


def deduplicate_requisitions(details: DataFrame) -> DataFrame:
    """Deduplicate the details report by order line, keeping the first record and a row count."""
    requisitions = details.select(
        build_line_id("po_number", "po_line_item").alias("po_line_id"),
        struct(
            _pr_number(),
            expr("requisition_item AS pr_line"),
            expr("cart_creator AS requester"),
        ).alias("listing"),
        "source_seq",
    )
    return (
        requisitions.where("po_line_id IS NOT NULL")
        .groupBy("po_line_id")
        .agg(
            expr("min_by(listing, source_seq) AS listing"),
            expr("count(*) AS detail_rows"),
        )
        .select("po_line_id", "listing.*", "detail_rows")
    )


def with_requisitions(
    lines: DataFrame, details: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Add or replace the requisition columns. The join never adds or drops lines."""
    requester = (
        when(col("vendor_category") == rules.fmt_vendor_category, rules.fmt_requester)
        .when(fully_matches("pr_number", rules.stock_pr_pattern), rules.stock_requester)
        .otherwise(col("requester"))
    )
    return (
        lines.drop(*REQUISITION_COLUMNS)
        .join(deduplicate_requisitions(details), "po_line_id", "left")
        .withColumns(
            {"requester": requester, "detail_rows": expr("coalesce(detail_rows, 0)")}
        )
    )


def with_balances(
    lines: DataFrame, cost_totals: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Add open balances and recognised cost from the per-line ledger totals.

    Closed lines are fully recognised regardless of their postings. Open balances may be negative.
    ``cost_impact_pct`` is clamped to [0, 1] and is null for open lines without a positive value.
    """
    closed = is_closed(rules)
    po_value = col("po_value_usd")
    recognised_amount = expr("CAST(coalesce(recognised_amount, 0) AS decimal(18,2))")
    open_qty = expr("ordered_qty - coalesce(recognised_qty, 0)")
    ratio = divide_half_even(
        least(greatest(recognised_amount, lit(0)), po_value), po_value, 6, 9
    )
    balances = {
        "open_po_qty": when(closed, 0).otherwise(open_qty).cast(QUANTITY),
        "open_po_value": when(closed, 0)
        .otherwise(po_value - recognised_amount)
        .cast(MONEY),
        "cost_impact_value": when(closed, po_value).otherwise(recognised_amount),
        "cost_impact_pct": when(closed, 1).when(po_value > 0, ratio).cast(RATIO),
    }
    return (
        lines.join(cost_totals, "po_line_id", "left")
        .withColumns(balances)
        .drop("recognised_qty", "recognised_amount")
    )


def find_lines_with_valid_wbs(lines: DataFrame, wbs_numbers: DataFrame) -> DataFrame:
    """Return the IDs of lines whose WBS number exists in the master data.

    Only the line ID and WBS number are shuffled by WBS number; the full rows are joined on line ID.
    The final ``distinct`` lets Spark eliminate that join when ``wbs_validated`` is unused.
    """
    lines_with_wbs = lines.where("wbs_number IS NOT NULL").select(
        "po_line_id", "wbs_number"
    )
    valid_wbs = wbs_numbers.select("wbs_number").distinct()
    hot_keys = HotKeys.find(lines_with_wbs, "wbs_number")
    return (
        hot_keys.join(lines_with_wbs, valid_wbs, ["po_line_id"], "left_semi")
        .select("po_line_id")
        .distinct()
    )


def with_wbs_validated(lines: DataFrame, known_lines: DataFrame | None) -> DataFrame:
    """Add ``wbs_validated`` from ``find_lines_with_valid_wbs``, or false without master data."""
    if known_lines is None:
        return lines.withColumn("wbs_validated", lit(False))
    flagged_lines = lines.join(
        known_lines.withColumn("wbs_validated", lit(True)), "po_line_id", "left"
    )
    return flagged_lines.withColumn("wbs_validated", expr("wbs_validated IS NOT NULL"))


def with_status(lines: DataFrame, rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    """Add the status flags and lifecycle status. Requires the balance columns.

    A line with no open quantity or value is treated as closed regardless of its receipt status.
    """
    has_zero_balance = expr(
        "coalesce(open_po_qty, 0) = 0 AND coalesce(open_po_value, 0) = 0"
    )
    flags = {
        "fmt_po": col("vendor_category").eqNullSafe(rules.fmt_vendor_category),
        "is_capex": is_capex(rules),
        "is_gts_blocked": contains_ignore_case(
            "po_gts_status", rules.gts_blocked_phrase
        ),
        "is_approval_blocked": equals_ignore_case(
            "po_approval_status", rules.approval_blocked_status
        ),
        "is_effectively_closed": equals_ignore_case(
            "po_receipt_status", rules.closed_status
        )
        | has_zero_balance,
    }
    lifecycle_sql = """
        CASE WHEN is_effectively_closed THEN 'closed'
             WHEN is_gts_blocked THEN 'gts_blocked'
             WHEN is_approval_blocked THEN 'pending_approval'
             ELSE 'open' END"""
    return lines.withColumns(flags).withColumn(
        "po_lifecycle_status", expr(lifecycle_sql)
    )


def summarize_lines(
    line_items: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate the prepared lines into a single row of summary metrics."""
    closed = is_closed(rules)
    return line_items.agg(
        expr("count(*) AS line_count"),
        count_if(closed).alias("closed_lines"),
        count_if(~closed).alias("open_lines"),
        expr("count_if(wbs_validated) AS known_wbs_lines"),
        expr(
            "count_if(wbs_number IS NOT NULL AND NOT wbs_validated) AS orphan_wbs_lines"
        ),
        expr("count_if(is_capex) AS capex_lines"),
        expr("count_if(NOT is_capex) AS opex_lines"),
        total(expr("if(is_capex, po_value_usd, NULL)")).alias("capex_value"),
        expr("count_if(is_gts_blocked) AS gts_blocked_lines"),
        expr("count_if(is_approval_blocked) AS approval_blocked_lines"),
        expr("count_if(is_effectively_closed) AS effectively_closed_lines"),
    )


def compute_order_totals(lines: DataFrame) -> DataFrame:
    """Aggregate line counts, amounts and next delivery per order. Requires the status columns."""
    amount_columns = ("po_value_usd", "cost_impact_value", "open_po_value")
    return lines.groupBy("po_number").agg(
        expr("count(*) AS line_count"),
        expr("count_if(NOT is_effectively_closed) AS unfinished_lines"),
        expr(
            "count_if(po_lifecycle_status NOT IN ('open', 'closed')) AS blocked_lines"
        ),
        *(total(name).alias(name) for name in amount_columns),
        expr(
            "min(if(is_effectively_closed, NULL, expected_delivery_date)) AS next_delivery_date"
        ),
    )


def _valuation_class() -> Column:
    """Cast the valuation class to decimal so ``7800.0`` equals 7800; null if not numeric."""
    return expr("try_cast(valuation_class AS decimal(38,24))")


def _pr_number() -> Column:
    """Return the requisition number, falling back to the cart number if missing or invalid."""
    return coalesce(integer_text("requisition_number"), "cart_number").alias(
        "pr_number"
    )
