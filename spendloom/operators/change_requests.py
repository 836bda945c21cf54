"""Summarize and apply user requests to cancel or change stored order lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
)

from spendloom.functions.dates import ISO_DATE_PATTERN
from spendloom.functions.money import total, value_at_line_price
from spendloom.functions.text import extract_first_match, shown
from spendloom.operators import orders
from spendloom.rules import DEFAULT_RULES, BusinessRules
from spendloom.schemas import QUANTITY


def summarize_requests(stored_lines: DataFrame) -> DataFrame:
    """Aggregate requests on active lines by type and status, counting line values once per group."""
    group_columns = ("operation_type", "request_status")
    per_line = (
        _explode_requests(stored_lines.where("is_active"))
        .groupBy(
            *(shown(name).alias(name) for name in group_columns),
            "po_line_item_id",
            "po_value_usd",
        )
        .agg(expr("count(*) AS requests"), expr("min(requested_at) AS requested_at"))
    )
    return per_line.groupBy(*group_columns).agg(
        expr("sum(requests) AS request_count"),
        expr("count(*) AS line_count"),
        total("po_value_usd").alias("line_value"),
        expr("min(requested_at) AS oldest_requested_at"),
    )


def with_cancellations(lines: DataFrame, stored_lines: DataFrame) -> DataFrame:
    """Combine each line's lifecycle status with the outcome of its cancellation requests.

    The latest decided request sets ``effective_status``: ``cancelled`` if it was approved or
    completed, ``cancellation_rejected`` if it was rejected. A pending request leaves the status
    unchanged and sets ``cancellation_pending``.
    """
    outcome = """
        CASE WHEN request_status IN ('approved', 'completed') THEN 'cancelled'
             WHEN request_status = 'rejected' THEN 'cancellation_rejected' END"""
    latest_outcome = "max_by(verdict, struct(requested_at, place, verdict))"
    cancellations = (
        _explode_requests(stored_lines)
        .where("operation_type = 'cancel'")
        .withColumn("verdict", expr(outcome))
        .groupBy("po_line_id")
        .agg(
            expr(f"{latest_outcome} FILTER (WHERE verdict IS NOT NULL) AS verdict"),
            expr("any(request_status = 'pending') AS is_pending"),
            expr("count(*) AS requests"),
            expr("max(requested_at) AS last_requested_at"),
        )
    )
    return lines.join(cancellations, "po_line_id", "left").selectExpr(
        "po_line_id",
        "po_lifecycle_status",
        "coalesce(verdict, po_lifecycle_status) AS effective_status",
        "is_pending IS TRUE AS cancellation_pending",
        "coalesce(requests, 0) AS cancel_requests",
        "last_requested_at",
        "open_po_value",
    )


def get_outstanding_requests(stored_lines: DataFrame) -> DataFrame:
    """Aggregate valid pending or approved requests into one row of requested changes per line.

    A new quantity must be a non-negative JSON number that fits the ``QUANTITY`` type, and a new
    date must be a valid ``yyyy-MM-dd`` string. The latest request takes precedence, with ties
    broken by the greatest value.
    """
    payload = try_parse_json("new_value")
    raw_quantity = try_variant_get(payload, "$.quantity", "variant")
    is_numeric = schema_of_variant(raw_quantity).rlike(r"\A(BIGINT|DECIMAL|DOUBLE)")
    quantity = when(
        is_numeric & (raw_quantity.try_cast("double") >= 0),
        raw_quantity.try_cast(QUANTITY),
    )
    date_string = extract_first_match(
        try_variant_get(payload, "$.delivery_date", "string"),
        rf"\A({ISO_DATE_PATTERN})\z",
    )
    operation_type = col("operation_type")
    new_values = {
        "new_qty": when(operation_type == "change_quantity", quantity),
        "new_date": when(operation_type == "change_date", date_string.try_cast("date")),
    }
    latest_value_sql = "max_by({0}, struct(requested_at, {0})) FILTER (WHERE {0} IS NOT NULL) AS {0}".format
    return (
        _explode_requests(stored_lines)
        .where("request_status IN ('pending', 'approved')")
        .withColumns(new_values)
        .where(
            "operation_type = 'cancel' OR new_qty IS NOT NULL OR new_date IS NOT NULL"
        )
        .groupBy("po_line_id")
        .agg(
            expr("count(*) AS request_count"),
            expr("any(operation_type = 'cancel') AS to_cancel"),
            *(expr(latest_value_sql(name)) for name in new_values),
        )
    )


def compute_request_impact(
    lines: DataFrame, requests: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Project each line's quantity, delivery date and open value after its outstanding requests.

    ``lines`` must include open balances, and ``requests`` comes from ``get_outstanding_requests``.
    """
    value_delta = value_at_line_price(expr("new_qty - ordered_qty"))
    open_value = col("open_po_value") + when(isnull("new_qty"), 0).otherwise(
        value_delta
    )
    planned_value = when(col("to_cancel") | orders.is_closed(rules), 0).otherwise(
        open_value
    )
    return lines.join(requests, "po_line_id").select(
        "po_line_id",
        "request_count",
        "to_cancel",
        coalesce("new_qty", "ordered_qty").alias("planned_qty"),
        coalesce("new_date", "expected_delivery_date").alias("planned_delivery_date"),
        "open_po_value",
        planned_value.cast("decimal(38,2)").alias("planned_open_value"),
    )


def _explode_requests(stored_lines: DataFrame) -> DataFrame:
    line_columns = ("po_line_item_id", "po_line_id", "po_value_usd")
    return (
        stored_lines.selectExpr(
            *line_columns, "posexplode(change_requests) AS (place, request)"
        )
        .where("request IS NOT NULL")
        .selectExpr(*line_columns, "place", "request.*")
    )
