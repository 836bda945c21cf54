"""Goods receipts (GR) and invoice receipts (IR): pricing, ordering and totals per line."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from spendloom.functions.dates import date_sort_key
from spendloom.functions.money import coalesce_to_zero, total, value_at_line_price
from spendloom.operators import orders
from spendloom.operators.skew import HotKeys, SkewSplit, RunningSum
from spendloom.rules import DEFAULT_RULES, BusinessRules
from spendloom.schemas import INVOICE, RECEIPT

# Zero-quantity receipts are noise in the export, whereas zero-quantity invoices are real documents.
IS_ZERO_RECEIPT = f"(posting_type = '{RECEIPT}' AND quantity <=> 0)"

RECEIVED_QTY = f"if(posting_type = '{RECEIPT}', coalesce(quantity, 0), 0)"
INVOICED_QTY = f"if(posting_type = '{INVOICE}', coalesce(quantity, 0), 0)"

# A posting's contribution to its line's net quantity (invoiced minus received).
NET_CHANGE = f"coalesce(if(posting_type = '{INVOICE}', quantity, -quantity), 0)"

PRICE_COLUMNS = ("po_line_id", "ordered_qty", "po_value_usd")
LINE_TERM_COLUMNS = ("ordered_qty", "po_value_usd", "is_simple", "is_closed")


def typed(postings: DataFrame, posting_type: str) -> DataFrame:
    return postings.withColumn("posting_type", lit(posting_type))


def union_postings(receipts: DataFrame, invoices: DataFrame) -> DataFrame:
    """Union receipts and invoices, adding a ``posting_type`` column to distinguish them."""
    return typed(receipts, RECEIPT).unionByName(typed(invoices, INVOICE))


def posting_sort_key(date_col: Column | str = "posting_date") -> Column:
    """Build a numeric sort key: by date with nulls last, then receipts before invoices."""
    return date_sort_key(date_col) * 2 + expr(f"int(posting_type = '{INVOICE}')")


def running_net(name: str = "net", delta_sql: str = NET_CHANGE) -> RunningSum:
    """Define the running sum of a line's net quantity in posting order."""
    return RunningSum(name, expr(delta_sql), posting_sort_key())


def line_terms(
    lines: DataFrame, rules: BusinessRules = DEFAULT_RULES, *extra_columns: str
) -> DataFrame:
    """Select the line ID, ``LINE_TERM_COLUMNS`` and any ``extra_columns`` to join to postings."""
    simple = orders.is_simple(rules)
    closed = orders.is_closed(rules)
    return lines.select(
        *PRICE_COLUMNS,
        simple.alias("is_simple"),
        closed.alias("is_closed"),
        *extra_columns,
    )


def price_postings(
    postings: DataFrame,
    terms: DataFrame,
    hot_keys: HotKeys | None = None,
    bucketed: bool = False,
) -> DataFrame:
    """Join postings to their line ``terms`` and add ``amount`` at the line price and ``outcome``.

    The outcome is ``zero_quantity``, ``no_line`` (the line is null, unknown or out of scope) or
    ``kept``; only kept postings have an amount. If ``bucketed`` is true, ``terms`` is not shuffled
    and the result is combined as in ``union_skew_splits``.
    """
    hot_keys = hot_keys or HotKeys.find(postings, "po_line_id")
    joined = (
        hot_keys.attach(postings, terms)
        if bucketed
        else hot_keys.join(postings, terms, ["source_seq"])
    )
    outcome_sql = f"""
        CASE WHEN {IS_ZERO_RECEIPT} THEN 'zero_quantity'
             WHEN is_simple IS NULL THEN 'no_line'
             ELSE 'kept' END"""
    amount = value_at_line_price(expr(f"if({IS_ZERO_RECEIPT}, NULL, quantity)"))
    return joined.withColumns({"outcome": expr(outcome_sql), "amount": amount})


@dataclass(frozen=True)
class Journal:
    """Postings with their line terms and the hot line IDs that need skew handling.

    ``terms`` is None if the postings already include those columns, as priced postings do. No join
    is needed in that case, and filters on line columns are applied before the shuffle.
    """

    postings: DataFrame
    terms: DataFrame | None
    hot: HotKeys

    @classmethod
    def of(cls, postings: DataFrame, terms: DataFrame | None = None) -> "Journal":
        return cls(postings, terms, HotKeys.find(postings, "po_line_id"))

    def where(self, condition: Column | str) -> "Journal":
        """Return a filtered journal. The condition may only reference columns of ``postings``."""
        return replace(self, postings=self.postings.where(condition))

    def entries(self) -> DataFrame:
        """Return the postings, inner-joined to their line terms unless already included."""
        if self.terms is None:
            return self.postings
        return self.hot.join(self.postings, self.terms, ["source_seq"], "inner")

    def per_line(
        self, transform: Callable[[DataFrame, SkewSplit], DataFrame]
    ) -> DataFrame:
        """Apply a per-line ``transform`` to each ``SkewSplit``, passing its entries and the split."""

        def transform_with_terms(df: DataFrame, split: SkewSplit) -> DataFrame:
            return transform(
                df if self.terms is None else split.join(df, self.terms), split
            )

        return self.hot.in_lanes(self.postings, transform_with_terms)

    def running(self, condition: str, *running_sums: RunningSum) -> DataFrame:
        """Filter the entries by ``condition`` and add running sums per line."""
        return self.per_line(
            lambda df, split: split.running(df.where(condition), *running_sums)
        )


def compute_quantity_totals(postings: DataFrame) -> DataFrame:
    """Aggregate received and invoiced quantity and last posting date per line. Supports streaming."""
    return postings.groupBy("po_line_id").agg(
        total(expr(RECEIVED_QTY), 4).alias("received_qty"),
        total(expr(INVOICED_QTY), 4).alias("invoiced_qty"),
        F.max("posting_date").alias("last_posting_date"),
    )


def compute_running_totals(journal: Journal) -> DataFrame:
    """Return each posting with the cumulative received and invoiced quantities of its line."""
    running_sums = [
        RunningSum(name, expr(delta_sql), posting_sort_key())
        for name, delta_sql in (
            ("received_so_far", RECEIVED_QTY),
            ("invoiced_so_far", INVOICED_QTY),
        )
    ]
    return journal.per_line(lambda df, split: split.running(df, *running_sums)).select(
        "posting_type",
        "source_seq",
        "po_line_id",
        "posting_date",
        "quantity",
        *(
            coalesce_to_zero(running_sum.name, 4).alias(running_sum.name)
            for running_sum in running_sums
        ),
    )


def find_duplicate_invoices(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Find likely duplicate invoices: same line, date and quantity, net of same-day reversals.

    ``surplus_value`` is the value of all copies after the first, at the line price.
    """
    duplicates = (
        invoices.where("posting_date IS NOT NULL AND quantity != 0")
        .groupBy("po_line_id", "posting_date", F.abs("quantity").alias("quantity"))
        .agg(
            expr("count_if(quantity > 0) - count_if(quantity < 0) AS copies"),
            expr("min(source_seq) FILTER (WHERE quantity > 0) AS first_source_seq"),
        )
        .where("copies > 1")
    )
    hot_keys = HotKeys.find(invoices, "po_line_id")
    surplus_qty = expr("CAST(quantity * int(copies - 1) AS decimal(18,4))")
    return hot_keys.join(
        duplicates, lines.select(*PRICE_COLUMNS), ["first_source_seq"], "inner"
    ).select(
        *duplicates.columns, value_at_line_price(surplus_qty).alias("surplus_value")
    )


def three_way_match(lines: DataFrame, postings: DataFrame) -> DataFrame:
    """Compare the ordered, received and invoiced quantity of every line."""
    status_sql = """
        CASE WHEN ordered_qty IS NULL THEN 'no_order_qty'
             WHEN received_qty = 0 AND invoiced_qty = 0 THEN 'untouched'
             WHEN greatest(received_qty, invoiced_qty) > ordered_qty THEN 'over_ordered_qty'
             WHEN invoiced_qty > received_qty THEN 'invoiced_ahead'
             WHEN received_qty > invoiced_qty THEN 'received_ahead'
             WHEN received_qty = ordered_qty THEN 'complete'
             ELSE 'partial' END"""
    quantities = [
        coalesce_to_zero(name, 4).alias(name)
        for name in ("received_qty", "invoiced_qty")
    ]
    return (
        lines.join(compute_quantity_totals(postings), "po_line_id", "left")
        .select("po_line_id", "ordered_qty", *quantities)
        .withColumn("match_status", expr(status_sql))
    )
