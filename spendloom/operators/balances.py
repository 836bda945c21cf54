"""Monthly balances per PO line, used to recompute the cost ledger incrementally from any month.

A posting's cost impact depends on earlier postings only through the cumulative received and
invoiced quantities. For each affected line, a batch therefore needs only the closing balance of
the month before its earliest posting and the postings from that month onward.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    isnotnull,
    lit,
    struct,
    when,
)

from spendloom.functions.dates import format_month
from spendloom.functions.identifiers import MISSING_DATE_PLACEHOLDER
from spendloom.functions.money import coalesce_to_zero, total
from spendloom.operators import ledger
from spendloom.operators.postings import (
    INVOICED_QTY,
    IS_ZERO_RECEIPT,
    RECEIVED_QTY,
    Journal,
)
from spendloom.operators.skew import HotKeys, repartition_by_row_count

POSTING_KEY = ("posting_type", "source_seq")

# The line terms used to compute a balance.
_PRICING_STRUCT = "struct(ordered_qty, po_value_usd, is_simple)"
_CARRY_FORWARD_STRUCT = (
    "struct(closing_received_qty, closing_invoiced_qty, closing_cost, last_batch)"
)


def to_posting_history(batch: DataFrame, number: int) -> DataFrame:
    """Add the posting month and batch number, dropping zero receipts and rows with no line ID."""
    return batch.where(f"po_line_id IS NOT NULL AND NOT {IS_ZERO_RECEIPT}").select(
        "posting_type",
        "source_seq",
        "po_line_id",
        "posting_date",
        "quantity",
        format_month("posting_date").alias("posting_month"),
        lit(number).alias("batch"),
    )


def get_active_postings(history: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Exclude withdrawn postings. A re-added posting is kept because it is in a later batch."""
    return history.join(withdrawals, [*POSTING_KEY, "batch"], "left_anti")


def with_departed_lines(terms: DataFrame, balances: DataFrame) -> DataFrame:
    """Append the last booked terms of lines no longer in the export, flagged ``has_departed``."""
    departed_terms = (
        balances.select("po_line_id", "pricing.*")
        .join(terms, "po_line_id", "left_anti")
        .distinct()
        .withColumn("has_departed", lit(True))
    )
    current_terms = terms.withColumn("has_departed", lit(False))
    return current_terms.unionByName(departed_terms, allowMissingColumns=True)


def diff_postings(
    old_history: DataFrame, new_history: DataFrame, expected_rows: int = 0
) -> DataFrame:
    """Return the postings that differ as ``old`` and ``new`` structs, null where absent.

    To reduce shuffle size, the structs omit the key and month during the join. Both are added back
    only for the postings that differ.
    """
    value_columns = ("po_line_id", "posting_date", "quantity")
    is_unchanged = " AND ".join(f"old.{name} <=> new.{name}" for name in value_columns)

    def pack_values(history: DataFrame, side: str) -> DataFrame:
        projected = history.select(*POSTING_KEY, *value_columns, "batch")
        repartitioned = repartition_by_row_count(projected, expected_rows, *POSTING_KEY)
        return repartitioned.select(
            *POSTING_KEY, struct(*value_columns, "batch").alias(side)
        )

    def build_posting_struct(side: str) -> Column:
        month = format_month(f"{side}.posting_date").alias("posting_month")
        value_fields = (col(f"{side}.{name}").alias(name) for name in value_columns)
        posting = struct(
            *POSTING_KEY, *value_fields, month, col(f"{side}.batch").alias("batch")
        )
        return when(isnotnull(side), posting).alias(side)

    joined = pack_values(old_history, "old").join(
        pack_values(new_history, "new"), list(POSTING_KEY), "full"
    )
    return joined.where(f"NOT ({is_unchanged})").select(
        build_posting_struct("old"), build_posting_struct("new")
    )


def get_postings_to_withdraw(posting_diff: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the ``old`` side of ``diff_postings``, given terms from ``with_departed_lines``.

    Postings that left the extract together with their line were archived rather than deleted, so
    they are not withdrawn.
    """
    old_postings = posting_diff.where("old IS NOT NULL").selectExpr(
        "old.*", "new IS NULL AS is_gone"
    )
    departed_lines = terms.where("has_departed").select("po_line_id", "has_departed")
    return (
        HotKeys.find(old_postings, "po_line_id")
        .join(old_postings, departed_lines, ["source_seq"])
        .where("(is_gone AND has_departed) IS NOT TRUE")
        .drop("is_gone", "has_departed")
    )


def adjustments(
    withdrawn: DataFrame,
    added: DataFrame,
    old_balances: DataFrame,
    new_balances: DataFrame,
) -> DataFrame:
    """Return each line's booked months that had postings added or withdrawn, or a cost change.

    A change in one month can alter the cost of another. ``new_balances`` only needs to cover the
    restated months.
    """
    join_keys = ["po_line_id", "posting_month"]
    change_counts = (
        withdrawn.select(*join_keys, lit(False).alias("is_added"))
        .unionByName(added.select(*join_keys, lit(True).alias("is_added")))
        .groupBy(join_keys)
        .agg(
            expr("count_if(NOT is_added) AS withdrawn"),
            expr("count_if(is_added) AS added"),
        )
    )

    def select_cost(balances: DataFrame, name: str) -> DataFrame:
        return balances.select(*join_keys, col("cost_amount").alias(name))

    return (
        select_cost(new_balances, "cost_after")
        .join(change_counts, join_keys, "full")
        .join(select_cost(old_balances, "cost_before"), join_keys, "left")
        .where("cost_before IS NOT NULL OR cost_after IS NOT NULL")
        .where("added IS NOT NULL OR cost_before != cost_after")
        .select(
            *join_keys,
            expr("coalesce(withdrawn, 0) AS postings_withdrawn"),
            expr("coalesce(added, 0) AS postings_added"),
            *(
                coalesce_to_zero(name).alias(name)
                for name in ("cost_before", "cost_after")
            ),
        )
        .withColumn(
            "cost_change", coalesce_to_zero(col("cost_after") - col("cost_before"))
        )
    )


def reopened(
    batch: DataFrame, terms: DataFrame, balances: DataFrame, expected_rows: int = 0
) -> DataFrame:
    """Return terms, ``first_month`` to restate and ``opening`` balance per known line in a batch.

    A line is fully recomputed if it has no balances yet or its pricing or classification changed.
    The same applies if it has postings in the placeholder date's month, because those are numbered
    together with undated postings. ``turned_simple`` flags lines reclassified as simple, whose
    invoices no longer belong in the ledger.
    """
    affected_lines = _with_first_month(batch, terms, expected_rows)
    is_reusable = f"pricing <=> {_PRICING_STRUCT} AND posting_month != '{MISSING_DATE_PLACEHOLDER:%Y-%m}'"
    prior_month = "if(posting_month < first_month, posting_month, NULL)"
    opening_balances = (
        balances.join(affected_lines, "po_line_id")
        .groupBy("po_line_id")
        .agg(
            expr(f"max_by({_CARRY_FORWARD_STRUCT}, {prior_month}) AS opening"),
            expr(f"every({is_reusable}) AS holds"),
            expr("any(is_simple AND NOT pricing.is_simple) AS turned_simple"),
        )
    )
    return (
        affected_lines.join(opening_balances, "po_line_id", "left")
        .withColumn("first_month", expr("if(holds, first_month, '')"))
        .withColumn("opening", expr("if(holds, opening, NULL)"))
        .drop("holds")
    )


def outdated(
    history: DataFrame, terms: DataFrame, balances: DataFrame, expected_rows: int = 0
) -> DataFrame:
    """Return known lines with missing or stale balances, with the ``reason`` and first month.

    ``new_line`` means the line had postings before it appeared in any export, ``reclassified``
    that it switched between simple and complex, and ``repriced`` that its ordered quantity or
    value changed.
    """
    pricing = balances.select("po_line_id", "pricing")
    booked_pricing = repartition_by_row_count(
        pricing, expected_rows, "po_line_id"
    ).distinct()
    reason = f"""
        CASE WHEN pricing IS NULL THEN 'new_line'
             WHEN pricing.is_simple != is_simple THEN 'reclassified'
             WHEN NOT pricing <=> {_PRICING_STRUCT} THEN 'repriced' END"""
    return (
        _with_first_month(history, terms, expected_rows)
        .join(booked_pricing, "po_line_id", "left")
        .selectExpr("po_line_id", "first_month AS posting_month", f"{reason} AS reason")
        .where("reason IS NOT NULL")
    )


def compute_cost_changes(
    lines: DataFrame, old_balances: DataFrame, new_balances: DataFrame
) -> DataFrame:
    """Compare the monthly cost of the ``outdated`` lines before and after restatement."""
    join_keys = ["po_line_id", "posting_month"]
    return (
        new_balances.select(*join_keys, col("cost_amount").alias("cost_after"))
        .join(lines.select("po_line_id", "reason"), "po_line_id")
        .join(old_balances.select(*join_keys, "cost_amount"), join_keys, "left")
        .select(
            *join_keys,
            "reason",
            coalesce_to_zero("cost_amount").alias("cost_before"),
            "cost_after",
        )
        .withColumn(
            "cost_change", coalesce_to_zero(col("cost_after") - col("cost_before"))
        )
    )


def restated_postings(journal: Journal) -> DataFrame:
    """Rebuild the ledger from each line's ``first_month``, given a journal with ``reopened`` terms."""
    opening_net = f"{_opening_balance_sql('closing_invoiced_qty', 4)} - {_opening_balance_sql('closing_received_qty', 4)}"
    return ledger.build_incremental_ledger(
        journal, "posting_month >= first_month", opening_net
    )


def monthly_balances(restated: DataFrame) -> DataFrame:
    """Aggregate ``restated_postings`` into opening and closing balances per line and month.

    Each opening balance equals the previous closing balance. ``last_batch`` is the highest batch
    number among the line's postings up to and including that month.
    """
    monthly_totals = restated.groupBy(
        "po_line_id", "posting_month", "opening", expr(f"{_PRICING_STRUCT} AS pricing")
    ).agg(
        total(expr(RECEIVED_QTY), 4).alias("received_qty"),
        total(expr(INVOICED_QTY), 4).alias("invoiced_qty"),
        total(expr("if(is_entered, cost_impact_amount, NULL)")).alias("cost"),
        F.max("batch").alias("batch"),
    )
    line_window = Window.partitionBy("po_line_id").orderBy("posting_month")

    def running_balance(side: str, measure: str, scale: int = 4) -> Column:
        frame = line_window.rowsBetween(
            Window.unboundedPreceding, -1 if side == "opening" else 0
        )
        running_total = coalesce(F.sum(measure).over(frame), lit(0)).cast(
            f"decimal(37,{scale})"
        )
        amount = expr(_opening_balance_sql(f"closing_{measure}", scale)) + running_total
        return amount.alias(f"{side}_{measure}")

    return monthly_totals.select(
        "po_line_id",
        "posting_month",
        running_balance("opening", "received_qty"),
        running_balance("opening", "invoiced_qty"),
        running_balance("closing", "received_qty"),
        running_balance("closing", "invoiced_qty"),
        col("cost").alias("cost_amount"),
        running_balance("closing", "cost", scale=2),
        greatest("opening.last_batch", F.max("batch").over(line_window)).alias(
            "last_batch"
        ),
        "pricing",
    )


def _with_first_month(
    postings: DataFrame, terms: DataFrame, expected_rows: int
) -> DataFrame:
    """Return the terms of lines that have postings, with the earliest month as ``first_month``.

    Downstream joins on the line ID reuse this partitioning, so it is sized for the
    ``expected_rows`` of the full history. Aggregating to one row per line first avoids skew.
    """
    first_months = postings.groupBy("po_line_id").agg(
        F.min("posting_month").alias("first_month")
    )
    first_months, terms = (
        repartition_by_row_count(df, expected_rows, "po_line_id")
        for df in (first_months, terms)
    )
    return first_months.join(terms, "po_line_id")


def _opening_balance_sql(field_name: str, scale: int) -> str:
    """Return SQL for an opening balance, with enough precision headroom to add without losing scale."""
    return f"CAST(coalesce(opening.{field_name}, 0) AS decimal(30,{scale}))"
