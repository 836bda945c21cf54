"""Cost recognition: how much each posting adds to the cost of its order line.

A simple line recognises each receipt in full and ignores invoices. Any other line has at every
moment recognised the greater of what was received and what was invoiced. That is the received
quantity plus the net (invoiced minus received) where the net is positive, so one running sum per
line gives every posting's impact.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    trunc,
    when,
    year,
)

from spendloom.functions.identifiers import MISSING_DATE_PLACEHOLDER, transaction_id
from spendloom.functions.money import total, value_at_line_price
from spendloom.functions.text import empty_as_null, shown
from spendloom.operators.postings import (
    IS_ZERO_RECEIPT,
    NET_CHANGE,
    RECEIVED_QTY,
    Journal,
    posting_sort_key,
    running_net,
)
from spendloom.operators.skew import RunningSum
from spendloom.schemas import RECEIPT

LEDGER_COLUMNS = (
    "posting_type",
    "source_seq",
    "po_line_id",
    "posting_date",
    "quantity",
    "cost_impact_qty",
    "cost_impact_amount",
)

_IS_LEDGER_POSTING = (
    f"NOT {IS_ZERO_RECEIPT} AND (NOT is_simple OR posting_type = '{RECEIPT}')"
)


def cost_ledger(journal: Journal, *line_columns: str) -> DataFrame:
    """One row per posting that can affect cost, with its impact, be that zero or negative.

    A missing quantity has an unknown impact on a simple line, and counts as 0 on any other.
    ``day_sequence`` numbers a line's postings of one type and date; Spark skips it unless it is
    used. ``line_columns`` are carried over from the journal's terms, which saves a second join.
    """
    entered = journal.running(_IS_LEDGER_POSTING, running_net(), _day_sequence())
    return _with_cost_impact(entered).selectExpr(
        *LEDGER_COLUMNS, "day_sequence", *line_columns
    )


def build_incremental_ledger(
    journal: Journal, since: str, opening_net: str
) -> DataFrame:
    """The ledger of each line's later postings, on top of the net that the earlier ones left.

    ``since`` is the condition for being later, and ``opening_net`` is SQL over the line's terms.
    All columns stay, and so do the postings that cannot affect cost; ``is_entered`` marks the rest.
    """
    later = journal.running(since, running_net(), _day_sequence())
    resumed = later.withColumn("net", expr(f"net + ({opening_net})"))
    return _with_cost_impact(resumed).withColumn("is_entered", expr(_IS_LEDGER_POSTING))


def filter_ledger_postings(journal: Journal) -> DataFrame:
    """The postings that enter the ledger, for jobs that count them and need no running sum."""
    entered = journal.entries().where(_IS_LEDGER_POSTING)
    return entered.withColumnRenamed("posting_type", "transaction_type")


def transactions(ledger: DataFrame, *carried: str) -> DataFrame:
    """The ledger as load-ready rows whose ids stay the same from run to run.

    ``amount`` repeats the impact, not the posting's own value. ``was_undated`` marks the rows
    whose date is only a placeholder. The ``carried`` columns of the ledger follow.
    """
    day = coalesce("posting_date", lit(MISSING_DATE_PLACEHOLDER))
    key = transaction_id(
        col("po_line_id"), col("posting_type"), day, col("day_sequence")
    )
    return ledger.select(
        key.alias("transaction_id"),
        "po_line_id",
        expr("posting_type AS transaction_type"),
        day.alias("posting_date"),
        "quantity",
        "cost_impact_qty",
        "cost_impact_amount",
        expr("cost_impact_amount AS amount"),
        expr("posting_date IS NULL AS was_undated"),
        *carried,
    )


def cost_totals(ledger: DataFrame) -> DataFrame:
    """The quantity and the sum of the rounded amounts recognised on each line."""
    return ledger.groupBy("po_line_id").agg(
        expr("sum(cost_impact_qty) AS recognised_qty"),
        expr("sum(cost_impact_amount) AS recognised_amount"),
    )


def compute_monthly_cost(ledger: DataFrame) -> DataFrame:
    """Cost by ``nis_line`` and month with year-to-date totals. Undated postings have no month."""
    months = (
        ledger.where("posting_date IS NOT NULL")
        .groupBy(
            shown(empty_as_null("nis_line"), "Unassigned").alias("nis_line"),
            trunc("posting_date", "month").alias("month_start"),
        )
        .agg(
            count("*").alias("posting_count"),
            total("cost_impact_amount").alias("cost_amount"),
        )
    )
    year_so_far = Window.partitionBy("nis_line", year("month_start")).orderBy(
        "month_start"
    )
    return months.withColumn(
        "year_to_date_amount", F.sum("cost_amount").over(year_so_far)
    )


def compute_restatement(journal: Journal, last_load: date) -> DataFrame:
    """How the postings first seen after ``last_load`` changed each month's cost.

    They add their own impact, and a back-dated one also restates later postings of its line. The
    earlier ledger is a second running sum over the same sort, so nothing is joined row by row.
    Undated postings sort last and cannot affect a month, so they are left out from the start.
    """
    is_new = f"first_seen > DATE '{last_load}'"
    earlier_net = running_net("earlier_net", f"if({is_new}, 0, {NET_CHANGE})")
    impacts = (
        journal.where("posting_date IS NOT NULL")
        .running(_IS_LEDGER_POSTING, running_net(), earlier_net)
        .withColumns(
            {
                "is_new": expr(is_new),
                "qty": _cost_impact_qty("net"),
                "earlier_qty": when(~expr(is_new), _cost_impact_qty("earlier_net")),
            }
        )
        .select(
            trunc("posting_date", "month").alias("month_start"),
            "is_new",
            expr("qty != earlier_qty AS is_restated"),
            value_at_line_price("qty").alias("amount"),
            value_at_line_price("earlier_qty").alias("earlier_amount"),
        )
    )
    restated = expr(
        "if(is_restated, coalesce(amount, 0) - coalesce(earlier_amount, 0), 0)"
    )
    return impacts.groupBy("month_start").agg(
        total("earlier_amount").alias("earlier_amount"),
        count_if("is_new").alias("new_postings"),
        total(expr("if(is_new, amount, 0)")).alias("new_amount"),
        count_if("is_restated").alias("restated_postings"),
        total(restated).alias("restated_amount"),
        total("amount").alias("current_amount"),
    )


def _day_sequence() -> RunningSum:
    day = coalesce("posting_date", lit(MISSING_DATE_PLACEHOLDER))
    return RunningSum("day_sequence", lit(1), posting_sort_key(day), restart=True)


def _with_cost_impact(postings: DataFrame) -> DataFrame:
    counted = postings.withColumn("cost_impact_qty", _cost_impact_qty("net"))
    return counted.withColumn(
        "cost_impact_amount", value_at_line_price("cost_impact_qty")
    )


def _cost_impact_qty(net: str) -> Column:
    """The change in recognised quantity at a posting, given the name of its running net."""
    lead_change = f"greatest({net}, 0) - greatest({net} - {NET_CHANGE}, 0)"
    return expr(
        f"CAST(if(is_simple, quantity, {RECEIVED_QTY} + {lead_change}) AS decimal(18,4))"
    )
