"""Streaming queries over receipts and invoices: pricing, open exposures and weekly volumes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, expr, trunc
from pyspark.sql.streaming import StreamingQuery

from spendloom.functions.money import value_at_line_price
from spendloom.operators import exposure, merge, postings
from spendloom.operators.skew import HotKeys
from spendloom.rules import DEFAULT_RULES, BusinessRules
from spendloom.schemas import QUANTITY, RECEIPT
from spendloom.session import materialize
from spendloom.sources.store import TableStore, Transaction
from spendloom.streaming.runner import write_stream_to_parquet, write_stream_to_store

OPEN_EXPOSURES_TABLE = "open_exposures"
WEEKLY_INVOICES_TABLE = "weekly_invoice_volume"


def price_receipts(
    receipts_df: DataFrame,
    lines_df: DataFrame,
    output_dir: str,
    hot_line_ids: tuple[str, ...] = (),
    every: str | None = None,
) -> StreamingQuery:
    """Append each receipt to ``output_dir`` with its amount, or a rejection reason in ``outcome``.

    A stream cannot be sampled for skew in advance, so list blanket order lines in ``hot_line_ids``
    to salt them. Adaptive query execution splits any other skewed partitions per micro-batch.
    """
    terms_df = materialize(postings.line_terms(lines_df))
    hot_keys = HotKeys("po_line_id", hot_line_ids)
    priced_df = postings.price_postings(
        postings.typed(receipts_df, RECEIPT), terms_df, hot_keys
    ).selectExpr(
        "source_seq",
        "po_line_id",
        "posting_date",
        "quantity",
        "if(outcome = 'kept', 'priced', outcome) AS outcome",
        "amount AS gr_amount",
    )
    return write_stream_to_parquet(priced_df, output_dir, every)


def track_open_exposures(
    receipts_df: DataFrame,
    invoices_df: DataFrame,
    lines_df: DataFrame,
    store: TableStore,
    rules: BusinessRules = DEFAULT_RULES,
    hot_line_ids: tuple[str, ...] = (),
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``OPEN_EXPOSURES_TABLE``: lines whose invoiced quantity exceeds the received quantity.

    The state store holds two running totals per in-scope line; other postings are filtered out
    before the aggregation. Each micro-batch emits only the lines whose totals changed, and these
    are upserted into the table or deleted from it.
    """
    prices_df = materialize(
        postings.line_terms(lines_df, rules).where(exposure.IN_SCOPE)
    )
    in_scope_df = HotKeys("po_line_id", hot_line_ids).join(
        postings.union_postings(receipts_df, invoices_df),
        prices_df.select("po_line_id"),
        ["source_seq"],
        "inner",
    )
    totals_df = postings.compute_quantity_totals(in_scope_df)

    def upsert_exposures(tx: Transaction, batch_df: DataFrame, _batch_id: int) -> None:
        net_qty = expr("invoiced_qty - received_qty").cast(QUANTITY)
        exposures_df = (
            materialize(batch_df)
            .join(prices_df, "po_line_id")
            .select(
                "po_line_id",
                "received_qty",
                "invoiced_qty",
                net_qty.alias("grir_qty"),
                value_at_line_price(net_qty).alias("grir_value"),
                "last_posting_date",
            )
        )
        if tx.has(OPEN_EXPOSURES_TABLE):
            exposures_df = merge.upsert(
                tx.read(OPEN_EXPOSURES_TABLE), exposures_df, ["po_line_id"]
            )
        tx.write(OPEN_EXPOSURES_TABLE, exposures_df.where("grir_qty > 0"))

    return write_stream_to_store(
        totals_df, store, OPEN_EXPOSURES_TABLE, upsert_exposures, "update", every
    )


def track_weekly_invoices(
    invoices_df: DataFrame,
    store: TableStore,
    late_after_days: int = 7,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``WEEKLY_INVOICES_TABLE``: weekly counts of postings, reversals and late arrivals."""
    delay_days = datediff("first_seen", "posting_date")
    weekly_df = (
        invoices_df.where("posting_date IS NOT NULL")
        .groupBy(trunc("posting_date", "week").alias("week_start"))
        .agg(
            count("*").alias("posting_count"),
            count_if(col("quantity") < 0).alias("reversal_count"),
            count_if(delay_days > late_after_days).alias("late_count"),
            F.max(delay_days).alias("max_delay_days"),
        )
    )

    def overwrite_table(tx: Transaction, batch_df: DataFrame, _batch_id: int) -> None:
        tx.write(WEEKLY_INVOICES_TABLE, batch_df)

    return write_stream_to_store(
        weekly_df, store, WEEKLY_INVOICES_TABLE, overwrite_table, "complete", every
    )
