"""Jobs that clean the exports and prepare the five load-ready tables, individually or together.

With ``strict``, a job fails on a data quality violation. Otherwise failing rows are retained and
the violation counts are recorded in the store's reports.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, length, lit

from spendloom.functions.money import total
from spendloom.operators import ledger, reservations, wbs
from spendloom.operators.columns import union_all
from spendloom.operators.ordering import with_global_row_number
from spendloom.operators.postings import LINE_TERM_COLUMNS
from spendloom.plans import stages
from spendloom.plans.datasets import Datasets
from spendloom.plans.defaults import EXPORT_DAY
from spendloom.schemas import PREPARED_SCHEMAS
from spendloom.session import checkpoint, materialize
from spendloom.sources.store import TableStore

# The first of these columns present in a table is its control total for source reconciliation.
CONTROL_COLUMNS = (
    "gr_amount",
    "invoice_amount",
    "po_value_usd",
    "cost_impact_amount",
    "grir_value",
    "open_reservation_value",
    "open_value",
)


def prepare_all_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    snapshot_date: date = EXPORT_DAY,
    last_stage: str = "prepare",
    strict: bool = False,
) -> DataFrame:
    """Clean, transform and prepare all exports; return each table's row count and control total."""
    data = Datasets(spark, data_dir, snapshot_date)
    tables = stages.run_stages(data, TableStore(spark, output_dir), last_stage, strict)

    def summarize_table(name: str, rows: DataFrame) -> DataFrame:
        control_col = next(
            (column for column in CONTROL_COLUMNS if column in rows.columns), None
        )
        control_total = (
            total(control_col) if control_col else lit(None).cast("decimal(38,2)")
        )
        return rows.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            control_total.alias("control_total"),
        )

    return union_all(summarize_table(name, df) for name, df in tables.items())


def clean_po_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop out-of-scope lines, normalise categories and names, add location and delivery date."""
    return _run_step(stages.clean_lines, Datasets(spark, data_dir), output_dir)


def clean_gr_postings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Price the goods receipts of in-scope PO lines, dropping zero-quantity postings."""
    return _run_step(stages.clean_receipts, Datasets(spark, data_dir), output_dir).drop(
        *LINE_TERM_COLUMNS
    )


def clean_ir_postings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Price the invoice receipts of in-scope PO lines."""
    return _run_step(stages.clean_invoices, Datasets(spark, data_dir), output_dir).drop(
        *LINE_TERM_COLUMNS
    )


def parse_wbs_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract WBS numbers, business lines, rigs and locations from the planning reports."""
    return _run_step(stages.parse_wbs, Datasets(spark, data_dir), output_dir).select(
        *wbs.ENTRY_COLUMNS
    )


def clean_reservations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the latest reservations workbook, drop internal transfers and normalise its keys."""
    cleaned_df = _run_step(
        stages.clean_reservations, Datasets(spark, data_dir), output_dir
    )
    return cleaned_df.select(*reservations.CLEAN_COLUMNS)


def enrich_po_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Enrich in-scope PO lines with the requisition and requester from the details report."""
    return _run_step(
        stages.enrich_lines, Datasets(spark, data_dir), output_dir, strict=strict
    )


def cost_impact_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the cost recognised by each receipt and invoice."""
    data = Datasets(spark, data_dir)
    ledger_data = data.using(ledger=data.ledger.select(*ledger.LEDGER_COLUMNS))
    return _run_step(stages.recognise_cost, ledger_data, output_dir)


def build_po_line_items(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Prepare the PO lines with their requisitions, balances and status."""
    return _build_table("po_line_items", Datasets(spark, data_dir), output_dir, strict)


def build_po_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Prepare the cost ledger as transactions with stable IDs."""
    return _build_table(
        "po_transactions", Datasets(spark, data_dir), output_dir, strict
    )


def build_grir_exposures(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    snapshot_date: date = EXPORT_DAY,
    strict: bool = False,
) -> DataFrame:
    """Prepare the ageing snapshot of GR/IR exposures (invoiced but not received)."""
    data = Datasets(spark, data_dir, snapshot_date=snapshot_date)
    return _build_table("grir_exposures", data, output_dir, strict)


def build_wbs_details(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Prepare the WBS master table, with one row per WBS number."""
    return _build_table("wbs_details", Datasets(spark, data_dir), output_dir, strict)


def build_reservations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Prepare the open reservations, linked to their PO lines and assets."""
    return _build_table("reservations", Datasets(spark, data_dir), output_dir, strict)


def export_sorted_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export in-scope PO lines to CSV, globally sorted by ID when read in file name order."""
    columns = ["po_line_id", "po_number", "line_item_number", "po_value_usd"]
    lines_df = Datasets(spark, data_dir).kept_lines.select(columns)
    return _export_sorted("sorted_lines", lines_df, ["po_line_id"], output_dir)


def export_sorted_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the transactions to CSV, sorted by PO line, type, date and sequence number."""
    df = Datasets(spark, data_dir).transactions.select(
        PREPARED_SCHEMAS["po_transactions"].names
    )
    # Sort by length first so IDs that differ only in their sequence number are in numeric order.
    sequence_order = [length("transaction_id"), "transaction_id"]
    sort_keys = ["po_line_id", "transaction_type", "posting_date", *sequence_order]
    return _export_sorted("sorted_transactions", materialize(df), sort_keys, output_dir)


def _export_sorted(
    name: str, rows: DataFrame, sort_keys: list[Column | str], output_dir: str | None
) -> DataFrame:
    """Write the rows to CSV in global sort order and return them with ``export_position``."""
    numbered_df = with_global_row_number(
        rows, sort_keys, "export_position", save=checkpoint
    )
    with TableStore(rows.sparkSession, output_dir).transaction() as tx:
        tx.export_csv(name, numbered_df.select(rows.columns))
    return numbered_df.select("export_position", *rows.columns)


def _build_table(
    table: str, data: Datasets, output_dir: str | None, strict: bool
) -> DataFrame:
    return stages.prepare_tables(
        data, TableStore(data.spark, output_dir), [table], strict
    )[table]


def _run_step(
    step: Callable, data: Datasets, output_dir: str | None, **options: bool
) -> DataFrame:
    with TableStore(data.spark, output_dir).transaction() as tx:
        return step(data, tx, **options)
