"""Exact and approximate data profiling of the exports and the prepared tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, IntegerType

from spendloom.operators import ledger, orders, profiling
from spendloom.operators.columns import union_all
from spendloom.plans.datasets import Datasets

MAIN_EXPORTS = ("po_lines", "gr_postings", "ir_postings")


def profile_table(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = MAIN_EXPORTS
) -> DataFrame:
    """Return the data type, null count and exact distinct count of each column in the tables."""
    data = Datasets(spark, data_dir)
    return profiling.profile_columns({name: data.table(name) for name in tables})


def profile_numeric_columns(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = MAIN_EXPORTS
) -> DataFrame:
    """Return the exact minimum, maximum, mean and median of each decimal and integer column."""
    data = Datasets(spark, data_dir)

    def select_numeric_columns(df: DataFrame) -> DataFrame:
        numeric_types = (DecimalType, IntegerType)
        return df.select(
            [
                field.name
                for field in df.schema
                if isinstance(field.dataType, numeric_types)
            ]
        )

    return profiling.numeric_profiles(
        {name: select_numeric_columns(data.table(name)) for name in tables}
    )


def profile_top_values(
    spark: SparkSession, data_dir: str, table: str = "po_lines", count: int = 20
) -> DataFrame:
    """Return the most frequent values of each string column in a table."""
    df = Datasets(spark, data_dir).table(table)
    return profiling.get_top_values(df, profiling.get_string_columns(df), count)


def profile_first_values(
    spark: SparkSession, data_dir: str, table: str = "reservations", count: int = 10
) -> DataFrame:
    """Return the first distinct values of each string column in file order, as sample values."""
    df = Datasets(spark, data_dir).table(table)
    return profiling.get_first_distinct_values(
        df, profiling.get_string_columns(df), count
    )


def value_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for PO line status, posting type, and WBS and reservation attributes."""
    data = Datasets(spark, data_dir)
    sources = (
        (orders.with_status(data.balances, data.rules), ["po_lifecycle_status"]),
        (ledger.filter_ledger_postings(data.journal), ["transaction_type"]),
        (data.wbs_details, ["wbs_source", "location"]),
        (data.reservations, ["reservation_status", "reservation_source"]),
    )
    return profiling.compute_value_frequencies(
        union_all(profiling.unpivot_columns(*source) for source in sources)
    )


def fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fill rates for WBS location and business line, and reservation links and value."""
    data = Datasets(spark, data_dir)
    value_col = "open_reservation_value"
    wbs_cols = ["location", "sub_business_lines"]
    reservation_cols = ["wbs_number", "po_number", "asset_code", value_col]
    wbs_rates_df = profiling.fill_rates("wbs_details", data.wbs_details, wbs_cols)
    return wbs_rates_df.union(
        profiling.fill_rates(
            "reservations", data.reservations, reservation_cols, value_col
        )
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of POs, vendors, parts and WBS numbers, per plant and overall."""
    lines_df = Datasets(spark, data_dir).table("po_lines")
    columns = ("po_number", "vendor_id", "part_number", "wbs_number")
    return profiling.estimate_distinct_counts(lines_df, "plant_code", "plant", columns)


def approx_value_quantiles(
    spark: SparkSession,
    data_dir: str,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate the percentiles of PO line value in each vendor category."""
    lines_df = Datasets(spark, data_dir).table("po_lines")
    return profiling.estimate_quantiles(
        lines_df, "vendor_category", "po_value_usd", percentiles
    )


def approx_busiest_lines(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find heavy hitters: PO lines with at least ``share`` of all receipts or of all invoices."""
    data = Datasets(spark, data_dir)
    return union_all(
        profiling.find_heavy_hitters(data.table(name), "po_line_id", share).selectExpr(
            f"'{name}' AS table_name", "*"
        )
        for name in ("gr_postings", "ir_postings")
    )
