"""Specifications of the raw source system exports, and their conversion to input tables."""

from dataclasses import dataclass, field
from datetime import UTC, date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    substring_index,
    timestamp_micros,
    trunc,
    unix_micros,
)
from pyspark.sql.types import StructType

from spendloom.errors import MissingInputError
from spendloom.functions.dates import to_utc_date
from spendloom.operators.columns import conform_to_schema, union_all
from spendloom.operators.ordering import with_row_number_by_block
from spendloom.schemas import (
    ACTIVITY,
    INPUT_SCHEMAS,
    OPERATION,
    OPTIONAL_COLUMNS,
    PROJECT,
    build_schema,
    drop_fields,
)
from spendloom.session import materialize
from spendloom.sources.csv_files import read_csv
from spendloom.sources.files import HadoopFileSystem
from spendloom.sources.headers import (
    COMPRESSION_SUFFIXES,
    NULL_TOKENS,
    LINEAGE_COLUMNS,
    UNPARSEABLE_COLUMN,
    ColumnMapping,
    strip_part_suffix,
    latest_files,
    list_files,
    escape_glob,
    scan_files,
)
from spendloom.sources.workbooks import read_workbooks


@dataclass(frozen=True)
class ExportSpec:
    """An export type: its glob pattern under the raw directory and its column-to-header mapping."""

    table: str
    pattern: str
    headers: dict[str, str]
    constants: dict[str, str] = field(default_factory=dict)
    newest_only: bool = (
        True  # each extract is a full snapshot that supersedes earlier ones
    )
    line_breaks: bool = True  # CSV fields may span multiple lines

    @property
    def name(self) -> str:
        return self.constants.get("report_level", self.table)

    @property
    def is_workbook(self) -> bool:
        return self.pattern.endswith(".xlsx")

    @property
    def layout(self) -> ColumnMapping:
        schema = StructType(
            [
                column
                for column in INPUT_SCHEMAS[self.table]
                if column.name in self.headers
            ]
        )
        # Workbooks omit missing cells, so tokens such as "N/A" are literal values.
        null_tokens = () if self.is_workbook else NULL_TOKENS
        return ColumnMapping(
            schema, self.headers, OPTIONAL_COLUMNS.get(self.table, ()), null_tokens
        )


# File patterns and headers of the exports. A large export may be split into numbered parts.
ORDER_LINES = ExportSpec(
    "po_lines",
    "po line items*.csv",
    {
        "po_line_id": "PO Line ID",
        "po_number": "PO Number",
        "line_item_number": "PO Line",
        "po_creation_date": "PO Document Date",
        "plant_code": "Plant Code",
        "sub_business_line": "SL Sub-Business Line Code (BV Lvl 3)",
        "vendor_id": "Main Vendor ID",
        "vendor_name": "Main Vendor Name",
        "vendor_category": "Main Vendor * Vendor Category",  # * matches the buying company's name
        "ultimate_vendor_id": "Ultimate Vendor Number",
        "ultimate_vendor_name": "Ultimate Vendor Name",
        "part_number": "PO Material Number",
        "description": "PO Material description",
        "ordered_qty": "Ordered Quantity",
        "order_unit": "PO Order Unit",
        "po_value_usd": "Purchase Value USD",
        "account_assignment_category": "PO Account Assignment Category",
        "valuation_class": "PO Valuation Class",
        "nis_line": "NIS Level 0 Desc",
        "wbs_number": "PO WBS Element",
        "promised_date": "PO Current Supplier Promised Date",
        "requested_date": "PO Current Supplier Requested Delivery Date",
        "po_approval_status": "PO Approval Status",
        "po_receipt_status": "PO Receipt Status",
        "po_gts_status": "PO GTS Status",
    },
)
RECEIPTS = ExportSpec(
    "gr_postings",
    "gr table*.csv",
    {
        "po_line_id": "PO Line ID",
        "posting_date": "GR Posting Date",
        "quantity": "GR Effective Quantity",
    },
    line_breaks=False,
)
INVOICES = ExportSpec(
    "ir_postings",
    "invoice table*.csv",
    {
        "po_line_id": "PO Line ID",
        "posting_date": "Invoice Posting Date",
        "quantity": "IR Effective Quantity",
    },
    line_breaks=False,
)
ORDER_DETAILS = ExportSpec(
    "po_details",
    "po details report*.xlsx",
    {
        "po_number": "PO Number",
        "po_line_item": "PO Line Item",
        "requisition_number": "Purchase Requisition Number",
        "requisition_item": "Purchase Requisition Item",
        "cart_number": "ARIBA Shopping cart number",
        "cart_creator": "ARIBA shopping cart number : created by (Text)",
    },
)
_WBS_HEADERS = {
    "project_number": "Project Number",
    "client_name": "Customer",
    "wbs_cell": "SAP WBS # / SO #",
    "ops_district": "Ops District",
}
PROJECT_REPORT = ExportSpec(
    "wbs_reports",
    "*/ProjectDashboard_Export_*.xlsx",
    {
        **_WBS_HEADERS,
        "wbs_name": "Project Name",
        "rig": "Rigs",
        "project_type": "Project Type",
    },
    {"report_level": PROJECT},
)
OPERATION_REPORT = ExportSpec(
    "wbs_reports",
    "*/OperationDashboard_Export_*.xlsx",
    {
        **_WBS_HEADERS,
        "operation_number": "Operation Number",
        "wbs_name": "Operation Name",
        "rig": "Rig",
        "sbl_cell": "Sub Business Line(s)",
    },
    {"report_level": OPERATION},
)
ACTIVITY_REPORT = ExportSpec(
    "wbs_reports",
    "*/OperationActivityDashboard_Export_*.xlsx",
    {
        **_WBS_HEADERS,
        "operation_number": "Operation Number",
        "ops_activity_number": "Ops Activity Number",
        "wbs_name": "Ops Activity Name",
        "rig": "Rig",
        "sbl_cell": "Sub Business Line",
    },
    {"report_level": ACTIVITY},
)
RESERVATIONS = ExportSpec(
    "reservations",
    "*/Data Table - Open Reservation - Supply Element Availability Status*.xlsx",
    {
        "reservation_line_id": "Reservation -Line",
        "creation_date": "Creation Date",
        "requirement_date": "Requirements Date",
        "part_number": "Material",
        "description": "Material Description",
        "reservation_source": "Reservation Creation type",
        "wbs_number": "WBS Element",
        "requester_alias": "Goods recipient",
        "plant": "Plant",
        "pegged_po_line": "Main - PO Line to Peg to Reservation",
        "pegged_po": "Main - PO to Peg to Reservation",
        "asset_num": "Maximo Asset Num",
        "profit_center_line": "Business Line by Profit Center",
        "cost_center_line": "Business Line - By Cost Center",
        "open_qty": "Open Qty - Reservation",
        "open_value": "Open Reservation Value",
        "reservation_status": "Combined SOH & PO Pegging",
    },
)
EXPORTS = (
    ORDER_LINES,
    RECEIPTS,
    INVOICES,
    ORDER_DETAILS,
    PROJECT_REPORT,
    OPERATION_REPORT,
    ACTIVITY_REPORT,
    RESERVATIONS,
)


class ExportReadResult(NamedTuple):
    """The typed rows of one export type, with the names of the files read and skipped."""

    rows: DataFrame
    chosen: list[str]
    skipped: list[str]
    week: date  # Monday of the week in which the newest file read was modified


def read_export(
    spark: SparkSession, raw_dir: str, spec: ExportSpec
) -> ExportReadResult:
    """Find the files of one export type and read them with lineage columns."""
    base_pattern = f"{escape_glob(str(raw_dir).rstrip('/'))}/{spec.pattern}"
    pattern = (
        base_pattern
        if spec.is_workbook
        else f"{base_pattern}{{,{','.join(COMPRESSION_SUFFIXES)}}}"
    )
    selected_paths = sorted(
        (latest_files if spec.newest_only else list_files)(spark, pattern)
    )
    patterns = [escape_glob(path) for path in selected_paths]
    constants = dict(spec.constants)
    max_mtime_micros = (
        scan_files(spark, patterns)
        .agg(F.max(unix_micros("modificationTime")))
        .first()[0]
    )
    if spec.newest_only:
        # Treat all parts of an extract as one file with the latest part's modification time.
        constants["source_modified_at"] = timestamp_micros(lit(max_mtime_micros))
    if spec.is_workbook:
        df = read_workbooks(spark, patterns, spec.layout)
    else:
        df = read_csv(spark, selected_paths, spec.layout, spec.line_breaks)
    df = df.withColumns({name: lit(value) for name, value in constants.items()})

    all_paths = HadoopFileSystem(spark).matches(f"{base_pattern}*")
    selected_names, all_names = (
        {path.rpartition("/")[2] for path in paths}
        for paths in (selected_paths, all_paths)
    )
    modified_date = datetime.fromtimestamp(max_mtime_micros // 10**6, UTC).date()
    return ExportReadResult(
        df,
        sorted(selected_names),
        sorted(all_names - selected_names),
        modified_date - timedelta(modified_date.weekday()),
    )


def read_lookups(spark: SparkSession, path: str) -> DataFrame:
    """Read the lookup table from a manually maintained JSON array with one object per entry."""
    if not HadoopFileSystem(spark).exists(str(path)):
        raise MissingInputError(f"no lookup file at {path}")
    return spark.read.json(
        str(path), INPUT_SCHEMAS["code_lookups"], multiLine=True, mode="FAILFAST"
    )


def build_input_table(table: str, export_dfs: list[DataFrame]) -> DataFrame:
    """Union a table's exports and derive its source sequence and file metadata columns.

    ``first_seen`` is the Monday of the file's week, as a single extract gives no finer information.
    """
    schema = drop_fields(INPUT_SCHEMAS[table], "source_seq")
    lineage_schema = StructType(
        [export_dfs[0].schema[name] for name in (*LINEAGE_COLUMNS, UNPARSEABLE_COLUMN)]
    )
    # Materialize to parse the files only once, since row numbering scans its input twice.
    combined_df = materialize(
        union_all(
            conform_to_schema(df, build_schema(schema, lineage_schema))
            for df in export_dfs
        )
    )
    numbered_df = with_row_number_by_block(
        combined_df, ["source_file", "source_offset"], "source_row", "source_seq"
    )
    return numbered_df.withColumns(
        {
            "file_name": substring_index(strip_part_suffix("source_file"), "/", -1),
            "file_modified_at": col("source_modified_at"),
            "first_seen": trunc(to_utc_date("source_modified_at"), "week"),
        }
    ).select("source_seq", *schema.names, UNPARSEABLE_COLUMN)
