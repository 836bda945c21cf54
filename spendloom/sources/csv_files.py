"""Read and write CSV files with a header, quoted fields and quotes escaped by doubling."""

import csv
import re
from collections import defaultdict
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegralType,
    StructType,
)

from spendloom.functions.codes import codes_from_text, codes_to_text
from spendloom.functions.dates import ISO_DATE_PATTERN
from spendloom.functions.identifiers import MISSING_DATE_PLACEHOLDER
from spendloom.functions.text import (
    empty_as_null,
    extract_first_match,
    equals_ignore_case,
    strip,
)
from spendloom.operators.columns import require_columns, union_all
from spendloom.operators.skew import get_rows_per_task
from spendloom.schemas import TEXT, build_schema
from spendloom.sources.files import HadoopFileSystem
from spendloom.sources.headers import (
    UNPARSEABLE_COLUMN,
    ColumnMapping,
    list_files,
    escape_glob,
    cast_to_schema,
)

_CSV_OPTIONS = {"header": True, "escape": '"', "encoding": "UTF-8"}
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "FOUR"}
_LINEAGE_EXPRS = (
    "url_decode(replace(_metadata.file_path, '+', '%2B')) AS source_file",
    "_metadata.file_modification_time AS source_modified_at",
    "_metadata.file_block_start AS source_offset",
    "monotonically_increasing_id() AS source_row",
)
# Spark only detects records with too few or too many fields when column pruning is disabled.
_CORRUPT_RECORD_OPTIONS = {
    "columnNameOfCorruptRecord": "_damaged",
    "columnPruning": False,
}

# Defaults for empty fields in the required columns of a prepared file.
PREPARED_DEFAULTS = {
    "ordered_qty": 0,
    "po_value_usd": 0,
    "po_lifecycle_status": "open",
    "posting_date": MISSING_DATE_PLACEHOLDER,
    "quantity": 0,
    "cost_impact_qty": 0,
    "cost_impact_amount": 0,
    "amount": 0,
    "grir_qty": 0,
    "grir_value": 0,
    "days_open": 0,
}


def write_csv(df: DataFrame, output_dir: str, gzip: bool = False) -> None:
    """Write CSV files to a new directory, preserving whitespace and formatting arrays as ``{A,B}``.

    Each file is read back by a single task, so files are capped at the target rows per task.
    """
    array_columns = [
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    serialized_df = df.withColumns(
        {name: codes_to_text(name) for name in array_columns}
    )
    writer = serialized_df.write.option(
        "maxRecordsPerFile", get_rows_per_task(df.sparkSession)
    )
    writer.options(**(_GZIP_OPTIONS if gzip else {})).csv(
        output_dir,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_CSV_OPTIONS,
    )


def read_csv(
    spark: SparkSession,
    files: str | list[str],
    layout: ColumnMapping,
    line_breaks: bool = True,
) -> DataFrame:
    """Read the typed columns of ``layout``, plus lineage columns, from a glob or a list of paths.

    Disable ``line_breaks`` if no field spans lines: only then can files be split across tasks.
    """
    return layout.typed(_read_string_columns(spark, files, layout, line_breaks))


def read_prepared(
    spark: SparkSession,
    pattern: str,
    schema: StructType,
    defaults: Mapping[str, Any] = PREPARED_DEFAULTS,
) -> DataFrame:
    """Read a prepared table that may have been edited by hand or by other tools.

    Fields are trimmed and blank lines skipped. Empty fields become null or their default, while
    tokens such as ``N/A`` are treated as data. Rows without a ``source_seq`` are numbered in file
    order. Unparseable fields become null, never the default, and are listed in the row's
    ``UNPARSEABLE_COLUMN``.
    """
    # Reservation files from other tools put the line's business key under its ID column's name.
    layout = ColumnMapping(
        schema, {"po_line_id": "po_line_item_id"}, optional=["source_seq"]
    )
    raw_df = _read_string_columns(
        spark, pattern, layout, line_breaks=True, ignoreLeadingWhiteSpace=True
    )
    trimmed_df = raw_df.withColumns(
        {n: empty_as_null(strip(n, " \t\r\n")) for n in schema.names}
    )
    filled_df = trimmed_df.dropna(how="all", subset=schema.names).withColumns(
        {
            name: coalesce(name, lit(default).cast("string"))
            for name, default in {"source_seq": col("source_row"), **defaults}.items()
            if name in schema.names
        }
    )
    typed_df = cast_to_schema(
        filled_df, schema, lambda field: _coerce(col(field.name), field.dataType)
    )
    return typed_df.select(*schema.names, UNPARSEABLE_COLUMN)


def _coerce(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, BooleanType):
        return equals_ignore_case(text, "true")
    if isinstance(data_type, ArrayType):
        return codes_from_text(text)
    if isinstance(data_type, IntegralType):
        text = extract_first_match(text, r"\A([+-]?[0-9]+)\z")
    elif isinstance(data_type, DateType):
        text = extract_first_match(text, rf"\A({ISO_DATE_PATTERN})( |\z)")
    return text.try_cast(data_type)


def _read_string_columns(
    spark: SparkSession,
    files: str | list[str],
    layout: ColumnMapping,
    line_breaks: bool,
    **options: Any,
) -> DataFrame:
    """Read the columns of ``layout`` as strings.

    Spark maps CSV fields by position, so files are grouped by header line and each group is scanned
    separately.
    """
    paths = list_files(spark, files) if isinstance(files, str) else files
    paths_by_header = defaultdict(list)
    for path, header_line in zip(
        paths, HadoopFileSystem(spark).first_lines(paths), strict=True
    ):
        paths_by_header[header_line].append(path)

    def read_group(header_line: str, group_paths: list[str]) -> DataFrame:
        # Prefer the glob: Spark lists it in one call, but looks up explicit paths one by one.
        use_glob = isinstance(files, str) and len(group_paths) == len(paths)
        source = files if use_glob else [escape_glob(path) for path in group_paths]
        header = next(csv.reader([header_line], skipinitialspace=True), [])
        schema = build_schema(**dict.fromkeys(_deduplicate_column_names(header), TEXT))
        select_exprs = _build_select_exprs(
            group_paths[0], dict(zip(schema.names, header, strict=True)), layout
        )
        reader = spark.read.options(
            multiLine=line_breaks, **_CSV_OPTIONS, **_CORRUPT_RECORD_OPTIONS, **options
        )
        raw_df = reader.csv(source, build_schema(schema, _damaged=TEXT))
        return raw_df.selectExpr(
            *select_exprs,
            *_LINEAGE_EXPRS,
            f"nvl2(_damaged, 'record', NULL) {UNPARSEABLE_COLUMN}",
        )

    return union_all(
        read_group(header_line, group_paths)
        for header_line, group_paths in paths_by_header.items()
    )


def _build_select_exprs(
    path: str, headers: Mapping[str, str], layout: ColumnMapping
) -> list[str]:
    """Build a select expression for each column of ``layout`` by matching the file's headers."""
    matched_columns = {}
    for name, pattern in layout.header_patterns().items():
        for source_column, header in headers.items():
            if re.match(pattern, header.strip()):
                matched_columns.setdefault(name, f"`{source_column}`")
    require_columns(path, matched_columns, layout.schema.names, layout.optional)
    return [
        f"{matched_columns.get(name, 'string(NULL)')} AS {name}"
        for name in layout.schema.names
    ]


def _deduplicate_column_names(header: list[str]) -> list[str]:
    """Replace names that are empty, duplicated (ignoring case) or contain a backtick with ``_cN``."""
    lowercase_names = [name.lower() for name in header]
    return [
        (
            name
            if name and "`" not in name and lowercase_names.count(name.lower()) == 1
            else f"_c{index}"
        )
        for index, name in enumerate(header)
    ]
