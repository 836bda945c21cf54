"""Read XLSX workbooks into one DataFrame, decoding the files in parallel on the executors."""

import re
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spendloom.sources import sheet_cells
from spendloom.sources.headers import UNPARSEABLE_COLUMN, ColumnMapping, scan_files

_ROWS_PER_BATCH = 10_000

# Pickle the decoder by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sheet_cells)


def read_workbooks(
    spark: SparkSession, pattern: str | list[str], layout: ColumnMapping
) -> DataFrame:
    """Read each workbook's first sheet into the typed columns of ``layout``, plus lineage columns.

    The first row is the header. The job fails if a workbook is missing a required column.
    """
    header_patterns = layout.header_patterns()
    optional_columns = set(layout.optional)
    read_rows = sheet_cells.first_sheet_rows

    def decode_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, modified_at, content in (
            file for batch in batches for file in zip(*batch.columns)
        ):
            rows = read_rows(content.as_py())
            header = next(rows, {})
            indices = {
                name: next(
                    (i for i, cell in header.items() if re.match(regex, cell.strip())),
                    None,
                )
                for name, regex in header_patterns.items()
            }
            if missing := [
                name
                for name in indices
                if indices[name] is None and name not in optional_columns
            ]:
                raise ValueError(f"{path} lacks required columns: {', '.join(missing)}")
            for chunk in batched(enumerate(rows), _ROWS_PER_BATCH):
                columns = {
                    name: pa.array([row.get(index) for _, row in chunk], pa.string())
                    for name, index in indices.items()
                }
                lineage_columns = {
                    "source_file": pa.repeat(path, len(chunk)),
                    "source_modified_at": pa.repeat(modified_at, len(chunk)),
                    "source_row": pa.array(
                        [row_number for row_number, _ in chunk], pa.int64()
                    ),
                }
                yield pa.record_batch(columns | lineage_columns)

    schema = "".join(f"{name} string, " for name in header_patterns)
    schema += "source_file string, source_modified_at timestamp, source_row bigint"
    files_df = scan_files(spark, pattern).select("path", "modificationTime", "content")
    constants = {
        "source_offset": lit(0).cast("long"),
        UNPARSEABLE_COLUMN: lit(None).cast("string"),
    }
    return layout.typed(
        files_df.mapInArrow(decode_workbooks, schema).withColumns(constants)
    )
