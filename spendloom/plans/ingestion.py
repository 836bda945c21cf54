"""Jobs that land raw CSV and XLSX exports as typed tables."""

from collections.abc import Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from spendloom import __version__
from spendloom.plans import tracking
from spendloom.session import materialize, run_concurrently
from spendloom.sources import incremental
from spendloom.sources.csv_files import read_csv
from spendloom.sources.exports import (
    EXPORTS,
    ExportSpec,
    build_input_table,
    read_export,
    read_lookups,
)
from spendloom.sources.headers import (
    LINEAGE_COLUMNS,
    UNPARSEABLE_COLUMN,
    ColumnMapping,
    count_unparseable_cells,
)
from spendloom.sources.store import TableStore, Transaction
from spendloom.sources.workbooks import read_workbooks


class _LandingResult(NamedTuple):
    table: str
    rows: DataFrame
    week: date
    report: dict


def land_exports(
    spark: SparkSession,
    raw_dir: str,
    data_dir: str,
    lookups_file: str | None = None,
    strict: bool = False,
    exports: Sequence[ExportSpec] = EXPORTS,
    force: bool = False,
) -> dict:
    """Ingest a directory of raw exports into the input tables other jobs read from ``data_dir``.

    The latest extract of every export is read before anything is written, and all tables are then
    replaced atomically. Previously ingested postings keep their arrival date and order. An extract
    missing over half of them aborts the run unless ``force`` is set. Returns the selected and
    skipped files and the count of unparseable cells per column. In ``strict`` mode, any unparseable
    cell aborts the run.
    """

    def read_extracts(table: str) -> _LandingResult:
        extracts = {
            spec.name: read_export(spark, raw_dir, spec)
            for spec in exports
            if spec.table == table
        }
        df = build_input_table(table, [extract.rows for extract in extracts.values()])
        files = {
            name: {"chosen": e.chosen, "skipped": e.skipped}
            for name, e in extracts.items()
        }
        report = {
            "files": files,
            UNPARSEABLE_COLUMN: count_unparseable_cells(table, df, strict),
        }
        return _LandingResult(
            table,
            df.drop(UNPARSEABLE_COLUMN),
            max(e.week for e in extracts.values()),
            report,
        )

    def write_table(tx: Transaction, result: _LandingResult) -> None:
        if result.table in tracking.POSTING_TABLES:
            tracking.ingest_extract(tx, result.table, result.rows, result.week, force)
        else:
            tx.write(f"landed/{result.table}", result.rows)

    tables = dict.fromkeys(export.table for export in exports)
    results = run_concurrently(
        spark, *(partial(read_extracts, table) for table in tables)
    )
    lookups = materialize(read_lookups(spark, lookups_file)) if lookups_file else None
    with TableStore(spark, data_dir).transaction() as tx:
        run_concurrently(
            spark, *(partial(write_table, tx, result) for result in results)
        )
        if lookups is not None:
            tx.write("landed/code_lookups", lookups)
        tx.report("landing", {result.table: result.report for result in results})
    return tx.reports["landing"]


def land_csv(
    spark: SparkSession,
    pattern: str,
    table: str,
    layout: ColumnMapping,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest the CSV files matching ``pattern`` into the store's ``landed/<table>`` table."""
    return _write_landed_table(read_csv(spark, pattern, layout), table, output_dir)


def land_workbooks(
    spark: SparkSession,
    pattern: str,
    table: str,
    layout: ColumnMapping,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest the workbooks matching ``pattern`` into the store's ``landed/<table>`` table."""
    return _write_landed_table(
        read_workbooks(spark, pattern, layout), table, output_dir
    )


def land_changed_csv(
    spark: SparkSession,
    pattern: str,
    table: str,
    layout: ColumnMapping,
    output_dir: str,
    code_version: str = __version__,
) -> DataFrame:
    """Ingest only the matching CSV files changed since the last run and return all landed rows."""
    store = TableStore(spark, output_dir)
    reader = partial(read_csv, spark, layout=layout)
    incremental.ingest_changed_files(store, table, pattern, reader, code_version)
    return incremental.read_landed_rows(store.current(), table)


def _write_landed_table(df: DataFrame, table: str, output_dir: str | None) -> DataFrame:
    with TableStore(df.sparkSession, output_dir).transaction() as tx:
        landed_df = tx.write(f"landed/{table}", df.drop(*LINEAGE_COLUMNS))
        tx.report(
            f"unreadable/{table}",
            count_unparseable_cells(table, landed_df, strict=False),
        )
    return landed_df.drop(UNPARSEABLE_COLUMN)
