"""Incremental ingestion of a growing directory of export files, skipping unchanged files.

Each run appends the rows of new or modified files as a new part of the landing table, and records
those files in an ingestion log in the same commit. The log tracks which run holds each file's
current rows, so replacing one file does not rewrite the others.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from spendloom.operators.columns import deduplicate_by_key
from spendloom.operators.skew import HotKeys
from spendloom.sources.files import HadoopFileSystem
from spendloom.sources.headers import scan_files
from spendloom.sources.store import Snapshot, TableStore, Transaction

_FINGERPRINT_COLUMNS = ["source_file", "modified_at", "size", "code_version"]


def ingest_changed_files(
    store: TableStore,
    table: str,
    pattern: str,
    read_files: Callable[[list[str]], DataFrame],
    code_version: str,
) -> int:
    """Ingest files with a new path, modification time or size, or all on a new ``code_version``.

    ``read_files`` loads paths into rows with lineage columns, as ``read_csv`` does. All files are
    reloaded if the log or any landed data is missing. Returns the number of files read.
    """
    spark = store.spark
    log_table = _log_table_name(table)
    with store.transaction() as tx:
        run_id = tx.reports.get(log_table, {}).get("run", 0) + 1
        changed_files_df = scan_files(spark, pattern).select(
            expr("path AS source_file"),
            expr("modificationTime AS modified_at"),
            expr("length AS size"),
            lit(code_version).alias("code_version"),
        )
        if _is_intact(tx, table):
            changed_files_df = changed_files_df.join(
                _get_latest_reads(tx, table), _FINGERPRINT_COLUMNS, "left_anti"
            )
        else:
            tx.forget(table)
            tx.forget(log_table)
        # Only paths are collected to the driver, as in the file index Spark builds for every scan.
        paths = [
            row.source_file for row in changed_files_df.select("source_file").collect()
        ]
        if paths:
            df = read_files(paths).drop("source_modified_at", "source_offset")
            tx.write(table, df.withColumn("run", lit(run_id)), part=str(run_id))
            tx.write(
                log_table,
                changed_files_df.withColumn("run", lit(run_id)),
                part=str(run_id),
            )
            _drop_superseded_runs(tx, table)
        tx.report(log_table, {"run": run_id, "files_read": len(paths)})
    return len(paths)


def read_landed_rows(snapshot: Snapshot, table: str) -> DataFrame:
    """Return the rows from each file's latest ingestion, with their ``source_file``."""
    df = snapshot.read(table)
    join_keys = ["source_file", "run"]
    superseded_df = (
        read_ingestion_log(snapshot, table)
        .where(col("run").isin(*map(int, snapshot.commit.tables[table])))
        .join(_get_latest_reads(snapshot, table), join_keys, "left_anti")
        .select(join_keys)
    )
    if not superseded_df.isEmpty():
        hot_keys = HotKeys.find(df, "source_file")
        df = hot_keys.join(
            df, superseded_df, ["source_row"], "left_anti", also_on=["run"]
        )
    return df.drop("run", "source_row")


def read_ingestion_log(snapshot: Snapshot, table: str) -> DataFrame:
    """Return the ingestion log, with one row per ``run`` and ``source_file``."""
    return snapshot.read(_log_table_name(table))


def _log_table_name(table: str) -> str:
    return f"{table}_read_log"


def _get_latest_reads(snapshot: Snapshot, table: str) -> DataFrame:
    return deduplicate_by_key(
        read_ingestion_log(snapshot, table), ["source_file"], [-col("run")]
    )


def _drop_superseded_runs(tx: Transaction, table: str) -> None:
    """Drop parts whose files have all been re-ingested, so that readers don't scan them."""
    active_parts = {
        str(row.run)
        for row in _get_latest_reads(tx, table).select("run").distinct().collect()
    }
    for part in set(tx.commit.tables[table]) - active_parts:
        tx.forget(table, part)


def _is_intact(snapshot: Snapshot, table: str) -> bool:
    fs = HadoopFileSystem(snapshot.spark)
    data_dirs = snapshot.folders(table)
    log_dirs = snapshot.folders(_log_table_name(table))
    return bool(data_dirs and log_dirs) and all(map(fs.exists, data_dirs + log_dirs))
