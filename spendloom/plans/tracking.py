"""Change data capture for postings across successive full extracts of receipts and invoices.

Every extract contains all postings, without keys and in any order. Tracking assigns each a stable
sequence number and a first-seen date, which late-posting reports and stable transaction ids depend
on, and records which postings were added or removed between extracts.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spendloom.errors import LoadStopped
from spendloom.operators import extracts, guards
from spendloom.operators.columns import (
    conform_to_schema,
    empty_table,
    records,
    require_columns,
    union_all,
)
from spendloom.plans.loaders import LoadOptions, enforce_guards
from spendloom.schemas import INPUT_SCHEMAS, INVOICE, RECEIPT, drop_fields
from spendloom.session import materialize_densely, run_concurrently
from spendloom.sources.store import Snapshot, TableStore, Transaction

POSTING_TABLES = {"gr_postings": RECEIPT, "ir_postings": INVOICE}


def ingest_extract(
    tx: Transaction,
    table: str,
    extract: DataFrame,
    extract_date: date,
    force: bool = False,
) -> None:
    """Diff a full extract, ordered by its ``source_seq``, against the tracked postings.

    Its postings overwrite ``landed/<table>``, and those added, removed or restored are appended to
    ``posting_changes/<table>``. Unless ``force`` is set, an extract is rejected if it has under half
    the rows of the previous one or predates it; a forced older extract takes the previous one's
    date. Re-ingesting the latest extract is idempotent.
    """
    schema = drop_fields(INPUT_SCHEMAS[table], "first_seen")
    require_columns(table, extract.columns, schema.names)
    tracked = _read_tracked_table(tx, table)
    last_report = tx.reports.get(
        f"tracked/{table}", {"day": str(extract_date), "postings": 0}
    )
    if (
        last_date := date.fromisoformat(last_report["day"])
    ) > extract_date and not force:
        raise LoadStopped(
            f"the {table} of {extract_date} are older than those of {last_date}"
        )
    extract_date = max(extract_date, last_date)
    row_count_check = guards.check_row_count_drop(
        table, extracts.get_current_postings(tracked), extract
    )
    enforce_guards(records(row_count_check), LoadOptions(force))

    diff = materialize_densely(
        extracts.diff_extract(tracked, conform_to_schema(extract, schema), extract_date)
    )
    tracked = tx.write(
        f"tracked/{table}", extracts.assign_posting_seq(diff, last_report["postings"])
    )
    changes = tracked.where("change IS NOT NULL").withColumn(
        "delivered_on", lit(extract_date)
    )
    count_rows, *_ = run_concurrently(
        tx.spark,
        changes.groupBy("change").count().collect,
        partial(tx.append, f"posting_changes/{table}", changes.drop("is_vanished")),
        partial(tx.write, f"landed/{table}", extracts.get_current_postings(tracked)),
    )
    change_counts = dict.fromkeys(extracts.CHANGE_TYPES, 0) | dict(count_rows)
    total_postings = last_report["postings"] + change_counts["added"]
    tx.report(
        f"tracked/{table}",
        {"day": str(extract_date), "postings": total_postings, **change_counts},
    )


def read_tracked_postings(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return every posting ever ingested into a store, with its first and last delivery dates."""
    snapshot = TableStore(spark, output_dir).current()
    return union_all(
        _read_tracked_table(snapshot, table)
        .select(lit(posting_type).alias("posting_type"), "*")
        .drop("change")
        for table, posting_type in POSTING_TABLES.items()
    )


def read_posting_changes(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the change log of postings that each extract added, removed or restored."""
    snapshot = TableStore(spark, output_dir).current()
    return union_all(
        snapshot.read(f"posting_changes/{table}").select(
            lit(posting_type).alias("posting_type"), "*"
        )
        for table, posting_type in POSTING_TABLES.items()
    )


def read_postings_as_of(
    spark: SparkSession, output_dir: str, as_of_date: date
) -> DataFrame:
    """Return the postings as of a date, including those that were later deleted or corrected."""
    return extracts.get_postings_as_of(
        read_posting_changes(spark, output_dir), as_of_date
    )


def classify_posting_corrections(spark: SparkSession, output_dir: str) -> DataFrame:
    """Classify each removed posting as deleted or corrected, with the new values of corrections."""
    return extracts.detect_corrections(read_posting_changes(spark, output_dir))


def _read_tracked_table(snapshot: Snapshot, table: str) -> DataFrame:
    name = f"tracked/{table}"
    return (
        snapshot.read(name)
        if snapshot.has(name)
        else empty_table(snapshot.spark, extracts.TRACKED_POSTINGS_SCHEMA)
    )
