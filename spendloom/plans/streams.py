"""Entry point for the streaming jobs that read new files from a landing directory."""

import time
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spendloom.plans.datasets import Datasets
from spendloom.plans.mappings import ingest_dumps
from spendloom.sources.store import TableStore
from spendloom.streaming import ledger, matching, postings
from spendloom.streaming.runner import read_input_stream

STREAMS = (
    "priced_receipts",
    "transactions",
    "open_exposures",
    "weekly_invoice_volume",
    "matches",
    "live_matches",
)


def start_stream(
    spark: SparkSession,
    name: str,
    landing_dir: str,
    data_dir: str,
    output_dir: str,
    now: datetime,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Stream the Parquet files in ``<landing_dir>/<table>``, using static tables from ``data_dir``.

    Priced receipts are appended to ``<output_dir>/<name>``; the other streams maintain a table in
    the store. Lines that are hot keys in the postings of ``data_dir`` are assumed to stay hot, and
    are salted. Without ``trigger_interval`` the query stops after processing all available data.
    ``live_matches`` also reads ``<landing_dir>/rule_changes``, using a clock that starts at ``now``.
    """
    store = TableStore(spark, output_dir)
    data = Datasets(spark, data_dir)
    sink_path = f"{store.root}/{name}"

    def read_stream(table: str) -> DataFrame:
        return read_input_stream(spark, f"{landing_dir}/{table}", table)

    def get_hot_keys() -> tuple[str, ...]:
        return data.journal.hot.values if data.has("gr_postings") else ()

    def load_details_and_stored_lines() -> list[DataFrame]:
        with store.transaction() as tx:
            return list(
                map(ingest_dumps(tx, data).table, ("po_details", "stored_lines"))
            )

    start_time = time.monotonic()

    def get_batch_time(_batch_id: int) -> datetime:
        return now + timedelta(seconds=time.monotonic() - start_time)

    match name:
        case "priced_receipts":
            receipts = read_stream("gr_postings")
            return postings.price_receipts(
                receipts, data.kept_lines, sink_path, get_hot_keys(), trigger_interval
            )
        case "transactions":
            inputs = (
                read_stream("gr_postings"),
                read_stream("ir_postings"),
                data.kept_lines,
            )
            return ledger.track_transactions(
                *inputs, store, data.rules, every=trigger_interval
            )
        case "open_exposures":
            inputs = (
                read_stream("gr_postings"),
                read_stream("ir_postings"),
                data.kept_lines,
            )
            return postings.track_open_exposures(
                *inputs, store, data.rules, get_hot_keys(), trigger_interval
            )
        case "weekly_invoice_volume":
            return postings.track_weekly_invoices(
                read_stream("ir_postings"), store, every=trigger_interval
            )
        case "matches":
            inputs = read_stream("po_lines"), *load_details_and_stored_lines()
            return matching.match_arriving_lines(
                *inputs, store, now, data.rules, trigger_interval
            )
        case "live_matches":
            inputs = (
                read_stream("po_lines"),
                read_stream("rule_changes"),
                *load_details_and_stored_lines(),
            )
            return matching.match_with_live_rules(
                *inputs, store, get_batch_time, data.rules, trigger_interval
            )
    raise ValueError(f"name must be one of {', '.join(STREAMS)}, not {name!r}")
