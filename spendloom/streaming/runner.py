"""Streaming file sources and exactly-once sinks."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from spendloom.errors import SpendloomError
from spendloom.schemas import INPUT_SCHEMAS, RULE_CHANGES_SCHEMA
from spendloom.session import scratch_scope
from spendloom.sources.store import TableStore, Transaction

_STREAM_SCHEMAS = {**INPUT_SCHEMAS, "rule_changes": RULE_CHANGES_SCHEMA}

# Number of micro-batches between compactions of the small folders that a stream writes.
COMPACT_EVERY_SETTING = "spark.spendloom.compactEveryBatches"
DEFAULT_COMPACT_EVERY = 100


def read_input_stream(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream an input table's Parquet files from ``input_dir`` using its declared schema."""
    reader = spark.readStream.schema(_STREAM_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(input_dir))


def write_stream_to_parquet(
    df: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append a stream to a Parquet folder. The sink's metadata log prevents duplicates on replay.

    If ``every`` is a trigger interval, such as ``"1 minute"``, the query keeps running. Otherwise
    it processes the available data and stops.
    """
    return (
        _build_stream_writer(df, f"{output_dir}/_checkpoint", every)
        .format("parquet")
        .start(str(output_dir))
    )


def write_stream_to_store(
    df: DataFrame,
    store: TableStore,
    name: str,
    process_batch: Callable[[Transaction, DataFrame, int], None],
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch in its own transaction.

    The batch ID is committed together with the batch's writes, so a batch replayed after a restart
    is detected and not reapplied. Scratch tables are deleted at the end of each batch. The store is
    compacted periodically so that reads do not slow down as batches accumulate.
    """
    progress_key = f"stream/{name}"
    compact_every = int(
        store.spark.conf.get(COMPACT_EVERY_SETTING, str(DEFAULT_COMPACT_EVERY))
    )

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = store.current().reports.get(progress_key, {}).get("batch", -1)
        if batch_id not in (last_batch_id, last_batch_id + 1):
            raise SpendloomError(
                f"the checkpoint of {name} is out of step with {store.root}"
            )
        if batch_id == last_batch_id:
            # Force evaluation: a stateful query saves its state only when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(), store.transaction() as tx:
            process_batch(tx, batch_df, batch_id)
            if (batch_id + 1) % compact_every == 0:
                tx.compact_all()
            tx.report(progress_key, {"batch": batch_id})

    writer = _build_stream_writer(df, f"{store.root}/_checkpoints/{name}", every)
    return writer.outputMode(output_mode).foreachBatch(process_batch_once).start()


def _build_stream_writer(
    df: DataFrame, checkpoint_dir: str, every: str | None
) -> DataStreamWriter:
    writer = df.writeStream.option("checkpointLocation", checkpoint_dir)
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
