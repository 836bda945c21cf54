"""Spark session setup and the shared directory for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import DecimalType

from spendloom.errors import SpendloomError
from spendloom.sources.files import HadoopFileSystem

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Postings compress well but are costly to sort and price, so keep small shuffles parallel.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # When few PO lines are in scope, a Bloom filter prunes a large scan before its shuffle.
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "10g",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": "32000000",
    "spark.sql.optimizer.runtime.bloomFilter.maxNumItems": "32000000",
    "spark.sql.optimizer.runtime.bloomFilter.numBits": str(2**28),
    "spark.sql.optimizer.runtime.bloomFilter.maxNumBits": str(2**28),
    # Streaming queries keep state per PO line, which is too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # A weekly run has more codegen stages than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column costs more than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}

# Tables of IDs, dates and amounts are much smaller with this codec than with Spark's default.
HIGH_COMPRESSION_CODEC = "zstd"

_HIGH_CARDINALITY_KEYS = {
    "source_seq",
    "po_number",
    "po_line_id",
    "po_line_item_id",
    "transaction_id",
    "mapping_id",
    "reservation_line_id",
}

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults, extended or overridden by ``settings``."""
    builder = SparkSession.builder.appName("spendloom")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session that runs on one machine may fall back on a temporary folder, which is removed
    when the application ends.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise SpendloomError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(
        HadoopFileSystem(spark).scratch_folder(Path(tempfile.gettempdir()).as_uri())
    )
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession) -> str:
    """Create a shared subdirectory, deleted when its ``scratch_scope`` or the application exits."""
    return HadoopFileSystem(spark).scratch_folder(
        get_shared_dir(spark), _scratch_scope.get()
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created in this block on exit. Required for continuous jobs."""
    with ExitStack() as stack:
        stack.callback(_scratch_scope.reset, _scratch_scope.set(stack))
        yield


def parquet_writer(
    rows: DataFrame, codec: str | None = HIGH_COMPRESSION_CODEC
) -> DataFrameWriter:
    """Return a writer with dictionary encoding disabled for keys and monetary amounts.

    These columns have high cardinality, so a dictionary slows the write and saves no space.
    """
    options = {
        f"parquet.enable.dictionary#{field.name}": "false"
        for field in rows.schema
        if field.name in _HIGH_CARDINALITY_KEYS
        or (isinstance(field.dataType, DecimalType) and field.dataType.scale == 2)
    }
    return rows.write.options(**options, **({"compression": codec} if codec else {}))


def materialize(rows: DataFrame, codec: str | None = None) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back.

    Unlike a cache, the table survives executor loss, and scans benefit from column pruning.
    """
    spark = rows.sparkSession
    path = f"{scratch_folder(spark)}/rows"
    parquet_writer(rows, codec).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_densely(rows: DataFrame) -> DataFrame:
    """Materialize with high compression, for postings-scale tables where size outweighs speed."""
    return materialize(rows, HIGH_COMPRESSION_CODEC)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory and delete upstream shuffle files immediately.

    Spark would keep them until the next garbage collection, which matters for very large shuffles.
    """
    spark = rows.sparkSession
    shared_dir = get_shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir)
    checkpointed_df = rows.checkpoint()
    rows.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks per stage needed to fully use the configured cluster."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    return max(int(num_partitions), spark.sparkContext.defaultParallelism)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so straggler tasks don't leave the cluster idle.

    Returns the results in order. The first failure is raised after all actions have finished.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        targets = [inheritable_thread_target(spark)(action) for action in actions]
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]
