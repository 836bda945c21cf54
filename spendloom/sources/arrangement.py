"""Physical layout of keyed tables, designed to minimize the data that jobs read and rewrite.

* **Bucketing** by key lets a load join its batch to the stored rows without shuffling the table.
* **Month partitions** let a single-month report read only that month's files.
* **Amendments** are merge-on-read directories of updated rows, so small changes are cheap to write.
  They can also contain tombstones for deleted rows.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lag, lit
from pyspark.sql.types import StructType

from spendloom.functions.dates import format_month
from spendloom.operators.columns import union_all
from spendloom.operators.skew import get_rows_per_task
from spendloom.schemas import BOOLEAN, INT, TEXT, build_schema
from spendloom.session import parquet_writer, get_target_parallelism

MONTH_COLUMN = "posting_month"

_MIN_BUCKET_ROWS = 10_000
_VERSION_FIELDS = build_schema(amendment=INT, is_removed=BOOLEAN)


@dataclass(frozen=True)
class TableLayout:
    """The bucketing, partitioning and amendments of a keyed table.

    ``key`` must be non-null and must determine the month of the ``month_of`` date column.
    """

    key: Sequence[str]
    buckets: int = 0
    month_of: str | None = None
    amendments: Sequence[str] = ()  # directories, oldest first

    def dealt(self, rows: DataFrame) -> DataFrame:
        """Repartition to one partition per bucket. Spark skips the shuffle if it is redundant."""
        return rows.repartition(self.buckets, *self.key) if self.buckets else rows

    def write(self, rows: DataFrame, path: str) -> None:
        """Write a new directory. Input from ``dealt`` produces one file per bucket and month."""
        if self.month_of:
            with_month_df = rows.withColumn(MONTH_COLUMN, format_month(self.month_of))
            writer = parquet_writer(with_month_df).partitionBy(MONTH_COLUMN)
        else:
            writer = parquet_writer(rows)
        if not self.buckets:
            writer.parquet(path)
            return
        with _temporary_external_table(rows.sparkSession) as table_name:
            writer.bucketBy(self.buckets, *self.key).saveAsTable(
                table_name, "parquet", path=path
            )

    def write_amendment(
        self, rows: DataFrame, removed: DataFrame | None, path: str, gather: bool = True
    ) -> DataFrame:
        """Write the next amendment and read back its upserted ``rows``, excluding tombstones."""
        schema = rows.schema
        if removed is not None:
            deleted_keys_df = removed.select(
                *self.key, *filter(None, [self.month_of])
            ).distinct()
            tombstones_df = deleted_keys_df.withColumn("is_removed", lit(True))
            rows = rows.unionByName(tombstones_df, allowMissingColumns=True)
        versioned_df = rows.withColumn("amendment", lit(len(self.amendments)))
        if gather:
            versioned_df = versioned_df.hint(
                "rebalance", *filter(None, [self.month_of])
            )
        TableLayout(self.key, month_of=self.month_of).write(versioned_df, path)
        reader = rows.sparkSession.read.option("recursiveFileLookup", True)
        return _drop_tombstones(
            reader.schema(build_schema(schema, _VERSION_FIELDS)).parquet(path)
        )

    def scan(
        self, spark: SparkSession, schema: StructType, root: str, folder: str
    ) -> DataFrame:
        """Read the current rows, exposing the table's bucketing to Spark."""
        path = f"{root}/{folder}"
        reader = spark.read.option("recursiveFileLookup", True)
        if self.buckets:
            with _temporary_external_table(spark) as table_name:
                location = path.replace("\\", "\\\\").replace("'", "\\'")
                spark.sql(
                    f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet"
                    f" OPTIONS (recursiveFileLookup true) CLUSTERED BY ({', '.join(self.key)})"
                    f" INTO {self.buckets} BUCKETS LOCATION '{location}'"
                )
                base_df = spark.table(table_name)
        else:
            base_df = reader.schema(schema).parquet(path)
        if not self.amendments:
            return base_df
        paths = (f"{root}/{amendment}" for amendment in self.amendments)
        amendments_df = reader.schema(build_schema(schema, _VERSION_FIELDS)).parquet(
            *paths
        )
        return _apply_amendments(base_df, self.dealt(amendments_df), self.key)

    def scan_by_month(
        self, spark: SparkSession, schema: StructType, root: str, folder: str
    ) -> DataFrame:
        """Read the current rows with ``MONTH_COLUMN``. Filters and joins on it prune partitions."""

        def read_partitioned(name: str, data_schema: StructType) -> DataFrame:
            return spark.read.schema(
                build_schema(data_schema, **{MONTH_COLUMN: TEXT})
            ).parquet(f"{root}/{name}")

        base_df = read_partitioned(folder, schema)
        amendment_dfs = [
            read_partitioned(name, build_schema(schema, _VERSION_FIELDS))
            for name in self.amendments
        ]
        return (
            _apply_amendments(
                base_df, union_all(amendment_dfs), [*self.key, MONTH_COLUMN]
            )
            if amendment_dfs
            else base_df
        )


def bucket_count(spark: SparkSession, rows: int, by_month: bool = False) -> int:
    """Choose a bucket count: one per task, or a power of two for small tables to keep it stable.

    A single task sorts each bucket, so the count doubles when buckets reach twice the target rows
    per task. With ``by_month``, buckets may be twice that size to avoid small files.
    """
    num_tasks = get_target_parallelism(spark)
    max_bucket_rows = get_rows_per_task(spark) * (4 if by_month else 2)
    if rows >= num_tasks * max_bucket_rows:
        return num_tasks * 2 ** (rows // (num_tasks * max_bucket_rows)).bit_length()
    return min(num_tasks, 2 ** (rows // (2 * _MIN_BUCKET_ROWS)).bit_length())


def _apply_amendments(
    rows: DataFrame, amendments_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    # Keys have few versions, so use lag: groupBy or a rank filter would add a pre-shuffle sort.
    newest_first = Window.partitionBy(*key).orderBy(desc("amendment"), "is_removed")
    versions_df = amendments_df.withColumn(
        "superseded_by", lag("amendment").over(newest_first)
    )
    latest_df = _drop_tombstones(
        versions_df.where("superseded_by IS NULL").drop("superseded_by")
    )
    return (
        rows.join(amendments_df, list(key), "left_anti")
        .unionByName(latest_df)
        .select(rows.columns)
    )


def _drop_tombstones(versions_df: DataFrame) -> DataFrame:
    return versions_df.where("is_removed IS NULL").drop(*_VERSION_FIELDS.names)


@contextmanager
def _temporary_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name, as bucketing needs a catalog entry. Files survive the drop."""
    table_name = f"spendloom_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
