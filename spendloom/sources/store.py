"""A Parquet table store with atomic multi-table commits.

Parquet folders cannot be merged in place, and a job that fails during an overwrite leaves the
folder corrupt. Each result is therefore written to a new folder, and a small commit file, written
last, lists the current folders. Written data is never modified or deleted. A table can consist of
several named parts, so appending rows or reloading one snapshot rewrites nothing else. Keyed tables
can also have a ``TableLayout`` with buckets, month partitions and amendments (merge-on-read deltas).

A store supports one writer at a time; a concurrent writer fails on commit.
"""

import json
import logging
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spendloom.errors import ConcurrentCommitError, MissingInputError
from spendloom.functions.dates import format_month
from spendloom.operators.columns import conform_to_schema, empty_table, union_all
from spendloom.schemas import STORED_SCHEMAS
from spendloom.session import new_scratch_path, parquet_writer
from spendloom.sources.arrangement import MONTH_COLUMN, TableLayout
from spendloom.sources.csv_files import write_csv
from spendloom.sources.files import HadoopFileSystem

log = logging.getLogger(__name__)

WHOLE, _APPENDED = "whole", "appended-"

# Selects parts of a table: one name, a set of names, or None for all parts.
PartitionSelector = str | set[str] | None


@dataclass
class Commit:
    """The manifest of one store version. Folder paths are relative to the store root."""

    number: int = 0
    tables: dict[str, dict[str, str]] = field(
        default_factory=dict
    )  # name -> part -> folder
    schemas: dict[str, str] = field(default_factory=dict)  # name -> Spark schema JSON
    exports: dict[str, str] = field(default_factory=dict)  # name -> folder
    reports: dict[str, Any] = field(default_factory=dict)
    arrangements: dict[str, dict] = field(
        default_factory=dict
    )  # folder -> TableLayout fields

    def folders(self) -> set[str]:
        folder_maps = [*self.tables.values(), self.exports]
        referenced = {
            folder for folder_map in folder_maps for folder in folder_map.values()
        }
        return referenced.union(
            *(self.arrangements.get(f, {}).get("amendments", ()) for f in referenced)
        )


class Snapshot:
    """A read-only view of one store version."""

    def __init__(self, spark: SparkSession, root: str, commit: Commit):
        self.spark = spark
        self.root = root
        self.commit = commit

    @property
    def reports(self) -> dict[str, Any]:
        return self.commit.reports

    def has(self, table: str, part: PartitionSelector = None) -> bool:
        return bool(self.folders(table, part))

    def folders(self, table: str, part: PartitionSelector = None) -> list[str]:
        """Return the folder paths of a table or its selected parts."""
        return [
            f"{self.root}/{folder}"
            for folder in _select_partitions(self.commit.tables, table, part)
        ]

    def export_folder(self, name: str) -> str:
        """Return the path of a non-table output, such as ``csv/<table>`` or ``models/<name>``."""
        if name not in self.commit.exports:
            raise MissingInputError(f"the store has no export {name}")
        return f"{self.root}/{self.commit.exports[name]}"

    def arrangement(self, table: str, part: str = WHOLE) -> TableLayout | None:
        layout_fields = self.commit.arrangements.get(
            self.commit.tables.get(table, {}).get(part)
        )
        return layout_fields and TableLayout(**layout_fields)

    def read(self, table: str, part: PartitionSelector = None) -> DataFrame:
        """Read a table or its selected parts. A declared table that was never written is empty."""
        schema = self._schema(table)
        scans = []
        plain_paths = []
        for folder in _select_partitions(self.commit.tables, table, part):
            if layout_fields := self.commit.arrangements.get(folder):
                scans.append(
                    TableLayout(**layout_fields).scan(
                        self.spark, schema, self.root, folder
                    )
                )
            else:
                plain_paths.append(f"{self.root}/{folder}")
        if plain_paths:
            scans.append(self.spark.read.schema(schema).parquet(*plain_paths))
        return union_all(scans) if scans else empty_table(self.spark, schema)

    def read_by_month(self, table: str) -> DataFrame:
        """Read a table of dated postings with ``MONTH_COLUMN`` added for partition pruning."""
        if not (arrangement := self.arrangement(table)) or not arrangement.month_of:
            return self.read(table).withColumn(
                MONTH_COLUMN, format_month("posting_date")
            )
        (folder,) = self.commit.tables[table].values()
        return arrangement.scan_by_month(
            self.spark, self._schema(table), self.root, folder
        )

    def _schema(self, table: str) -> StructType:
        if table in STORED_SCHEMAS:
            return STORED_SCHEMAS[table]
        if table not in self.commit.schemas:
            raise MissingInputError(f"the store has no table {table}")
        return StructType.fromJson(json.loads(self.commit.schemas[table]))


class Transaction(Snapshot):
    """A set of writes that are visible only within this transaction until committed.

    A dry run writes nothing, but later steps can still read the results of earlier ones.
    """

    def __init__(self, spark: SparkSession, root: str, commit: Commit, dry_run: bool):
        super().__init__(spark, root, commit)
        self.dry_run = dry_run
        self._unwritten: dict[str, dict[str, DataFrame]] = {}

    def has(self, table: str, part: PartitionSelector = None) -> bool:
        return super().has(table, part) or bool(
            _select_partitions(self._unwritten, table, part)
        )

    def read(self, table: str, part: PartitionSelector = None) -> DataFrame:
        sources = _select_partitions(self._unwritten, table, part)
        if not sources or self.folders(table, part):
            sources.append(super().read(table, part))
        return union_all(sources)

    def write(
        self,
        table: str,
        df: DataFrame,
        part: str | None = None,
        arrangement: TableLayout | None = None,
    ) -> DataFrame:
        """Overwrite a table, or add or overwrite one part. Return a scan of the written rows."""
        if table in STORED_SCHEMAS:
            df = conform_to_schema(df, STORED_SCHEMAS[table])
        else:
            self.commit.schemas[table] = df.schema.json()
        if self.dry_run:
            self._put(self._unwritten, table, part, df)
            return df
        folder = self._new_folder(table)
        path = f"{self.root}/{folder}"
        if arrangement is None:
            parquet_writer(df).parquet(path)
        else:
            arrangement.write(df, path)
            if not self.spark.read.schema(df.schema).parquet(path).isEmpty():
                self.commit.arrangements[folder] = asdict(arrangement)
            else:
                # Empty input creates no buckets or partitions, so write a file to record the schema.
                df.limit(0).write.parquet(path, mode="append")
        self._put(self.commit.tables, table, part, folder)
        return super().read(table, part or WHOLE)

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append rows to a table without rewriting existing data."""
        return self.write(table, df, part=_APPENDED + uuid.uuid4().hex)

    def amend(
        self,
        table: str,
        df: DataFrame,
        key_columns: Sequence[str],
        part: str = WHOLE,
        removed: DataFrame | None = None,
        gather: bool = True,
    ) -> DataFrame:
        """Upsert rows by key without rewriting other rows. Keys must be unique in ``df``.

        Keys in ``removed`` are deleted from the table, unless they also appear in ``df``.
        ``gather`` repartitions the rows into fewer files; very large inputs can skip this shuffle.
        Returns the upserted rows, as a scan if they were written separately.
        """
        if not self.has(table, part):
            return self.write(table, df, part)
        if self.dry_run or not self.folders(table, part):
            unchanged_df = self.read(table, part).join(
                df, list(key_columns), "left_anti"
            )
            if removed is not None:
                unchanged_df = unchanged_df.join(
                    removed, list(key_columns), "left_anti"
                )
            self.write(
                table,
                unchanged_df.unionByName(conform_to_schema(df, unchanged_df.schema)),
                part,
            )
            return df
        layout = self.arrangement(table, part) or TableLayout(key_columns)
        folder = self._new_folder(table)
        updates_df = conform_to_schema(df, self._schema(table))
        written_df = layout.write_amendment(
            updates_df, removed, f"{self.root}/{folder}", gather
        )
        updated_layout = replace(layout, amendments=[*layout.amendments, folder])
        self.commit.arrangements[self.commit.tables[table][part]] = asdict(
            updated_layout
        )
        return written_df

    def compact(self, table: str) -> None:
        """Merge amendments into the base data and combine appended parts. Rows are unchanged."""
        parts = list(self.commit.tables[table])
        for part in parts:
            if (layout := self.arrangement(table, part)) and layout.amendments:
                df = layout.dealt(self.read(table, part))
                self.write(table, df, part, replace(layout, amendments=()))
        if (
            len(
                appended_parts := {part for part in parts if part.startswith(_APPENDED)}
            )
            > 1
        ):
            self.append(table, self.read(table, appended_parts))
            for part in appended_parts:
                self.forget(table, part)

    def compact_all(self) -> None:
        for table in list(self.commit.tables):
            self.compact(table)

    def forget(self, table: str, part: str | None = None) -> None:
        """Drop a table, or one part of it, from the next commit without deleting its files."""
        for tables in (self.commit.tables, self._unwritten):
            if part is None:
                tables.pop(table, None)
            else:
                tables.get(table, {}).pop(part, None)

    def seed(self, table: str, df: DataFrame) -> None:
        """Stage initial rows for a declared table. They are written only if not overwritten first."""
        if not self.has(table):
            self._put(
                self._unwritten,
                table,
                None,
                conform_to_schema(df, STORED_SCHEMAS[table]),
            )

    def write_seeds(self) -> None:
        for table, parts in list(self._unwritten.items()):
            for part, df in list(parts.items()):
                self.write(table, df, part)

    def export(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Replace a non-table output by calling ``write_fn`` with the path of a new folder."""
        if not self.dry_run:
            folder = self._new_folder(name)
            write_fn(f"{self.root}/{folder}")
            self.commit.exports[name] = folder

    def export_csv(self, table: str, df: DataFrame, gzip: bool = False) -> None:
        self.export(f"csv/{table}", lambda folder: write_csv(df, folder, gzip))

    def report(self, name: str, metrics: Any) -> None:
        """Log a job's metrics and record them in the commit."""
        log.info("%s: %s", name, json.dumps(metrics, default=str))
        self.commit.reports[name] = metrics

    def _put(self, tables: dict, table: str, part: str | None, value: Any) -> None:
        self.forget(table, part)
        tables.setdefault(table, {})[part or WHOLE] = value

    def _new_folder(self, name: str) -> str:
        return f"{name}/{self.commit.number:08d}-{uuid.uuid4().hex[:12]}"


class TableStore:
    """A table store at ``root``, which defaults to a new folder in the shared scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self._files = HadoopFileSystem(spark)
        self.root = self._files.absolute(
            str(root) if root else new_scratch_path(spark, "store")
        )
        self._commit_pattern = f"{self.root}/_commits/[0-9]*.json"

    def current(self) -> Snapshot:
        """Return a snapshot of the latest commit."""
        return Snapshot(self.spark, self.root, self._last_commit())

    def read(self, table: str) -> DataFrame:
        return self.current().read(table)

    @contextmanager
    def transaction(self, dry_run: bool = False) -> Iterator[Transaction]:
        """Commit all writes in the block atomically on exit, or none of them if it raises."""
        commit = self._last_commit()
        commit.number += 1
        previous_exports = dict(commit.exports)
        transaction = Transaction(self.spark, self.root, commit, dry_run)
        yield transaction
        if dry_run:
            return
        transaction.write_seeds()
        for folder in commit.arrangements.keys() - commit.folders():
            del commit.arrangements[folder]
        commit_json = json.dumps(asdict(commit), indent=1, default=str)
        if not self._files.write_new(
            f"{self.root}/_commits/{commit.number:012d}.json", commit_json
        ):
            raise ConcurrentCommitError(
                f"{self.root} was changed by another job; run this one again"
            )
        # Update each changed export's pointer file for tools that do not read the commit log.
        for name, folder in commit.exports.items() - previous_exports.items():
            self._files.write_text(
                f"{self.root}/{name}/_CURRENT", folder.rpartition("/")[2]
            )

    def superseded_folders(self) -> list[str]:
        """List folders referenced only by older commits. Deleting them is left to the operator."""
        paths = self._files.matches(self._commit_pattern)
        folders_per_commit = [
            Commit(**json.loads(self._files.read_text(path))).folders()
            for path in paths
        ]
        superseded = (
            set().union(*folders_per_commit).difference(*folders_per_commit[-1:])
        )
        return [f"{self.root}/{folder}" for folder in sorted(superseded)]

    def uncommitted_folders(self) -> list[str]:
        """List folders that no commit references, written by failed or still-running jobs."""
        written = self._files.matches(f"{self.root}/{{*,*/*}}/{'[0-9]' * 8}-*")
        current = (f"{self.root}/{folder}" for folder in self._last_commit().folders())
        committed = {*current, *self.superseded_folders()}
        return sorted(set(written) - committed)

    def _last_commit(self) -> Commit:
        paths = self._files.matches(self._commit_pattern, last=1)
        return (
            Commit(**json.loads(self._files.read_text(paths[0]))) if paths else Commit()
        )


def _select_partitions(
    tables: dict[str, dict], table: str, part: PartitionSelector
) -> list:
    selected = {part} if isinstance(part, str) else part
    return [
        item
        for name, item in tables.get(table, {}).items()
        if part is None or name in selected
    ]
