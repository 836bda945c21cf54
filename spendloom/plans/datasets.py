"""Datasets derived from the input tables, each built lazily on first access."""

from dataclasses import replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from spendloom.operators import (
    exposure,
    ledger,
    merge,
    orders,
    postings,
    reservations,
    spend,
    wbs,
)
from spendloom.operators.columns import empty_table
from spendloom.operators.postings import Journal
from spendloom.operators.skew import get_skew_split_columns
from spendloom.plans.defaults import EXPORT_DAY, RUN_TIME
from spendloom.rules import BusinessRules
from spendloom.schemas import INPUT_SCHEMAS, PREPARED_SCHEMAS, STORED_KEYS
from spendloom.sources.arrangement import TableLayout, bucket_count
from spendloom.sources.files import HadoopFileSystem
from spendloom.sources.store import Snapshot, TableStore, Transaction
from spendloom.sources.tables import find_table, read_rules, read_table

# Maps stored table names to the input dumps they are seeded from.
DUMP_SOURCES = {
    "po_line_items": "stored_lines",
    "po_mappings": "po_mappings",
    "pr_pre_mappings": "pr_pre_mappings",
}

MAX_BROADCAST_FILE_BYTES = 4 * 2**20


class Datasets:
    """Lazily built DataFrames for one input directory."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        snapshot_date: date = EXPORT_DAY,
        seen_by: date | None = None,
    ):
        """If ``seen_by`` is set, read the exports as of that date, excluding later arrivals."""
        self.spark = spark
        self.data_dir = data_dir
        self.snapshot_date = snapshot_date
        self.seen_by = seen_by
        self._tables: dict[str, DataFrame] = {}
        self._substitutes: dict[str, DataFrame | Journal] = {}

    @classmethod
    def of(
        cls, spark: SparkSession, data_dir: str, output_dir: str | None
    ) -> "Datasets":
        """Create the datasets, overriding inputs with the tables in ``output_dir`` if given."""
        data = cls(spark, data_dir)
        return (
            data.over(TableStore(spark, output_dir).current()) if output_dir else data
        )

    def has(self, name: str) -> bool:
        return (
            name in self._tables
            or find_table(self.spark, self.data_dir, name) is not None
        )

    def table(self, name: str) -> DataFrame:
        """Return the named input table."""
        if name not in self._tables:
            df = read_table(self.spark, self.data_dir, name)
            if self.seen_by and "first_seen" in df.columns:
                df = df.where(col("first_seen") <= self.seen_by)
            self._tables[name] = df
        return self._tables[name]

    def table_or_empty(self, name: str) -> DataFrame:
        """Return an optional input table, or an empty DataFrame if it is missing."""
        return (
            self.table(name)
            if self.has(name)
            else empty_table(self.spark, INPUT_SCHEMAS[name])
        )

    def using(self, **overrides: DataFrame | Journal) -> "Datasets":
        """Return a copy with the named datasets overridden, for example by a stage's output."""
        copy = Datasets(self.spark, self.data_dir, self.snapshot_date, self.seen_by)
        copy._tables = dict(self._tables)
        copy._substitutes = self._substitutes | overrides
        vars(copy).update(copy._substitutes)
        return copy

    def reading(self, **tables: DataFrame) -> "Datasets":
        """Return a copy with the named input tables overridden."""
        copy = self.using()
        copy._tables |= tables
        return copy

    def over(self, snapshot: Snapshot) -> "Datasets":
        """Return a copy in which the snapshot's tables override the dumps they were seeded from."""
        stored_tables = {
            dump: snapshot.read(name)
            for name, dump in DUMP_SOURCES.items()
            if snapshot.has(name)
        }
        return self.reading(**stored_tables)

    def seed(self, tx: Transaction, *tables: str) -> None:
        """Seed tables missing from the store with their input dumps, where available."""
        for table in tables:
            if not tx.has(table) and self.has(DUMP_SOURCES[table]):
                tx.seed(table, self.table(DUMP_SOURCES[table]))

    @cached_property
    def rules(self) -> BusinessRules:
        return read_rules(self.spark, self.data_dir)

    @cached_property
    def lookups(self) -> DataFrame:
        """The lookup table, with a broadcast hint if its files are small."""
        df = self.table("code_lookups")
        size_bytes = HadoopFileSystem(self.spark).size(
            find_table(self.spark, self.data_dir, "code_lookups")
        )
        return broadcast(df) if size_bytes <= MAX_BROADCAST_FILE_BYTES else df

    # Order lines

    @cached_property
    def line_buckets(self) -> TableLayout:
        """The bucketing layout for stored lines, sized by the input row count."""
        num_buckets = bucket_count(self.spark, self.table("po_lines").count())
        return TableLayout(STORED_KEYS["po_line_items"], num_buckets)

    @cached_property
    def kept_lines(self) -> DataFrame:
        """The cleaned lines, before lookup joins."""
        return orders.kept_lines(self.table("po_lines"), self.rules)

    @cached_property
    def lines(self) -> DataFrame:
        return orders.with_lookup_names(self.kept_lines, self.lookups)

    @cached_property
    def requisitioned_lines(self) -> DataFrame:
        return orders.with_requisitions(
            self.kept_lines, self.table("po_details"), self.rules
        )

    @cached_property
    def enriched_lines(self) -> DataFrame:
        # Shuffle the wide rows once so that later joins on the line id reuse the partitioning.
        partitioned_lines = self.lines.repartition("po_line_id")
        return orders.with_requisitions(
            partitioned_lines, self.table("po_details"), self.rules
        )

    @cached_property
    def balances(self) -> DataFrame:
        return orders.with_balances(self.kept_lines, self.cost_totals, self.rules)

    @cached_property
    def statuses(self) -> DataFrame:
        """The lines with balances and all flags, but without lookup names or requisitions."""
        return self._completed(self.kept_lines)

    @cached_property
    def line_items(self) -> DataFrame:
        return self._completed(self.enriched_lines).selectExpr(
            *PREPARED_SCHEMAS["po_line_items"].names
        )

    def _completed(self, lines: DataFrame) -> DataFrame:
        valid_wbs_lines = orders.find_lines_with_valid_wbs(
            self.kept_lines, self.wbs_mentions
        )
        lines_with_balances = orders.with_balances(lines, self.cost_totals, self.rules)
        return orders.with_status(
            orders.with_wbs_validated(lines_with_balances, valid_wbs_lines), self.rules
        )

    # Postings

    @cached_property
    def postings(self) -> DataFrame:
        return postings.union_postings(
            self.table("gr_postings"), self.table("ir_postings")
        )

    @cached_property
    def line_terms(self) -> DataFrame:
        return postings.line_terms(self.kept_lines, self.rules)

    @cached_property
    def journal(self) -> Journal:
        return Journal.of(self.postings, self.line_terms)

    @cached_property
    def ledger(self) -> DataFrame:
        return ledger.cost_ledger(
            self.journal, "is_closed", *get_skew_split_columns(self.journal.postings)
        )

    @cached_property
    def cost_totals(self) -> DataFrame:
        """Cost totals for open lines only.

        No balance depends on a closed line's postings, so most postings can skip the sort.
        """
        open_journal = replace(
            self.journal, terms=self.line_terms.where("NOT is_closed")
        )
        return ledger.cost_totals(ledger.cost_ledger(open_journal))

    @cached_property
    def transactions(self) -> DataFrame:
        return ledger.transactions(self.ledger, *get_skew_split_columns(self.ledger))

    @cached_property
    def exposures(self) -> DataFrame:
        return exposure.compute_open_exposures(
            self.journal, self.snapshot_date, self.rules
        )

    # Work breakdown structure (WBS)

    @cached_property
    def wbs_mentions(self) -> DataFrame:
        """The WBS report entries, before lookup joins."""
        return wbs.entries(self.table("wbs_reports"))

    @cached_property
    def wbs_entries(self) -> DataFrame:
        return wbs.with_codes(self.wbs_mentions, self.lookups)

    @cached_property
    def wbs_details(self) -> DataFrame:
        return wbs.master(self.wbs_entries)

    # Reservations

    @cached_property
    def newest_workbook(self) -> DataFrame:
        return reservations.newest_workbook(self.table("reservations"))

    @cached_property
    def clean_reservations(self) -> DataFrame:
        return reservations.clean(self.newest_workbook, self.rules)

    @cached_property
    def reservations(self) -> DataFrame:
        return reservations.prepare_reservations(self.clean_reservations).drop(
            *reservations.WORKBOOK_COLUMNS
        )

    # Mapped spend

    @cached_property
    def mapped(self) -> "Datasets":
        """A copy whose ledger and balances are restricted to lines that have a mapping."""
        mapped_lines = self.table("stored_lines").join(
            self.table("po_mappings"), "po_line_item_id", "semi"
        )
        return self.using(
            kept_lines=self.kept_lines.join(mapped_lines, "po_line_id", "semi")
        )

    def stored_lines_after(self, batch: DataFrame) -> DataFrame:
        """Return the stored lines with ``batch`` merged in, without inserting new lines."""
        return merge.merge_lines(
            self.table("stored_lines"), batch, RUN_TIME, insert=False
        )

    def allocations_of(self, batch: DataFrame) -> DataFrame:
        """Join mappings to their budget lines and to order lines updated from ``batch``."""
        return spend.build_allocations(
            self.table("po_mappings"),
            self.table("cost_breakdown"),
            self.stored_lines_after(batch),
        )

    @cached_property
    def split_allocations(self) -> DataFrame:
        return spend.with_actual_future_split(
            self.allocations_of(self.mapped.balances), self.rules
        )

    @cached_property
    def project_financials(self) -> DataFrame:
        projects = self.table("projects")
        budget_lines = self.table("cost_breakdown")
        allocations = self.allocations_of(self.mapped.balances)
        return spend.project_financials(projects, budget_lines, allocations, self.rules)
