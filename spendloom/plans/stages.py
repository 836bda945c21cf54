"""Pipeline steps from raw exports to load-ready tables. Each writes one table and reports metrics.

A step accepts any ``Datasets``. Run standalone, it derives its inputs on the fly; run as part of
``run_stages``, it reads the previous stage's output. Those tables are bucketed by PO line, with
the postings of hot keys stored in a separate part, so later stages need no shuffle by line.
"""

import logging
from collections.abc import Callable, Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from spendloom.errors import DataValidationError
from spendloom.operators import checks, ledger, orders, postings, reservations, wbs
from spendloom.operators.columns import records
from spendloom.operators.skew import (
    get_skew_split_columns,
    get_skew_splits,
    union_skew_splits,
    compute_num_partitions,
)
from spendloom.plans.datasets import Datasets
from spendloom.schemas import INVOICE, PREPARED_SCHEMAS, PROJECT, RECEIPT
from spendloom.session import materialize, run_concurrently
from spendloom.sources.arrangement import TableLayout
from spendloom.sources.store import WHOLE, TableStore, Transaction

log = logging.getLogger(__name__)

STAGES = ("clean", "transform", "prepare")

# Maximum posting volume per line bucket for a bucketed join, measured in tasks.
_TASKS_PER_BUCKET = 8
_HOT_LINES = "busy_lines"


class _UnvalidatedTable(NamedTuple):
    """The rows of a load-ready table and the function that validates its data contract."""

    rows: DataFrame
    check: Callable[[DataFrame], DataFrame]


def run_stages(
    data: Datasets,
    store: TableStore,
    last_stage: str = "prepare",
    strict: bool = False,
    gzip: bool = False,
) -> dict[str, DataFrame]:
    """Run the stages up to ``last_stage`` and return that stage's tables by name.

    A stage's steps run concurrently and are committed together. The first failure aborts the run
    and leaves the failed stage's tables unchanged. The prepared transactions may be returned as a
    union of skew splits (see ``union_skew_splits``), which avoids a shuffle when they are loaded.
    """
    if last_stage not in STAGES:
        raise ValueError(
            f"last_stage must be one of {', '.join(STAGES)}, not {last_stage!r}"
        )

    def run_steps(inputs: Datasets, **steps: Callable) -> dict[str, DataFrame]:
        with store.transaction() as tx:
            actions = [partial(step, inputs, tx) for step in steps.values()]
            return dict(zip(steps, run_concurrently(tx.spark, *actions), strict=True))

    with store.transaction() as clean_tx:
        cleaned = _clean_all(data, clean_tx)
    if last_stage == "clean":
        return _drop_skew_split_columns(cleaned)

    receipts = cleaned["gr_postings"].drop("gr_amount")
    invoices = cleaned["ir_postings"].drop("invoice_amount")
    data = data.using(
        kept_lines=cleaned["po_lines"],
        journal=postings.Journal(
            postings.union_postings(receipts, invoices), None, data.journal.hot
        ),
        wbs_mentions=cleaned["wbs_entries"],
        wbs_entries=cleaned["wbs_entries"],
        clean_reservations=cleaned["reservations"],
    )
    transformed = run_steps(
        data,
        requisitions=partial(enrich_lines, strict=strict),
        cost_ledger=recognise_cost,
        grir_exposures=lambda inputs, tx: tx.write(
            "transform/grir_exposures", inputs.exposures
        ),
    )
    if last_stage == "transform":
        return _drop_skew_split_columns(transformed)

    bucketed_lines = data.line_buckets.dealt(cleaned["po_lines"])
    data = data.using(
        enriched_lines=bucketed_lines.join(
            transformed["requisitions"], "po_line_id", "left"
        ),
        ledger=transformed["cost_ledger"],
        cost_totals=ledger.cost_totals(
            transformed["cost_ledger"].where("NOT is_closed")
        ),
        exposures=transformed["grir_exposures"],
    )
    return prepare_tables(data, store, PREPARED_SCHEMAS, strict, gzip)


def clean_lines(
    data: Datasets, tx: Transaction, buckets: TableLayout | None = None
) -> DataFrame:
    labelled = orders.with_outcome(data.table("po_lines"), data.rules)
    lines = orders.with_lookup_names(
        orders.normalize_lines(labelled, data.rules), data.lookups
    )
    table = "clean/po_lines"
    count_exprs = _outcome_count_exprs(orders.build_exclusion_conditions(data.rules))
    select_kept = partial(_select_kept_rows, orders.CLEAN_COLUMNS)
    if buckets is None:
        return _write_with_metrics(data, tx, table, lines, count_exprs, select_kept)
    write = partial(
        tx.write, table, buckets.dealt(select_kept(lines)), arrangement=buckets
    )
    # Count in a separate job, as Spark may prune the plan upstream of an empty shuffle.
    written, metrics = run_concurrently(
        tx.spark, write, labelled.agg(*count_exprs).first
    )
    tx.report(table, metrics.asDict())
    return written


def clean_receipts(
    data: Datasets, tx: Transaction, lines: DataFrame | None = None
) -> DataFrame:
    return _clean_postings(data, tx, "gr_postings", RECEIPT, "gr_amount", lines)


def clean_invoices(
    data: Datasets, tx: Transaction, lines: DataFrame | None = None
) -> DataFrame:
    return _clean_postings(data, tx, "ir_postings", INVOICE, "invoice_amount", lines)


def parse_wbs(data: Datasets, tx: Transaction) -> DataFrame:
    unparsed = wbs.filter_known_levels(data.table("wbs_reports")).where(
        ~wbs.has_wbs_number()
    )
    write = partial(tx.write, "clean/wbs_entries", data.wbs_entries)
    written, unparsed_count = run_concurrently(data.spark, write, unparsed.count)
    if unparsed_count:
        log.warning("%d report rows name no WBS number", unparsed_count)
    tx.report("clean/wbs_entries", {"rows_without_number": unparsed_count})
    return written


def clean_reservations(data: Datasets, tx: Transaction) -> DataFrame:
    metrics_df = data.newest_workbook.agg(
        F.max("file_name").alias("workbook"),
        F.count("*").alias("rows"),
        count_if(reservations.is_internal_transfer(data.rules)).alias(
            "internal_transfer"
        ),
    )
    write = partial(tx.write, "clean/reservations", data.clean_reservations)
    written, metrics = run_concurrently(data.spark, write, metrics_df.first)
    tx.report("clean/reservations", metrics.asDict())
    return written


def enrich_lines(data: Datasets, tx: Transaction, strict: bool = False) -> DataFrame:
    """Write only the requisition columns of each line, to avoid copying the wide lines table.

    The join and the write use the same bucketing as the lines, so no further shuffle is needed.
    """
    observation = Observation()
    buckets = data.line_buckets
    bucketed_data = data.using(kept_lines=buckets.dealt(data.kept_lines))
    requisitions = bucketed_data.requisitioned_lines.select(
        "po_line_id", *orders.REQUISITION_COLUMNS
    )
    duplicate_count_expr = expr("count_if(detail_rows > 1) AS lines_listed_repeatedly")
    observed = buckets.dealt(requisitions).observe(observation, duplicate_count_expr)
    written = tx.write("transform/requisitions", observed, arrangement=buckets)
    tx.report("transform/requisitions", observation.get)
    if strict and (count := observation.get["lines_listed_repeatedly"]):
        raise DataValidationError(
            f"{count} lines are listed more than once in the details report"
        )
    return written


def recognise_cost(data: Datasets, tx: Transaction) -> DataFrame:
    metric_exprs = (
        "count(*) AS rows",
        "coalesce(sum(cost_impact_amount), 0) AS total_cost_impact",
    )
    return _write_with_metrics(
        data, tx, "transform/cost_ledger", data.ledger, [*map(expr, metric_exprs)]
    )


def prepare_tables(
    data: Datasets,
    store: TableStore,
    tables: Iterable[str],
    strict: bool = False,
    gzip: bool = False,
) -> dict[str, DataFrame]:
    """Validate load-ready tables, and write them as Parquet and as CSV in one commit.

    Each table is computed once. In strict mode all are materialized to scratch tables and validated
    first, so a rule violation in any of them leaves only the validation reports committed.
    Lines are bucketed like the stored lines, so validation and loading need no further shuffle.
    With ``gzip`` the CSV files are compressed.
    """
    unvalidated = {
        table: _build_unvalidated_table(data, table, strict) for table in tables
    }

    def run_per_table(action: Callable[[str], DataFrame]) -> dict[str, DataFrame]:
        results = run_concurrently(
            data.spark, *(partial(action, table) for table in unvalidated)
        )
        return dict(zip(unvalidated, results, strict=True))

    def validate(tx: Transaction, table: str, rows: DataFrame) -> DataFrame:
        tx.report(f"prepared/{table}", records(unvalidated[table].check(rows)))
        return rows

    def publish(tx: Transaction, table: str, rows: DataFrame) -> DataFrame:
        if table == "po_line_items":
            buckets = data.line_buckets
            written = tx.write(
                f"prepared/{table}", buckets.dealt(rows), arrangement=buckets
            )
        else:
            written = _write_skew_splits(
                data, tx, f"prepared/{table}", *get_skew_splits(rows)
            )
        prepared = written.selectExpr(*PREPARED_SCHEMAS[table].names)
        pending_checks = [] if strict else [partial(validate, tx, table, written)]
        run_concurrently(
            tx.spark, partial(tx.export_csv, table, prepared, gzip), *pending_checks
        )
        return written.select(*prepared.columns, *get_skew_split_columns(written))

    def enforce_contracts(tx: Transaction) -> None:
        for table in unvalidated:
            checks.enforce_rules(table, tx.reports[f"prepared/{table}"], strict)

    table_dfs = {table: candidate.rows for table, candidate in unvalidated.items()}
    if strict:
        with store.transaction() as validation_tx:
            table_dfs = run_per_table(
                lambda table: validate(
                    validation_tx, table, materialize(table_dfs[table])
                )
            )
        enforce_contracts(validation_tx)
    with store.transaction() as write_tx:
        prepared = run_per_table(
            lambda table: publish(write_tx, table, table_dfs[table])
        )
    enforce_contracts(write_tx)
    return prepared


def _build_unvalidated_table(
    data: Datasets, table: str, strict: bool
) -> _UnvalidatedTable:
    match table:
        case "po_line_items":
            return _UnvalidatedTable(data.line_items, checks.check_line_items)
        case "po_transactions":
            check = partial(
                checks.check_transactions, expected_rows=data.journal.hot.rows
            )
            return _UnvalidatedTable(data.transactions, check)
        case "grir_exposures":
            return _UnvalidatedTable(
                data.exposures, partial(checks.check_exposures, business=data.rules)
            )
        case "reservations":
            return _UnvalidatedTable(data.reservations, checks.check_reservations)
        case "wbs_details":
            if (
                strict
                and data.wbs_mentions.where(col("wbs_source") == PROJECT).isEmpty()
            ):
                raise DataValidationError(
                    "the project report has no row with a WBS number"
                )
            dropped_row_checks = checks.check_dropped_wbs_rows(
                data.table("wbs_reports"), data.wbs_mentions
            )
            return _UnvalidatedTable(
                data.wbs_details,
                lambda rows: dropped_row_checks.union(checks.check_wbs_details(rows)),
            )
    raise ValueError(
        f"table must be one of {', '.join(PREPARED_SCHEMAS)}, not {table!r}"
    )


def _clean_all(data: Datasets, tx: Transaction) -> dict[str, DataFrame]:
    """Run all clean steps, bucketing the lines first so later joins by line reuse that shuffle."""

    def clean_lines_and_postings() -> list[DataFrame]:
        write_lines = partial(clean_lines, data, tx, data.line_buckets)
        lines, hot_keys = run_concurrently(
            tx.spark, write_lines, lambda: data.journal.hot
        )
        fits_buckets = (
            compute_num_partitions(tx.spark, hot_keys.rows)
            <= _TASKS_PER_BUCKET * data.line_buckets.buckets
        )
        bucketed_lines = lines if fits_buckets else None
        posting_steps = (
            partial(step, data, tx, bucketed_lines)
            for step in (clean_receipts, clean_invoices)
        )
        return [lines, *run_concurrently(tx.spark, *posting_steps)]

    independent_steps = (
        partial(step, data, tx) for step in (parse_wbs, clean_reservations)
    )
    line_tables, *other_tables = run_concurrently(
        tx.spark, clean_lines_and_postings, *independent_steps
    )
    names = ("po_lines", "gr_postings", "ir_postings", "wbs_entries", "reservations")
    return dict(zip(names, [*line_tables, *other_tables], strict=True))


def _clean_postings(
    data: Datasets,
    tx: Transaction,
    table: str,
    posting_type: str,
    amount: str,
    lines: DataFrame | None,
) -> DataFrame:
    """Price and write postings with their line's terms, so later stages need not rejoin the lines.

    If the cleaned ``lines`` are given, the postings are joined to them with a bucketed join.
    """
    typed_postings = postings.typed(data.table(table), posting_type)
    if lines is None:
        labelled = postings.price_postings(typed_postings, data.line_terms)
    else:
        terms = postings.line_terms(lines, data.rules)
        labelled = postings.price_postings(
            typed_postings, terms, data.journal.hot, bucketed=True
        )
    columns = (
        "source_seq",
        "po_line_id",
        "posting_date",
        "quantity",
        f"amount AS {amount}",
    )
    count_exprs = _outcome_count_exprs(("zero_quantity", "no_line"))
    select_kept = partial(_select_kept_rows, (*columns, *postings.LINE_TERM_COLUMNS))
    return _write_with_metrics(
        data, tx, f"clean/{table}", labelled, count_exprs, select_kept
    )


def _outcome_count_exprs(exclusion_reasons: Iterable[str]) -> list[Column]:
    return [
        expr(f"count_if(outcome = '{name}') AS {name}")
        for name in (*exclusion_reasons, "kept")
    ]


def _select_kept_rows(columns: Iterable[str], labelled: DataFrame) -> DataFrame:
    return labelled.where("outcome = 'kept'").selectExpr(*columns)


def _write_with_metrics(
    data: Datasets,
    tx: Transaction,
    table: str,
    rows: DataFrame,
    metric_exprs: list[Column],
    transform: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Write ``transform(rows)`` and report ``metric_exprs`` over all input rows in the same pass."""
    splits = {Observation(): split for split in get_skew_splits(rows)}
    outputs = (
        transform(split.observe(observation, *metric_exprs))
        for observation, split in splits.items()
    )
    written = _write_skew_splits(data, tx, table, *outputs)
    split_metrics = [observation.get for observation in splits]
    tx.report(
        table,
        {
            name: sum(metrics[name] for metrics in split_metrics)
            for name in split_metrics[0]
        },
    )
    return written


def _write_skew_splits(
    data: Datasets,
    tx: Transaction,
    table: str,
    rows: DataFrame,
    hot_rows: DataFrame | None = None,
) -> DataFrame:
    """Overwrite a table. If ``hot_rows`` are given, write them separately and bucket ``rows`` by line."""
    if hot_rows is None:
        return tx.write(table, rows)
    tx.forget(table)
    write_bucketed = partial(tx.write, table, rows, WHOLE, data.line_buckets)
    write_hot = partial(tx.write, table, hot_rows, _HOT_LINES)
    return union_skew_splits(*run_concurrently(tx.spark, write_bucketed, write_hot))


def _drop_skew_split_columns(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {name: df.drop(*get_skew_split_columns(df)) for name, df in tables.items()}
