"""Monitor data drift in the exports between runs, using saved profiles instead of old rows."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from spendloom.errors import SpendloomError
from spendloom.functions.identifiers import MISSING_DATE_PLACEHOLDER
from spendloom.operators import drift
from spendloom.operators.columns import (
    conform_to_schema,
    empty_table,
    create_literal_df,
    union_all,
)
from spendloom.operators.skew import HotKeys
from spendloom.plans.datasets import Datasets
from spendloom.plans.defaults import PROFILE_DAYS
from spendloom.schemas import DRIFT_REPORTS_SCHEMA, PROFILES_SCHEMA
from spendloom.session import materialize
from spendloom.sources.store import TableStore

SAVED_PROFILES = "export_profiles"
REPORTS = "export_drift"

# Ingestion metadata columns, which describe a row's origin rather than its content.
_UNPROFILED_COLUMNS = ("source_seq", "first_seen")


def export_drift_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_dates: Sequence[date] = PROFILE_DAYS,
) -> DataFrame:
    """Incrementally profile postings, PO details and WBS reports, and return all drift reports.

    Each row is assigned to the first run on or after its arrival date, or else to the last run.
    Only runs after the latest stored run are processed, in a single pass over the rows that arrived
    since then. A store's first run is the baseline for the second and has no report.
    """
    store = TableStore(spark, output_dir)
    last_run_date = _get_latest_run_date(store)
    if pending_dates := sorted(
        {day for day in run_dates if last_run_date is None or day > last_run_date}
    ):
        arrival_date = col("first_seen")
        group_columns = ("run_date", "is_early")
        run_date = coalesce(
            *(when(arrival_date <= day, day) for day in pending_dates),
            lit(pending_dates[-1]),
        )
        run_columns = {
            "run_date": run_date,
            "is_early": arrival_date > pending_dates[-1],
        }
        arrivals = {
            name: (
                df.where(arrival_date > last_run_date) if last_run_date else df
            ).withColumns(run_columns)
            for name, df in _get_dated_exports(Datasets(spark, data_dir)).items()
        }
        increments_df = materialize(_profile_datasets(arrivals, group_columns))
        for day in pending_dates:
            _save_run(
                store,
                day,
                increments_df.where(col("run_date") == day),
                _build_empty_profiles(arrivals, group_columns),
            )
    return read_drift_reports(spark, store.root)


def profile_arrivals(
    spark: SparkSession,
    output_dir: str,
    run_date: date,
    arrivals: Mapping[str, DataFrame],
) -> DataFrame:
    """Profile each dataset's new rows as a single run, and return its drift report.

    An existing run is not recomputed, and a new run must be later than all existing runs.
    """
    store = TableStore(spark, output_dir)
    if not store.current().has(SAVED_PROFILES, str(run_date)):
        if (last_run_date := _get_latest_run_date(store)) and run_date < last_run_date:
            raise SpendloomError(
                f"the exports are already profiled up to {last_run_date}"
            )
        _save_run(
            store,
            run_date,
            _profile_datasets(arrivals).withColumn("is_early", lit(False)),
        )
    return read_drift_reports(spark, store.root).where(col("run_date") == run_date)


def read_drift_reports(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the drift reports of all runs in the store."""
    store = TableStore(spark, output_dir).current()
    return (
        store.read(REPORTS)
        if store.has(REPORTS)
        else empty_table(spark, DRIFT_REPORTS_SCHEMA)
    )


def _save_run(store: TableStore, day: date, *increment_dfs: DataFrame) -> None:
    """Merge incremental profiles into the latest ones; save the result and its report atomically.

    Rows processed before their arrival date are profiled separately (``is_early``). The next run
    reads them again, so it excludes that part of the saved profile to avoid double counting.
    """
    last_run_date = _get_latest_run_date(store)
    run_date = lit(day).alias("run_date")
    with store.transaction() as tx:
        previous_df = (
            tx.read(SAVED_PROFILES, str(last_run_date))
            if last_run_date
            else empty_table(tx.spark, PROFILES_SCHEMA)
        )
        profile_dfs = (
            conform_to_schema(df, PROFILES_SCHEMA)
            for df in (previous_df.where("NOT is_early"), *increment_dfs)
        )
        cumulative_df = drift.merge_profiles(
            union_all(profile_dfs), ["dataset", "is_early"]
        )
        current_df = tx.write(
            SAVED_PROFILES, cumulative_df.select(run_date, "*"), str(day)
        )
        if last_run_date:
            tx.write(
                REPORTS,
                drift.report(previous_df, current_df).select(run_date, "*"),
                str(day),
            )
        tx.report(SAVED_PROFILES, str(day))


def _get_latest_run_date(store: TableStore) -> date | None:
    iso_date = store.current().reports.get(SAVED_PROFILES)
    return iso_date and date.fromisoformat(iso_date)


def _profile_datasets(
    datasets: Mapping[str, DataFrame], by: Sequence[str] = ()
) -> DataFrame:
    return union_all(
        drift.profile(df, _get_profiled_columns(df, by), by).withColumn(
            "dataset", lit(name)
        )
        for name, df in datasets.items()
    )


def _build_empty_profiles(
    datasets: Mapping[str, DataFrame], by: Sequence[str]
) -> DataFrame:
    """Build zero-count profiles, so that each dataset has metrics before any rows arrive."""
    metrics = [
        (name, False, metric, 0)
        for name, df in datasets.items()
        for metric in (drift.ROW_COUNT, *_get_profiled_columns(df, by))
    ]
    spark = next(iter(datasets.values())).sparkSession
    return create_literal_df(spark, ("dataset", "is_early", "metric", "count"), metrics)


def _get_profiled_columns(rows: DataFrame, by: Sequence[str]) -> list[str]:
    return [name for name in rows.columns if name not in (*_UNPROFILED_COLUMNS, *by)]


def _get_dated_exports(data: Datasets) -> dict[str, DataFrame]:
    """Return the monitored exports with ``first_seen``; PO details use the PO creation date."""
    first_seen = F.min("po_creation_date").alias("first_seen")
    details_df = data.table("po_details")
    order_dates_df = data.kept_lines.groupBy("po_number").agg(first_seen)
    dated_details_df = HotKeys.find(details_df, "po_number").join(
        details_df, order_dates_df, ["source_seq"]
    )
    return {
        **{
            name: data.table(name)
            for name in ("gr_postings", "ir_postings", "wbs_reports")
        },
        "po_details": dated_details_df.withColumn(
            "first_seen", coalesce("first_seen", lit(MISSING_DATE_PLACEHOLDER))
        ),
    }
