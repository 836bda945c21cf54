"""Data quality reports: data contracts, cross-table audits, dropped rows and drift."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from spendloom.functions.identifiers import build_line_id
from spendloom.operators import (
    audits,
    checks,
    ledger,
    lookups,
    orders,
    postings,
    reservations,
    wbs,
)
from spendloom.operators.audits import Constraint
from spendloom.operators.columns import union_all
from spendloom.plans import loading
from spendloom.plans.datasets import Datasets
from spendloom.plans.defaults import EXPORT_DAY
from spendloom.schemas import ACTIVITY, INVOICE, RECEIPT
from spendloom.session import materialize, run_concurrently
from spendloom.sources.store import TableStore


def check_po_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the prepared PO lines against their data contract."""
    data = Datasets(spark, data_dir)
    # Skip the WBS master lookup, since no rule depends on its contents.
    lines_df = orders.with_wbs_validated(data.balances, known_lines=None)
    return checks.check_line_items(orders.with_status(lines_df, data.rules))


def check_po_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the prepared transactions against their data contract."""
    data = Datasets(spark, data_dir)
    return checks.check_transactions(data.transactions, data.journal.hot.rows)


def check_grir_exposures(
    spark: SparkSession, data_dir: str, snapshot_date: date = EXPORT_DAY
) -> DataFrame:
    """Validate the exposure snapshot against its data contract."""
    data = Datasets(spark, data_dir, snapshot_date=snapshot_date)
    return checks.check_exposures(data.exposures, data.rules)


def check_wbs_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the WBS master against its data contract and warn about dropped report rows."""
    data = Datasets(spark, data_dir)
    dropped_report_df = checks.check_dropped_wbs_rows(
        data.table("wbs_reports"), data.wbs_mentions
    )
    return dropped_report_df.union(
        checks.check_wbs_details(wbs.master(data.wbs_mentions))
    )


def check_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the prepared reservations against their data contract."""
    return checks.check_reservations(Datasets(spark, data_dir).reservations)


def business_rule_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit the invariants between newly built fact tables and the stored PO lines."""
    data = Datasets.of(spark, data_dir, output_dir)
    line_dfs = data.table("po_lines"), data.table("stored_lines")
    fact_dfs = ledger.filter_ledger_postings(data.journal), data.exposures
    return audits.check_business_rules(*line_dfs, *fact_dfs, data.rules)


def table_constraint_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit unique and foreign key constraints on the planning tables."""
    tables = (
        "stored_lines",
        "projects",
        "cost_breakdown",
        "po_mappings",
        "pr_pre_mappings",
    )
    data = Datasets.of(spark, data_dir, output_dir)
    lines_df, projects_df, budget_df, mappings_df, rules_df = map(data.table, tables)
    forecasts_df = budget_df.selectExpr("explode(forecasts.version_id) AS version_id")
    versions_df = projects_df.selectExpr(
        "explode(forecast_versions.version_id) AS version_id"
    )
    return audits.check_constraints(
        [
            Constraint("line_unique", lines_df, ("po_line_id",)),
            Constraint("mapping_line_unique", mappings_df, ("po_line_item_id",)),
            Constraint("rule_unique", rules_df, ("pr_number", "pr_line")),
            Constraint("mapping_line", mappings_df, ("po_line_item_id",), lines_df),
            Constraint(
                "mapping_budget", mappings_df, ("cost_breakdown_id",), budget_df
            ),
            Constraint("mapping_project", mappings_df, ("project_id",), projects_df),
            Constraint("mapping_rule", mappings_df, ("rule_id",), rules_df),
            Constraint("rule_budget", rules_df, ("cost_breakdown_id",), budget_df),
            Constraint("budget_project", budget_df, ("project_id",), projects_df),
            Constraint("forecast_version", forecasts_df, ("version_id",), versions_df),
        ]
    )


def fact_constraint_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit unique and foreign key constraints on transactions, exposures and reservations.

    Exposure and reservation history is read from the store, or rebuilt by replay if there is none.
    """
    data = Datasets.of(spark, data_dir, output_dir)
    if output_dir:
        history_dfs = map(
            TableStore(spark, output_dir).read, ("grir_exposures", "reservations")
        )
    else:
        load_jobs = loading.load_grir_exposures, loading.load_reservations
        history_dfs = run_concurrently(
            spark, *(partial(job, spark, data_dir) for job in load_jobs)
        )
    snapshots_df, stored_reservations_df = history_dfs
    transactions_df = materialize(
        data.transactions.select("transaction_id", "po_line_id")
    )
    lines_df = data.table("stored_lines")
    reservation_key = ("reservation_number", "reservation_line_number")
    return audits.check_constraints(
        [
            Constraint("transaction_unique", transactions_df, ("transaction_id",)),
            Constraint(
                "exposure_unique", snapshots_df, ("po_line_item_id", "snapshot_date")
            ),
            Constraint(
                "reservation_id_unique", data.reservations, ("reservation_line_id",)
            ),
            Constraint("reservation_line_unique", data.reservations, reservation_key),
            Constraint(
                "stored_reservation_line_unique",
                stored_reservations_df,
                reservation_key,
            ),
            Constraint("transaction_line", transactions_df, ("po_line_id",), lines_df),
            Constraint("exposure_line", data.exposures, ("po_line_id",), lines_df),
        ]
    )


def reservation_orphans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find WBS numbers and PO lines referenced by reservations but missing from the master data."""
    data = Datasets.of(spark, data_dir, output_dir)
    references = {
        "wbs": (data.wbs_mentions, "wbs_number"),
        "po_line": (data.table("stored_lines"), "po_line_id"),
    }
    return union_all(
        audits.find_orphan_keys(data.reservations, *reference).selectExpr(
            f"'{kind}' AS reference_kind", "missing_key", "count AS reservation_rows"
        )
        for kind, reference in references.items()
    )


def unmapped_lookup_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find districts, business line names and plants that are missing from the lookup tables."""
    data = Datasets(spark, data_dir)
    reports_df = wbs.filter_known_levels(data.table("wbs_reports")).where(
        wbs.has_wbs_number()
    )
    lookup_sources = (
        (lookups.DISTRICT, reports_df, "ops_district"),
        (
            lookups.SBL_NAME,
            reports_df.where(col("report_level") == ACTIVITY),
            "sbl_cell",
        ),
        (lookups.PLANT, data.kept_lines, "plant_code"),
    )
    raw_values_df = union_all(
        df.selectExpr(f"'{kind}' AS lookup_kind", f"{column} AS raw_value")
        for kind, df, column in lookup_sources
    )
    return lookups.count_unmatched_values(raw_values_df, data.lookups)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate business keys in the exports."""
    data = Datasets(spark, data_dir)
    keyed_datasets = {
        "po_details": (
            data.table("po_details"),
            build_line_id("po_number", "po_line_item"),
        ),
        "reservations": (data.reservations, col("reservation_line_id")),
        "wbs": (data.wbs_mentions, col("wbs_number")),
    }
    return audits.duplicate_keys(
        {
            name: df.withColumn("business_key", key)
            for name, (df, key) in keyed_datasets.items()
        }
    )


def filter_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows by outcome: kept, or the cleaning rule that dropped them."""
    data = Datasets(spark, data_dir)

    def get_priced_postings(table: str, posting_type: str) -> DataFrame:
        postings_df = postings.typed(data.table(table), posting_type)
        return postings.price_postings(postings_df, data.line_terms, data.journal.hot)

    lines_df = orders.with_outcome(data.table("po_lines"), data.rules)
    reservations_df = reservations.with_outcome(data.newest_workbook, data.rules)
    datasets = {
        "po_lines": (lines_df, ("valuation_class", "nis_line", "kept")),
        "gr_postings": (
            get_priced_postings("gr_postings", RECEIPT),
            ("zero_quantity", "no_line", "kept"),
        ),
        "ir_postings": (
            get_priced_postings("ir_postings", INVOICE),
            ("no_line", "kept"),
        ),
        "reservations": (reservations_df, ("internal_transfer", "null_id", "kept")),
    }
    return union_all(
        audits.count_outcomes(name, *args) for name, args in datasets.items()
    )


def dataset_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect drift in row counts and null rates between earlier data and the new exports."""
    data = Datasets.of(spark, data_dir, output_dir)
    line_cols = ("ordered_qty", "po_value_usd", "wbs_number", "po_receipt_status")
    version_dfs = (data.table("stored_lines").where("is_active"), data.kept_lines)
    line_profiles_df = union_all(
        audits.profile_nulls(df, line_cols).withColumn("version", lit(version))
        for version, df in enumerate(version_dfs)
    )
    raw_df = data.table("reservations")
    data_cols = [
        name
        for name in raw_df.columns
        if name not in (*reservations.WORKBOOK_COLUMNS, "source_seq")
    ]
    workbook_profiles_df = audits.profile_nulls(
        raw_df, data_cols, by=reservations.WORKBOOK_COLUMNS
    )
    return audits.detect_drift("lines", line_profiles_df, ["version"]).union(
        audits.detect_drift(
            "reservations", workbook_profiles_df, reservations.WORKBOOK_COLUMNS
        )
    )


def staleness_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = EXPORT_DAY,
) -> DataFrame:
    """Report whether the stored data is stale or incomplete."""
    data = Datasets.of(spark, data_dir, output_dir)
    return audits.check_staleness(data.balances, data.table("stored_lines"), as_of)
