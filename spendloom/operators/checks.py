"""Data contracts: validation rules for each prepared table, with all failures reported together."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    expr,
    when,
)

from spendloom.errors import DataValidationError
from spendloom.functions.codes import is_standard_wbs
from spendloom.functions.identifiers import MISSING_DATE_PLACEHOLDER
from spendloom.functions.text import fully_matches, is_blank, is_true
from spendloom.operators import wbs
from spendloom.operators.columns import require_columns, union_all
from spendloom.operators.orders import FLAG_COLUMNS
from spendloom.operators.skew import HotKeys, repartition_by_row_count
from spendloom.rules import DEFAULT_RULES, BusinessRules
from spendloom.schemas import (
    LIFECYCLE_STATUSES,
    POSTING_TYPES,
    PREPARED_SCHEMAS,
    WBS_SOURCES,
)
from spendloom.session import materialize

log = logging.getLogger(__name__)

ERROR, WARNING = "error", "warning"

# Over-delivery leaves small negative balances; values below these limits indicate a posting error.
MIN_OPEN_QTY = -1_000
MIN_OPEN_VALUE = -1_000_000


@dataclass(frozen=True)
class ValidationRule:
    """A row-level rule that is violated when ``fails``, a Column or SQL condition, is true."""

    name: str
    fails: Column | str
    severity: str = ERROR

    @property
    def test(self) -> Column:
        return expr(self.fails) if isinstance(self.fails, str) else self.fails


@dataclass(frozen=True)
class UniqueKeyRule:
    """A uniqueness constraint violated by every row with a duplicate key or a null key column."""

    name: str
    columns: tuple[str, ...]
    severity: str = ERROR


class DataContract(NamedTuple):
    """A table's row-level rules and optional unique key constraint."""

    rules: Sequence[ValidationRule]
    key: UniqueKeyRule | None = None


_ENTRY_UNIQUE_RULE = ValidationRule("entry_unique", "is_outranked", WARNING)


def evaluate_rules(
    df: DataFrame,
    rules: Sequence[ValidationRule],
    key: UniqueKeyRule | None = None,
    expected_rows: int = 0,
) -> DataFrame:
    """Return ``checked_rows`` and ``failing_rows`` for each rule, computed in a single pass.

    For mostly unique keys, pass ``expected_rows`` to limit the number of keys per task.
    """
    failure_flags = [rule.test.alias(rule.name) for rule in rules]
    count_exprs = [
        "count(*) AS checked_rows",
        *(f"count_if({r.name}) AS {r.name}" for r in rules),
    ]
    if key is None:
        totals = df.select(*failure_flags).selectExpr(*count_exprs)
    else:
        flagged = repartition_by_row_count(
            df.select(*key.columns, *failure_flags), expected_rows, *key.columns
        )
        per_key = flagged.groupBy(*key.columns).agg(*map(expr, count_exprs))
        is_invalid_key = f"checked_rows > 1 OR {any_null_sql(*key.columns)}"
        totals = per_key.selectExpr(
            "coalesce(sum(checked_rows), 0) AS checked_rows",
            f"coalesce(sum(checked_rows) FILTER (WHERE {is_invalid_key}), 0) AS {key.name}",
            *(f"coalesce(sum({rule.name}), 0) AS {rule.name}" for rule in rules),
        )
    all_rules = [*rules, key] if key else rules
    stack_args = ", ".join(
        f"'{r.name}', '{r.severity}', checked_rows, {r.name}" for r in all_rules
    )
    return totals.selectExpr(
        f"stack({len(all_rules)}, {stack_args}) AS (rule_name, severity, checked_rows, failing_rows)"
    )


def with_broken_rules(df: DataFrame, contract: DataContract) -> DataFrame:
    """Add each row's sorted ``broken_rules`` and their highest ``severity`` (null for valid rows).

    Duplicate keys are usually rare. They are materialized first so that Spark knows their size and
    can flag them without shuffling the input.
    """
    rules = list(contract.rules)
    key = contract.key
    flagged = df
    if key:
        duplicate_counts = df.groupBy(*key.columns).count().where("count > 1")
        duplicate_keys = materialize(
            duplicate_counts.selectExpr(*key.columns, "true AS is_repeated")
        )
        first_key, *other_keys = key.columns
        flagged = HotKeys.find(df, first_key).join(
            df, duplicate_keys, df.columns, also_on=other_keys
        )
        rules.append(
            ValidationRule(
                key.name, f"is_repeated OR {any_null_sql(*key.columns)}", key.severity
            )
        )
    rules.sort(key=lambda rule: rule.name)
    broken_rules = array_compact(array(*(when(rule.test, rule.name) for rule in rules)))
    # Compute severity separately, so filtering on it does not build the array for valid rows.
    rules_by_severity = sorted(rules, key=lambda rule: rule.severity != ERROR)
    severity = coalesce(*(when(rule.test, rule.severity) for rule in rules_by_severity))
    return flagged.select(
        *df.columns, broken_rules.alias("broken_rules"), severity.alias("severity")
    )


def summarize_failures(
    failures: DataFrame, contract: DataContract, checked_rows: int
) -> DataFrame:
    """Build the ``evaluate_rules`` report from the failing rows of ``with_broken_rules``."""
    rules = [
        ValidationRule(
            rule.name, array_contains("broken_rules", rule.name), rule.severity
        )
        for rule in filter(None, [*contract.rules, contract.key])
    ]
    return evaluate_rules(failures, rules).withColumn(
        "checked_rows", expr(f"{checked_rows}L")
    )


def enforce_rules(table_name: str, report: Sequence[Mapping], strict: bool) -> None:
    """Raise if a collected report has error-level failures, or log a warning if not ``strict``."""
    errors = [row for row in report if row["severity"] == ERROR and row["failing_rows"]]
    if not errors:
        return
    summary = ", ".join(
        f"{row['rule_name']} ({row['failing_rows']} rows)" for row in errors
    )
    if strict:
        raise DataValidationError(f"{table_name} breaks its rules: {summary}")
    log.warning("%s breaks its rules: %s", table_name, summary)


def any_null_sql(*columns: str) -> str:
    return " OR ".join(f"{name} IS NULL" for name in columns)


def any_null_or_empty_sql(*columns: str) -> str:
    return " OR ".join(f"coalesce({name}, '') = ''" for name in columns)


def is_not_in(column: str, allowed: Sequence[str]) -> Column:
    return ~is_true(col(column).isin(*allowed))


def check_line_items(lines: DataFrame) -> DataFrame:
    return evaluate_rules(lines, *line_items_contract(lines))


def check_transactions(transactions: DataFrame, expected_rows: int = 0) -> DataFrame:
    return evaluate_rules(
        transactions, *transactions_contract(transactions), expected_rows
    )


def check_exposures(
    exposures: DataFrame, business: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    return evaluate_rules(exposures, *exposures_contract(exposures, business))


def check_wbs_details(details: DataFrame) -> DataFrame:
    return evaluate_rules(details, *wbs_details_contract(details))


def check_dropped_wbs_rows(reports: DataFrame, entries: DataFrame) -> DataFrame:
    """Return warnings for the report rows and entries excluded from the WBS master."""
    contract = wbs_cells_contract(reports)
    # Counting distinct WBS numbers gives the number of duplicates without ranking the entries.
    duplicates_report = entries.selectExpr(
        f"'{_ENTRY_UNIQUE_RULE.name}' AS rule_name",
        f"'{_ENTRY_UNIQUE_RULE.severity}' AS severity",
        "count(*) AS checked_rows",
        "count(*) - count(DISTINCT wbs_number) AS failing_rows",
    )
    return union_all(
        [evaluate_rules(wbs.filter_known_levels(reports), *contract), duplicates_report]
    )


def check_reservations(reservations: DataFrame) -> DataFrame:
    return evaluate_rules(reservations, *reservations_contract(reservations))


def line_items_contract(lines: DataFrame) -> DataContract:
    amount_columns = (
        "ordered_qty",
        "po_value_usd",
        "open_po_qty",
        "open_po_value",
        "cost_impact_value",
    )
    key_columns = (
        "po_line_id",
        "po_number",
        "line_item_number",
        "plant_code",
        "po_lifecycle_status",
    )
    require_columns(
        "po_line_items", lines.columns, (*key_columns, *amount_columns, *FLAG_COLUMNS)
    )
    is_invalid_plant = col("plant_code").isNotNull() & ~fully_matches(
        "plant_code", "[0-9]+"
    )
    is_invalid_status = is_not_in("po_lifecycle_status", LIFECYCLE_STATUSES)
    rules = [
        ValidationRule("po_number_integer", ~fully_matches("po_number", "[0-9]+")),
        ValidationRule("line_number_non_negative", "line_item_number < 0"),
        ValidationRule("plant_integer", is_invalid_plant),
        *(
            ValidationRule(f"{name}_filled", any_null_sql(name))
            for name in amount_columns
        ),
        ValidationRule("open_qty_floor", f"open_po_qty < {MIN_OPEN_QTY}"),
        ValidationRule("open_value_floor", f"open_po_value < {MIN_OPEN_VALUE}"),
        ValidationRule(
            "status_valid", expr(any_null_sql(*FLAG_COLUMNS)) | is_invalid_status
        ),
    ]
    return DataContract(rules, UniqueKeyRule("id_unique", ("po_line_id",)))


def transactions_contract(transactions: DataFrame) -> DataContract:
    """Build the transactions contract.

    If the ``was_undated`` column is absent, the placeholder date is treated as a missing date.
    """
    require_columns(
        "po_transactions",
        transactions.columns,
        PREPARED_SCHEMAS["po_transactions"].names,
    )
    has_undated_flag = "was_undated" in transactions.columns
    amount_columns = ("quantity", "cost_impact_qty", "cost_impact_amount", "amount")
    rules = [
        ValidationRule(
            "keys_filled", any_null_or_empty_sql("transaction_id", "po_line_id")
        ),
        ValidationRule("type_valid", is_not_in("transaction_type", POSTING_TYPES)),
        ValidationRule(
            "posting_date_filled",
            (
                "was_undated"
                if has_undated_flag
                else f"posting_date = '{MISSING_DATE_PLACEHOLDER}'"
            ),
        ),
        *(
            ValidationRule(f"{name}_filled", any_null_sql(name))
            for name in amount_columns
        ),
    ]
    return DataContract(rules, UniqueKeyRule("id_unique", ("transaction_id",), WARNING))


def exposures_contract(
    exposures: DataFrame, business: BusinessRules = DEFAULT_RULES
) -> DataContract:
    require_columns(
        "grir_exposures", exposures.columns, PREPARED_SCHEMAS["grir_exposures"].names
    )
    measure_columns = ("grir_qty", "grir_value", "days_open")
    rules = [
        ValidationRule(
            "required_filled",
            any_null_sql("po_line_id", "grir_qty", "days_open", "snapshot_date"),
        ),
        ValidationRule("grir_value_filled", any_null_sql("grir_value")),
        *(
            ValidationRule(f"{name}_non_negative", f"{name} < 0")
            for name in measure_columns
        ),
        ValidationRule(
            "bucket_valid", is_not_in("time_bucket", business.bucket_labels)
        ),
    ]
    return DataContract(rules)


def wbs_details_contract(details: DataFrame) -> DataContract:
    require_columns("wbs_details", details.columns, ("wbs_number", "wbs_source"))
    rules = [
        ValidationRule("number_format", ~is_standard_wbs("wbs_number"), WARNING),
        ValidationRule("source_valid", is_not_in("wbs_source", WBS_SOURCES)),
    ]
    return DataContract(rules, UniqueKeyRule("number_unique", ("wbs_number",)))


def wbs_cells_contract(reports: DataFrame) -> DataContract:
    require_columns("wbs_reports", reports.columns, ("report_level", "wbs_cell"))
    is_blank_cell = is_blank("wbs_cell")
    is_unparseable = ~is_blank_cell & ~wbs.has_wbs_number()
    return DataContract(
        [
            ValidationRule("cell_filled", is_blank_cell, WARNING),
            ValidationRule("cell_parsed", is_unparseable, WARNING),
        ]
    )


def wbs_entries_contract(entries: DataFrame) -> DataContract:
    require_columns("wbs_entries", entries.columns, ["is_outranked"])
    return DataContract([_ENTRY_UNIQUE_RULE])


def reservations_contract(reservations: DataFrame) -> DataContract:
    key_columns = (
        "reservation_line_id",
        "reservation_number",
        "reservation_line_number",
    )
    amount_columns = ("open_reservation_qty", "open_reservation_value")
    require_columns(
        "reservations", reservations.columns, (*key_columns, *amount_columns)
    )
    rules = [
        ValidationRule("id_filled", is_blank("reservation_line_id")),
        ValidationRule("number_filled", any_null_or_empty_sql("reservation_number")),
        ValidationRule("line_filled", any_null_sql("reservation_line_number")),
        ValidationRule("qty_filled", any_null_sql("open_reservation_qty"), WARNING),
        ValidationRule("value_filled", any_null_sql("open_reservation_value"), WARNING),
    ]
    return DataContract(rules, UniqueKeyRule("id_unique", ("reservation_line_id",)))
