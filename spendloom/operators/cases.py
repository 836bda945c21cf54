"""Track data quality violations across runs as open and closed cases."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, datediff, isnull, lit, when

_CASE_KEY = ["dataset", "row_key", "rule_name"]


def update_cases(
    open_cases: DataFrame, quarantined: DataFrame, run_date: date
) -> DataFrame:
    """Merge a run's violations into the open cases, closing resolved ones on ``run_date``.

    Rows with the same key share their cases. Each rule is tracked separately, so fixing one
    violation closes only that case. Removing a row from the exports closes all of its cases.
    """
    violations = (
        quarantined.selectExpr(
            "dataset", "row_key", "explode(broken_rules) AS rule_name"
        )
        .distinct()
        .withColumn("found_on", lit(run_date))
    )
    return open_cases.join(violations, _CASE_KEY, "full").select(
        *_CASE_KEY,
        coalesce("opened_on", "found_on").alias("opened_on"),
        when(isnull("found_on"), run_date).alias("closed_on"),
    )


def with_days_open(cases: DataFrame, as_of: date) -> DataFrame:
    """Add ``days_open``: the days from opening to closing, or to ``as_of`` if still open."""
    end_date = coalesce("closed_on", lit(as_of))
    return cases.withColumn("days_open", datediff(end_date, "opened_on"))
