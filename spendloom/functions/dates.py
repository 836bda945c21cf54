"""Column expressions for date parsing, sorting and aging."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_format,
    date_from_unix_date,
    datediff,
    floor,
    lit,
    unix_date,
    unix_seconds,
    when,
)

from spendloom.functions.text import extract_first_match
from spendloom.rules import DEFAULT_RULES, BusinessRules

ISO_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_date(text: Column | str) -> Column:
    """Parse the first ten characters as ``yyyy-MM-dd``; null if they are not a valid date."""
    return extract_first_match(text, rf"\A({ISO_DATE_PATTERN})").try_cast("date")


def to_utc_date(timestamp: Column | str) -> Column:
    """Convert a timestamp to its UTC date, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def date_sort_key(date_col: Column | str) -> Column:
    """Return a non-null numeric key that sorts dates ascending with nulls last."""
    return coalesce(unix_date(date_col), lit(2**31))


def format_month(date_col: Column | str) -> Column:
    """Format a date as a sortable ``yyyy-MM`` string. Nulls become ``undated`` and sort last."""
    return coalesce(date_format(date_col, "yyyy-MM"), lit("undated"))


def days_open(start: Column | str, end: Column | date) -> Column:
    """Count days from ``start`` to ``end``; 0 if either is null, negative if ``start`` is later."""
    return coalesce(datediff(lit(end), start), lit(0))


def age_bucket(days: Column, rules: BusinessRules = DEFAULT_RULES) -> Column:
    """Return the label of the first aging bucket whose upper bound is at least ``days``."""
    labels = [when(days <= max_days, label) for max_days, label in rules.age_buckets]
    return coalesce(*labels, lit(rules.oldest_bucket))
