"""Code mapping using the lookup table of vendors, plants, districts and business lines.

Callers add a broadcast hint to the table after checking its size. A table too large to broadcast
falls back to shuffle joins, whose skewed partitions adaptive query execution can split.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, exists, expr

VENDOR = "vendor"
PLANT = "plant"
DISTRICT = "district"
SBL_NAME = "sbl_name"
BUSINESS_UNIT = "business_unit"


def with_lookup_value(
    df: DataFrame,
    lookups_df: DataFrame,
    lookup_kind: str,
    key_col: str,
    output_col: str,
) -> DataFrame:
    """Add the lookup value for ``key_col`` as ``output_col``, or null if there is no match."""
    entries_df = lookups_df.where(f"lookup_kind = '{lookup_kind}'").selectExpr(
        "lookup_key", f"lookup_value AS {output_col}"
    )
    return df.join(entries_df, expr(f"{key_col} = lookup_key"), "left").drop(
        "lookup_key"
    )


def override_from_lookup(
    df: DataFrame,
    lookups_df: DataFrame,
    lookup_kind: str,
    key_col: str,
    target_col: str,
) -> DataFrame:
    """Overwrite ``target_col`` with the lookup value for ``key_col``, where one exists."""
    joined_df = with_lookup_value(df, lookups_df, lookup_kind, key_col, "listed_value")
    return joined_df.withColumn(target_col, coalesce("listed_value", target_col)).drop(
        "listed_value"
    )


def count_unmatched_values(values_df: DataFrame, lookups_df: DataFrame) -> DataFrame:
    """Count the rows for each (``lookup_kind``, ``raw_value``) missing from the lookup table."""
    counts_df = (
        values_df.where("raw_value IS NOT NULL")
        .groupBy("lookup_kind", "raw_value")
        .agg(count("*").alias("row_count"))
    )
    lookup_keys_df = lookups_df.selectExpr("lookup_kind", "lookup_key AS raw_value")
    return counts_df.join(lookup_keys_df, ["lookup_kind", "raw_value"], "left_anti")


def business_unit_lines(lines_df: DataFrame, lookups_df: DataFrame) -> DataFrame:
    """Return one row per business unit and line that matches any of the unit's rules.

    A rule specifies a business line and optionally a location. A unit's rules are first collapsed
    to one row per business line, so a line joins each unit at most once and needs no deduplication.
    """
    locations_sql = (
        "filter(unit_rules, r -> r.sub_business_line = sub_business_line).only_location"
    )
    unit_scopes_df = (
        lookups_df.where(f"lookup_kind = '{BUSINESS_UNIT}'")
        .selectExpr(
            "lookup_key AS unit_key",
            "lookup_value AS unit_label",
            "unit_rules",
            "explode(array_distinct(unit_rules.sub_business_line)) AS sub_business_line",
        )
        .withColumn("locations", expr(locations_sql))
        .withColumn("anywhere", exists("locations", lambda location: location.isNull()))
        .drop("unit_rules")
    )
    return (
        lines_df.join(unit_scopes_df, "sub_business_line")
        .where("anywhere OR array_contains(locations, location)")
        .select(
            "unit_key",
            "po_line_id",
            "unit_label",
            "sub_business_line",
            "location",
            "po_value_usd",
        )
    )
