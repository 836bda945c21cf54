"""Work breakdown structure (WBS) master data, parsed from free text in three planning reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_except,
    array_position,
    arrays_overlap,
    coalesce,
    col,
    desc,
    expr,
    isnull,
    lit,
    row_number,
    size,
    when,
)

from spendloom.functions import codes
from spendloom.functions.money import total
from spendloom.functions.text import first_non_blank, has_match
from spendloom.operators import lookups as lookup
from spendloom.operators.columns import explode_rows, deduplicate_by_key
from spendloom.operators.skew import HotKeys
from spendloom.schemas import (
    ACTIVITY,
    OPERATION,
    PREPARED_SCHEMAS,
    PROJECT,
    WBS_SOURCES,
)

ENTRY_COLUMNS = (
    "source_seq",
    "entry_position",
    "wbs_number",
    "wbs_source",
    "sub_business_lines",
    "rig",
    "location",
)


def filter_known_levels(reports_df: DataFrame) -> DataFrame:
    return reports_df.where(col("report_level").isin(*WBS_SOURCES))


def has_wbs_number() -> Column:
    """Return a predicate for report rows that contain at least one WBS number."""
    return has_match("wbs_cell", codes.WBS_NUMBER_PATTERN)


def entries(reports_df: DataFrame) -> DataFrame:
    """Explode the reports into one row per WBS number occurrence, keeping duplicates.

    A project cell is a comma-separated list. An operation or activity cell is a single entry.
    """
    entries_sql = (
        f"if(report_level = '{PROJECT}', split(wbs_cell, ','), array(wbs_cell))"
    )
    exploded_df = filter_known_levels(reports_df).selectExpr(
        "*", f"posexplode({entries_sql}) AS (entry_position, entry)"
    )
    level = col("report_level")
    project_rig = first_non_blank(col("rig"), col("project_type"))
    return exploded_df.withColumns(
        {
            "entry_position": expr("entry_position + 1"),
            "wbs_number": codes.wbs_number("entry"),
            "wbs_source": level,
            "rig": when(level == PROJECT, project_rig).otherwise(col("rig")),
            "operation_number": when(level != PROJECT, col("operation_number")),
            "ops_activity_number": when(level == ACTIVITY, col("ops_activity_number")),
        }
    ).where("wbs_number IS NOT NULL")


def with_codes(entries_df: DataFrame, lookups_df: DataFrame) -> DataFrame:
    """Add each entry's location and business lines, normalising the report-specific formats."""
    with_location_df = lookup.with_lookup_value(
        entries_df, lookups_df, lookup.DISTRICT, "ops_district", "location"
    )
    enriched_df = lookup.with_lookup_value(
        with_location_df, lookups_df, lookup.SBL_NAME, "sbl_cell", "named_code"
    )
    source = col("wbs_source")
    bracket_code = codes.bracket_code("entry")
    code = coalesce(when(source == ACTIVITY, col("named_code")), bracket_code)
    business_lines = when(source == OPERATION, codes.split_codes("sbl_cell")).otherwise(
        codes.to_code_array(code)
    )
    return enriched_df.withColumn("sub_business_lines", business_lines).selectExpr(
        "source_seq", "entry_position", *PREPARED_SCHEMAS["wbs_details"].names
    )


def master(entries_df: DataFrame) -> DataFrame:
    """Deduplicate by WBS number, keeping the first entry from the highest-precedence report."""
    columns = [
        name
        for name in PREPARED_SCHEMAS["wbs_details"].names
        if name in entries_df.columns
    ]
    candidates_df = entries_df.selectExpr(*columns, "source_seq", "entry_position")
    deduplicated_df = deduplicate_by_key(
        candidates_df, ["wbs_number"], _precedence_order()
    )
    return deduplicated_df.selectExpr(*columns)


def with_outranked_flag(entries_df: DataFrame) -> DataFrame:
    """Add ``is_outranked``, which flags the duplicate entries that ``master`` drops."""
    entry_keys = ["source_seq", "entry_position"]
    candidates_df = entries_df.select("wbs_number", "wbs_source", *entry_keys)
    deduplicated_df = deduplicate_by_key(
        candidates_df, ["wbs_number"], _precedence_order()
    ).selectExpr(*entry_keys, "true AS wins")
    joined_df = entries_df.join(deduplicated_df, entry_keys, "left")
    return joined_df.withColumn("is_outranked", isnull("wins")).drop("wins")


def filter_by_business_lines(
    details_df: DataFrame, business_lines: Sequence[str]
) -> DataFrame:
    """Keep WBS numbers that match any of ``business_lines``, flagging those that match all."""
    wbs_codes = col("sub_business_lines")
    requested_codes = lit(list(business_lines))
    has_all = size(array_except(requested_codes, wbs_codes)) == 0
    return details_df.where(arrays_overlap(wbs_codes, requested_codes)).select(
        "wbs_number", "wbs_source", "sub_business_lines", has_all.alias("has_all")
    )


def get_top_business_lines(details_df: DataFrame, limit: int) -> DataFrame:
    """Return the most frequent business line codes, with the count of WBS numbers for each."""
    exploded_df = details_df.selectExpr(
        "sub_business_lines", "posexplode(sub_business_lines) AS (place, sbl_code)"
    )
    counts_df = exploded_df.groupBy("sbl_code").agg(
        expr("count(*) AS occurrences"),
        expr(
            "count_if(array_position(sub_business_lines, sbl_code) = place + 1) AS wbs_count"
        ),
    )
    order_by = [desc("occurrences"), "sbl_code"]
    rank = row_number().over(Window.orderBy(*order_by)).alias("code_rank")
    return counts_df.orderBy(*order_by).limit(limit).select(rank, *counts_df.columns)


def rollup_costs(
    lines_df: DataFrame, details_df: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Roll up ordered, recognised and open line value per WBS number, operation and project."""
    level_keys = {
        "wbs": "wbs_number",
        "operation": "operation_number",
        "project": "project_number",
    }
    amount_columns = ("po_value_usd", "cost_impact_value", "open_po_value")
    hot_keys = hot_keys or HotKeys.find(lines_df, "wbs_number")
    joined_df = hot_keys.join(
        lines_df, details_df.select(*level_keys.values()), ["po_line_id"], "inner"
    )
    rollup_nodes = explode_rows(
        ("rollup_level", "node"), [(name, col(key)) for name, key in level_keys.items()]
    )
    return (
        joined_df.select(rollup_nodes, "po_number", *amount_columns)
        .where("node IS NOT NULL")
        .groupBy("rollup_level", "node")
        .agg(
            expr("count(*) AS line_count"),
            expr("count(DISTINCT po_number) AS po_count"),
            *(total(name).alias(name) for name in amount_columns),
        )
    )


def _precedence_order() -> list[Column | str]:
    source_rank = array_position(lit(list(WBS_SOURCES)), col("wbs_source"))
    return [source_rank, "source_seq", "entry_position"]
