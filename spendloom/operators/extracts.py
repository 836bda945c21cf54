"""Change data capture for postings across successive full extracts that have no primary key.

An extract is a multiset of rows, and two postings can be equal in every column. A posting is
therefore keyed by its values and its *occurrence*: its row number among identical rows of the
extract. With that key, a single groupBy computes the multiset difference, regardless of row order.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    expr,
    get,
    isnull,
    lit,
    nullif,
    split,
)

from spendloom.operators.columns import union_all
from spendloom.operators.ordering import with_global_row_number
from spendloom.operators.skew import HotKeys, RunningSum
from spendloom.schemas import (
    DATE,
    BOOLEAN,
    INPUT_SCHEMAS,
    LONG,
    TEXT,
    build_schema,
    drop_fields,
)
from spendloom.session import materialize, materialize_densely

_VALUE_SCHEMA = drop_fields(INPUT_SCHEMAS["gr_postings"], "source_seq", "first_seen")

# Every posting ever delivered. ``change`` is its change type in the latest extract, if any.
TRACKED_POSTINGS_SCHEMA = build_schema(
    build_schema(posting_seq=LONG),
    _VALUE_SCHEMA,
    occurrence=LONG,
    first_delivered=DATE,
    last_delivered=DATE,
    is_vanished=BOOLEAN,
    change=TEXT,
)
CHANGE_TYPES = ("added", "vanished", "returned")

# Maps each correction type to the column it leaves unchanged, in matching priority order.
_CORRECTIONS = {"date_corrected": "quantity", "quantity_corrected": "posting_date"}


def with_occurrence(
    extract_df: DataFrame,
    tracked_df: DataFrame | None = None,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Number identical rows of an extract from 1 in ``source_seq`` order, handling skewed keys.

    Rows of ``tracked_df``, keyed by ``spelling`` and ``occurrence``, share the same shuffle, so
    ``transform`` can group them with the extract's rows (``is_delivered``) without a second one.
    """
    keyed_df = extract_df.select(
        "source_seq", _serialize_values(), expr("bigint(NULL) AS occurrence")
    )
    if tracked_df is not None:
        keyed_df = keyed_df.unionByName(tracked_df, allowMissingColumns=True)
    is_delivered = isnull("occurrence")
    running_count = RunningSum(
        "turn", is_delivered.cast("int"), step=is_delivered.cast("int")
    )
    occurrence_cols = {
        "is_delivered": is_delivered,
        "occurrence": coalesce("occurrence", "turn"),
    }
    numbered_df = HotKeys.find(keyed_df, "spelling").in_lanes(
        keyed_df,
        lambda df, strategy: transform(
            strategy.running(df, running_count)
            .withColumns(occurrence_cols)
            .drop("turn")
        ),
    )
    return numbered_df.select(*_deserialize_values(), "*")


def diff_extract(
    tracked_df: DataFrame, extract_df: DataFrame, delivery_date: date
) -> DataFrame:
    """Apply an extract to the tracked postings. New rows have ``source_seq`` but no ``posting_seq``."""
    history_cols = ("first_delivered", "last_delivered", "is_vanished")
    # The serialized key encodes all of a posting's values, so they need not be shuffled separately.
    keyed_df = tracked_df.select(
        _serialize_values(),
        expr("posting_seq AS source_seq"),
        "occurrence",
        *history_cols,
    )

    def merge_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy("spelling", "occurrence").agg(
            expr("max(if(is_delivered, NULL, source_seq)) AS posting_seq"),
            expr("max(if(is_delivered, source_seq, NULL)) AS source_seq"),
            expr("max(if(is_delivered, true, NULL)) AS is_delivered"),
            *(F.max(name).alias(name) for name in history_cols),
        )

    change_sql = """
        CASE WHEN is_vanished IS NULL THEN 'added'
             WHEN is_delivered IS NULL AND NOT is_vanished THEN 'vanished'
             WHEN is_delivered AND is_vanished THEN 'returned' END"""
    return with_occurrence(extract_df, keyed_df, merge_by_key).select(
        "posting_seq",
        *_VALUE_SCHEMA.names,
        "occurrence",
        expr(f"coalesce(first_delivered, DATE '{delivery_date}') AS first_delivered"),
        expr(
            f"if(is_delivered, DATE '{delivery_date}', last_delivered) AS last_delivered"
        ),
        expr("is_delivered IS NULL AS is_vanished"),
        expr(f"{change_sql} AS change"),
        "source_seq",
    )


def assign_posting_seq(postings_df: DataFrame, seq_offset: int) -> DataFrame:
    """Number the postings added by ``diff_extract`` in file order, starting after ``seq_offset``."""
    unnumbered_df = postings_df.where("posting_seq IS NULL")
    added_df = with_global_row_number(
        unnumbered_df, ["source_seq"], "posting_seq", materialize_densely
    )
    return (
        postings_df.where("posting_seq IS NOT NULL")
        .unionByName(
            added_df.withColumn("posting_seq", col("posting_seq") + seq_offset)
        )
        .select(TRACKED_POSTINGS_SCHEMA.names)
    )


def get_current_postings(tracked_df: DataFrame) -> DataFrame:
    """Return the latest extract's postings as an input table, dated and sequenced by first delivery."""
    return tracked_df.where("NOT is_vanished").selectExpr(
        "posting_seq AS source_seq",
        *_VALUE_SCHEMA.names,
        "first_delivered AS first_seen",
    )


def get_postings_as_of(changes_df: DataFrame, as_of_date: date) -> DataFrame:
    """Reconstruct the snapshot of postings as of a date from the change log.

    A posting is present if it was added or returned more often than it vanished, so changes within
    a day need no ordering.
    """
    return (
        changes_df.where(col("delivered_on") <= as_of_date)
        .withColumnsRenamed(
            {"posting_seq": "source_seq", "first_delivered": "first_seen"}
        )
        .groupBy("posting_type", "source_seq", *_VALUE_SCHEMA.names, "first_seen")
        .agg(expr("sum(if(change = 'vanished', -1, 1)) > 0 AS is_held"))
        .where("is_held")
        .drop("is_held")
    )


def detect_corrections(changes_df: DataFrame) -> DataFrame:
    """Return each ``vanished`` change with its ``outcome`` and the replacement posting, if any.

    Without a primary key, an update appears as one removed posting and one of the same type and
    line that the same delivery adds or restores. Postings are matched on quantity first, then on
    date, each in ``posting_seq`` order and with null-safe equality. A removed posting that has no
    match, or no line, is classified as ``deleted``.
    """
    # Safe to collect: at most one date per delivery. The initial load only adds, so it is excluded.
    delivery_dates = (
        changes_df.where("change = 'vanished'")
        .select("delivered_on")
        .distinct()
        .collect()
    )
    unmatched_df = changes_df.where(
        col("delivered_on").isin([day for (day,) in delivery_dates])
    )
    outcome_dfs = []
    for outcome, match_col in _CORRECTIONS.items():
        pairs_df = materialize(_pair_replacements(unmatched_df, match_col))
        is_matched = expr("old IS NOT NULL AND new IS NOT NULL")
        outcome_dfs.append(
            pairs_df.where(is_matched).withColumn("outcome", lit(outcome))
        )
        one_sided_df = pairs_df.where(~is_matched)
        unmatched_df = one_sided_df.selectExpr("coalesce(old, new) AS posting").select(
            "posting.*"
        )
    outcome_dfs.append(
        one_sided_df.where("old IS NOT NULL").withColumn("outcome", lit("deleted"))
    )
    return union_all(outcome_dfs).selectExpr(
        *(f"old.{name}" for name in ("posting_type", "delivered_on", "posting_seq")),
        *(f"old.{name}" for name in _VALUE_SCHEMA.names),
        "outcome",
        *(
            f"new.{name} AS new_{name}"
            for name in ("posting_seq", "posting_date", "quantity")
        ),
    )


def _pair_replacements(changes_df: DataFrame, match_col: str) -> DataFrame:
    """Pair the n-th removed posting (``old``) with the n-th candidate (``new``) per match key."""
    match_fields_sql = (
        f"posting_type, string(delivered_on), coalesce(string({match_col}), '')"
    )
    line_key_sql = "nvl2(po_line_id, '=' || po_line_id, string(posting_seq))"
    keyed_df = changes_df.selectExpr(
        f"concat_ws('|', {match_fields_sql}, {line_key_sql}) AS likeness",
        "posting_seq AS source_seq",
        "change = 'vanished' AS is_old",
        "struct(*) AS posting",
    )
    row_number = RunningSum(
        "turn", lit(1), step=col("is_old").cast("int"), restart=True
    )
    return (
        HotKeys.find(keyed_df, "likeness")
        .in_lanes(keyed_df, lambda df, strategy: strategy.running(df, row_number))
        .groupBy("likeness", "turn")
        .agg(
            expr("first(posting) FILTER (WHERE is_old) AS old"),
            expr("first(posting) FILTER (WHERE NOT is_old) AS new"),
        )
    )


def _serialize_values() -> Column:
    """Serialize a posting's values to a non-null string key. Only the last field may contain ``|``."""
    leading_fields_sql = (
        "coalesce(string(unix_date(posting_date)), ''), coalesce(string(quantity), '')"
    )
    return expr(f"concat_ws('|', {leading_fields_sql}, po_line_id) AS spelling")


def _deserialize_values() -> list[Column]:
    """Parse the serialized key in ``spelling`` back into typed value columns."""
    parts = split("spelling", r"\|", 3)
    values = {
        "posting_date": date_from_unix_date(nullif(parts[0], lit("")).cast("int")),
        "quantity": nullif(parts[1], lit("")),
        "po_line_id": get(parts, 2),
    }
    return [
        values[field.name].cast(field.dataType).alias(field.name)
        for field in _VALUE_SCHEMA
    ]
