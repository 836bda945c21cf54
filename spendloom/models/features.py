"""Token features for order lines, built from descriptions, categorical codes and numeric buckets.

To avoid target leakage, only data available on the order date is used, never statuses or postings.
"""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    concat_ws,
    datediff,
    expr,
    floor,
    lit,
    log2,
)

from spendloom.functions.dates import parse_date

_CATEGORICAL_COLUMNS = (
    "vendor_id",
    "vendor_category",
    "plant_code",
    "sub_business_line",
    "order_unit",
    "account_assignment_category",
    "valuation_class",
    "nis_line",
)


def build_line_tokens(exclude: Collection[str] = ()) -> Column:
    """Tokenise a retained line's description and add ``name=value`` for each included feature."""
    features = {name: F.col(name) for name in _CATEGORICAL_COLUMNS} | {
        "has_part": expr("part_number IS NOT NULL"),
        "quantity": _log_bucket(F.col("ordered_qty"), 1),
        "unit_price": _log_bucket(
            expr("try_divide(double(po_value_usd), ordered_qty)"), 1
        ),
        "promised": _log_bucket(
            datediff(parse_date("promised_date"), "po_creation_date"), 4
        ),
        "requested": _log_bucket(
            datediff(parse_date("requested_date"), "po_creation_date"), 4
        ),
    }
    feature_tokens = [
        concat_ws("=", lit(name), col)
        for name, col in features.items()
        if name not in exclude
    ]
    words = expr(
        r"regexp_extract_all(lower(coalesce(description, '')), r'[\p{L}\p{N}]+', 0)"
    )
    return array_union(words, array(*feature_tokens))


def _log_bucket(value: Column, buckets_per_doubling: int) -> Column:
    """Bucket on a log scale, so a linear model can fit non-linear effects and tolerate outliers."""
    return floor(log2(value + 1) * buckets_per_doubling)
