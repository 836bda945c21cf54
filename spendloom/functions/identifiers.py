"""Business keys, kept as strings because spreadsheet floats lose precision on long numbers."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    get,
    lit,
    lpad,
    regexp_replace,
    replace,
    sha2,
    split,
    struct,
    to_json,
    when,
)

from spendloom.functions.text import extract_first_match, strip

# Sentinel for a missing posting date in transactions and transaction ids.
MISSING_DATE_PLACEHOLDER = date(1900, 1, 1)


def build_line_id(po_number: Column | str, line_number: Column | str) -> Column:
    """Build ``<order>-<line>``. A null line number defaults to 0; a null PO number gives null."""
    return concat(po_number, lit("-"), coalesce(line_number, lit(0)).cast("string"))


def split_line_id(line_id: Column | str) -> tuple[Column, Column]:
    """Split a line id at the last hyphen into a document number and an integer line number.

    Without a hyphen, the whole id is the document number. The line number is null unless the suffix
    is all digits and fits in an int.
    """
    number = drop_float_suffix(regexp_replace(line_id, r"-[^-]*\z", ""))
    return number, extract_first_match(line_id, r"-([0-9]+)\z").try_cast("int")


def normalize_line_id(line_id: Column | str) -> Column:
    """Remove zero padding from a numeric line suffix: ``77-00010`` becomes ``77-10``."""
    return regexp_replace(line_id, r"-0*([0-9]+)\z", "-$1")


def drop_float_suffix(number: Column | str) -> Column:
    """Undo a spreadsheet's float formatting: ``5101.0`` becomes ``5101``."""
    return regexp_replace(number, r"\.0\z", "")


def integer_text(number: Column | str) -> Column:
    """Strip leading zeros and a trailing ``.0`` from an integer string; null for any other text."""
    return extract_first_match(number, r"\A0*([0-9]+)(\.0)?\z")


def integer_part(number: Column | str) -> Column:
    """Return the unpadded integer part of an unsigned decimal string. Other text is unchanged."""
    return regexp_replace(number, r"\A0*([0-9]+)(\.[0-9]+)?\z", "$1")


def split_asset(asset: Column) -> tuple[Column, Column]:
    """Split ``<code>|<serial>`` into trimmed parts. Without a pipe, the whole value is the code."""
    parts = split(asset, r"\|", 2)
    serial = get(parts, 1)
    return when(serial.isNull(), asset).otherwise(strip(get(parts, 0))), strip(serial)


def transaction_id(
    line_id: Column, txn_type: Column, txn_date: Column, sequence: Column
) -> Column:
    """Build ``<line>-<type>-<yyyyMMdd>-<sequence>``, padding the sequence to at least 3 digits."""
    digits = sequence.cast("string")
    padded = when(sequence < 100, lpad(digits, 3, "0")).otherwise(digits)
    return concat_ws(
        "-", line_id, txn_type, replace(txn_date.cast("string"), lit("-")), padded
    )


def deterministic_uuid(table: str, *key_cols: Column | str) -> Column:
    """Derive a UUID from the table name and the row's business key.

    A random UUID would change across task retries and job reruns.
    """
    digest = sha2(concat(lit(table), to_json(struct(*key_cols))), 256)
    return regexp_replace(
        digest, r"(.{8})(.{4})(.{3})(.{3})(.{12}).*", "$1-$2-8$3-a$4-$5"
    )
