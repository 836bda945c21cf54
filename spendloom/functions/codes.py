"""Parse and format work breakdown structure (WBS) numbers and business line codes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    concat,
    from_json,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    transform,
    when,
)

from spendloom.functions.text import extract_first_match, fully_matches, strip

# A WBS number such as J.31.000123, and the optional business line code that follows it.
WBS_NUMBER_PATTERN = r"J\.[0-9]{2}\.[0-9]{6}"
BRACKET_CODE_PATTERN = r"\(([A-Z]+)\)"


def wbs_number(text: Column | str) -> Column:
    """Extract the first WBS number from free text."""
    return extract_first_match(text, WBS_NUMBER_PATTERN, group=0)


def bracket_code(text: Column | str) -> Column:
    """Extract the first parenthesised code that contains only uppercase letters."""
    return extract_first_match(text, BRACKET_CODE_PATTERN)


def is_standard_wbs(text: Column | str) -> Column:
    return fully_matches(text, WBS_NUMBER_PATTERN)


def to_code_array(code: Column) -> Column:
    """Wrap a code in a single-element array, or return null if the code is null."""
    return when(code.isNotNull(), array(code))


def split_codes(text: Column | str) -> Column:
    """Split on commas into trimmed, non-empty codes in order; null if there are none."""
    codes = _split_on_commas(text)
    return when(size(codes) > 0, codes)


def codes_to_text(codes: Column | str) -> Column:
    """Format an array as a SQL array literal such as ``{A,B}``, quoting elements as needed."""

    def quote_if_needed(code: Column) -> Column:
        is_plain = fully_matches(code, r'(?iU)(?!null\z)[^\s,{}"\\]+')
        quoted = concat(lit('"'), regexp_replace(code, r'["\\]', r"\\$0"), lit('"'))
        return when(is_plain, code).otherwise(quoted)

    return concat(
        lit("{"), array_join(transform(codes, quote_if_needed), ","), lit("}")
    )


def codes_from_text(text: Column | str) -> Column:
    """Parse ``{A,B}`` or a JSON array. Return null for an empty JSON array or any other text."""

    def unquote(item: Column) -> Column:
        inner = regexp_replace(
            regexp_extract(item, r'(?s)\A"(.*)"\z', 1), r"(?s)\\(.)", "$1"
        )
        return when(item.startswith('"'), inner).otherwise(strip(item))

    text = strip(text)
    items = regexp_extract_all(
        text, lit(r'(?sU)"(?:[^"\\]++|\\.)*+"|[^\s,{}][^,{}]*'), 0
    )
    json_items = from_json(text, "array<string>")
    return when(
        text.startswith("{") & text.endswith("}"), transform(items, unquote)
    ).when(size(json_items) > 0, json_items)


def _split_on_commas(text: Column | str) -> Column:
    return array_remove(transform(split(text, ","), lambda item: strip(item)), "")
