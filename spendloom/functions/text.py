"""String predicates and cleanup. Whitespace means Unicode whitespace, including tabs and newlines."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    nullif,
    regexp_extract,
    rlike,
    when,
)

NULL_LABEL = "<NULL>"

# The characters with the Unicode White_Space property.
WHITESPACE_CHARS = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str, characters: str = WHITESPACE_CHARS) -> Column:
    """Strip leading and trailing whitespace. Spark's ``trim`` removes only plain spaces."""
    return btrim(text, lit(characters))


def empty_as_null(text: Column | str) -> Column:
    return nullif(text, lit(""))


def is_true(condition: Column) -> Column:
    """Coalesce a condition to false, so that negating it keeps the rows where it was null."""
    return coalesce(condition, lit(False))


def has_match(text: Column | str, pattern: str) -> Column:
    """Check whether the pattern occurs anywhere in the text; false for null."""
    return is_true(rlike(text, lit(pattern)))


def fully_matches(text: Column | str, pattern: str) -> Column:
    """Check for a full match; false for null. Avoids ``$``, which allows a trailing newline."""
    return has_match(text, rf"\A(?:{pattern})\z")


def extract_first_match(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match, or return null if there is none."""
    return empty_as_null(regexp_extract(text, pattern, group))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only whitespace."""
    return ~has_match(text, r"(?U)\S")


def first_non_blank(preferred: Column, fallback: Column) -> Column:
    return when(is_blank(preferred), fallback).otherwise(preferred)


def equals_ignore_case(text: Column | str, expected: str) -> Column:
    """Compare with ``expected``, ignoring case and surrounding whitespace; false for null."""
    return fully_matches(text, rf"(?iU)\s*\Q{expected}\E\s*")


def contains_ignore_case(text: Column | str, substring: str) -> Column:
    """Check whether the text contains ``substring``, ignoring case; false for null."""
    return has_match(text, rf"(?iU)\Q{substring}\E")


def shown(value: Column | str, label: str = NULL_LABEL) -> Column:
    """Replace null with a placeholder label for display in reports."""
    return coalesce(value, lit(label))
