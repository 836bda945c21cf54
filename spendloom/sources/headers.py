"""Helpers shared by the CSV and workbook readers: file discovery, column mapping and casting."""

import logging
import re
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from fnmatch import translate
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc,
    explode,
    expr,
    regexp_replace,
    split,
    trim,
    when,
)
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from spendloom.errors import MissingInputError, DataValidationError

log = logging.getLogger(__name__)

# Tokens that spreadsheet tools write for a missing value.
NULL_TOKENS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Row-level lineage. The last two columns define the row order within a file.
LINEAGE_COLUMNS = ("source_file", "source_modified_at", "source_offset", "source_row")
# Comma-separated names of a row's unparseable columns, plus ``record`` if the row is malformed.
UNPARSEABLE_COLUMN = "unreadable"

# A large extract may be split into part files, such as ``report.part-001.xlsx``.
_PART_SUFFIX_PATTERN = r"\.part-[0-9]+(?=\.[^/]*\z)"
# Suffixes allowed after ``.csv`` in an export's name. Any other suffix marks a copy or a draft.
COMPRESSION_SUFFIXES = (".gz", ".bz2", ".deflate", ".lz4", ".snappy", ".zst")


@dataclass(frozen=True)
class ColumnMapping:
    """The columns to read from an export, regardless of their order or any extra columns."""

    schema: StructType
    # Source header for each column whose header differs from its name; ``*`` is a wildcard.
    headers: Mapping[str, str] = field(default_factory=dict)
    optional: Collection[str] = ()
    missing_words: Sequence[str] = ()

    def header_patterns(self) -> dict[str, str]:
        """Return a regex for each column that matches its source header or its own name."""
        return {
            name: f"{translate(name)}|{translate(self.headers.get(name, name))}"
            for name in self.schema.names
        }

    def typed(self, raw_df: DataFrame) -> DataFrame:
        """Cast strings to the schema's types. Empty, missing and unparseable values become null."""
        null_tokens_sql = ", ".join(repr(token) for token in ("", *self.missing_words))
        nullified_columns = {
            name: expr(f"if({name} IN ({null_tokens_sql}), NULL, {name})")
            for name in self.schema.names
        }

        def parse_column(column: StructField) -> Column:
            text = col(column.name)
            if isinstance(column.dataType, IntegralType):
                text = regexp_replace(text, r"\.0+\z", "")
            return text.try_cast(column.dataType)

        return cast_to_schema(
            raw_df.withColumns(nullified_columns), self.schema, parse_column
        )


def cast_to_schema(
    raw_df: DataFrame, schema: StructType, parse_column: Callable[[StructField], Column]
) -> DataFrame:
    """Cast columns with ``parse_column`` and append those that fail to ``UNPARSEABLE_COLUMN``."""
    parsed_columns = {
        field.name: parse_column(field)
        for field in schema
        if field.dataType != StringType()
    }
    failures = [
        when((trim(name) != "") & parsed.isNull(), name)
        for name, parsed in parsed_columns.items()
    ]
    unparseable = concat_ws(",", UNPARSEABLE_COLUMN, *failures)
    return raw_df.withColumns({**parsed_columns, UNPARSEABLE_COLUMN: unparseable})


def count_unparseable_cells(name: str, df: DataFrame, strict: bool) -> dict[str, int]:
    """Count unparseable cells per column. If there are any, raise when ``strict``, else warn."""
    failures_df = df.where(col(UNPARSEABLE_COLUMN) != "").select(
        explode(split(UNPARSEABLE_COLUMN, ","))
    )
    if counts := dict(sorted(failures_df.groupBy("col").count().collect())):
        if strict:
            raise DataValidationError(f"{name} has unreadable cells: {counts}")
        log.warning("%s has unreadable cells, which are read as null: %s", name, counts)
    return counts


def scan_files(spark: SparkSession, pattern: str | list[str]) -> DataFrame:
    """Return the ``path``, ``modificationTime``, ``length`` and ``content`` of the matching files.

    Files are opened only if ``content`` is selected. Raises if nothing matches or if any file is
    empty, since Spark lists zero-byte files but silently omits them from the scan.
    """
    try:
        files_df = spark.read.format("binaryFile").load(pattern)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise MissingInputError(f"no file matches {pattern}") from error
    if not (listed_count := len(files_df.inputFiles())):
        raise MissingInputError(f"no file matches {pattern}")
    if empty_count := listed_count - files_df.count():
        raise DataValidationError(
            f"{empty_count} of the files that match {pattern} are empty"
        )
    return files_df


def list_files(spark: SparkSession, pattern: str) -> list[str]:
    return [unquote(uri) for uri in scan_files(spark, pattern).inputFiles()]


def strip_part_suffix(path: Column | str) -> Column:
    """Remove the part number from a path, leaving the path shared by all parts of an extract."""
    return regexp_replace(path, _PART_SUFFIX_PATTERN, "")


def latest_files(spark: SparkSession, pattern: str) -> list[str]:
    """Return the files of the latest matching extract, breaking ties by name in descending order.

    Parts may use different codecs. If a file also has a compressed copy, the newer one is used.
    """
    compression_pattern = rf"({'|'.join(map(re.escape, COMPRESSION_SUFFIXES))})\z"
    extracts_df = (
        scan_files(spark, pattern)
        .groupBy(regexp_replace("path", compression_pattern, "").alias("plain"))
        .agg(expr("max(struct(modificationTime AS saved, path)) AS file"))
        .groupBy(strip_part_suffix("plain").alias("name"))
        .agg(expr("max(file.saved) AS saved"), expr("collect_list(file.path) AS paths"))
    )
    return sorted(extracts_df.orderBy(desc("saved"), desc("name")).first().paths)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)
