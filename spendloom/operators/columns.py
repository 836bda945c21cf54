"""Helpers for validating columns, conforming to schemas and reshaping DataFrames."""

import logging
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, inline, lit, min_by, struct, when
from pyspark.sql.types import StructType

from spendloom.errors import MissingInputError

log = logging.getLogger(__name__)


def require_columns(
    table_name: str,
    actual: Collection[str],
    expected: Iterable[str],
    optional: Collection[str] = (),
) -> None:
    """Raise if a required column is missing, and log a warning for missing optional columns."""
    missing = [name for name in expected if name not in actual]
    if missing_required := [name for name in missing if name not in optional]:
        raise MissingInputError(
            f"{table_name} lacks required columns: {', '.join(missing_required)}"
        )
    if missing:
        log.warning(
            "%s lacks optional columns, read as null: %s",
            table_name,
            ", ".join(missing),
        )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``, filling missing columns with null."""
    actual_types = {field.name: field.dataType.simpleString() for field in df.schema}

    def column_sql(name: str, data_type: str) -> str:
        if actual_types.get(name) == data_type:
            return f"`{name}`"
        return f"CAST({f'`{name}`' if name in actual_types else 'NULL'} AS {data_type}) AS `{name}`"

    return df.selectExpr(
        *(column_sql(field.name, field.dataType.simpleString()) for field in schema)
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    return conform_to_schema(spark.range(1).select().where("false"), schema)


def create_literal_df(
    spark: SparkSession, column_names: Sequence[str], rows: Iterable[Sequence[Any]]
) -> DataFrame:
    """Create a small DataFrame of literals. Arrow embeds them in the plan, avoiding a Python task."""
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(column_names, row)) for row in rows])
    )


def records(report: DataFrame) -> list[dict[str, Any]]:
    """Collect a report to the driver as dictionaries. Use only for results of bounded size."""
    return [row.asDict() for row in report.collect()]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def explode_rows(column_names: Sequence[str], rows: Iterable[Sequence[Any]]) -> Column:
    """Return a generator expression that expands each input row into ``rows`` of columns and literals.

    When used with a global aggregate, it produces these rows even if the input is empty.
    """
    structs = [
        struct(*(lit(value).alias(name) for name, value in zip(column_names, row)))
        for row in rows
    ]
    return inline(array(*structs))


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``default`` if none match."""
    labels = [when(condition, label) for label, condition in conditions.items()]
    return coalesce(*labels, lit(default))


def deduplicate_by_key(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row for each key, in ascending ``order_by`` order.

    Uses an aggregate rather than a window so partial aggregation reduces hot keys before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in key_columns]
    first_row = min_by(struct(*value_columns), struct(*order_by)).alias("first_row")
    return (
        df.groupBy(*key_columns).agg(first_row).selectExpr(*key_columns, "first_row.*")
    )
