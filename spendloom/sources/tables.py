"""Read input tables from Parquet files or folders named ``<table>.parquet``, or landed exports."""

from pyspark.sql import DataFrame, SparkSession

from spendloom.errors import MissingInputError
from spendloom.operators.columns import require_columns
from spendloom.rules import DEFAULT_RULES, BusinessRules
from spendloom.schemas import INPUT_SCHEMAS, OPTIONAL_COLUMNS
from spendloom.sources.files import HadoopFileSystem
from spendloom.sources.store import TableStore


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def find_table(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Return an input table's Parquet path, falling back to its latest landed export, if any."""
    path = table_path(data_dir, name)
    if HadoopFileSystem(spark).exists(path):
        return path
    return next(
        iter(TableStore(spark, data_dir).current().folders(f"landed/{name}")), None
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema.

    Spark fills declared columns that are missing from the files with nulls. That is acceptable
    only for optional columns, so a missing table or required column raises an error.
    """
    path = find_table(spark, data_dir, name)
    schema = INPUT_SCHEMAS[name]
    if path is None:
        raise MissingInputError(
            f"input table {name} not found at {table_path(data_dir, name)}"
        )
    if (actual_columns := HadoopFileSystem(spark).parquet_columns(path)) is not None:
        require_columns(
            name, actual_columns, schema.names, OPTIONAL_COLUMNS.get(name, ())
        )
    return spark.read.schema(schema).parquet(path)


def read_rules(spark: SparkSession, data_dir: str) -> BusinessRules:
    """Load the business rules, applying overrides from ``rules.json`` in ``data_dir`` if present."""
    path = f"{data_dir}/rules.json"
    fs = HadoopFileSystem(spark)
    return (
        BusinessRules.from_json(fs.read_text(path))
        if fs.exists(path)
        else DEFAULT_RULES
    )
