"""Test helpers for building small input tables and comparing results."""

import re
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import DecimalType

from spendloom.schemas import INPUT_SCHEMAS

NOW = datetime(2026, 3, 2, 6, tzinfo=UTC)
EARLIER = datetime(2026, 2, 2, 6, tzinfo=UTC)
TODAY = NOW.date()

SIMPLE_LINE_ATTRS = {"vendor_category": "GLD", "account_assignment_category": "K"}


def make_arrow_table(schema, rows):
    """Build an Arrow table from dicts. Omitted columns are null; ``source_seq`` starts at 1."""
    decimal_cols = [
        field.name for field in schema if isinstance(field.dataType, DecimalType)
    ]

    def prepare_row(seq, row):
        decimals = {
            name: Decimal(str(row[name]))
            for name in decimal_cols
            if row.get(name) is not None
        }
        return {"source_seq": seq, **row, **decimals}

    records = [prepare_row(seq, row) for seq, row in enumerate(rows, 1)]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, schema, rows):
    """Build a DataFrame. ``schema`` is a Spark schema or the name of an input table."""
    schema = INPUT_SCHEMAS[schema] if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_inputs(data_dir, **tables):
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    Path(data_dir).mkdir(exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            Path(data_dir, f"{name}.parquet"),
        )
    return str(data_dir)


def line(line_id, quantity=10, value=100, **others):
    """Build a raw PO line, classified as complex unless ``SIMPLE_LINE_ATTRS`` is passed."""
    po_number, _, item_number = line_id.rpartition("-")
    keys = {
        "po_line_id": line_id,
        "po_number": po_number,
        "line_item_number": int(item_number),
    }
    return {**keys, "ordered_qty": quantity, "po_value_usd": value, **others}


def make_posting(line_id, day, quantity, first_seen=date(2025, 1, 6)):
    """Build a posting. ``day`` is a date, or an integer day of January 2025."""
    posting_date = date(2025, 1, day) if isinstance(day, int) else day
    return {
        "po_line_id": line_id,
        "posting_date": posting_date,
        "quantity": quantity,
        "first_seen": first_seen,
    }


def collect_by_key(df, key, *cols):
    """Collect a dict from a unique key to one column's value, or to a tuple of several."""
    rows = df.select(key, *cols).toArrow().to_pylist()
    values = [tuple(row[name] for name in cols) for row in rows]
    by_key = {
        row[key]: v if len(v) > 1 else v[0] for row, v in zip(rows, values, strict=True)
    }
    assert len(by_key) == len(rows), f"{key} repeats"
    return by_key


def collect_row_set(df, *cols):
    """Collect the given columns (default: all) as a set of tuples, asserting no duplicates."""
    rows = [
        tuple(row.values()) for row in df.select(*cols or "*").toArrow().to_pylist()
    ]
    assert len(set(rows)) == len(rows), "rows repeat"
    return set(rows)


def collect_multiset(result):
    """Collect a DataFrame or Arrow table as a multiset, with floats to 11 significant digits."""

    def normalize(value):
        if isinstance(value, float):
            return float(f"{value:.11g}")
        return repr(value) if isinstance(value, list | dict) else value

    table = result if isinstance(result, pa.Table) else result.toArrow()
    return Counter(tuple(map(normalize, row.values())) for row in table.to_pylist())


def columns(table):
    """Return an Arrow table's column names and types as a Spark schema string."""
    return from_arrow_schema(table.schema).simpleString()


def run_sql(data_dir, query, **overrides):
    """Run a DuckDB query over the input tables, optionally overriding some with DataFrames."""
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for name, schema in INPUT_SCHEMAS.items():
            if name in overrides:
                conn.register(name, overrides[name].select(schema.names).toArrow())
            else:
                conn.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(query).to_arrow_table()


def get_final_plan(df):
    """Execute the DataFrame and return its final physical plan after adaptive execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_operators_above_scan(plan, marker):
    """Return the ancestor operators of the plan's only file scan that contains ``marker``."""
    nodes = plan.splitlines()
    depths = [len(re.match(r"[\s:+-]*", node)[0]) for node in nodes]
    (scan_idx,) = [
        i for i, node in enumerate(nodes) if "FileScan" in node and marker in node
    ]
    return [
        node
        for i, node in enumerate(nodes[:scan_idx])
        if depths[i] < min(depths[i + 1 : scan_idx + 1])
    ]


def session_with_scratch(spark, scratch_dir):
    """Create a session that writes its scratch tables to a dedicated checkpoint directory."""
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set("spark.checkpoint.dir", str(scratch_dir))
    return session


@contextmanager
def unreadable(files):
    """Temporarily corrupt the files so that any attempt to read them fails the test."""
    contents = {file: file.read_bytes() for file in files}
    assert contents, "there is no file to guard"
    for file, content in contents.items():
        file.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for file, content in contents.items():
            file.write_bytes(content)


def stop(*_, **__):
    """Raise an error. Patch this over a job step to simulate a failure at that step."""
    raise RuntimeError("stopped")
