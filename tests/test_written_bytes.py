"""Tests for the compression, encoding, size and round-tripping of output files."""

import pyarrow.parquet as pq
import pytest

from spendloom.operators.skew import TASK_ROWS_SETTING
from spendloom.session import materialize
from spendloom.sources.arrangement import TableLayout
from spendloom.sources.csv_files import write_csv
from spendloom.sources.store import TableStore
from tests.support import collect_multiset, session_with_scratch


def read_parquet_codecs(directory):
    footers = map(pq.read_metadata, directory.rglob("*.parquet"))
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


@pytest.mark.parametrize("arrangement", [None, TableLayout(["id"], 2, "day")])
def test_writes_and_upserts_use_zstd_compression(spark, tmp_path, arrangement):
    df = spark.range(20).selectExpr("id", "DATE '2025-01-01' AS day")
    with TableStore(spark, tmp_path).transaction() as tx:
        tx.write("days", df.where("id < 10"), arrangement=arrangement)
        tx.amend("days", df.where("id >= 10"), ["id"])
    assert read_parquet_codecs(tmp_path) == {"ZSTD"}
    assert collect_multiset(tx.read("days")) == collect_multiset(df)


def test_csv_files_do_not_exceed_task_row_limit(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, 10)
    write_csv(session.range(35, numPartitions=1), str(tmp_path / "export"))
    file_contents = [
        file.read_text().split() for file in sorted(tmp_path.glob("export/*.csv"))
    ]
    assert file_contents == [
        ["id", *map(str, range(n, min(n + 10, 35)))] for n in range(0, 35, 10)
    ]


def test_only_low_cardinality_columns_are_dictionary_encoded(spark, tmp_path):
    session = session_with_scratch(spark, tmp_path / "scratch")
    df = session.range(1_000, numPartitions=1).selectExpr(
        "string(id % 2) AS po_line_id",
        "CAST(id % 2 AS decimal(18,2)) AS amount",
        "DATE '2025-01-01' AS day",
    )
    with TableStore(session, tmp_path / "store").transaction() as tx:
        layout = TableLayout(["po_line_id"], 2, "day")
        written_dfs = [
            materialize(df),
            tx.write("a", df),
            tx.write("b", df, arrangement=layout),
        ]
    assert [collect_multiset(written_df) for written_df in written_dfs] == [
        collect_multiset(df)
    ] * 3
    row_groups = [
        pq.read_metadata(file).row_group(0) for file in tmp_path.rglob("*.parquet")
    ]
    column_chunks = [
        group.column(n) for group in row_groups for n in range(group.num_columns)
    ]
    assert {
        chunk.path_in_schema for chunk in column_chunks if chunk.has_dictionary_page
    } == {"day"}
