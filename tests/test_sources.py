"""Tests for the CSV and workbook readers and for incremental file ingestion."""

import gzip
import os
import shutil
from datetime import date
from itertools import product

import pytest
from pyspark.errors import PythonException

from spendloom.errors import MissingInputError, DataValidationError
from spendloom.schemas import DATE, BOOLEAN, INT, LONG, QUANTITY, TEXT, build_schema
from spendloom.sources import exports, incremental
from spendloom.sources.csv_files import read_csv, read_prepared, write_csv
from spendloom.sources.headers import (
    NULL_TOKENS,
    ColumnMapping,
    count_unparseable_cells,
    latest_files,
)
from spendloom.sources.store import TableStore
from spendloom.sources.workbooks import read_workbooks
from tests.support import collect_by_key, make_df
from tests.workbook_files import make_row_xml, write_workbook

NOTES_COLUMN_MAPPING = ColumnMapping(
    build_schema(id=INT, note=TEXT), {"id": "Row * No."}, optional=["note"]
)


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    special_chars = ['"', ",", "\\", "\n", "\r", " ", "#", "é", "\N{ROCKET}"]
    notes = dict(
        enumerate(
            "".join(chars)
            for n in (1, 2, 3)
            for chars in product(special_chars, repeat=n)
        )
    )
    df = make_df(
        spark,
        NOTES_COLUMN_MAPPING.schema,
        [{"id": n, "note": note} for n, note in notes.items()],
    )
    write_csv(df.select("note", "id").repartition(3), str(tmp_path / "csv"))
    assert (
        collect_by_key(
            read_csv(spark, str(tmp_path / "csv"), NOTES_COLUMN_MAPPING), "id", "note"
        )
        == notes
    )


def test_resolves_columns_from_each_file_header(spark, tmp_path):
    (tmp_path / "a [1] 100%.csv").write_text(
        "Row A No.,note\n1,one\n", encoding="utf-8-sig"
    )
    (tmp_path / "b.csv").write_text("x,note,x,id\r\n,two,,2.0\r\n")
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(b"id\n3\n"))
    df = read_csv(spark, str(tmp_path), NOTES_COLUMN_MAPPING)
    assert collect_by_key(df, "id", "note") == {1: "one", 2: "two", 3: None}
    assert collect_by_key(df, "id", "source_file")[1].endswith("/a [1] 100%.csv")


def test_only_exact_null_tokens_become_null(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,note\n1,N/A\n2, N/A\n3,""\n4,007\n')
    column_mapping = ColumnMapping(
        NOTES_COLUMN_MAPPING.schema, missing_words=NULL_TOKENS
    )
    notes = collect_by_key(read_csv(spark, str(tmp_path), column_mapping), "id", "note")
    assert notes == {1: None, 2: " N/A", 3: None, 4: "007"}


def test_raises_on_missing_files_or_columns(spark, tmp_path):
    for pattern in (tmp_path, tmp_path / "*.csv"):
        with pytest.raises(MissingInputError, match="no file"):
            read_csv(spark, str(pattern), NOTES_COLUMN_MAPPING)
    (tmp_path / "a.csv").write_text("note\nx\n")
    with pytest.raises(MissingInputError, match="required columns: id"):
        read_csv(spark, str(tmp_path), NOTES_COLUMN_MAPPING)
    write_workbook(tmp_path / "a.xlsx", [make_row_xml("note")])
    with pytest.raises(PythonException, match="required columns: id"):
        read_workbooks(spark, str(tmp_path / "*.xlsx"), NOTES_COLUMN_MAPPING).collect()


def test_read_prepared_trims_casts_and_fills_defaults(spark, tmp_path):
    schema = build_schema(
        id=INT, note=TEXT, quantity=QUANTITY, posting_date=DATE, done=BOOLEAN
    )
    (tmp_path / "a.csv").write_text(
        "id,note,quantity,posting_date,done\n"
        ' +1 , " a,\nb ",2.5,2025-01-02 00:00:00, TRUE\n\n   \n'
        "2,N/A,,,\n"
        "3.5,,1,2025-01-03,yes\n"
    )
    assert collect_by_key(
        read_prepared(spark, str(tmp_path), schema), *schema.names
    ) == {
        1: ("a,\nb", 2.5, date(2025, 1, 2), True),
        2: ("N/A", 0, date(1900, 1, 1), False),
        None: (None, 1, date(2025, 1, 3), False),
    }


def test_unparseable_cells_are_counted_and_not_defaulted(spark, tmp_path):
    schema = build_schema(id=INT, quantity=QUANTITY, posting_date=DATE)
    # Deliberately malformed: a thousands separator, an unsupported date format and a truncated record.
    (tmp_path / "a.csv").write_text(
        'id,quantity,posting_date\n1,"1,234.50",03/01/2026\n2,,\n3,7\n'
    )
    prepared_df = read_prepared(spark, str(tmp_path), schema)
    assert collect_by_key(prepared_df, "id", "quantity") == {1: None, 2: 0, 3: 7}
    for df in (
        prepared_df,
        read_csv(spark, str(tmp_path), ColumnMapping(schema), line_breaks=False),
    ):
        assert count_unparseable_cells("a", df, False) == {
            "posting_date": 1,
            "quantity": 1,
            "record": 1,
        }
        with pytest.raises(DataValidationError, match="quantity"):
            count_unparseable_cells("a", df, strict=True)


def test_reads_only_latest_details_report(spark, tmp_path):
    header = make_row_xml(*exports.ORDER_DETAILS.headers.values())
    for month, mtime in (("February", 1000), ("March", 2000)):
        path = tmp_path / f"po details report {month}.xlsx"
        write_workbook(path, [header, make_row_xml(7, 1, month)])
        os.utime(path, (mtime, mtime))
    export = exports.read_export(spark, tmp_path, exports.ORDER_DETAILS)
    assert collect_by_key(export.rows, "po_number", "requisition_number") == {
        "7": "March"
    }
    assert export.skipped == ["po details report February.xlsx"]


def test_read_prepared_assigns_source_seq_to_external_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text("po_line_item_id\n7-2\n7-1\n")
    df = read_prepared(
        spark, str(tmp_path), build_schema(source_seq=LONG, po_line_id=TEXT)
    )
    assert [row.po_line_id for row in df.orderBy("source_seq").collect()] == [
        "7-2",
        "7-1",
    ]


def test_parses_all_workbook_cell_types(spark, tmp_path):
    cells = [
        't="s"><v>0</v>',
        't="b"><v>1</v>',
        't="e"><v>#DIV/0!</v>',
        't="str"><f>A1</f><v>formula</v>',
        "><v>4.000000001E9</v>",
        's="1"><v>45659</v>',
        's="2"><v>45659.5</v>',
        's="3"><v>12.5</v>',
    ]
    rows = [
        f'<row><c r="A2"><v>{n}</v></c><c r="AB2" {cell}</c></row>'
        for n, cell in enumerate(cells)
    ]
    header = make_row_xml("id", *["other"] * 26, "note")
    styles = (
        '<numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy hh:mm"/>'
        '<numFmt numFmtId="165" formatCode="[Red]0.0 &quot;days&quot;"/></numFmts>'
        '<cellXfs><xf/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
    )
    shared_strings = "<si><r><t> a&lt;</t></r><r><t>b_x000D_</t></r><rPh><t>reading aid</t></rPh></si>"
    write_workbook(
        tmp_path / "a.xlsx",
        [header, *rows, "<row/>"],
        sharedStrings=shared_strings,
        styles=styles,
    )
    date1904_rows = [
        make_row_xml("note", "id"),
        '<row><c s="1"><v>1</v></c><c><v>8</v></c></row>',
    ]
    write_workbook(
        tmp_path / "b.xlsx", date1904_rows, '<workbookPr date1904="1"/>', styles=styles
    )

    notes = collect_by_key(
        read_workbooks(spark, str(tmp_path / "*.xlsx"), NOTES_COLUMN_MAPPING),
        "id",
        "note",
    )
    expected = [" a<b\r", "True", None, "formula", "4000000001", "2025-01-02"]
    assert notes == dict(
        enumerate([*expected, "2025-01-02 12:00:00", "12.5", "1904-01-02"])
    )


def test_latest_extract_is_selected_by_mtime_then_name(spark, tmp_path):
    for name, mtime in (
        ("a.x", 2000),
        ("b.part-1.x", 500),
        ("b.part-2.x", 2000),
        ("c.x", 1000),
    ):
        (tmp_path / name).write_text("x")
        os.utime(tmp_path / name, (mtime, mtime))
    names = [path.rpartition("/")[2] for path in latest_files(spark, str(tmp_path))]
    assert names == ["b.part-1.x", "b.part-2.x"]


def test_source_seq_follows_file_order_across_input_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    header = ",".join(exports.RECEIPTS.headers.values())
    for part, numbers in enumerate((range(1, 301), range(301, 401))):
        records = "".join(
            f"1-1,2025-01-02 00:00:00.000,{number}\n" for number in numbers
        )
        (tmp_path / f"gr table.part-{part}.csv").write_text(f"{header}\n{records}")
    raw_df = exports.read_export(session, tmp_path, exports.RECEIPTS).rows
    postings_df = exports.build_input_table("gr_postings", [raw_df])
    assert collect_by_key(postings_df, "source_seq", "quantity") == {
        number: number for number in range(1, 401)
    }


class TestIncrementalLanding:
    @pytest.fixture(autouse=True)
    def deliver_two_files(self, spark, tmp_path):
        self.store, self.folder = (
            TableStore(spark, tmp_path / "store"),
            tmp_path / "exports",
        )
        self.folder.mkdir()
        (self.folder / "week 1+.csv").write_text("id\n1\n2\n")
        (self.folder / "week 2.csv").write_text("id\n3\n")
        assert self.land() == 2

    def land(self, code_version="1", reader=read_csv):
        def read_paths(paths):
            return reader(self.store.spark, paths, NOTES_COLUMN_MAPPING)

        return incremental.ingest_changed_files(
            self.store, "notes", str(self.folder), read_paths, code_version
        )

    def landed(self):
        return sorted(
            row.id
            for row in incremental.read_landed_rows(
                self.store.current(), "notes"
            ).collect()
        )

    def test_reingests_only_changed_file_and_replaces_its_rows(self):
        assert self.land() == 0
        (self.folder / "week 1+.csv").write_text("id\n7\n8\n")
        os.utime(self.folder / "week 1+.csv", (1000, 1000))
        assert self.land() == 1
        assert self.landed() == [3, 7, 8]

    def test_rejects_file_truncated_to_zero_bytes(self):
        (self.folder / "week 2.csv").write_text("")
        with pytest.raises(DataValidationError, match="empty"):
            self.land()

    def test_replaces_rows_of_large_file(self, skewed_spark):
        self.store = TableStore(skewed_spark, self.store.root)
        for numbers in (range(100, 150), range(1000, 1040)):
            (self.folder / "large.csv").write_text(
                "\n".join(map(str, ["id", *numbers]))
            )
            (self.folder / f"beside {numbers[0]}.csv").write_text("id\n4\n")
            assert self.land() == 2
        assert self.landed() == [1, 2, 3, 4, 4, *range(1000, 1040)]

    def test_failed_run_marks_no_files_as_ingested(self):
        def failing_reader(spark, paths, column_mapping):
            return read_csv(spark, paths, column_mapping).where(
                "assert_true(id < 3) IS NULL"
            )

        with pytest.raises(Exception, match="is not true"):
            self.land("2", failing_reader)
        assert self.land("2") == 2
        assert len(self.store.current().folders("notes")) == 1
        assert self.landed() == [1, 2, 3]

    def test_reingests_all_files_when_output_is_missing(self):
        shutil.rmtree(self.store.current().folders("notes")[0].removeprefix("file:"))
        assert self.land() == 2
        assert self.landed() == [1, 2, 3]
