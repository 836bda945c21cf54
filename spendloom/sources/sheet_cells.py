"""Read cell values from the first sheet of an XLSX workbook.

This module is serialized with the tasks and runs on executors, so it imports only the standard
library.
"""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from xml.etree import ElementTree

# IDs of the built-in date and time number formats.
_DATE_FORMAT_IDS = {*range(14, 23), 45, 46, 47}


def first_sheet_rows(content: bytes) -> Iterator[dict[int, str]]:
    """Yield each non-empty row as a dict of column index to text. Dates are ISO-formatted."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook = _read_xml_part(archive, "xl/workbook.xml")
        shared_strings = [
            _extract_text(item)
            for item in _read_xml_part(archive, "xl/sharedStrings.xml")
        ]
        date_styles = _find_date_styles(_read_xml_part(archive, "xl/styles.xml"))
        properties = workbook.find("{*}workbookPr")
        uses_1904_epoch = properties is not None and properties.get("date1904") in (
            "1",
            "true",
        )
        epoch = datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)

        def parse_cell(cell: ElementTree.Element) -> str | None:
            cell_type = cell.get("t", "n")
            raw_value = cell.findtext(cell.tag[:-1] + "v")
            if cell_type == "inlineStr":
                return "".join(map(_extract_text, cell))
            if not raw_value or cell_type == "e":
                return None
            if cell_type == "s":
                return shared_strings[int(raw_value)]
            if cell_type != "n":
                return str(raw_value == "1") if cell_type == "b" else raw_value
            if cell.get("s") in date_styles:
                timestamp = epoch + timedelta(seconds=round(float(raw_value) * 86_400))
                return str(timestamp).removesuffix(" 00:00:00")
            return format(Decimal(raw_value), "f")

        with archive.open(_first_sheet_path(archive, workbook)) as sheet:
            for _, element in ElementTree.iterparse(sheet):
                if element.tag.endswith("}row"):
                    row, index = {}, -1
                    for cell in element:
                        index = (
                            _column_index(cell.get("r"))
                            if "r" in cell.attrib
                            else index + 1
                        )
                        if text := parse_cell(cell):
                            row[index] = text
                    element.clear()
                    if row:
                        yield row


def _read_xml_part(archive: zipfile.ZipFile, name: str) -> ElementTree.Element:
    return ElementTree.fromstring(
        archive.read(name) if name in archive.namelist() else "<absent/>"
    )


def _first_sheet_path(archive: zipfile.ZipFile, workbook: ElementTree.Element) -> str:
    sheet = workbook.find("{*}sheets/{*}sheet")
    relationship_id = next(
        value for name, value in sheet.items() if name.endswith("}id")
    )
    targets_by_id = {
        item.get("Id"): item.get("Target")
        for item in _read_xml_part(archive, "xl/_rels/workbook.xml.rels")
    }
    return posixpath.join("/xl", targets_by_id[relationship_id]).lstrip("/")


def _find_date_styles(styles: ElementTree.Element) -> set[str]:
    format_ids = set(_DATE_FORMAT_IDS)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        without_literals = re.sub(
            r'"[^"]*"|\[[^]]*]|\\.', "", custom_format.get("formatCode")
        )
        if re.search("(?i)[ymd]", without_literals):
            format_ids.add(int(custom_format.get("numFmtId")))
    cell_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
    return {
        str(index)
        for index, style in cell_styles
        if int(style.get("numFmtId", 0)) in format_ids
    }


def _extract_text(item: ElementTree.Element) -> str:
    """Extract plain or rich text, decoding control character escapes such as ``_x000D_``."""
    runs = [*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t")]
    text = "".join(run.text or "" for run in runs)
    return re.sub(r"_x([0-9A-Fa-f]{4})_", lambda match: chr(int(match[1], 16)), text)


def _column_index(cell_ref: str) -> int:
    index = 0
    for letter in cell_ref.rstrip("0123456789"):
        index = index * 26 + ord(letter) - ord("A") + 1
    return index - 1
