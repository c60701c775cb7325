"""Parse raw cell values from one .xlsx sheet. Runs on executors and needs only the standard library."""

import io
import lzma
import posixpath
import re
import zipfile
import zlib
from datetime import date, timedelta
from xml.etree import ElementTree

TEXT = "text"
NUMBER = "number"
DATE = "date"
OTHER = "other"

# A cell's kind and its value as a string; dates are formatted as yyyy-MM-dd.
Cell = tuple[str, str]

# Exceptions that parsing a corrupt file can raise.
_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
)
CORRUPT_WORKBOOK_ERRORS = (
    *_ARCHIVE_ERRORS,
    ElementTree.ParseError,
    LookupError,
    ValueError,
)

# Ids of the built-in number formats that display a date.
_DATE_FORMAT_IDS = {"14", "15", "16", "17", "22"}
_CELL_KINDS = {"n": NUMBER, "str": TEXT, "d": DATE}


def read_sheet_rows(
    content: bytes, sheet_name: str, width: int
) -> list[tuple[int, list[Cell | None]]] | None:
    """Return the row number and first `width` cells of each row, or None if the sheet does not exist."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
        sheet_path = _find_sheet_path(archive, workbook, sheet_name)
        if sheet_path is None:
            return None
        cell_reader = _CellReader(archive, workbook)
        rows, row_no = [], 0
        for _, element in ElementTree.iterparse(archive.open(sheet_path)):
            if element.tag.endswith("}row"):
                row_no = int(element.get("r", row_no + 1))
                rows.append((row_no, cell_reader.row(element, width)))
                element.clear()
        return rows


def _find_sheet_path(
    archive: zipfile.ZipFile, workbook: ElementTree.Element, sheet_name: str
) -> str | None:
    relationships = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    targets = {rel.attrib["Id"]: rel.attrib["Target"] for rel in relationships}
    for sheet in workbook.iterfind("{*}sheets/{*}sheet"):
        attributes = {name.rpartition("}")[2]: value for name, value in sheet.items()}
        if attributes["name"] == sheet_name:
            return posixpath.normpath(
                posixpath.join("xl", targets[attributes["id"]])
            ).lstrip("/")
    return None


def _read_optional_part(archive: zipfile.ZipFile, path: str) -> ElementTree.Element:
    return ElementTree.fromstring(
        archive.read(path) if path in archive.namelist() else "<absent/>"
    )


def _extract_rich_text(element: ElementTree.Element) -> str:
    return "".join(
        node.text or ""
        for path in ("{*}t", "{*}r/{*}t")
        for node in element.iterfind(path)
    )


class _CellReader:
    """Resolves cells against the workbook's shared strings, date styles and date system."""

    def __init__(self, archive: zipfile.ZipFile, workbook: ElementTree.Element) -> None:
        self._strings = [
            _extract_rich_text(item)
            for item in _read_optional_part(archive, "xl/sharedStrings.xml")
        ]
        styles = _read_optional_part(archive, "xl/styles.xml")
        date_formats = _DATE_FORMAT_IDS | {
            number_format.get("numFmtId")
            for number_format in styles.iterfind("{*}numFmts/{*}numFmt")
            if re.search(
                "[dy]",
                re.sub(
                    r'"[^"]*"|\[[^]]*]|\\.', "", number_format.get("formatCode", "")
                ),
                re.I,
            )
        }
        cell_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
        self._date_styles = {
            str(i) for i, style in cell_styles if style.get("numFmtId") in date_formats
        }
        uses_1904 = any(
            option.get("date1904") in ("1", "true")
            for option in workbook.iterfind("{*}workbookPr")
        )
        self._day_zero = date(1904, 1, 1) if uses_1904 else date(1899, 12, 30)

    def row(self, row: ElementTree.Element, width: int) -> list[Cell | None]:
        cells: list[Cell | None] = [None] * width
        column = 0
        for cell in row.iterfind("{*}c"):
            letters = reversed(cell.get("r", "").rstrip("0123456789"))
            column = (
                sum(
                    (ord(letter) - ord("A") + 1) * 26**i
                    for i, letter in enumerate(letters)
                )
                or column + 1
            )
            if column <= width:
                cells[column - 1] = self._cell(cell)
        return cells

    def _cell(self, cell: ElementTree.Element) -> Cell | None:
        inline_string = cell.find("{*}is")
        value = cell.findtext("{*}v")
        cell_type = cell.get("t", "n")
        if inline_string is not None:
            return TEXT, _extract_rich_text(inline_string)
        if not value:
            return None
        if cell_type == "s":
            return TEXT, self._strings[int(value)]
        if cell_type == "n" and cell.get("s", "0") in self._date_styles:
            if not 0 <= float(value) <= (date.max - self._day_zero).days:
                return OTHER, value
            return (
                DATE,
                (self._day_zero + timedelta(days=int(float(value)))).isoformat(),
            )
        return _CELL_KINDS.get(cell_type, OTHER), (
            value.partition("T")[0] if cell_type == "d" else value
        )
