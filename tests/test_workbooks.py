"""Tests for ingesting uploaded Excel workbooks."""

import io
import re
import zipfile
from contextlib import suppress
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import product
from xml.sax.saxutils import escape, unescape

import pyarrow.parquet as pq

from tests.made_up import at, to_multiset, day
from wardhouse.marts.billing.unit_revenue import (
    REJECTED_REVENUE_ROWS,
    fact_unit_revenue,
)
from wardhouse.marts.pharmacy.drugs import lookup_drug_list_replace
from wardhouse.plans.uploads import UNREADABLE_WORKBOOKS
from wardhouse.sources import xlsx
from wardhouse.sources.schemas import ORG_UNITS

MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_XMLNS = (
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
)
STYLES_XML = f"""<styleSheet {MAIN_XMLNS}>
    <numFmts><numFmt numFmtId="164" formatCode="mmm\\-yy"/><numFmt numFmtId="165" formatCode='[Red]0 "days"'/></numFmts>
    <cellXfs><xf/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>"""
HEADER = ("A", "B", "C", "D")


class RawCellXml(str):
    """Raw XML for a cell's attributes and content, written to the sheet verbatim."""


def cell_xml(value):
    if isinstance(value, RawCellXml):
        return value
    if isinstance(value, str):
        return f't="inlineStr"><is><t>{escape(value)}</t></is>'
    if isinstance(value, date):
        return f's="1"><v>{(value - date(1899, 12, 30)).days}</v>'
    return f"><v>{value}</v>"


def build_workbook(properties_xml="", **sheets):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        sheets_xml = "".join(f'<sheet name="{name}" r:id="{name}"/>' for name in sheets)
        archive.writestr(
            "xl/workbook.xml",
            f"<workbook {MAIN_XMLNS} {RELATIONSHIPS_XMLNS}>{properties_xml}<sheets>{sheets_xml}</sheets></workbook>",
        )
        rels_xml = "".join(
            f'<Relationship Id="{name}" Target="/xl/parts/{name}.xml"/>'
            for name in sheets
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels_xml}</Relationships>"
        )
        archive.writestr("xl/styles.xml", STYLES_XML)
        archive.writestr(
            "xl/sharedStrings.xml",
            f"<sst {MAIN_XMLNS}><si><r><t>Two </t></r><r><t>runs</t></r></si></sst>",
        )
        for name, rows in sheets.items():
            rows_xml = "".join(
                f'<row r="{row_no}">'
                + "".join(
                    f'<c r="{col}{row_no}" {cell_xml(value)}</c>'
                    for col, value in zip("ABCDE", row)
                    if value is not None
                )
                + "</row>"
                for row_no, row in enumerate([HEADER, *rows], start=1)
            )
            archive.writestr(
                f"xl/parts/{name}.xml",
                f"<worksheet {MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>",
            )
    return buffer.getvalue()


def upload_workbooks(hospital, org_id, **files):
    uploads = [
        {"file_name": name, "content": content} for name, content in files.items()
    ]
    hospital.deliver(ORG_UNITS, {"org_id": org_id, "workbooks": uploads})


def test_parses_cell_types():
    row = [
        RawCellXml('t="s"><v>0</v>'),
        RawCellXml('s="2"><v>1.75</v>'),
        RawCellXml('s="3"><v>4</v>'),
        RawCellXml('t="e"><v>#N/A</v>'),
        RawCellXml('s="1"><v>1e9</v>'),
    ]
    rows = xlsx.read_sheet_rows(
        build_workbook('<workbookPr date1904="1"/>', S=[row]), "S", width=6
    )
    assert rows[1] == (
        2,
        [
            ("text", "Two runs"),
            ("date", "1904-01-02"),
            ("number", "4"),
            ("other", "#N/A"),
            ("other", "1e9"),
            None,
        ],
    )


def test_corrupted_bytes_raise_only_corrupt_workbook_errors():
    # Synthetic corruption: overwrite each byte of a valid file in turn with a few different values.
    workbook = build_workbook(S=[(1, "a")])
    for offset, value in product(range(len(workbook)), (0, 12, 14, 255)):
        with suppress(*xlsx.CORRUPT_WORKBOOK_ERRORS):
            xlsx.read_sheet_rows(
                workbook[:offset] + bytes([value]) + workbook[offset + 1 :],
                "S",
                width=2,
            )


def test_later_uploads_and_rows_overwrite_earlier_ones(hospital, warehouse):
    january, february = day("01-01"), day("02-01")
    initial_rows = [
        (january, 12, "Lab", 100),
        (february, 12, "Lab", 200),
        ("2024-02-01", "13", " A & B ", "10.005"),
    ]
    later_rows = [
        (january, 12.0, "Lab", 150),
        (january, "012", None, "1,5"),
        (
            january,
            RawCellXml("><v>1.4E1</v>"),
            7,
            RawCellXml("><v>-2.5E-2</v>"),
            "ignored",
        ),
        ("2024-13-01", 12, "Lab", 1),
        (45292, 12, "a number is no date", 1),
        (january, 12.5, "Lab", 1),
    ]
    # The corrupt uploads are synthetic: one is truncated and one has null content.
    upload_workbooks(
        hospital,
        1,
        a=build_workbook(Notes=[(january, 99)], DWH=initial_rows),
        c=build_workbook(DWH=initial_rows)[:300],
        d=None,
    )
    upload_workbooks(
        hospital,
        2,
        b=build_workbook(DWH=later_rows),
        e=build_workbook(Other=initial_rows),
    )
    assert to_multiset(hospital.run(fact_unit_revenue)) == to_multiset(
        [
            (january, 12, None, None),
            (january, 14, "7", Decimal("-0.03")),
            (february, 12, "Lab", Decimal(200)),
            (february, 13, " A & B ", Decimal("10.01")),
        ]
    )
    assert to_multiset(
        warehouse.read(UNREADABLE_WORKBOOKS), "file_name"
    ) == to_multiset([("c",), ("d",)])
    rejected = [
        ("b", 5, "invalid_period_date"),
        ("b", 6, "invalid_period_date"),
        ("b", 7, "invalid_unit_id"),
    ]
    assert to_multiset(
        warehouse.read(REJECTED_REVENUE_ROWS), "file_name", "sheet_row", "reason"
    ) == to_multiset(rejected)


def test_drug_list_uses_latest_readable_upload(hospital, tmp_path):
    upload_dir = tmp_path / "uploads"
    upload_dir.mkdir()

    def upload_and_run(file_name, content, run_time):
        (upload_dir / file_name).write_bytes(content)
        return to_multiset(
            hospital.run(
                lookup_drug_list_replace, run_time, workbook_dir=str(upload_dir)
            )
        )

    # The unreadable uploads are synthetic.
    assert upload_and_run("0.xlsx", b"not a workbook", at("03-01")) == to_multiset([])
    (upload_dir / "1.xlsx").write_bytes(build_workbook(Sheet1=[("old", "gone")]))
    expected = to_multiset(
        [
            (2, "2 b.xlsx", "A ", "x"),
            (4, "2 b.xlsx", "A ", "x"),
            (5, "2 b.xlsx", None, "y"),
        ]
    )
    drugs = [("A ", "x"), (None, None, "a note"), ("A ", "x"), (None, "y")]
    assert (
        upload_and_run("2 b.xlsx", build_workbook(Sheet1=drugs), at("03-02"))
        == expected
    )
    assert upload_and_run("3.xlsx", b"not a workbook", at("03-03")) == expected
    assert upload_and_run(
        "4.xlsx", build_workbook(Sheet1=[]), at("03-04")
    ) == to_multiset([])


def read_sample_sheets(source_dir, sheet_name):
    """Parse the sample uploads in order with regexes, yielding (file name, row number, cells by column)."""
    units = pq.read_table(
        source_dir / "org_units.parquet", columns=["workbooks"]
    ).to_pylist()
    for file_name, content in sorted(
        tuple(upload.values()) for unit in units for upload in unit["workbooks"] or ()
    ):
        if not zipfile.is_zipfile(io.BytesIO(content)):
            continue
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            parts = {name: archive.read(name).decode() for name in archive.namelist()}
        if not (
            sheet := re.search(
                rf'name="{sheet_name}" sheetId="(\d+)"', parts["xl/workbook.xml"]
            )
        ):
            continue
        shared_strings = re.findall("<si>(.*?)</si>", parts["xl/sharedStrings.xml"])
        for row_no, row in re.findall(
            r'<row r="(\d+)">(.*?)</row>', parts[f"xl/worksheets/sheet{sheet[1]}.xml"]
        )[1:]:
            cells = re.findall(r'<c r="([A-Z])\d+"(.*?)>(.*?)</c>', row)
            yield file_name, int(row_no), {
                col: parse_sample_cell(attrs, body, shared_strings)
                for col, attrs, body in cells
            }


def parse_sample_cell(attrs, body, shared_strings):
    text = unescape(re.sub("<.*?>", "", body))
    if 't="s"' in attrs:
        return parse_sample_cell("inlineStr", shared_strings[int(text)], shared_strings)
    if 's="1"' in attrs:
        return date(1899, 12, 30) + timedelta(int(text))
    return text if "inlineStr" in attrs else Decimal(text)


def test_sample_revenue_matches_reference_implementation(spark, data_dir):
    expected = {}
    for _, _, cells in read_sample_sheets(data_dir / "sf0.001", "DWH"):
        period, unit, revenue = (str(cells.get(col)) for col in "ABD")
        with suppress(ValueError):
            is_number = re.fullmatch(r"-?\d+(\.\d+)?", revenue)
            amount = (
                Decimal(revenue).quantize(Decimal("0.01"), ROUND_HALF_UP)
                if is_number
                else None
            )
            expected[date.fromisoformat(period), int(unit.removesuffix(".0"))] = (
                cells.get("C"),
                amount,
            )
    assert len(expected) > 1000
    assert to_multiset(
        fact_unit_revenue(spark, str(data_dir / "sf0.001"))
    ) == to_multiset(key + row for key, row in expected.items())


def test_sample_drug_list_matches_latest_upload(spark, data_dir):
    rows = list(read_sample_sheets(data_dir / "sf0.001", "Sheet1"))
    expected = [
        (row_no, name, cells.get("A"), cells.get("B"))
        for name, row_no, cells in rows
        if cells and name == rows[-1][0]
    ]
    assert expected and to_multiset(
        lookup_drug_list_replace(spark, str(data_dir / "sf0.001"))
    ) == to_multiset(expected)
