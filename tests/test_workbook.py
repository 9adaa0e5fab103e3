"""Rows of workbooks: sparse cells, left-out rows, shared texts and memory."""

import io
import tracemalloc
import zipfile

from coursepulse.sources.workbook import sheet_records, workbook_cells

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(sheets: dict[str, str], shared: list[str] = ()) -> bytes:
    """A workbook made up for these tests, from the rows' XML of each sheet."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        names = "".join(f'<sheet name="{n}" sheetId="{i}" r:id="r{i}"/>' for i, n in enumerate(sheets))
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{LINKS}"><sheets>{names}</sheets></workbook>')
        links = "".join(f'<Relationship Id="r{i}" Target="worksheets/{i}.xml"/>' for i in range(len(sheets)))
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{links}</Relationships>')
        if shared:
            z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{"".join(f"<si>{s}</si>" for s in shared)}</sst>')
        for i, rows in enumerate(sheets.values()):
            z.writestr(f"xl/worksheets/{i}.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{rows}</sheetData></worksheet>')
    return out.getvalue()


HEADER = '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="inlineStr"><is><t>n</t></is></c></row>'


def test_sparse_cells_and_left_out_rows(spark, tmp_path):
    data = workbook({
        "one": HEADER + '<row r="2"><c r="C2"><v>5</v></c></row><row r="4"><c r="A4" t="s"><v>1</v></c><c r="B4"><v>9</v></c></row>',
        "empty": "", "titles": HEADER,
        "two": HEADER + '<row r="2"><c r="A2" t="inlineStr"><is><t>a_x000A_b</t></is></c><c r="C2"/></row>'},
        ["<t>name</t>", "<r><t>two </t></r><r><t>runs</t></r>"])
    want = [("one", 0, {"name": None, "n": "5"}), ("one", 1, {"name": None, "n": None}),
            ("one", 2, {"name": "two runs", "n": None}), ("two", 0, {"name": "a\nb", "n": None})]
    assert list(sheet_records(data)) == want
    (tmp_path / "b.xlsx").write_bytes(data)
    rows = workbook_cells(spark, str(tmp_path)).orderBy("sheet", "row_index").collect()
    assert [(r.sheet, r.row_index, r.cells) for r in rows] == want


def test_memory_does_not_grow_with_the_rows():
    def peak(n):
        rows = "".join(f'<row r="{i}"><c r="A{i}"><v>{i}</v></c><c r="C{i}"><v>1</v></c></row>' for i in range(2, n + 2))
        data = workbook({"one": HEADER + rows}, ["<t>name</t>"])
        tracemalloc.start()
        assert sum(1 for _ in sheet_records(data)) == n
        found = tracemalloc.get_traced_memory()[1] - len(data)
        tracemalloc.stop()
        return found

    assert peak(40_000) < 1.5 * peak(4_000)
