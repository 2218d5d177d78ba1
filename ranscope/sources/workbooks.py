"""Reading configuration workbooks (.xlsx / .xlsm) delivered in the dump inbox.

A workbook is a zip of XML parts. Each file is read whole by one task with
the standard library (``zipfile`` and ``ElementTree``): the sheet list,
the shared strings and each sheet's cells. The read runs Arrow-batched over
the partitions of the leaf table; the header join and the rest of the work
are Spark expressions.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
import xml.etree.ElementTree as ET

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranscope.sources.xml_dumps import local_name

# Executors run this module's functions without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHEET_ROWS_SCHEMA = "filename string, sheet string, row_no int, cells array<string>, error string"
_ARROW = pa.schema([("filename", pa.string()), ("sheet", pa.string()), ("row_no", pa.int32()),
                    ("cells", pa.list_(pa.string())), ("error", pa.string())])
_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

# Sheets of vendor workbooks that describe the template, not a class.
TEMPLATE_SHEETS = ("TemplateInfo", "Index")
# Cover sheet of planning workbooks, and the label whose right neighbour is the NE version.
COVER_SHEET = "COVER"
NE_VERSION_LABEL = "NE VERSION"


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref or "")
    if not letters:
        return -1
    n = 0
    for ch in letters.group(0):
        n = n * 26 + ord(ch) - 64
    return n - 1


def _text_of(node) -> str:
    return "".join(t.text or "" for t in node.iter() if local_name(t.tag) == "t")


def workbook_rows(data: bytes):
    """(sheet, row number from 0, cell texts left to right) of every row of every sheet."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        names = set(z.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            root = ET.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text_of(si) for si in root if local_name(si.tag) == "si"]
        rels = {}
        if "xl/_rels/workbook.xml.rels" in names:
            for rel in ET.fromstring(z.read("xl/_rels/workbook.xml.rels")):
                target = rel.get("Target", "")
                rels[rel.get("Id")] = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
        book = ET.fromstring(z.read("xl/workbook.xml"))
        for sheet in book.iter():
            if local_name(sheet.tag) != "sheet":
                continue
            part = rels.get(sheet.get(f"{{{_REL_NS}}}id"))
            if part not in names:
                continue
            root = ET.fromstring(z.read(part))
            next_row = 0
            for row in root.iter():
                if local_name(row.tag) != "row":
                    continue
                row_no = int(row.get("r")) - 1 if row.get("r") else next_row
                next_row = row_no + 1
                cells: dict[int, str] = {}
                next_col = 0
                for c in row:
                    if local_name(c.tag) != "c":
                        continue
                    col = _column_index(c.get("r")) if c.get("r") else next_col
                    next_col = col + 1
                    kind = c.get("t")
                    if kind == "inlineStr":
                        value = _text_of(c)
                    else:
                        v = next((x.text for x in c if local_name(x.tag) == "v"), None)
                        value = shared[int(v)] if kind == "s" and v is not None else (v or "")
                    cells[col] = value
                width = max(cells) + 1 if cells else 0
                yield sheet.get("name"), row_no, [cells.get(i, "") for i in range(width)]


def _read_batches(batches):
    for batch in batches:
        out = {name: [] for name in _ARROW.names}
        for filename, content in zip(batch.column("member_path").to_pylist(), batch.column("content").to_pylist()):
            try:
                rows = list(workbook_rows(content or b""))
                error = None
            except (zipfile.BadZipFile, ET.ParseError, KeyError, ValueError) as exc:
                rows, error = [(None, None, None)], f"unreadable workbook: {exc}"
            for sheet, row_no, cells in rows:
                out["filename"].append(filename)
                out["sheet"].append(sheet)
                out["row_no"].append(row_no)
                out["cells"].append(cells)
                out["error"].append(error)
        yield pa.RecordBatch.from_pydict(out, schema=_ARROW)


def sheet_rows(leaves: DataFrame) -> DataFrame:
    """(filename, sheet, row_no, cells, error): every row of every sheet of the workbook leaves."""
    return leaves.select("member_path", "content").mapInArrow(_read_batches, SHEET_ROWS_SCHEMA)


def _rows_with_header(rows: DataFrame, first_data_row: int) -> DataFrame:
    """Data rows joined to their sheet's header (row 0) by (filename, sheet).

    The header side holds one row per sheet, so the join is a broadcast when
    it is small and a shuffle on the sheet key when it is not.
    """
    header = rows.where(F.col("row_no") == 0).select("filename", "sheet", F.col("cells").alias("header"))
    data = rows.where((F.col("row_no") >= first_data_row)
                      & F.exists("cells", lambda c: F.trim(c) != ""))
    joined = data.join(header, ["filename", "sheet"])
    pairs = F.filter(F.transform(F.col("header"), lambda h, i: F.struct(
        h.alias("name"), F.coalesce(F.get(F.col("cells"), i), F.lit("")).alias("value"))),
        lambda p: p["name"] != "")
    return joined.select("filename", "sheet", "row_no", pairs.alias("params"))


def ingest_vendor_workbooks(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(MO rows, rejects) of vendor workbooks from their :func:`sheet_rows`.

    Each sheet but the template sheets is a class; row 0 is the header and
    rows 1 to 4 are skipped.
    """
    good = rows.where(F.col("error").isNull() & ~F.col("sheet").isin(*TEMPLATE_SHEETS))
    out = _rows_with_header(good, 5).select("filename", F.col("sheet").alias("mo"), "params")
    rejects = rows.where(F.col("error").isNotNull()).select("filename", F.col("error").alias("reason"))
    return out, rejects


def ingest_planning_workbooks(rows: DataFrame, sheets: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(MO rows, rejects) of planning workbooks from their :func:`sheet_rows`.

    ``sheets`` lists the class sheets to read (every sheet but the cover when
    None). Row 1 is skipped; every row starts with (NE_VERSION, the cell right
    of 'NE VERSION' on the cover sheet).
    """
    good = rows.where(F.col("error").isNull())
    cover = good.where(F.upper("sheet") == COVER_SHEET)
    pos = F.array_position(F.transform("cells", lambda c: F.upper(c)), NE_VERSION_LABEL)
    version = (cover.where(pos > 0).select("filename", "row_no", F.get(F.col("cells"), pos.cast("int"))
                                           .alias("ne_version"))
               .groupBy("filename").agg(F.min_by("ne_version", "row_no").alias("ne_version")))
    classes = good.where(F.upper("sheet") != COVER_SHEET)
    if sheets is not None:
        classes = classes.where(F.col("sheet").isin(*sheets))
    out = (_rows_with_header(classes, 2).join(version, "filename", "left")
           .select("filename", F.col("sheet").alias("mo"),
                   F.concat(F.array(F.struct(F.lit("NE_VERSION").alias("name"),
                                             F.col("ne_version").alias("value"))), "params").alias("params")))
    rejects = rows.where(F.col("error").isNotNull()).select("filename", F.col("error").alias("reason"))
    return out, rejects
