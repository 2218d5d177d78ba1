"""Dump intake: unpacking, format detection and the parsers of every dump format.

All dump texts below are made up for the tests; they only mimic the layout
of each format.
"""

from __future__ import annotations

import datetime as dt
import gzip
import io
import os
import tarfile
import zipfile

import pyarrow.parquet as pq
import pytest

from compare import data_folder
from ranscope.sources import archives, formats, inbox, staged_csv, text_dumps, workbooks, xml_dumps

T0 = dt.datetime(2026, 12, 8, 3, 0)
INBOX = "path string, content binary, received timestamp"


def _inbox(spark, files):
    return spark.createDataFrame([(p, bytearray(c), T0) for p, c in files], INBOX)


def _tar(members):
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w") as t:
        for name, data in members:
            info = tarfile.TarInfo(name)
            info.size = len(data)
            t.addfile(info, io.BytesIO(data))
    return buf.getvalue()


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members:
            z.writestr(name, data)
    return buf.getvalue()


def _leaves(spark, files):
    return formats.with_format(archives.distinct_leaves(_inbox(spark, files)))


CNAI = (b"..cnai export 2026-12-08\n.subnetwork ROOT\n.domain D1\n.set\n.class BSC\nBSC_NAME BSC-1\n"
        b"REMARK two  words \n.set\nCELL_NAME orphan\n.set\n.class INTERNAL_CELL\nCELL_NAME C1A\nFLAG\n")
MML = (b"//export\n//file x\nSET SYS:SYSOBJECTID=\"BSC-9\", SYSDESC=\"a, b  c\";\nSET BSCBASIC:BSCID=4;\n"
       b"// ADD GCELL:CELLID=99;\nADD GCELL:CELLID=1, CELLNAME=\"C 1\", MCC=001;\nADD GCELL_MOD:CELLID=1;\n")


def test_expand_archives_paths_sizes_and_repeats(spark):
    csv_gz = gzip.compress(b"A,B\n1,2\n")
    inner_zip = _zip([("dumps/one.xml", b"<raml x/>"), ("dumps/two.csv.gz", csv_gz)])
    batch = gzip.compress(_tar([("nested/batch.zip", inner_zip)]))
    files = [("inbox/batch.tar.gz", batch), ("inbox/plain.txt", b"hello"), ("inbox/plain.txt", b"hello"),
             ("inbox/empty.xml", b""), ("inbox/solo.xml.gz", gzip.compress(b"<x/>")),
             ("inbox/broken.gz", b"\x1f\x8bnot gzip")]
    got = sorted(tuple(r) for r in archives.expand_archives(_inbox(spark, files)).collect())
    assert got == sorted([
        ("inbox/batch.tar.gz", "inbox/dumps_one.xml", 9),
        ("inbox/batch.tar.gz", "inbox/dumps_two.csv", 8),
        ("inbox/plain.txt", "inbox/plain.txt", 5),
        ("inbox/empty.xml", "inbox/empty.xml", 0),
        ("inbox/solo.xml.gz", "inbox/solo.xml", 4),
        ("inbox/broken.gz", "inbox/broken.gz", 10),
    ])


def test_detect_format_order_and_line_windows(spark):
    files = [
        ("a.xml", b'<?xml version="1.0"?>\n<bulkCmConfigDataFile dateTime="x">'),
        ("late.xml", b'<?xml?>\n\n<bulkCmConfigDataFile dateTime="x">'),
        ("b.csv", b"..cnai export\n"),
        ("c.xlsm", b"PK\x03\x04 not really"),
        ("d.xml", b"\n" * 9 + b'<object technique="LTE">'),
        ("e.txt", b"\n" * 19 + b"SET BSCBASIC:BSCID=1;"),
        ("f.txt", b"\n" * 20 + b"SET BSCBASIC:BSCID=1;"),
        ("g.xml", b"<raml version=\"2.0\">"),
        ("h.csv", b"A,B\n"),
        ("i.txt", b"..CNAI upper case\n"),
    ]
    got = {r["member_path"]: r["format"] for r in formats.detect_format(_leaves(spark, files)).collect()}
    assert got == {"a.xml": "bulkcm", "late.xml": "unknown", "b.csv": "cnaiv2", "c.xlsm": "rnp",
                   "d.xml": "gexport", "e.txt": "mml", "f.txt": "unknown", "g.xml": "raml20",
                   "h.csv": "csv", "i.txt": "unknown"}
    rejected = {r["member_path"] for r in formats.rejected(_leaves(spark, files)).collect()}
    assert rejected == {"late.xml", "f.txt", "i.txt"}


def _brute_force_format(name: str, data: bytes) -> str:
    lines = data.decode("utf-8", errors="replace").split("\n")

    def within(n, needle):
        return any(needle in line for line in lines[:n])
    if within(2, "<bulkCmConfigDataFile "):
        return "bulkcm"
    if within(1, "..cnai "):
        return "cnaiv2"
    if name.endswith(".xlsm"):
        return "rnp"
    if within(10, 'object technique="'):
        return "gexport"
    if within(20, " BSCBASIC:") or within(20, " URNCBASIC:"):
        return "mml"
    if within(5, "bulkcm_xml_baseline_syn"):
        return "cfgsyn"
    if within(5, "<raml "):
        return "raml20"
    if name.endswith(".csv"):
        return "csv"
    return "unknown"


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_detect_format_matches_brute_force_on_inbox(spark, scale):
    path = os.path.join(data_folder(scale), "dump_files.parquet")
    inbox_df = spark.read.parquet(path)
    expected = {}
    for row in pq.read_table(path).to_pylist():
        for member, data in archives.leaves(row["path"], row["content"]):
            expected[(row["path"], member)] = _brute_force_format(member, data)
    got = {(r["source_path"], r["member_path"]): r["format"]
           for r in formats.detect_format(inbox.leaves_with_format(inbox_df)).collect()}
    assert got == expected


def test_bulkcm_ancestors_repeats_and_rejects(spark):
    doc = (b'<?xml version="1.0"?>\n<bulkCmConfigDataFile xmlns:xn="urn:x" dateTime="2026-12-08T03:45:00">'
           b'<configData><xn:SubNetwork id="ROOT"><xn:SubNetwork id="SN-2"><xn:MeContext id="RNC-1">'
           b'<UtranCell id="U1"><attributes><userLabel>U1 </userLabel><lac>7</lac><empty/></attributes>'
           b'</UtranCell></xn:MeContext></xn:SubNetwork></xn:SubNetwork></configData></bulkCmConfigDataFile>')
    bad = b'<?xml version="1.0"?>\n<bulkCmConfigDataFile dateTime="x"><open>'
    leaves = _leaves(spark, [("in/a.xml", doc), ("in/bad.xml", bad)])
    parsed = xml_dumps.parse_xml(inbox.of_format(leaves, "bulkcm"), "bulkcm")
    rows, rejects = xml_dumps.split_parsed(parsed, ["filename", "dump_time", "mo", "params"])
    got = {r["mo"]: [(p["name"], p["value"]) for p in r["params"]] for r in rows.collect()}
    assert got["UtranCell"] == [("SubNetwork_id", "ROOT"), ("SubNetwork_2_id", "SN-2"), ("MeContext_id", "RNC-1"),
                                ("UtranCell_id", "U1"), ("userLabel", "U1 "), ("lac", "7"), ("empty", "")]
    assert got["SubNetwork"] in ([("SubNetwork_id", "ROOT"), ("SubNetwork_id", "SN-2")], [("SubNetwork_id", "ROOT")])
    assert {r["dump_time"] for r in rows.collect()} == {dt.datetime(2026, 12, 8, 3, 45)}
    assert [r["filename"] for r in rejects.collect()] == ["in/bad.xml"]


def test_cnai_header_fields_values_and_rejects(spark):
    leaves = inbox.of_format(_leaves(spark, [("in/e.txt", CNAI)]), "cnaiv2")
    rows, rejects = text_dumps.ingest_cnai(leaves)
    got = sorted((r["mo"], [(p["name"], p["value"]) for p in r["params"]]) for r in rows.collect())
    head = [("subnetwork", "ROOT"), ("domain", "D1")]
    assert got == [("BSC", head + [("BSC_NAME", "BSC-1"), ("REMARK", "two  words ")]),
                   ("INTERNAL_CELL", head + [("CELL_NAME", "C1A"), ("FLAG", None)])]
    assert rejects.count() == 1


def test_mml_commands_quotes_comments_and_sysobjectid(spark):
    no_sys = b"SET BSCBASIC:BSCID=1;\nADD BTS:BTSID=2, BTSNAME=\"S 2\";\n"
    leaves = inbox.of_format(_leaves(spark, [("in/h.txt", MML), ("in/n.txt", no_sys)]), "mml")
    got = sorted((r["filename"], r["mo"], [(p["name"], p["value"]) for p in r["params"]])
                 for r in text_dumps.ingest_mml(leaves).collect())
    sys_id = ("SYSOBJECTID", "BSC-9")
    assert got == sorted([
        ("in/h.txt", "SYS", [sys_id, ("SYSOBJECTID", "BSC-9"), ("SYSDESC", "a, b  c")]),
        ("in/h.txt", "BSCBASIC", [sys_id, ("BSCID", "4")]),
        ("in/h.txt", "GCELL", [sys_id, ("CELLID", "1"), ("CELLNAME", "C 1"), ("MCC", "001")]),
        ("in/h.txt", "GCELL_MOD", [sys_id, ("CELLID", "1")]),
        ("in/n.txt", "BSCBASIC", [("SYSOBJECTID", None), ("BSCID", "1")]),
        ("in/n.txt", "BTS", [("SYSOBJECTID", None), ("BTSID", "2"), ("BTSNAME", "S 2")]),
    ])


def test_gexport_and_raml_objects(spark):
    gex = (b'<?xml version="1.0"?>\n<gexport><class name="CELL_BTS3900"><object technique="LTE" version="V1">'
           b'<parameter name="CELLNAME" value="L1"/><parameter name="PCI" value="7"/></object></class></gexport>')
    raml = (b'<?xml version="1.0"?>\n<raml version="2.0"><cmData><header><log dateTime="2026-12-08T03:48:00"/>'
            b'</header><managedObject class="BSC" version="R1" distName="PLMN-PLMN/BSC-1">'
            b'<p name="name"> B1 </p><list name="x"><p>skip</p></list></managedObject></cmData></raml>')
    leaves = _leaves(spark, [("in/g.xml", gex), ("in/r.xml", raml)])
    g = xml_dumps.parse_xml(inbox.of_format(leaves, "gexport"), "gexport").collect()
    assert [(r["mo"], [(p["name"], p["value"]) for p in r["params"]]) for r in g] == [
        ("CELL_BTS3900", [("technique", "LTE"), ("version", "V1"), ("CELLNAME", "L1"), ("PCI", "7")])]
    r = xml_dumps.parse_xml(inbox.of_format(leaves, "raml20"), "raml20").collect()
    assert [(x["mo"], x["dump_time"], [(p["name"], p["value"]) for p in x["params"]]) for x in r] == [
        ("BSC", dt.datetime(2026, 12, 8, 3, 48), [("DISTNAME", "PLMN-PLMN/BSC-1"), ("VERSION", "R1"),
                                                 ("name", " B1 ")])]


def _xlsx(sheets: dict[str, list[list[str]]]) -> bytes:
    """A minimal workbook with inline-string cells."""
    book = ['<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
            'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>']
    rels = ['<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">']
    parts = {}
    for i, (name, rows) in enumerate(sheets.items(), start=1):
        book.append(f'<sheet name="{name}" sheetId="{i}" r:id="rId{i}"/>')
        rels.append(f'<Relationship Id="rId{i}" Target="worksheets/sheet{i}.xml"/>')
        xml_rows = []
        for r, cells in enumerate(rows, start=1):
            cs = "".join(f'<c r="{chr(65 + c)}{r}" t="inlineStr"><is><t>{v}</t></is></c>'
                         for c, v in enumerate(cells) if v != "")
            xml_rows.append(f'<row r="{r}">{cs}</row>')
        parts[f"xl/worksheets/sheet{i}.xml"] = ('<worksheet xmlns="http://schemas.openxmlformats.org/'
                                                'spreadsheetml/2006/main"><sheetData>' + "".join(xml_rows)
                                                + "</sheetData></worksheet>")
    book.append("</sheets></workbook>")
    rels.append("</Relationships>")
    parts["xl/workbook.xml"] = "".join(book)
    parts["xl/_rels/workbook.xml.rels"] = "".join(rels)
    return _zip([(k, v.encode()) for k, v in parts.items()])


def test_vendor_and_planning_workbooks(spark):
    vendor = _xlsx({"Index": [["x"]], "GsmCell": [["userLabel", "", "lac"], ["d1"], ["d2"], ["d3"], ["d4"],
                                                  ["C1", "ignored", "7"], [], ["C2", "", ""]]})
    plan = _xlsx({"COVER": [["title"], ["NE VERSION", "V9"]], "UCELL": [["CELLNAME", "LAC"], ["desc"],
                                                                        ["U1", "5"]]})
    leaves = _leaves(spark, [("in/v.xlsx", vendor), ("in/p.xlsm", plan)])
    rows, rejects = workbooks.ingest_vendor_workbooks(workbooks.sheet_rows(inbox.vendor_workbook_leaves(leaves)))
    got = sorted((r["mo"], [(p["name"], p["value"]) for p in r["params"]]) for r in rows.collect())
    assert got == [("GsmCell", [("userLabel", "C1"), ("lac", "7")]), ("GsmCell", [("userLabel", "C2"), ("lac", "")])]
    assert rejects.count() == 0
    prow, _ = workbooks.ingest_planning_workbooks(workbooks.sheet_rows(inbox.of_format(leaves, "rnp")))
    assert [(r["mo"], [(p["name"], p["value"]) for p in r["params"]]) for r in prow.collect()] == [
        ("UCELL", [("NE_VERSION", "V9"), ("CELLNAME", "U1"), ("LAC", "5")])]


def test_staged_csv_fields_and_malformed_lines(spark):
    text = b'A,B,C\n1,"x, ""y""",\n2,"open,3\n4,5\n6,,z\n'
    leaves = inbox.of_format(_leaves(spark, [("in/t.csv", text)]), "csv")
    values, rejects = staged_csv.load_staged_csv(leaves)
    got = sorted(tuple(r) for r in values.collect())
    assert got == sorted([("in/t.csv", 2, "A", "1"), ("in/t.csv", 2, "B", 'x, "y"'), ("in/t.csv", 2, "C", None),
                          ("in/t.csv", 5, "A", "6"), ("in/t.csv", 5, "B", None), ("in/t.csv", 5, "C", "z")])
    assert sorted(r["line_no"] for r in rejects.collect()) == [3, 4]


def test_parse_leaves_stages_every_format(spark):
    leaves = _leaves(spark, [("in/e.txt", CNAI), ("in/h.txt", MML), ("in/junk.txt", b"nothing")])
    rows, rejects = inbox.split_staged(inbox.parse_leaves(leaves))
    assert {(r["vendor"], r["format"]) for r in rows.collect()} == {("ERICSSON", "cnaiv2"), ("HUAWEI", "mml")}
    assert sorted(r["reason"] for r in rejects.collect()) == ["object without .class", "unknown format"]
