"""Element exports, workbook staging and radio codes. All exports below are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools

from test_intake import _xlsx

from ranscope.plans.exports import cell_global_identities, configuration_changes, configuration_rows, merged_configuration
from ranscope.plans.radio_codes import radio_code_conflicts
from ranscope.sources.object_exports import export_objects, parse_exports
from ranscope.sources.workbook_csv import latest_workbooks, staged_rows, write_csv
from ranscope.sources.workbooks import sheet_rows
from ranscope.streaming.configuration import run_live_configuration

FILES = "path string, content binary, received timestamp"


def nbi(day, *cells, operators=(("001", "01"),)):
    """A northbound export of one controller; cells are (id, name, area)."""
    moi = "".join(f'<moi xsi:type="UCELL" fdn="R1,UCELL={i}"><attributes><CELLID>{i}</CELLID><CELLNAME>{n}</CELLNAME><LAC>{a}</LAC>'
                  "</attributes></moi>" for i, n, a in cells)
    moi += "".join(f'<moi xsi:type="UCNOPERATOR" fdn="R1,OP={k}"><attributes><MCC>{c}</MCC><MNC>{n}</MNC></attributes></moi>'
                   for k, (c, n) in enumerate(operators))
    return (f'<x xmlns:xsi="i" xsi:schemaLocation="u A_NRM_Spec_V1.xsd">\n<fileHeader dateTime="2026-12-0{day}T02:00:00"/>'
            f'<NE neversion="V9" neid="R1"><module productversion="P1">{moi}</module></NE></x>').encode()


CFGSYN = (b'<bulkcm_xml_baseline_syn>\n<fileHeader dateTime="2026-12-01T02:00:00"/><node name="E1">'
          b'<syndata productVersion="V1" nermVersion="N1" objId="E1,F=0"><eNodeBFunction><attributes><eNodeBId>7</eNodeBId></attributes></eNodeBFunction></syndata>'
          b'<syndata productVersion="V1" nermVersion="N1" objId="E1,Cell=1"><Cell><attributes><CellName> a &amp; b </CellName><CellId>1</CellId><Gone/></attributes></Cell></syndata>'
          b"</node></bulkcm_xml_baseline_syn>")


def files(spark, *contents):
    rows = [(f"exports/{i}.xml", bytearray(c), dt.datetime(2026, 12, 9)) for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, FILES)


def test_objects_of_both_exports_and_rejects(spark):
    parsed = parse_exports(files(spark, CFGSYN, nbi(1, (5, "A", 10)), nbi(2, (5, "A", 10))[:-3], b"<other/>", b""))
    rows = {r.object_id: r for r in export_objects(parsed.union(parsed)).collect()}
    assert set(rows) == {"E1,F=0", "E1,Cell=1", "R1,UCELL=5", "R1,OP=0"}
    cell = rows["E1,Cell=1"]
    assert (cell.format, cell.node, cell.ne_version, cell.product_version, cell.mo) == ("cfgsyn", "E1", "N1", "V1", "Cell")
    assert [tuple(p) for p in cell.params] == [("CellName", " a & b "), ("CellId", "1"), ("Gone", None)]
    assert (rows["R1,UCELL=5"].mo, rows["R1,UCELL=5"].ne_version, rows["R1,UCELL=5"].product_version) == ("UCELL", "V9", "P1")
    assert rows["R1,UCELL=5"].exported_at == dt.datetime(2026, 12, 1, 2)
    assert {r.filename for r in parsed.where("error IS NOT NULL").collect()} == {"2.xml", "3.xml", "4.xml"}


def test_changes_between_consecutive_exports(spark):
    days = [nbi(1, (1, "A", 10), (2, "B", 10)), nbi(2, (1, "A", 11), (3, "C", "")), nbi(3, (1, " A ", 11), (3, "C", 12))]
    objects = export_objects(parse_exports(files(spark, *days[::-1], days[0], nbi(2, (9, "X", 1))[:-3])))
    got = {(r.exported_at.day, r.object_id[3:], r.change, r.parameter, r.old_value, r.new_value) for r in configuration_changes(objects).collect()}
    assert got == {(2, "UCELL=1", "changed", "LAC", "10", "11"), (2, "UCELL=2", "removed", None, None, None),
                   (2, "UCELL=3", "added", None, None, None), (3, "UCELL=3", "changed", "LAC", None, "12")}


def test_live_configuration_is_the_same_in_any_order_and_after_restarts(spark, tmp_path):
    contents = [nbi(1, (1, "A", 10), (2, "B", 10)), nbi(3, (1, "A", 12)), nbi(2, (1, "A", 11)), CFGSYN]
    expected = set(map(tuple, configuration_rows(merged_configuration(None, export_objects(parse_exports(files(spark, *contents))))).collect()))
    assert {r[4] for r in expected if r[3] == "LAC"} == {"12"}
    for n, order in enumerate(itertools.islice(itertools.permutations(contents), 0, None, 11)):
        source, state = tmp_path / f"in{n}", str(tmp_path / f"state{n}")
        for content in order:
            files(spark, content).coalesce(1).write.mode("append").parquet(str(source))
            table = run_live_configuration(spark, str(source), state)
        assert set(map(tuple, table.collect())) == expected
        assert table.count() == len(expected)


def test_identities_claimed_by_several_cells(spark):
    exports = files(spark, nbi(1, (1, "A", 10), (2, "B", ""), operators=(("001", "01"), ("001", "02"), ("001", "01"))),
                    nbi(1, (1, "C", 10)).replace(b"R1", b"R2"), CFGSYN)
    rows = cell_global_identities(configuration_rows(merged_configuration(None, export_objects(parse_exports(exports)))))
    assert {(r.cell, r.mnc, r.identity, r.holders) for r in rows.collect()} == {
        ("A", "01", "001-01-10-1", 2), ("A", "02", "001-02-10-1", 1), ("B", "01", None, None), ("B", "02", None, None),
        ("C", "01", "001-01-10-1", 2), ("a & b", None, None, None)}
    assert rows.count() == 6


def test_workbooks_share_one_header_per_class(spark, tmp_path):
    old, new = _xlsx({"K": [["a"], *[["x"]] * 4, ["old"]]}), _xlsx({"K": [["b", "a"], *[["x"]] * 4, ["1,5", 'q"'], ["", ""], ["2"]], "Index": [["i"]]})
    other = _xlsx({"K": [["a", "", "c"], *[["x"]] * 4, ["3", "no name", "4"]]})
    plan = _xlsx({"COVER": [["ne version", "V7"]], "K": [["a"], ["x"], ["5"]]})
    rows = [("d/1.xlsx", old, 1), ("d/1.xlsx", new, 2), ("d/2.xlsx", other, 1), ("d/3.xlsm", plan, 1), ("d/x.xml", b"<x/>", 1)]
    books = spark.createDataFrame([(p, bytearray(c), dt.datetime(2026, 12, day)) for p, c, day in rows], FILES)
    staged = staged_rows(sheet_rows(latest_workbooks(books)))
    assert sorted((r.kind, r.path, r.sheet_row, r.ne_version, r.header, r["values"]) for r in staged.collect() if r.kind == "xlsx") == [
        ("xlsx", "d/1.xlsx", 5, None, ["b", "a", "c"], ["1,5", 'q"', ""]), ("xlsx", "d/1.xlsx", 7, None, ["b", "a", "c"], ["2", "", ""]),
        ("xlsx", "d/2.xlsx", 5, None, ["b", "a", "c"], ["", "3", "4"])]
    assert [(r.sheet_row, r.ne_version, r["values"]) for r in staged.where("kind = 'xlsm'").collect()] == [(2, "V7", ["5"])]
    write_csv(staged, str(tmp_path / "csv"))
    parts = sorted((tmp_path / "csv" / "kind=xlsx" / "mo=K").glob("*.txt"))
    assert "".join(p.read_text() for p in parts) == 'filename,b,a,c\n1.xlsx,"1,5","q""",\n1.xlsx,2,,\n2.xlsx,,3,4\n'


def test_cells_of_one_neighbourhood_with_the_same_code(spark):
    links = [("S", "A"), ("S", "B"), ("S", "C"), ("A", "D")]
    relations = spark.createDataFrame([("UMTS", s, "UMTS", t) for s, t in links],
                                      "source_technology string, source_cell string, target_technology string, target_cell string")
    cells = [("S", 1, 9), ("A", 1, 7), ("B", 1, 7), ("C", 2, 7), ("D", 1, 7)]
    umts = spark.createDataFrame(cells, "cell string, uarfcn_dl int, scrambling_code int")
    none = {"GSM": "cell string, bcch int, bsic int", "LTE": "cell string, dl_earfcn int, pci int"}
    found = radio_code_conflicts(relations, {"UMTS": umts, **{t: spark.createDataFrame([], s) for t, s in none.items()}})
    assert {(r.serving_cell, tuple(r.cells), r.direct) for r in found.collect()} == {("S", ("A", "B"), False), ("A", ("A", "D"), True)}
