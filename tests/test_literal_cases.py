"""Small made-up inputs with the rows they must give: parsers, attribute lists, relation and value comparison."""

from __future__ import annotations

import gzip
import json

from pyspark.sql import Row
from pyspark.sql import functions as F

from ranscope.functions.attrs import first_entries
from ranscope.plans.externals import external_definitions
from ranscope.plans.relations import RELATION_COLUMNS
from ranscope.plans.trees import network_tree, network_tree_items
from ranscope.sources.archives import leaves
from ranscope.sources.staged_csv import load_staged_csv
from ranscope.sources.text_dumps import ingest_mml


def leaf(spark, text):
    return spark.createDataFrame([("inbox/a", bytearray(text.encode()))], "member_path string, content binary")


def test_csv_line_may_begin_with_an_empty_field(spark):
    values, rejects = load_staged_csv(leaf(spark, 'a,b,c\n,x,"y,1"\n1,2\n'))
    assert [(r.column, r.value) for r in values.orderBy("column").collect()] == [("a", None), ("b", "x"), ("c", "y,1")]
    assert [r.line for r in rejects.collect()] == ["1,2"]


def test_mml_value_may_hold_commas(spark):
    row = ingest_mml(leaf(spark, 'ADD GCELL:LIST=3,4,5, MCC=001, NAME="a, b";\n')).first()
    assert [(p.name, p.value) for p in row.params][1:] == [("LIST", "3,4,5"), ("MCC", "001"), ("NAME", "a, b")]


def test_archives_are_unpacked_at_any_depth():
    data = b"text"
    for _ in range(40):
        data = gzip.compress(data)
    assert list(leaves("a", data)) == [("a", b"text")]


def test_first_entry_of_each_name_counts(spark):
    df = spark.createDataFrame([([Row(name=n, value=v) for n, v in (("b", "1"), ("a", "2"), ("b", "3"))],), ([],), (None,)],
                               "params array<struct<name string, value string>>")
    got = [r[0] and {(e.name, e.value) for e in r[0]} for r in df.select(first_entries(F.col("params"))).collect()]
    assert got == [{("a", "2"), ("b", "1")}, [], None]


def test_fourth_vendor_neighbours_have_a_frequency(spark):
    rnc = "PLMN-PLMN/RNC-1"
    target = {"name": "T(7)", "AdjsCI": "7", "AdjsLAC": "1"}
    objects = [("RNC", {"DISTNAME": rnc, "name": "R"}),
               ("WCEL", {"DISTNAME": f"{rnc}/WBTS-1/WCEL-1", "UARFCN": " 10700"}),
               ("WCEL", {"DISTNAME": f"{rnc}/WBTS-1/WCEL-10", "UARFCN": "10750"}),
               ("ADJS", {"DISTNAME": f"{rnc}/WBTS-1/WCEL-1/ADJS-1", **target}),
               ("ADJS", {"DISTNAME": f"{rnc}/WBTS-1/WCEL-10/ADJS-1", **target}),
               ("ADJS", {"DISTNAME": f"{rnc}/WBTS-1/WCEL-3/ADJS-1", "name": "no parent"}),
               ("ADJI", {"DISTNAME": f"{rnc}/WBTS-1/WCEL-1/ADJI-1", "name": "I", "AdjiUARFCN": "2950"})]
    rows = spark.createDataFrame([("L", "f", "NOKIA", "raml20", cls, cls, [Row(name=n, value=v) for n, v in a.items()]) for cls, a in objects],
                                 "load_id string, filename string, vendor string, format string, mo string, cls string, "
                                 "params array<struct<name string, value string>>")
    cells = spark.createDataFrame([("UMTS", "T")], "technology string, cell string")
    got = {(r.owner_node, r.name, r.matched_cell, r.uarfcn_dl) for r in external_definitions(rows, "UMTS", cells=cells).collect()}
    assert got == {("R", "T(7)", "T", 10700), ("R", "T(7)", "T", 10750), ("R", "no parent", None, None), ("R", "I", None, 2950)}


def test_every_site_and_cell_is_in_the_network_tree(spark):
    key = "vendor string, technology string, "
    nodes = spark.createDataFrame([("V", "UMTS", "R", "RNC")], key + "node string, node_type string")
    sites = spark.createDataFrame([("V", "UMTS", "S", "R"), ("V", "UMTS", "lost", None), ("V", "LTE", "E", None)],
                                  key + "site string, node string")
    cells = spark.createDataFrame([("V", "UMTS", "a", "S", "R"), ("V", "UMTS", "b", None, "R"), ("V", "UMTS", "c", "unknown", "R"),
                                   ("V", "UMTS", "d", "lost", None), ("V", "UMTS", "e", None, "unknown"), ("V", "LTE", "f", "E", None)],
                                  key + "cell string, site string, node string")

    def names(item):
        return {item["label"]: [names(i) for i in item["branch"]]} if item["branch"] else item["label"]

    trees = {r.root: (r.root_type, r.children, names(json.loads(r.tree))) for r in network_tree(nodes, sites, cells).collect()}
    assert trees == {"R": ("RNC", 3, {"R(3)": [{"S(1)": ["a"]}, "b", "c"]}),
                     "unplaced": ("UNPLACED", 2, {"unplaced(2)": ["e", {"lost(1)": ["d"]}]}),
                     "E": ("ENODEB", 1, {"E(1)": ["f"]})}
    items = {(r.cell or r.site or r.root, r.parent, r.children) for r in network_tree_items(nodes, sites, cells).collect()}
    assert items == {("R", None, 3), ("S", "R", 1), ("a", "S", 0), ("b", "R", 0), ("c", "R", 0), ("unplaced", None, 2),
                     ("lost", "unplaced", 1), ("d", "lost", 0), ("e", "unplaced", 0), ("E", None, 1), ("f", "E", 0)}
