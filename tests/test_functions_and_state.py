"""Scalar helpers, keyed state and audit properties on small hand-made rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ranscope.functions import radio
from ranscope.functions.attrs import attr, first_entries
from ranscope.functions.classes import normalized_mo
from ranscope.operators import snapshot, state, versions
from ranscope.plans.relations import RELATION_COLUMNS


def _one(spark, data, schema, *cols):
    return spark.createDataFrame(data, schema).select(*cols).collect()


def test_radio_helpers(spark):
    rows = _one(spark, [("001", " 02", None, "10056", "3", "7", "1 ", "94", "PLMN-PLMN/BSC-10/BCF-3/BTS-7",
                         "SubNetwork=A,MeContext=B,UtranCell=U1", "cellA(1234) ", "IN001A", "1F", "G1")],
                "mcc string, mnc string, lac string, ci string, ncc string, bcc string, loc string, grp string,"
                " dn string, cdn string, q string, c string, h string, bad string",
                radio.cgi(F.col("mcc"), F.col("mnc"), F.col("lac"), F.col("ci")).alias("cgi"),
                radio.bsic(F.col("ncc"), F.col("bcc")).alias("bsic"),
                radio.pci(F.col("loc"), F.col("grp")).alias("pci"),
                radio.dn_parent(F.col("dn")).alias("parent"),
                radio.dn_ancestor(F.col("dn"), "BSC").alias("bsc"),
                radio.dn_ancestor(F.col("dn"), "RNC").alias("rnc"),
                radio.dn_last_value(F.col("cdn")).alias("last"),
                radio.dn_last_class(F.col("cdn")).alias("last_class"),
                radio.name_id(F.col("q")).alias("nid"),
                radio.site_from_cell_name(F.col("c")).alias("site"),
                radio.hex_to_int(F.col("h")).alias("hex"),
                radio.hex_to_int(F.col("bad")).alias("not_hex"))
    r = rows[0]
    assert r["cgi"] == "001-02--10056"
    assert r["bsic"] == 37  # digits joined, not 8 * ncc + bcc
    assert r["pci"] == 1 + 3 * 94
    assert r["parent"] == "PLMN-PLMN/BSC-10/BCF-3"
    assert r["bsc"] == "PLMN-PLMN/BSC-10" and r["rnc"] is None
    assert (r["last"], r["last_class"]) == ("U1", "UtranCell")
    assert r["nid"] == 1234
    assert r["site"] == "IN001"
    assert (r["hex"], r["not_hex"]) == (31, None)


def test_attribute_lookup_cleaning_and_first_entries(spark):
    params = [("A", " x "), ("B", "####"), ("A", "second"), ("C", "  "), ("D", None)]
    df = spark.createDataFrame([(params,)], "params array<struct<name:string,value:string>>")
    r = df.select(attr("A").alias("a"), attr("B").alias("b"), attr("C").alias("c"), attr("D").alias("d"),
                  attr("Z").alias("z"), first_entries(F.col("params")).alias("first")).collect()[0]
    assert (r["a"], r["b"], r["c"], r["d"], r["z"]) == ("x", None, None, None, None)
    assert [(e["name"], e["value"]) for e in r["first"]] == [("A", " x "), ("B", "####"), ("C", "  "), ("D", None)]


def test_class_names_of_object_exports_are_normalised(spark):
    rows = _one(spark, [("CELL_BTS3900", "gexport"), ("CELL_BTS3900", "mml"), ("ENODEBFUNCTION", "gexport")],
                "mo string, format string", normalized_mo(F.col("mo"), F.col("format")).alias("n"))
    assert [r["n"] for r in rows] == ["CELL", "CELL_BTS3900", "ENODEBFUNCTION"]


def test_insert_new_is_idempotent_and_never_deletes(spark):
    key = ["vendor", "technology", "cell"]
    first = spark.createDataFrame([("HUAWEI", "GSM", "A"), ("HUAWEI", "GSM", "B"), ("ZTE", "LTE", None)],
                                  "vendor string, technology string, cell string")
    reg = state.insert_new(None, first, key, "cell_pk")
    second = spark.createDataFrame([("HUAWEI", "GSM", "B"), ("HUAWEI", "GSM", "C")],
                                   "vendor string, technology string, cell string")
    merged = state.insert_new(reg, second, key, "cell_pk")
    again = state.insert_new(merged, second, key, "cell_pk")
    got = sorted((r["cell"] or "", r["cell_pk"]) for r in again.collect())
    assert [c for c, _ in got] == ["", "A", "B", "C"]
    before = {r["cell"]: r["cell_pk"] for r in reg.collect()}
    after = {r["cell"]: r["cell_pk"] for r in again.collect()}
    assert all(after[k] == v for k, v in before.items())  # keys are stable
    assert sorted(tuple(r) for r in merged.collect()) == sorted(tuple(r) for r in again.collect())


def test_reconcile_findings_ages_keeps_and_drops(spark):
    key = ["vendor", "nename", "parameter", "nvalue"]
    prev = spark.createDataFrame(
        [("ZTE", "SN-1", "P", "1", dt.date(2026, 12, 1)), ("ZTE", "SN-1", "Q", None, dt.date(2026, 12, 3)),
         ("ZTE", "SN-2", "R", "9", dt.date(2026, 11, 1))],
        "vendor string, nename string, parameter string, nvalue string, date_added date")
    cur = spark.createDataFrame([("ZTE", "SN-1", "P", "1"), ("ZTE", "SN-1", "Q", None), ("ZTE", "SN-3", "S", "2")],
                                "vendor string, nename string, parameter string, nvalue string")
    as_of = dt.date(2026, 12, 8)
    out = {(r["nename"], r["parameter"]): (r["date_added"], r["age"], r["date_modified"])
           for r in state.reconcile_findings(cur, prev, key, as_of).collect()}
    assert out == {("SN-1", "P"): (dt.date(2026, 12, 1), 7, as_of), ("SN-1", "Q"): (dt.date(2026, 12, 3), 5, as_of),
                   ("SN-3", "S"): (as_of, 0, as_of)}


def _relations(spark, pairs):
    return spark.createDataFrame([("ZTE", "GSM", "N1", a, "GSM", b) for a, b in pairs],
                                 ", ".join(f"{c} string" for c in RELATION_COLUMNS))


def _cells_of(relations):
    ends = [relations.select(F.col(f"{e}_technology").alias("technology"), F.col(f"{e}_cell").alias("cell")) for e in ("source", "target")]
    return ends[0].union(ends[1])


def test_distinct_rows_compares_only_possible_repeats_in_full(spark):
    def row(name, value):
        return (1, "f", "GCELL", [(name, value), ("B", None)])

    given = [row("A", "1"), row("A", "1"), row("A", "2"), row("A", None), row("A", None), row("A", ""), row(None, "A")]
    rows = spark.createDataFrame(given, "load_id long, filename string, mo string, params array<struct<name: string, value: string>>")
    found = snapshot.distinct_rows(rows)
    assert sorted(map(repr, found.collect())) == sorted(map(repr, rows.dropDuplicates().collect()))
    plan = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    compared = [i for i, line in enumerate(plan) if "Aggregate" in line]
    assert compared and all(any("Join LeftSemi" in line for line in plan[i:]) for i in compared)


def test_distinct_rows_leaves_objects_in_place_whatever_size_spark_broadcasts(spark):
    rows = spark.range(20).selectExpr("id % 15 AS load_id", "array(struct('A' AS name, 'x' AS value)) AS params")
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        found = snapshot.distinct_rows(rows)
        plan = found._jdf.queryExecution().sparkPlan().toString()
        assert sorted(r.load_id for r in found.collect()) == list(range(15))
    finally:
        spark.conf.set(setting, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_partitioned_tables_are_written_where_their_rows_are(spark, tmp_path):
    rows = spark.range(0, 400, 1, 4).selectExpr("id", "spark_partition_id() AS task", "if(id % 7 = 0, null, concat('c', id % 3)) AS cls")
    setting = versions.OPEN_FILES_SETTING
    before = spark.conf.get(setting, None)
    for written in (versions.write(rows, str(tmp_path / "version"), partition_by=("cls",)),
                    state.write_partitioned(rows, spark, "test", "table", ["cls"], str(tmp_path))):
        assert sorted(map(repr, written.select("id", "task", "cls").collect())) == sorted(map(repr, rows.collect()))
        files = written.groupBy(F.input_file_name()).agg(F.count_distinct("task").alias("tasks")).collect()
        assert len(files) == 16 and {f.tasks for f in files} == {1}
    assert spark.conf.get(setting, None) == before
