"""Vendor-neutral topology: controllers (nodes), sites and cells.

Input is the staged rows of one snapshot with a ``cls`` column (see
:func:`ranscope.operators.snapshot.with_class`). Each extractor selects a few
attributes of a class, resolves its parent with equi joins, and returns
distinct rows. IDs of some vendors are local to a dump file, so those joins
carry ``(load_id, filename)`` in the key; joins of site or cell rows to a
one-row-per-file side are left to Spark's size-checked broadcast, or to AQE's
skew split when a hot controller's file dominates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranscope.functions.attrs import attr
from ranscope.functions.classes import NORMALISED_FORMATS
from ranscope.functions.radio import dn_parent, qualified_name, site_from_cell_name

ERICSSON, HUAWEI, ZTE, NOKIA = "ERICSSON", "HUAWEI", "ZTE", "NOKIA"
GSM, UMTS, LTE = "GSM", "UMTS", "LTE"
VENDORS = (ERICSSON, HUAWEI, ZTE, NOKIA)

NODE_COLUMNS = ["vendor", "technology", "node", "node_type"]
SITE_COLUMNS = ["vendor", "technology", "site", "node"]
CELL_COLUMNS = ["vendor", "technology", "cell", "site", "node"]

FILE_KEY = ["load_id", "filename"]


def objects(rows: DataFrame, vendor: str, cls: str, keep=FILE_KEY, **attrs: str) -> DataFrame:
    """Rows of one vendor class with the named attributes read out (cleaned).

    ``cls`` is worked out from the class as written. Formats that write it
    plainly are also filtered by the stored column, which reaches the scan.
    """
    picked = rows.where((F.col("vendor") == vendor) & (F.col("cls") == cls))
    if {"mo", "format"} <= set(rows.columns):
        picked = picked.where((F.col("mo") == cls) | F.col("format").isin(*NORMALISED_FORMATS))
    return picked.select(*keep, *[attr(src).alias(dst) for dst, src in attrs.items()])


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def _finish(df: DataFrame, vendor: str, technology: str, columns: list[str], name: str) -> DataFrame:
    out = df.withColumn("vendor", F.lit(vendor)).withColumn("technology", F.lit(technology))
    for c in columns:
        if c not in out.columns:
            out = out.withColumn(c, F.lit(None).cast("string"))
    return out.where(F.col(name).isNotNull()).select(*columns)


def _nodes(df, vendor, technology, node_type):
    return _finish(df.withColumn("node_type", F.lit(node_type)), vendor, technology,
                   NODE_COLUMNS, "node")


# ---------------------------------------------------------------- file scopes

def huawei_file_controller(rows: DataFrame) -> DataFrame:
    """(load_id, filename, controller): the SYSOBJECTID of each file's SYS object."""
    return (objects(rows, HUAWEI, "SYS", controller="SYSOBJECTID")
            .where(F.col("controller").isNotNull()).distinct())


def huawei_file_enodeb(rows: DataFrame) -> DataFrame:
    """(load_id, filename, enodeb): the eNodeB named by each LTE file."""
    return (objects(rows, HUAWEI, "ENODEBFUNCTION", enodeb="ENODEBFUNCTIONNAME")
            .where(F.col("enodeb").isNotNull()).distinct())


def zte_controllers(rows: DataFrame) -> DataFrame:
    """(load_id, sn2, controller): access-network subnetworks and their label."""
    sn = objects(rows, ZTE, "SubNetwork_2", sn2="SubNetwork_2_id", controller="userLabel",
                 net_type="userDefinedNetworkType")
    return (sn.where((F.col("net_type") == "AN") & F.col("controller").isNotNull())
            .select("load_id", "sn2", "controller").distinct())


def nokia_controllers(rows: DataFrame) -> DataFrame:
    """(load_id, dn, controller, technology) of BSC and RNC objects."""
    bsc = objects(rows, NOKIA, "BSC", dn="DISTNAME", controller="name").withColumn("technology", F.lit(GSM))
    rnc = objects(rows, NOKIA, "RNC", dn="DISTNAME", controller="name").withColumn("technology", F.lit(UMTS))
    return (bsc.unionByName(rnc).where(F.col("controller").isNotNull())
            .select("load_id", "dn", "controller", "technology").distinct())


# ---------------------------------------------------------------- nodes

def nodes_ericsson(rows: DataFrame) -> DataFrame:
    bsc = objects(rows, ERICSSON, "BSC", node="BSC_NAME")
    rnc = objects(rows, ERICSSON, "RncFunction", node="MeContext_id")
    return (_nodes(bsc, ERICSSON, GSM, "BSC").unionByName(_nodes(rnc, ERICSSON, UMTS, "RNC"))
            .distinct())


def nodes_huawei(rows: DataFrame) -> DataFrame:
    sys_rows = huawei_file_controller(rows).withColumnRenamed("controller", "node")
    out = []
    for basic, tech, typ in (("BSCBASIC", GSM, "BSC"), ("URNCBASIC", UMTS, "RNC")):
        files = objects(rows, HUAWEI, basic).distinct()
        out.append(_nodes(sys_rows.join(files, FILE_KEY, "left_semi"), HUAWEI, tech, typ))
    return out[0].unionByName(out[1]).distinct()


def nodes_zte(rows: DataFrame) -> DataFrame:
    sn = objects(rows, ZTE, "SubNetwork_2", sn2="SubNetwork_2_id", node="userLabel",
                 net_type="userDefinedNetworkType").where(F.col("net_type") == "AN")
    out = []
    for cls, tech, typ in (("BtsSiteManager", GSM, "BSC"), ("NodeBFunction", UMTS, "RNC")):
        members = objects(rows, ZTE, cls, sn2="SubNetwork_2_id").distinct()
        out.append(_nodes(sn.join(members, FILE_KEY + ["sn2"], "left_semi"), ZTE, tech, typ))
    return out[0].unionByName(out[1]).distinct()


def nodes_nokia(rows: DataFrame) -> DataFrame:
    bsc = objects(rows, NOKIA, "BSC", node="name")
    rnc = objects(rows, NOKIA, "RNC", node="name")
    return (_nodes(bsc, NOKIA, GSM, "BSC").unionByName(_nodes(rnc, NOKIA, UMTS, "RNC"))
            .distinct())


# ---------------------------------------------------------------- sites

def _ericsson_rnc(rows):
    return (objects(rows, ERICSSON, "RncFunction", keep=["load_id"], sn2="SubNetwork_2_id",
                    node="MeContext_id").where(F.col("node").isNotNull()).distinct())


def sites_ericsson(rows: DataFrame) -> DataFrame:
    gsm = objects(rows, ERICSSON, "SITE", site="SITE_NAME", node="BSC_NAME")
    nodeb = objects(rows, ERICSSON, "NodeBFunction", sn2="SubNetwork_2_id", site="MeContext_id")
    umts = nodeb.join(_ericsson_rnc(rows), ["load_id", "sn2"], "left")
    lte = objects(rows, ERICSSON, "ENodeBFunction", site="MeContext_id")
    return union_all([_finish(gsm, ERICSSON, GSM, SITE_COLUMNS, "site"),
                      _finish(umts, ERICSSON, UMTS, SITE_COLUMNS, "site"),
                      _finish(lte, ERICSSON, LTE, SITE_COLUMNS, "site")]).distinct()


def sites_huawei(rows: DataFrame) -> DataFrame:
    ctrl = huawei_file_controller(rows).withColumnRenamed("controller", "node")
    gsm = objects(rows, HUAWEI, "BTS", site="BTSNAME").join(ctrl, FILE_KEY, "left")
    umts = objects(rows, HUAWEI, "UNODEB", site="NODEBNAME").join(ctrl, FILE_KEY, "left")
    lte = objects(rows, HUAWEI, "ENODEBFUNCTION", site="ENODEBFUNCTIONNAME")
    return union_all([_finish(gsm, HUAWEI, GSM, SITE_COLUMNS, "site"),
                      _finish(umts, HUAWEI, UMTS, SITE_COLUMNS, "site"),
                      _finish(lte, HUAWEI, LTE, SITE_COLUMNS, "site")]).distinct()


def sites_zte(rows: DataFrame) -> DataFrame:
    ctrl = zte_controllers(rows).withColumnRenamed("controller", "node")
    out = []
    for cls, tech in (("BtsSiteManager", GSM), ("NodeBFunction", UMTS)):
        s = objects(rows, ZTE, cls, sn2="SubNetwork_2_id", site="userLabel")
        out.append(_finish(s.join(ctrl, ["load_id", "sn2"], "left"), ZTE, tech, SITE_COLUMNS, "site"))
    lte = objects(rows, ZTE, "ENBFunction", site="userLabel")
    out.append(_finish(lte, ZTE, LTE, SITE_COLUMNS, "site"))
    return union_all(out).distinct()


def _nokia_sites_with_dn(rows: DataFrame) -> DataFrame:
    """Nokia sites with their DN: (load_id, technology, dn, site, node)."""
    ctrl = nokia_controllers(rows).select("load_id", F.col("dn").alias("parent_dn"),
                                          F.col("controller").alias("node"))
    out = []
    for cls, tech in (("BCF", GSM), ("WBTS", UMTS)):
        s = objects(rows, NOKIA, cls, keep=["load_id"], dn="DISTNAME", site="name")
        s = s.withColumn("parent_dn", dn_parent(F.col("dn"))).join(ctrl, ["load_id", "parent_dn"], "left")
        out.append(s.withColumn("technology", F.lit(tech)).drop("parent_dn"))
    lte = objects(rows, NOKIA, "LNBTS", keep=["load_id"], dn="DISTNAME", site="name")
    out.append(lte.withColumn("technology", F.lit(LTE)).withColumn("node", F.lit(None).cast("string")))
    return union_all(out).where(F.col("site").isNotNull())


def sites_nokia(rows: DataFrame) -> DataFrame:
    s = _nokia_sites_with_dn(rows).withColumn("vendor", F.lit(NOKIA))
    return s.select(*SITE_COLUMNS).distinct()


# ---------------------------------------------------------------- cells

def ericsson_cell_objects(rows: DataFrame) -> DataFrame:
    """Ericsson cells with the ids other extractors join on."""
    gsm = (objects(rows, ERICSSON, "INTERNAL_CELL", cell="CELL_NAME", node="BSC_NAME")
           .withColumn("site", site_from_cell_name(F.col("cell"))).withColumn("technology", F.lit(GSM)))
    nodeb = (objects(rows, ERICSSON, "NodeBFunction", keep=["load_id"], iub="nodeBFunctionIubLink",
                     site="MeContext_id").where(F.col("iub").isNotNull()).distinct())
    umts = (objects(rows, ERICSSON, "UtranCell", cell="UtranCell_id", node="MeContext_id",
                    sn2="SubNetwork_2_id", iub="utranCellIubLink")
            .join(nodeb, ["load_id", "iub"], "left").drop("iub").withColumn("technology", F.lit(UMTS)))
    lte = (objects(rows, ERICSSON, "EUtranCellFDD", label="userLabel", cid="EUtranCellFDD_id",
                   site="MeContext_id")
           .select(*FILE_KEY, F.coalesce("label", "cid").alias("cell"), "site")
           .withColumn("node", F.lit(None).cast("string")).withColumn("technology", F.lit(LTE)))
    return union_all([gsm, umts, lte]).withColumn("vendor", F.lit(ERICSSON)).where(F.col("cell").isNotNull())


def cells_ericsson(rows: DataFrame) -> DataFrame:
    return ericsson_cell_objects(rows).select(*CELL_COLUMNS).distinct()


def huawei_cell_objects(rows: DataFrame) -> DataFrame:
    """Huawei cells keyed by (load_id, filename, cell_id) with site and node."""
    ctrl = huawei_file_controller(rows).withColumnRenamed("controller", "node")
    gcell = objects(rows, HUAWEI, "GCELL", cell_id="CELLID", cell="CELLNAME")
    bind = objects(rows, HUAWEI, "CELLBIND2BTS", cell_id="CELLID", bts_id="BTSID").distinct()
    bts = objects(rows, HUAWEI, "BTS", bts_id="BTSID", site="BTSNAME").distinct()
    gsm = (gcell.join(bind, FILE_KEY + ["cell_id"], "left").join(bts, FILE_KEY + ["bts_id"], "left")
           .drop("bts_id").join(ctrl, FILE_KEY, "left").withColumn("technology", F.lit(GSM)))
    umts = (objects(rows, HUAWEI, "UCELL", cell_id="CELLID", cell="CELLNAME", site="NODEBNAME")
            .join(ctrl, FILE_KEY, "left").withColumn("technology", F.lit(UMTS)))
    lte = (objects(rows, HUAWEI, "CELL", cell_id="LOCALCELLID", cell="CELLNAME")
           .join(huawei_file_enodeb(rows).withColumnRenamed("enodeb", "site"), FILE_KEY, "left")
           .withColumn("node", F.lit(None).cast("string")).withColumn("technology", F.lit(LTE)))
    return union_all([gsm, umts, lte]).withColumn("vendor", F.lit(HUAWEI)).where(F.col("cell").isNotNull())


def cells_huawei(rows: DataFrame) -> DataFrame:
    return huawei_cell_objects(rows).select(*CELL_COLUMNS).distinct()


def zte_cell_objects(rows: DataFrame) -> DataFrame:
    """ZTE cells keyed by (load_id, filename, sn2, cell_id)."""
    ctrl = zte_controllers(rows).withColumnRenamed("controller", "node")
    bsm = (objects(rows, ZTE, "BtsSiteManager", keep=["load_id"], sn2="SubNetwork_2_id", me="meContext_id",
                   bsm_id="BtsSiteManager_id", site="userLabel").distinct())
    gsm = (objects(rows, ZTE, "GsmCell", sn2="SubNetwork_2_id", me="meContext_id", bsm_id="BtsSiteManager_id",
                   cell_id="GsmCell_id", cell="userLabel")
           .join(bsm, ["load_id", "sn2", "me", "bsm_id"], "left").drop("me", "bsm_id")
           .join(ctrl, ["load_id", "sn2"], "left").withColumn("technology", F.lit(GSM)))
    nodeb = (objects(rows, ZTE, "NodeBFunction", keep=["load_id"], sn2="SubNetwork_2_id", iub="refIubLink",
                     site="userLabel").where(F.col("iub").isNotNull()).distinct())
    umts = (objects(rows, ZTE, "UtranCellFDD", sn2="SubNetwork_2_id", iub="refIubLink",
                    cell_id="UtranCellFDD_id", cell="userLabel")
            .join(nodeb, ["load_id", "sn2", "iub"], "left").drop("iub")
            .join(ctrl, ["load_id", "sn2"], "left").withColumn("technology", F.lit(UMTS)))
    enb = (objects(rows, ZTE, "ENBFunction", keep=["load_id"], me="meContext_id", site="userLabel")
           .where(F.col("me").isNotNull()).distinct())
    lte = (objects(rows, ZTE, "EUtranCellFDD", sn2="SubNetwork_2_id", me="meContext_id",
                   cell_id="EUtranCellFDD_id", cell="userLabel")
           .join(enb, ["load_id", "me"], "left").drop("me")
           .withColumn("node", F.lit(None).cast("string")).withColumn("technology", F.lit(LTE)))
    return union_all([gsm, umts, lte]).withColumn("vendor", F.lit(ZTE)).where(F.col("cell").isNotNull())


def cells_zte(rows: DataFrame) -> DataFrame:
    return zte_cell_objects(rows).select(*CELL_COLUMNS).distinct()


NOKIA_CELL_CLASSES = (("BTS", GSM, "cellId"), ("WCEL", UMTS, "CId"), ("LNCEL", LTE, "eutraCelId"))


def nokia_cell_objects(rows: DataFrame) -> DataFrame:
    """Nokia cells with their DN, numeric id and LAC: (load_id, dn, cell_id, lac, cell, site, node)."""
    sites = _nokia_sites_with_dn(rows).select(
        "load_id", "technology", F.col("dn").alias("parent_dn"), "site", "node")
    lac_attr = {"BTS": "locationAreaIdLAC", "WCEL": "LAC", "LNCEL": "tac"}
    out = []
    for cls, tech, id_attr in NOKIA_CELL_CLASSES:
        c = objects(rows, NOKIA, cls, dn="DISTNAME", name="name", cell_id=id_attr, lac=lac_attr[cls])
        c = (c.withColumn("cell", qualified_name(F.col("name"), F.col("cell_id")))
             .withColumn("parent_dn", dn_parent(F.col("dn"))).withColumn("technology", F.lit(tech)))
        out.append(c.join(sites, ["load_id", "technology", "parent_dn"], "left"))
    return union_all(out).withColumn("vendor", F.lit(NOKIA)).where(F.col("cell").isNotNull())


def cells_nokia(rows: DataFrame) -> DataFrame:
    return nokia_cell_objects(rows).select(*CELL_COLUMNS).distinct()


def all_nodes(rows: DataFrame) -> DataFrame:
    return union_all([nodes_ericsson(rows), nodes_huawei(rows), nodes_zte(rows), nodes_nokia(rows)])


def all_sites(rows: DataFrame) -> DataFrame:
    return union_all([sites_ericsson(rows), sites_huawei(rows), sites_zte(rows), sites_nokia(rows)])


def all_cells(rows: DataFrame) -> DataFrame:
    """Cells of every vendor: (vendor, technology, cell, site, node)."""
    return union_all([cells_ericsson(rows), cells_huawei(rows), cells_zte(rows), cells_nokia(rows)])


def cell_names(rows: DataFrame) -> DataFrame:
    """Distinct (technology, cell) of every vendor, for existence checks."""
    return all_cells(rows).select("technology", "cell").distinct()
