"""Directed neighbour relations between cells, resolved to cell names.

Vendors name the ends of a relation differently: by cell name, by a numeric
id local to the dump file, by the target's distinguished name (DN), or by the
number inside ``name(id)``. Each extractor projects the relation rows and
resolves both ends with equi joins on computed keys; no extractor compares
strings with LIKE or joins without an equality.

Output of every extractor: (source_vendor, source_technology, source_node,
source_cell, target_technology, target_cell), distinct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranscope.functions.radio import dn_last_class, dn_last_value, dn_parent, name_id, text_after
from ranscope.plans import topology as topo
from ranscope.plans.topology import ERICSSON, FILE_KEY, GSM, HUAWEI, LTE, NOKIA, UMTS, ZTE, union_all

RELATION_COLUMNS = ["source_vendor", "source_technology", "source_node", "source_cell",
                    "target_technology", "target_cell"]


def _out(df: DataFrame, vendor: str) -> DataFrame:
    return (df.withColumn("source_vendor", F.lit(vendor))
            .where(F.col("source_cell").isNotNull() & F.col("target_cell").isNotNull())
            .select(*RELATION_COLUMNS).distinct())


def target_known(relations: DataFrame, cells: DataFrame) -> DataFrame:
    """Adds target_known: a cell of the target's technology and name exists."""
    known = (cells.select(F.col("technology").alias("target_technology"), F.col("cell").alias("target_cell"))
             .distinct().withColumn("target_known", F.lit(True)))
    return (relations.join(known, ["target_technology", "target_cell"], "left")
            .withColumn("target_known", F.coalesce("target_known", F.lit(False))))


# ---------------------------------------------------------------- first vendor

def relations_ericsson_2g(rows: DataFrame, cells: DataFrame | None = None) -> DataFrame:
    """NREL (to 2G) and UTRAN_NREL (to 3G) relations of 2G cells, unknown targets kept."""
    out = []
    for cls, tech in (("NREL", GSM), ("UTRAN_NREL", UMTS)):
        r = topo.objects(rows, ERICSSON, cls, source_cell="CELL_NAME", source_node="BSC_NAME",
                         target_cell="NREL_NAME")
        out.append(r.withColumn("source_technology", F.lit(GSM)).withColumn("target_technology", F.lit(tech)))
    rel = _out(union_all(out), ERICSSON)
    cells = topo.all_cells(rows) if cells is None else cells
    return target_known(rel, cells).select(*RELATION_COLUMNS, "target_known")


UTRAN_CELL_DN = ("SubNetwork={s2},MeContext={me},ManagedElement=1,RncFunction=1,UtranCell={cell}")


def _ericsson_3g_sources(rows: DataFrame, cls: str) -> DataFrame:
    return topo.objects(rows, ERICSSON, cls, keep=["load_id"], root="SubNetwork_id", source_node="MeContext_id",
                        source_cell="UtranCell_id", adjacent="adjacentCell")


def relations_ericsson_3g3g(rows: DataFrame, root: str | None = None) -> DataFrame:
    """UtranRelation rows whose adjacentCell is the DN of a UtranCell of the load.

    The DN is ``SubNetwork=<root>,SubNetwork=<S2>,MeContext=<M>,ManagedElement=1,
    RncFunction=1,UtranCell=<U>``; ``root`` defaults to the relation's own
    SubNetwork_id. The relation side strips its root prefix and both sides
    meet in an equi join on the remainder.
    """
    rel = _ericsson_3g_sources(rows, "UtranRelation")
    prefix = F.concat(F.lit("SubNetwork="), F.lit(root) if root is not None else F.col("root"), F.lit(","))
    rel = rel.withColumn("dn_tail", F.when(F.startswith(F.col("adjacent"), prefix),
                                           F.substr(F.col("adjacent"), F.length(prefix) + 1)))
    target = topo.objects(rows, ERICSSON, "UtranCell", keep=["load_id"], s2="SubNetwork_2_id",
                          me="MeContext_id", target_cell="UtranCell_id")
    target = target.select("load_id", "target_cell", F.concat(
        F.lit("SubNetwork="), F.col("s2"), F.lit(",MeContext="), F.col("me"),
        F.lit(",ManagedElement=1,RncFunction=1,UtranCell="), F.col("target_cell")).alias("dn_tail")).distinct()
    out = (rel.join(target, ["load_id", "dn_tail"])
           .withColumn("source_technology", F.lit(UMTS)).withColumn("target_technology", F.lit(UMTS)))
    return _out(out, ERICSSON)


EXTERNAL_MARKERS = (("ExternalGsmCell=", GSM), ("ExternalUtranCell=", UMTS))


def relations_ericsson_3g_external(rows: DataFrame) -> DataFrame:
    """GsmRelation and UtranRelation rows that point at an external 2G or 3G cell."""
    rel = union_all([_ericsson_3g_sources(rows, "GsmRelation"), _ericsson_3g_sources(rows, "UtranRelation")])
    out = []
    for marker, tech in EXTERNAL_MARKERS:
        out.append(rel.where(F.instr("adjacent", marker) > 0)
                   .withColumn("target_cell", text_after(F.col("adjacent"), marker))
                   .withColumn("target_technology", F.lit(tech)))
    return _out(union_all(out).withColumn("source_technology", F.lit(UMTS)), ERICSSON)


# ---------------------------------------------------------------- second vendor

def _huawei_cells(rows: DataFrame, cls: str, id_attr: str, tech: str, with_node: bool = True) -> DataFrame:
    """(load_id, filename, id, cell[, node]) of one Huawei cell class."""
    c = topo.objects(rows, HUAWEI, cls, cid=id_attr, cell="CELLNAME").where(F.col("cid").isNotNull())
    if with_node:
        c = c.join(topo.huawei_file_controller(rows).withColumnRenamed("controller", "node"), FILE_KEY, "left")
    return c.withColumn("technology", F.lit(tech))


def _huawei_file_pairs(rows: DataFrame, cls: str, src_attr: str, nbr_attr: str) -> DataFrame:
    return topo.objects(rows, HUAWEI, cls, src=src_attr, nbr=nbr_attr)


def _resolve_huawei(rel: DataFrame, sources: DataFrame, targets: list[DataFrame], target_tech: str) -> DataFrame:
    """Source by (file, src id); target by (file, nbr id), first listed target table wins."""
    s = sources.select(*FILE_KEY, F.col("cid").alias("src"), F.col("cell").alias("source_cell"),
                       F.col("node").alias("source_node"), F.col("technology").alias("source_technology"))
    r = rel.join(s, FILE_KEY + ["src"])
    names = []
    for i, t in enumerate(targets):
        t = t.select(*FILE_KEY, F.col("tid").alias("nbr"), F.col("tcell").alias(f"t{i}")).distinct()
        r = r.join(t, FILE_KEY + ["nbr"], "left")
        names.append(F.col(f"t{i}"))
    return (r.withColumn("target_cell", F.coalesce(*names))
            .withColumn("target_technology", F.lit(target_tech)))


def _huawei_targets(rows, cls, id_attr, name_attr):
    return topo.objects(rows, HUAWEI, cls, tid=id_attr, tcell=name_attr).where(F.col("tid").isNotNull())


def relations_huawei_2g2g(rows: DataFrame) -> DataFrame:
    """G2GNCELL to an own GCELL or, failing that, to a GEXT2GCELL of the same file."""
    gcell = _huawei_cells(rows, "GCELL", "CELLID", GSM)
    rel = _huawei_file_pairs(rows, "G2GNCELL", "SRC2GNCELLID", "NBR2GNCELLID")
    own = gcell.select(*FILE_KEY, F.col("cid").alias("tid"), F.col("cell").alias("tcell"))
    ext = _huawei_targets(rows, "GEXT2GCELL", "EXT2GCELLID", "EXT2GCELLNAME")
    return _out(_resolve_huawei(rel, gcell, [own, ext], GSM), HUAWEI)


def relations_huawei_2g_irat(rows: DataFrame) -> DataFrame:
    """G3GNCELL to GEXT3GCELL and GLTENCELL to GEXTLTECELL, both inner."""
    gcell = _huawei_cells(rows, "GCELL", "CELLID", GSM)
    umts = _resolve_huawei(_huawei_file_pairs(rows, "G3GNCELL", "SRC3GNCELLID", "NBR3GNCELLID"), gcell,
                           [_huawei_targets(rows, "GEXT3GCELL", "EXT3GCELLID", "EXT3GCELLNAME")], UMTS)
    lte = _resolve_huawei(_huawei_file_pairs(rows, "GLTENCELL", "SRCLTENCELLID", "NBRLTENCELLID"), gcell,
                          [_huawei_targets(rows, "GEXTLTECELL", "EXTLTECELLID", "EXTLTECELLNAME")], LTE)
    return _out(umts.unionByName(lte), HUAWEI)


def relations_huawei_3g3g(rows: DataFrame) -> DataFrame:
    """UINTRAFREQNCELL and UINTERFREQNCELL to an own UCELL or a UEXT3GCELL of the same file."""
    ucell = _huawei_cells(rows, "UCELL", "CELLID", UMTS)
    own = ucell.select(*FILE_KEY, F.col("cid").alias("tid"), F.col("cell").alias("tcell"))
    ext = _huawei_targets(rows, "UEXT3GCELL", "CELLID", "CELLNAME")
    out = [_resolve_huawei(_huawei_file_pairs(rows, cls, "CELLID", "NCELLID"), ucell, [own, ext], UMTS)
           for cls in ("UINTRAFREQNCELL", "UINTERFREQNCELL")]
    return _out(union_all(out), HUAWEI)


def relations_huawei_3g_irat(rows: DataFrame) -> DataFrame:
    """U2GNCELL to UEXT2GCELL by GSMCELLINDEX, ULTENCELL to ULTECELL by LTECELLINDEX."""
    ucell = _huawei_cells(rows, "UCELL", "CELLID", UMTS)
    gsm = _resolve_huawei(_huawei_file_pairs(rows, "U2GNCELL", "CELLID", "GSMCELLINDEX"), ucell,
                          [_huawei_targets(rows, "UEXT2GCELL", "GSMCELLINDEX", "GSMCELLNAME")], GSM)
    lte = _resolve_huawei(_huawei_file_pairs(rows, "ULTENCELL", "CELLID", "LTECELLINDEX"), ucell,
                          [_huawei_targets(rows, "ULTECELL", "LTECELLINDEX", "LTECELLNAME")], LTE)
    return _out(gsm.unionByName(lte), HUAWEI)


# 4G relation classes of the second vendor, the external class of their target and what identifies it there.
HUAWEI_LTE_RELATIONS = (
    ("EUTRANINTRAFREQNCELL", "EUTRANEXTERNALCELL", LTE, ("MCC", "MNC", "ENODEBID", "CELLID")),
    ("EUTRANINTERFREQNCELL", "EUTRANEXTERNALCELL", LTE, ("MCC", "MNC", "ENODEBID", "CELLID")),
    ("UTRANNCELL", "UTRANEXTERNALCELL", UMTS, ("MCC", "MNC", "RNCID", "CELLID")),
    ("GERANNCELL", "GERANEXTERNALCELL", GSM, ("MCC", "MNC", "LAC", "GERANCELLID")),
)


def relations_huawei_4g(rows: DataFrame) -> DataFrame:
    """4G relations from CELL (by LOCALCELLID) to the external cell with the same PLMN, node or area, and cell id."""
    cell = (topo.objects(rows, HUAWEI, "CELL", src="LOCALCELLID", source_cell="CELLNAME")
            .where(F.col("src").isNotNull()).withColumn("source_technology", F.lit(LTE))
            .withColumn("source_node", F.lit(None).cast("string")))
    out = []
    for rel_cls, ext_cls, tech, names in HUAWEI_LTE_RELATIONS:
        key = {k.lower(): k for k in names}
        rel = topo.objects(rows, HUAWEI, rel_cls, src="LOCALCELLID", **key)
        ext = (topo.objects(rows, HUAWEI, ext_cls, target_cell="CELLNAME", **key)
               .groupBy(*FILE_KEY, *key).agg(F.min("target_cell").alias("target_cell")))
        r = (rel.join(cell, FILE_KEY + ["src"]).join(ext, FILE_KEY + list(key), "left")
             .withColumn("target_technology", F.lit(tech)))
        out.append(r)
    return _out(union_all(out), HUAWEI)


# ---------------------------------------------------------------- third vendor

ZTE_RELATION_SOURCES = (("GsmRelation", "GsmCell", GSM), ("UtranRelation", "UtranCellFDD", UMTS),
                        ("EUtranRelation", "EUtranCellFDD", LTE))


def zte_target_technology(cls: Column) -> Column:
    """Technology of a target class named in an adjacentCell DN."""
    return (F.when(cls.contains("EUtran"), F.lit(LTE))
            .when(cls.contains("Utran"), F.lit(UMTS))
            .when(cls.isin("ExternalGsmCell", "GsmCell"), F.lit(GSM)))


def relations_zte(rows: DataFrame) -> DataFrame:
    """Relations from 2G, 3G and 4G cells; the target is the last element of adjacentCell.

    The source is the cell of the same file with the relation's userLabel:
    local cell ids repeat under every site and do not identify it.
    """
    nodes = topo.zte_controllers(rows).select("load_id", "sn2", F.col("controller").alias("source_node"))
    out = []
    for rel_cls, cell_cls, tech in ZTE_RELATION_SOURCES:
        rel = topo.objects(rows, ZTE, rel_cls, source_cell="userLabel", adjacent="adjacentCell")
        cells = topo.objects(rows, ZTE, cell_cls, sn2="SubNetwork_2_id", source_cell="userLabel").distinct()
        if tech == LTE:
            cells = cells.withColumn("source_node", F.lit(None).cast("string"))
        else:
            cells = cells.join(nodes, ["load_id", "sn2"], "left")
        out.append(rel.join(cells, FILE_KEY + ["source_cell"])
                   .withColumn("target_cell", dn_last_value(F.col("adjacent")))
                   .withColumn("target_technology", zte_target_technology(dn_last_class(F.col("adjacent"))))
                   .withColumn("source_technology", F.lit(tech)))
    return _out(union_all(out), ZTE)


# ---------------------------------------------------------------- fourth vendor

NOKIA_SOURCE_CLASS = {GSM: "BTS", UMTS: "WCEL", LTE: "LNCEL"}


def _nokia_cells(rows: DataFrame) -> DataFrame:
    return topo.nokia_cell_objects(rows).select("load_id", "technology", "dn", "cell_id", "cell", "node")


def _nokia_relations(rows: DataFrame, classes: list[tuple[str, str, str]], cells: DataFrame | None = None
                     ) -> DataFrame:
    """Relations under a Nokia cell, target found by the number in ``name(id)``.

    ``classes`` lists (relation class, source technology, target technology).
    The source is the cell whose DISTNAME is the relation's parent; the target
    the cell of the target technology with that id in the same load.
    """
    cells = _nokia_cells(rows) if cells is None else cells
    src = cells.select("load_id", F.col("technology").alias("source_technology"), F.col("dn").alias("parent"),
                       F.col("cell").alias("source_cell"), F.col("node").alias("source_node"))
    tgt = cells.select("load_id", F.col("technology").alias("target_technology"),
                       F.col("cell_id").cast("int").alias("tid"), F.col("cell").alias("target_cell"))
    out = []
    for cls, s_tech, t_tech in classes:
        rel = topo.objects(rows, NOKIA, cls, keep=["load_id"], dn="DISTNAME", name="name")
        rel = rel.select("load_id", dn_parent(F.col("dn")).alias("parent"), name_id(F.col("name")).alias("tid"),
                         F.lit(s_tech).alias("source_technology"), F.lit(t_tech).alias("target_technology"))
        out.append(rel.join(src, ["load_id", "source_technology", "parent"])
                   .join(tgt, ["load_id", "target_technology", "tid"]))
    return _out(union_all(out), NOKIA)


def relations_nokia_2g(rows: DataFrame, nokia_cells: DataFrame | None = None) -> DataFrame:
    """ADCE (2G) and ADJW (3G) relations of 2G cells."""
    return _nokia_relations(rows, [("ADCE", GSM, GSM), ("ADJW", GSM, UMTS)], nokia_cells)


def relations_nokia_3g(rows: DataFrame, nokia_cells: DataFrame | None = None) -> DataFrame:
    """ADJS (3G intra-frequency), ADJI (3G inter-frequency) and ADJG (2G) relations of 3G cells."""
    return _nokia_relations(rows, [("ADJS", UMTS, UMTS), ("ADJI", UMTS, UMTS), ("ADJG", UMTS, GSM)], nokia_cells)


def relations_nokia_4g3g(rows: DataFrame, nokia_cells: DataFrame | None = None) -> DataFrame:
    """LNADJW relations of 4G cells to 3G cells."""
    return _nokia_relations(rows, [("LNADJW", LTE, UMTS)], nokia_cells)


def all_relations(rows: DataFrame, cells: DataFrame | None = None) -> DataFrame:
    """Relations of every vendor and technology, resolved ends only.

    ``cells`` is the topology's cells of every vendor (built from ``rows``
    when not given; pass the written cells table to avoid rebuilding them).
    """
    cells = topo.all_cells(rows) if cells is None else cells
    nokia = _nokia_cells(rows)  # built once for the three fourth-vendor extractors
    parts = [relations_ericsson_2g(rows, cells).where(F.col("target_known")).select(*RELATION_COLUMNS),
             relations_ericsson_3g3g(rows), relations_ericsson_3g_external(rows),
             relations_huawei_2g2g(rows), relations_huawei_2g_irat(rows), relations_huawei_3g3g(rows),
             relations_huawei_3g_irat(rows), relations_huawei_4g(rows), relations_zte(rows),
             relations_nokia_2g(rows, nokia), relations_nokia_3g(rows, nokia), relations_nokia_4g3g(rows, nokia)]
    return union_all(parts).distinct()
