"""External cell definitions: a node's local copy of another node's cell.

Every vendor keeps them in its own classes with its own attribute names, so
the extractors are data: one :class:`ExternalSpec` per (vendor, class) says
where the owning node comes from, which attribute names the cell and which
attribute carries each field. One generic plan turns the specs of a target
technology into one DataFrame:

* one filtered projection per spec over the current rows (a single scan);
* the owning node is attached by an equi join to a small per-file or
  per-subnetwork table, never by a per-object lookup;
* ``matched_cell`` is a left join to the distinct cell names of every vendor;
* definitions sharing a key collapse into one row with the smallest value of
  every field (a hash aggregate with map-side partial aggregation).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranscope.functions.attrs import attr
from ranscope.functions.radio import dn_ancestor, name_id, pci
from ranscope.plans import topology as topo
from ranscope.plans.topology import ERICSSON, GSM, HUAWEI, LTE, NOKIA, UMTS, ZTE, union_all

# Output fields per target technology, after owner_node, name, mcc, mnc and the
# location and cell identities; integers unless listed as text.
GSM_FIELDS = ["bcch", "ncc", "bcc"]
UMTS_FIELDS = ["rac", "psc", "uarfcn_dl", "rnc_id"]
LTE_FIELDS = ["pci", "dl_earfcn"]
TEXT_FIELDS = ("mcc", "mnc")
FIELDS = {GSM: GSM_FIELDS, UMTS: UMTS_FIELDS, LTE: LTE_FIELDS}

# How the owning node of a definition is found.
OWNER_ATTR = "attr"            # an attribute of the row itself
OWNER_FILE = "file"            # the controller (or eNodeB) of the dump file
OWNER_SUBNETWORK = "subnet"    # the access-network subnetwork with the row's SubNetwork_2_id
OWNER_DN = "dn"                # the controller or eNodeB above the row's DISTNAME


@dataclass(frozen=True)
class ExternalSpec:
    vendor: str
    technology: str
    cls: str
    owner: str
    name: str
    fields: dict = field(default_factory=dict)
    owner_attr: str | None = None


def _spec(vendor, tech, cls, owner, name, owner_attr=None, **fields):
    return ExternalSpec(vendor, tech, cls, owner, name, fields, owner_attr)


# Attribute names per vendor class: output field -> attribute.
SPECS = [
    # ---- 2G targets
    _spec(ERICSSON, GSM, "EXTERNAL_CELL", OWNER_ATTR, "CELL_NAME", "BSC_NAME",
          mcc="MCC", mnc="MNC", lac="LAC", ci="CI", bcch="BCCHNO", ncc="NCC", bcc="BCC"),
    _spec(ERICSSON, GSM, "ExternalGsmCell", OWNER_ATTR, "ExternalGsmCell_id", "MeContext_id",
          mcc="mcc", mnc="mnc", lac="lac", ci="cellIdentity", bcch="bcchFrequency", ncc="ncc", bcc="bcc"),
    _spec(HUAWEI, GSM, "GEXT2GCELL", OWNER_FILE, "EXT2GCELLNAME",
          mcc="MCC", mnc="MNC", lac="LAC", ci="CI", bcch="BCCH", ncc="NCC", bcc="BCC"),
    _spec(HUAWEI, GSM, "UEXT2GCELL", OWNER_FILE, "GSMCELLNAME",
          mcc="MCC", mnc="MNC", lac="LAC", ci="CID", bcch="BCCHARFCN", ncc="NCC", bcc="BCC"),
    _spec(HUAWEI, GSM, "GERANEXTERNALCELL", OWNER_FILE, "CELLNAME",
          mcc="MCC", mnc="MNC", lac="LAC", ci="CELLID", bcch="BCCHARFCN", ncc="NCC", bcc="BCC"),
    _spec(ZTE, GSM, "ExternalGsmCell", OWNER_SUBNETWORK, "userLabel",
          mcc="mcc", mnc="mnc", lac="lac", ci="cellIdentity", bcch="bcchFrequency", ncc="ncc", bcc="bcc"),
    _spec(NOKIA, GSM, "ADCE", OWNER_DN, "name",
          mcc="adjacentCellIdMCC", mnc="adjacentCellIdMNC", lac="adjacentCellIdLAC", ci="adjacentCellIdCI",
          bcch="adjacentCellIdBcch", ncc="adjacentCellIdNcc", bcc="adjacentCellIdBcc"),
    _spec(NOKIA, GSM, "ADJG", OWNER_DN, "name",
          mcc="AdjgMCC", mnc="AdjgMNC", lac="AdjgLAC", ci="AdjgCI", bcch="AdjgBcch", ncc="AdjgNcc", bcc="AdjgBcc"),
    # ---- 3G targets
    _spec(ERICSSON, UMTS, "UTRAN_EXTERNAL_CELL", OWNER_ATTR, "CELL_NAME", "BSC_NAME",
          mcc="MCC", mnc="MNC", lac="LAC", ci="CI", psc="SCRCODE", uarfcn_dl="FDDARFCN"),
    _spec(ERICSSON, UMTS, "ExternalUtranCell", OWNER_ATTR, "ExternalUtranCell_id", "MeContext_id",
          mcc="mcc", mnc="mnc", lac="lac", ci="cId", rac="rac", psc="primaryScramblingCode",
          uarfcn_dl="uarfcnDl", rnc_id="rncId"),
    _spec(HUAWEI, UMTS, "GEXT3GCELL", OWNER_FILE, "EXT3GCELLNAME",
          mcc="MCC", mnc="MNC", lac="LAC", ci="CI", psc="SCRAMBLE", uarfcn_dl="DF", rnc_id="RNCID"),
    _spec(HUAWEI, UMTS, "UEXT3GCELL", OWNER_FILE, "CELLNAME",
          mcc="MCC", mnc="MNC", lac="LAC", ci="CELLID", rac="RAC", psc="PSCRAMBCODE",
          uarfcn_dl="UARFCNDOWNLINK", rnc_id="NRNCID"),
    _spec(HUAWEI, UMTS, "UTRANEXTERNALCELL", OWNER_FILE, "CELLNAME",
          mcc="MCC", mnc="MNC", lac="LAC", ci="CELLID", rac="RAC", psc="PSCRAMBCODE",
          uarfcn_dl="UTRANDLARFCN", rnc_id="RNCID"),
    _spec(ZTE, UMTS, "ExternalUtranCellFDD", OWNER_SUBNETWORK, "userLabel",
          mcc="mcc", mnc="mnc", lac="lac", ci="cId", rac="rac", psc="primaryScramblingCode", uarfcn_dl="uarfcnDl"),
    _spec(NOKIA, UMTS, "ADJW", OWNER_DN, "name",
          mcc="AdjwCMCC", mnc="AdjwCMNC", lac="AdjwCLAC", ci="AdjwCCI", psc="AdjwCScrCode",
          uarfcn_dl="uarfcn", rnc_id="AdjwCRNCid"),
    _spec(NOKIA, UMTS, "ADJS", OWNER_DN, "name",
          mcc="AdjsMCC", mnc="AdjsMNC", lac="AdjsLAC", ci="AdjsCI", psc="AdjsScrCode", rnc_id="AdjsRNCid"),
    _spec(NOKIA, UMTS, "ADJI", OWNER_DN, "name",
          mcc="AdjiMCC", mnc="AdjiMNC", lac="AdjiLAC", ci="AdjiCI", psc="AdjiScrCode",
          uarfcn_dl="AdjiUARFCN", rnc_id="AdjiRNCid"),
    _spec(NOKIA, UMTS, "LNADJW", OWNER_DN, "name",
          mcc="uMCC", mnc="uMNC", lac="uLAC", ci="uTargetCid", psc="uScrCode", uarfcn_dl="uTargetFreq",
          rnc_id="uRNCid"),
    # ---- 4G targets (lac carries the tracking area code)
    _spec(ERICSSON, LTE, "ExternalEUtranCellFDD", OWNER_ATTR, "ExternalEUtranCellFDD_id", "MeContext_id",
          mcc="mcc", mnc="mnc", lac="tac", ci="localCellId", dl_earfcn="earfcndl"),
    _spec(HUAWEI, LTE, "EUTRANEXTERNALCELL", OWNER_FILE, "CELLNAME",
          mcc="MCC", mnc="MNC", lac="TAC", ci="CELLID", pci="PHYCELLID", dl_earfcn="DLEARFCN"),
    _spec(HUAWEI, LTE, "GEXTLTECELL", OWNER_FILE, "EXTLTECELLNAME",
          mcc="MCC", mnc="MNC", lac="TAC", ci="CELLID", pci="PCID", dl_earfcn="FREQ"),
    _spec(HUAWEI, LTE, "ULTECELL", OWNER_FILE, "LTECELLNAME",
          mcc="MCC", mnc="MNC", lac="TAC", ci="CELLID", pci="CELLPHYID", dl_earfcn="EARFCN"),
    _spec(ZTE, LTE, "ExternalEUtranCellFDD", OWNER_SUBNETWORK, "userLabel",
          mcc="mcc", mnc="mnc", pci="pci", dl_earfcn="earfcnDl"),
    _spec(NOKIA, LTE, "ADJL", OWNER_DN, "name",
          mcc="adjlMCC", mnc="adjlMNC", lac="adjlLAC", ci="adjlCI", pci="adjlPhyCellId", dl_earfcn="adjlEarfcn"),
    _spec(NOKIA, LTE, "LNADJL", OWNER_DN, "name",
          mcc="adjlMCC", mnc="adjlMNC", lac="adjlLAC", ci="adjlCI", pci="adjlPhyCellId", dl_earfcn="adjlEarfcn"),
]

# Neighbours on the frequency of the cell they hang under; they carry none of their own.
INTRA_FREQUENCY = (NOKIA, "ADJS")

# Ericsson 4G definitions carry the PCI as a group and a cell id within it.
ERICSSON_LTE_PCI = ("physicalLayerSubCellId", "physicalLayerCellIdGroup")


def columns(technology: str) -> list[str]:
    """Output columns of the definitions of one target technology."""
    return ["owner_node", "name", "mcc", "mnc", "lac", "ci", "matched_cell"] + FIELDS[technology]


def _field(spec: ExternalSpec, out: str) -> Column:
    if spec.vendor == ERICSSON and spec.technology == LTE and out == "pci":
        return pci(attr(ERICSSON_LTE_PCI[0]), attr(ERICSSON_LTE_PCI[1]))
    src = spec.fields.get(out)
    if src is None:
        return F.lit(None).cast("string" if out in TEXT_FIELDS else "int")
    return attr(src) if out in TEXT_FIELDS else attr(src).try_cast("int")


def _project(rows: DataFrame, spec: ExternalSpec) -> DataFrame:
    picked = rows.where((F.col("vendor") == spec.vendor) & (F.col("cls") == spec.cls))
    owner = attr(spec.owner_attr) if spec.owner == OWNER_ATTR else F.lit(None).cast("string")
    outs = ["mcc", "mnc", "lac", "ci"] + FIELDS[spec.technology]
    return picked.select(
        "load_id", "filename",
        F.lit(spec.vendor).alias("vendor"), F.lit(spec.technology).alias("technology"),
        F.lit(spec.owner).alias("owner_kind"),
        owner.alias("owner_node"), attr(spec.name).alias("name"),
        attr("SubNetwork_2_id").alias("sn2") if spec.owner == OWNER_SUBNETWORK else F.lit(None).cast("string").alias("sn2"),
        attr("DISTNAME").alias("dn") if spec.owner == OWNER_DN else F.lit(None).cast("string").alias("dn"),
        *[_field(spec, o).alias(o) for o in outs])


def _with_parent_frequency(defs: DataFrame, rows: DataFrame) -> DataFrame:
    """Fills uarfcn_dl of intra-frequency neighbours from the WCEL above their DISTNAME."""
    parents = (topo.objects(rows, NOKIA, "WCEL", keep=["load_id"], parent_dn="DISTNAME", uarfcn="UARFCN")
               .groupBy("load_id", "parent_dn").agg(F.min(F.col("uarfcn").try_cast("int")).alias("uarfcn_dl")))
    return (defs.drop("uarfcn_dl").withColumn("parent_dn", dn_ancestor(F.col("dn"), "WCEL"))
            .join(parents, ["load_id", "parent_dn"], "left").drop("parent_dn"))


def _attach_owner(defs: DataFrame, rows: DataFrame) -> DataFrame:
    """Fills owner_node of file-, subnetwork- and DN-owned definitions."""
    files = (topo.huawei_file_controller(rows).withColumnRenamed("controller", "file_owner")
             .unionByName(topo.huawei_file_enodeb(rows).withColumnRenamed("enodeb", "file_owner"))
             .groupBy(*topo.FILE_KEY).agg(F.min("file_owner").alias("file_owner")))
    subnets = (topo.zte_controllers(rows).select("load_id", "sn2", F.col("controller").alias("sn_owner"))
               .groupBy("load_id", "sn2").agg(F.min("sn_owner").alias("sn_owner")))
    ctrl = topo.nokia_controllers(rows).select("load_id", F.col("dn").alias("ctrl_dn"),
                                               F.col("controller").alias("ctrl_owner"))
    enb = (topo.objects(rows, NOKIA, "LNBTS", keep=["load_id"], enb_dn="DISTNAME", enb_owner="name")
           .where(F.col("enb_owner").isNotNull()).distinct())
    kind = F.col("owner_kind")
    d = (defs.withColumn("ctrl_dn", F.when(kind == OWNER_DN, F.coalesce(dn_ancestor(F.col("dn"), "BSC"),
                                                                      dn_ancestor(F.col("dn"), "RNC"))))
         .withColumn("enb_dn", F.when(kind == OWNER_DN, dn_ancestor(F.col("dn"), "LNBTS"))))
    d = (d.join(files, topo.FILE_KEY, "left").join(subnets, ["load_id", "sn2"], "left")
         .join(ctrl, ["load_id", "ctrl_dn"], "left").join(enb, ["load_id", "enb_dn"], "left"))
    owner = (F.when(kind == OWNER_ATTR, F.col("owner_node"))
             .when(kind == OWNER_FILE, F.col("file_owner"))
             .when(kind == OWNER_SUBNETWORK, F.col("sn_owner"))
             .otherwise(F.coalesce("ctrl_owner", "enb_owner", "ctrl_dn", "enb_dn")))
    return d.withColumn("owner_node", owner)


def match_cells(defs: DataFrame, cells: DataFrame) -> DataFrame:
    """Adds matched_cell: the real cell of that technology with the definition's name.

    Definitions of the fourth vendor are written ``name(id)``; they also
    match a cell called ``name``.
    """
    names = cells.select("technology", F.col("cell").alias("name")).distinct()
    exact = names.withColumn("exact", F.col("name"))
    base = names.select("technology", F.col("name").alias("base_name"), F.col("name").alias("by_base"))
    out = (defs.withColumn("base_name", F.when(F.col("vendor") == NOKIA,
                                                F.regexp_replace("name", r"\([0-9]*\)\s*$", "")))
           .join(exact, ["technology", "name"], "left")
           .join(base, ["technology", "base_name"], "left"))
    return out.withColumn("matched_cell", F.coalesce("exact", "by_base"))


def external_definitions(rows: DataFrame, technology: str, vendors=None, cells: DataFrame | None = None,
                         classes=None) -> DataFrame:
    """Definitions of one target technology, one row per (vendor, owner_node, name, lac, ci).

    The fourth vendor defines a 3G neighbour once under each serving cell.
    Where those give it different frequencies, each frequency has its own
    row, so a wrong one isn't hidden behind a right one.

    ``rows`` are the current rows with ``cls``; ``cells`` the topology's
    cells of every vendor (computed from ``rows`` when not given).
    """
    specs = [s for s in SPECS if s.technology == technology and (vendors is None or s.vendor in vendors)
             and (classes is None or s.cls in classes)]
    defs = union_all([_with_parent_frequency(_project(rows, s), rows) if (s.vendor, s.cls) == INTRA_FREQUENCY
                      else _project(rows, s) for s in specs])
    defs = _attach_owner(defs, rows)
    cells = topo.all_cells(rows) if cells is None else cells
    defs = match_cells(defs, cells)
    fields = ["mcc", "mnc", "matched_cell"] + FIELDS[technology]
    key = ["vendor", "technology", "owner_node", "name", "lac", "ci"]
    if technology == UMTS:
        key.append(F.when(F.col("vendor") == NOKIA, F.col("uarfcn_dl")).alias("own_frequency"))
    return (defs.groupBy(*key).agg(*[F.min(c).alias(c) for c in fields])
            .select("vendor", "technology", *columns(technology)))


# The second vendor's 2G report covers the definitions held by its 2G controllers.
VENDOR_REPORT_CLASSES = {(HUAWEI, GSM): ("GEXT2GCELL",)}


def vendor_externals(rows: DataFrame, technology: str, vendor: str, cells: DataFrame | None = None) -> DataFrame:
    """Definitions of one vendor and target technology, in the per-technology layout."""
    classes = VENDOR_REPORT_CLASSES.get((vendor, technology))
    return external_definitions(rows, technology, [vendor], cells, classes=classes).select(*columns(technology))


def zte_externals(rows: DataFrame, cells: DataFrame | None = None) -> DataFrame:
    """ZTE definitions of every target technology, one row per (technology, owner_node, name)."""
    cells = topo.all_cells(rows) if cells is None else cells
    out = []
    for tech in (GSM, UMTS, LTE):
        d = external_definitions(rows, tech, [ZTE], cells)
        if tech == LTE:
            d = d.withColumn("lac", F.lit(None).cast("int")).withColumn("ci", F.lit(None).cast("int"))
        out.append(d.select("technology", "owner_node", "name", "mcc", "mnc", "lac", "ci", "matched_cell"))
    return (union_all(out).groupBy("technology", "owner_node", "name")
            .agg(*[F.min(c).alias(c) for c in ("mcc", "mnc", "lac", "ci", "matched_cell")])
            .select("owner_node", "name", "mcc", "mnc", "lac", "ci", "matched_cell", "technology"))


def nokia_target_id(name: Column) -> Column:
    """Cell id of a Nokia neighbour named ``name(id)``."""
    return name_id(name)
