"""Typed radio parameters of cells in one vendor-neutral layout per technology.

Each extractor starts from the vendor's cell class, joins the satellite
classes that carry the rest of the parameters (on the ids they share inside a
dump file or load), and projects every parameter through ``try_cast`` into
the layout of its technology. Parameters a vendor does not carry are typed
NULLs. A cell name seen in several objects yields one row: every parameter
takes its smallest value, so the result does not depend on row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranscope.functions.attrs import attr
from ranscope.functions.radio import (bsic, cgi, dn_parent, pci, qualified_name, scaled_latitude,
                                      scaled_longitude)
from ranscope.plans import topology as topo
from ranscope.plans.topology import ERICSSON, FILE_KEY, GSM, HUAWEI, LTE, NOKIA, UMTS, ZTE

INT, DOUBLE, TEXT = "int", "double", "string"

# Layouts: column -> type, after (vendor, technology, node, site, cell).
GSM_LAYOUT = {
    "ci": INT, "bcc": INT, "ncc": INT, "bsic": INT, "bcch": INT, "lac": INT, "mcc": TEXT, "mnc": TEXT, "cgi": TEXT,
    "latitude": DOUBLE, "longitude": DOUBLE, "azimuth": INT, "height": INT, "mechanical_tilt": INT,
    "electrical_tilt": INT, "hsn": INT, "hopping_type": TEXT, "tch_carriers": TEXT,
}
UMTS_LAYOUT = {
    "cell_id": INT, "ci": INT, "localcellid": INT, "lac": INT, "rac": INT, "sac": INT, "mcc": TEXT, "mnc": TEXT,
    "scrambling_code": INT, "uarfcn_dl": INT, "uarfcn_ul": INT, "azimuth": INT, "cell_range": INT, "height": INT,
    "bch_power": DOUBLE, "cpich_power": DOUBLE, "primary_sch_power": DOUBLE, "secondary_sch_power": DOUBLE,
    "maximum_transmission_power": DOUBLE, "latitude": DOUBLE, "longitude": DOUBLE, "ura": TEXT,
    "site_sector_carrier": TEXT,
}
LTE_LAYOUT = {
    "ci": INT, "dl_earfcn": INT, "ul_earfcn": INT, "mcc": TEXT, "mnc": TEXT, "tac": INT, "pci": INT, "azimuth": INT,
    "cell_range": INT, "latitude": DOUBLE, "longitude": DOUBLE, "max_tx_power": DOUBLE, "ecgi": TEXT,
    "rach_root_sequence": TEXT, "dl_bandwidth": TEXT, "ul_bandwidth": TEXT,
}
LAYOUTS = {GSM: GSM_LAYOUT, UMTS: UMTS_LAYOUT, LTE: LTE_LAYOUT}
HEAD = ["vendor", "technology", "node", "site", "cell"]

# Marker of the preferred (BCCH) TRX of a Nokia 2G cell.
NOKIA_PREFERRED_TRX = "The TRX is a preferred TRX (P)"
# Unit of the integer coordinates of the second vendor: millionths of a degree.
MICRODEGREE = 1_000_000.0


def columns(technology: str) -> list[str]:
    return HEAD + list(LAYOUTS[technology])


def _typed(value: Column, typ: str) -> Column:
    if typ == TEXT:
        return value.cast("string")
    return value.try_cast(typ)


def _finish(df: DataFrame, vendor: str, technology: str, values: dict) -> DataFrame:
    """Project ``values`` into the layout and keep one row per cell."""
    layout = LAYOUTS[technology]
    cols = [F.lit(vendor).alias("vendor"), F.lit(technology).alias("technology"),
            F.col("node").cast("string").alias("node"), F.col("site").cast("string").alias("site"),
            F.col("cell").cast("string").alias("cell")]
    for name, typ in layout.items():
        v = values.get(name)
        cols.append((_typed(v, typ) if v is not None else F.lit(None).cast(typ)).alias(name))
    flat = df.select(*cols).where(F.col("cell").isNotNull())
    return (flat.groupBy("vendor", "technology", "cell")
            .agg(*[F.min(c).alias(c) for c in ["node", "site"] + list(layout)])
            .select(*columns(technology)))


def _cells(rows: DataFrame, vendor: str, technology: str, cells: DataFrame | None = None) -> DataFrame:
    """Topology of one vendor and technology: (cell, site, node).

    ``cells`` is the topology's cells table when it is already built;
    otherwise the vendor's cells are extracted from ``rows``.
    """
    if cells is None:
        fn = {ERICSSON: topo.cells_ericsson, HUAWEI: topo.cells_huawei, ZTE: topo.cells_zte,
              NOKIA: topo.cells_nokia}[vendor]
        cells = fn(rows)
    else:
        cells = cells.where(F.col("vendor") == vendor)
    return (cells.where(F.col("technology") == technology)
            .groupBy("cell").agg(F.min("site").alias("site"), F.min("node").alias("node")))


def _sentinel_zero(value: Column) -> Column:
    """Coordinates written as '?' mean 0."""
    return F.when(F.trim(value) == "?", F.lit("0")).otherwise(value)


# ---------------------------------------------------------------- 2G

def gsm_params_ericsson(rows: DataFrame, cells: DataFrame | None = None) -> DataFrame:
    c = topo.objects(rows, ERICSSON, "INTERNAL_CELL", keep=["load_id", "params"], cell="CELL_NAME")
    c = c.join(_cells(rows, ERICSSON, GSM, cells), "cell", "left")
    v = {"ci": attr("CI"), "bcc": attr("BCC"), "ncc": attr("NCC"), "bsic": bsic(attr("NCC"), attr("BCC")),
         "bcch": attr("BCCHNO"), "lac": attr("LAC"), "mcc": attr("MCC"), "mnc": attr("MNC"),
         "cgi": cgi(attr("MCC"), attr("MNC"), attr("LAC"), attr("CI")),
         "latitude": _sentinel_zero(attr("LATITUDE")), "longitude": _sentinel_zero(attr("LONGITUDE")),
         "azimuth": attr("CELL_DIR"), "height": attr("HEIGHT"), "mechanical_tilt": attr("ANTENNA_TILT"),
         "hopping_type": attr("HOPPING")}
    return _finish(c, ERICSSON, GSM, v)


def gsm_params_huawei(rows: DataFrame, cells: DataFrame | None = None) -> DataFrame:
    gcell = topo.objects(rows, HUAWEI, "GCELL", keep=FILE_KEY + ["params"], cell_id="CELLID", cell="CELLNAME")
    trx = (topo.objects(rows, HUAWEI, "GTRX", cell_id="CELLID", freq="FREQ", main="ISMAINBCCH")
           .where(F.upper("main") == "YES")
           .groupBy(*FILE_KEY, "cell_id").agg(F.min(F.col("freq").try_cast("int")).alias("bcch")))
    lcs = (topo.objects(rows, HUAWEI, "GCELLLCS", cell_id="CELLID", lat="LATIINT", lon="LONGIINT",
                        azimuth="ANTAANGLE", height="ALTITUDE")
           .groupBy(*FILE_KEY, "cell_id").agg(*[F.min(c).alias(c) for c in ("lat", "lon", "azimuth", "height")]))
    c = (gcell.join(trx, FILE_KEY + ["cell_id"], "left").join(lcs, FILE_KEY + ["cell_id"], "left")
         .join(_cells(rows, HUAWEI, GSM, cells), "cell", "left"))
    v = {"ci": attr("CI"), "bcc": attr("BCC"), "ncc": attr("NCC"), "bsic": bsic(attr("NCC"), attr("BCC")),
         "bcch": F.col("bcch"), "lac": attr("LAC"), "mcc": attr("MCC"), "mnc": attr("MNC"),
         "cgi": cgi(attr("MCC"), attr("MNC"), attr("LAC"), attr("CI")),
         "latitude": F.col("lat").try_cast("double") / F.lit(MICRODEGREE),
         "longitude": F.col("lon").try_cast("double") / F.lit(MICRODEGREE),
         "azimuth": F.col("azimuth"), "height": F.col("height"), "hopping_type": attr("HOPMODE"),
         "hsn": attr("HSN")}
    return _finish(c, HUAWEI, GSM, v)


def gsm_params_zte(rows: DataFrame, cells: DataFrame | None = None) -> DataFrame:
    c = topo.objects(rows, ZTE, "GsmCell", keep=["load_id", "params"], cell="userLabel")
    c = c.join(_cells(rows, ZTE, GSM, cells), "cell", "left")
    v = {"ci": attr("cellIdentity"), "bcc": attr("bcc"), "ncc": attr("ncc"), "bsic": bsic(attr("ncc"), attr("bcc")),
         "bcch": attr("bcchFrequency"), "lac": attr("lac"), "mcc": attr("mcc"), "mnc": attr("mnc"),
         "cgi": cgi(attr("mcc"), attr("mnc"), attr("lac"), attr("cellIdentity")),
         "latitude": attr("latitude"), "longitude": attr("longitude"), "azimuth": attr("azimuth"),
         "hsn": attr("hsn")}
    return _finish(c, ZTE, GSM, v)


def gsm_params_nokia(rows: DataFrame, cells: DataFrame | None = None) -> DataFrame:
    bts = topo.objects(rows, NOKIA, "BTS", keep=["load_id", "params"], dn="DISTNAME", name="name", cid="cellId")
    bts = bts.withColumn("cell", qualified_name(F.col("name"), F.col("cid")))
    trx = (topo.objects(rows, NOKIA, "TRX", keep=["load_id"], trx_dn="DISTNAME", freq="initialFrequency",
                        mark="preferredBcchMark")
           .where(F.col("mark") == NOKIA_PREFERRED_TRX)
           .groupBy("load_id", dn_parent(F.col("trx_dn")).alias("dn"))
           .agg(F.min(F.col("freq").try_cast("int")).alias("bcch")))
    c = bts.join(trx, ["load_id", "dn"], "left").join(_cells(rows, NOKIA, GSM, cells), "cell", "left")
    lac, ncc, bcc = attr("locationAreaIdLAC"), attr("bsIdentityCodeNCC"), attr("bsIdentityCodeBCC")
    v = {"ci": attr("cellId"), "bcc": bcc, "ncc": ncc, "bsic": bsic(ncc, bcc), "bcch": F.col("bcch"), "lac": lac,
         "mcc": attr("locationAreaIdMCC"), "mnc": attr("locationAreaIdMNC"),
         "cgi": cgi(attr("locationAreaIdMCC"), attr("locationAreaIdMNC"), lac, attr("cellId")),
         "hopping_type": attr("hoppingMode"), "hsn": attr("hoppingSequenceNumber1")}
    return _finish(c, NOKIA, GSM, v)


# ---------------------------------------------------------------- 3G

def umts_params_ericsson(rows: DataFrame, cells: DataFrame | None = None) -> DataFrame:
    c = topo.objects(rows, ERICSSON, "UtranCell", keep=["load_id", "params"], cell="UtranCell_id",
                     s2="SubNetwork_2_id", rnc="MeContext_id")
    rnc = (topo.objects(rows, ERICSSON, "RncFunction", keep=["load_id"], s2="SubNetwork_2_id", rnc="MeContext_id",
                        mcc="mcc", mnc="mnc")
           .groupBy("load_id", "s2", "rnc").agg(F.min("mcc").alias("mcc"), F.min("mnc").alias("mnc")))
    c = c.join(rnc, ["load_id", "s2", "rnc"], "left").join(_cells(rows, ERICSSON, UMTS, cells), "cell", "left")
    v = {"cell_id": attr("cId"), "ci": attr("cId"), "lac": attr("lac"), "rac": attr("rac"), "sac": attr("sac"),
         "mcc": F.col("mcc"), "mnc": F.col("mnc"), "scrambling_code": attr("primaryScramblingCode"),
         "uarfcn_dl": attr("uarfcnDl"), "uarfcn_ul": attr("uarfcnUl"),
         "cpich_power": attr("primaryCpichPower"), "maximum_transmission_power": attr("maximumTransmissionPower"),
         "latitude": scaled_latitude(attr("latitude"), attr("latitudeSign")),
         "longitude": scaled_longitude(attr("longitude")), "ura": attr("uraRef")}
    return _finish(c, ERICSSON, UMTS, v)


def umts_params_huawei(rows: DataFrame, cells: DataFrame | None = None) -> DataFrame:
    c = topo.objects(rows, HUAWEI, "UCELL", keep=FILE_KEY + ["params"], cell_id="CELLID", cell="CELLNAME")
    pcpich = (topo.objects(rows, HUAWEI, "UPCPICH", cell_id="CELLID", cpich="PCPICHPOWER")
              .groupBy(*FILE_KEY, "cell_id").agg(F.min(F.col("cpich").try_cast("double")).alias("cpich")))
    c = c.join(pcpich, FILE_KEY + ["cell_id"], "left").join(_cells(rows, HUAWEI, UMTS, cells), "cell", "left")
    v = {"cell_id": attr("CELLID"), "ci": attr("CELLID"), "localcellid": attr("LOCELL"), "lac": attr("LAC"),
         "rac": attr("RAC"), "sac": attr("SAC"), "scrambling_code": attr("PSCRAMBCODE"),
         "uarfcn_dl": attr("UARFCNDOWNLINK"), "uarfcn_ul": attr("UARFCNUPLINK"), "cpich_power": F.col("cpich"),
         "maximum_transmission_power": attr("MAXTXPOWER"), "ura": attr("URAID")}
    return _finish(c, HUAWEI, UMTS, v)


def umts_params_zte(rows: DataFrame, cells: DataFrame | None = None) -> DataFrame:
    c = topo.objects(rows, ZTE, "UtranCellFDD", keep=["load_id", "params"], cell="userLabel")
    c = c.join(_cells(rows, ZTE, UMTS, cells), "cell", "left")
    v = {"cell_id": attr("cId"), "ci": attr("cId"), "lac": attr("lac"), "rac": attr("rac"), "sac": attr("sac"),
         "mcc": attr("mcc"), "mnc": attr("mnc"), "scrambling_code": attr("primaryScramblingCode"),
         "uarfcn_dl": attr("uarfcnDl"), "uarfcn_ul": attr("uarfcnUl"),
         "latitude": scaled_latitude(attr("latitude"), attr("latitudeSign")),
         "longitude": scaled_longitude(attr("longitude"))}
    return _finish(c, ZTE, UMTS, v)


def umts_params_nokia(rows: DataFrame, cells: DataFrame | None = None) -> DataFrame:
    c = topo.objects(rows, NOKIA, "WCEL", keep=["load_id", "params"], name="name", cid="CId")
    c = (c.withColumn("cell", qualified_name(F.col("name"), F.col("cid")))
         .join(_cells(rows, NOKIA, UMTS, cells), "cell", "left"))
    v = {"cell_id": attr("CId"), "ci": attr("CId"), "lac": attr("LAC"), "rac": attr("RAC"), "sac": attr("SAC"),
         "mcc": attr("WCELMCC"), "mnc": attr("WCELMNC"), "scrambling_code": attr("PriScrCode"),
         "uarfcn_dl": attr("UARFCN"), "cpich_power": attr("PtxPrimaryCPICH"),
         "maximum_transmission_power": attr("PtxCellMax")}
    return _finish(c, NOKIA, UMTS, v)


# ---------------------------------------------------------------- 4G

def lte_params_ericsson(rows: DataFrame, cells: DataFrame | None = None) -> DataFrame:
    c = topo.objects(rows, ERICSSON, "EUtranCellFDD", keep=["load_id", "params"], label="userLabel",
                     cid="EUtranCellFDD_id")
    c = c.withColumn("cell", F.coalesce("label", "cid")).join(_cells(rows, ERICSSON, LTE, cells), "cell", "left")
    v = {"ci": attr("cellId"), "dl_earfcn": attr("earfcndl"), "ul_earfcn": attr("earfcnul"), "tac": attr("tac"),
         "pci": pci(attr("physicalLayerSubCellId"), attr("physicalLayerCellIdGroup")),
         "latitude": scaled_latitude(attr("latitude")), "longitude": scaled_longitude(attr("longitude")),
         "dl_bandwidth": attr("dlChannelBandwidth"), "ul_bandwidth": attr("ulChannelBandwidth")}
    return _finish(c, ERICSSON, LTE, v)


def lte_params_huawei(rows: DataFrame, bands: DataFrame, cells: DataFrame | None = None) -> DataFrame:
    """CELL with the file's TAC and eNodeB id; the uplink EARFCN follows the band plan."""
    c = topo.objects(rows, HUAWEI, "CELL", keep=FILE_KEY + ["params"], cell="CELLNAME", band="FREQBAND",
                     dl="DLEARFCN")
    tac = (topo.objects(rows, HUAWEI, "CNOPERATORTA", tac="TAC", mcc="MCC", mnc="MNC")
           .groupBy(*FILE_KEY).agg(*[F.min(x).alias(x) for x in ("tac", "mcc", "mnc")]))
    enb = (topo.objects(rows, HUAWEI, "ENODEBFUNCTION", enb_id="ENODEBID")
           .groupBy(*FILE_KEY).agg(F.min("enb_id").alias("enb_id")))
    plan = F.broadcast(bands.select(F.col("band").cast("int").alias("band_no"), "dl_earfcn_low", "dl_earfcn_high",
                                    "ul_earfcn_low"))
    c = (c.withColumn("band_no", F.col("band").try_cast("int")).withColumn("dl_no", F.col("dl").try_cast("int"))
         .join(tac, FILE_KEY, "left").join(enb, FILE_KEY, "left").join(plan, "band_no", "left")
         .join(_cells(rows, HUAWEI, LTE, cells), "cell", "left"))
    in_band = (F.col("dl_no") >= F.col("dl_earfcn_low")) & (F.col("dl_no") <= F.col("dl_earfcn_high"))
    ul = F.when(in_band, F.col("ul_earfcn_low") + F.col("dl_no") - F.col("dl_earfcn_low"))
    v = {"ci": attr("CELLID"), "dl_earfcn": F.col("dl_no"), "ul_earfcn": ul, "mcc": F.col("mcc"),
         "mnc": F.col("mnc"), "tac": F.col("tac"), "pci": attr("PHYCELLID"), "cell_range": attr("CELLRADIUS"),
         "ecgi": F.concat("mcc", F.lit("-"), "mnc", F.lit("-"), "enb_id", F.lit("-"), attr("CELLID")),
         "rach_root_sequence": attr("ROOTSEQUENCEIDX"), "dl_bandwidth": attr("DLBANDWIDTH"),
         "ul_bandwidth": attr("ULBANDWIDTH")}
    return _finish(c, HUAWEI, LTE, v)


def lte_params_zte(rows: DataFrame, cells: DataFrame | None = None) -> DataFrame:
    c = topo.objects(rows, ZTE, "EUtranCellFDD", keep=["load_id", "params"], cell="userLabel")
    c = c.join(_cells(rows, ZTE, LTE, cells), "cell", "left")
    v = {"ci": attr("cellLocalId"), "dl_earfcn": attr("earfcnDl"), "ul_earfcn": attr("earfcnUl"), "tac": attr("tac"),
         "mcc": attr("mcc"), "mnc": attr("mnc"), "pci": attr("pci"), "cell_range": attr("cellRadius"),
         "latitude": attr("latitude"), "longitude": attr("longitude")}
    return _finish(c, ZTE, LTE, v)


def lte_params_nokia(rows: DataFrame, cells: DataFrame | None = None) -> DataFrame:
    c = topo.objects(rows, NOKIA, "LNCEL", keep=["load_id", "params"], name="name", cid="eutraCelId")
    c = (c.withColumn("cell", qualified_name(F.col("name"), F.col("cid")))
         .join(_cells(rows, NOKIA, LTE, cells), "cell", "left"))
    v = {"ci": attr("eutraCelId"), "dl_earfcn": attr("earfcnDL"), "ul_earfcn": attr("earfcnUL"), "tac": attr("tac"),
         "pci": attr("phyCellId"), "mcc": attr("mcc"), "mnc": attr("mnc"),
         "rach_root_sequence": attr("rootSeqIndex"), "dl_bandwidth": attr("dlChBw"), "ul_bandwidth": attr("ulChBw")}
    return _finish(c, NOKIA, LTE, v)


def cell_params(rows: DataFrame, technology: str, bands: DataFrame | None = None,
                cells: DataFrame | None = None) -> DataFrame:
    """Parameters of every vendor's cells of one technology (``cells``: the built cells table, if any)."""
    if technology == GSM:
        parts = [gsm_params_ericsson(rows, cells), gsm_params_huawei(rows, cells), gsm_params_zte(rows, cells),
                 gsm_params_nokia(rows, cells)]
    elif technology == UMTS:
        parts = [umts_params_ericsson(rows, cells), umts_params_huawei(rows, cells), umts_params_zte(rows, cells),
                 umts_params_nokia(rows, cells)]
    else:
        huawei = [lte_params_huawei(rows, bands, cells)] if bands is not None else []
        parts = [lte_params_ericsson(rows, cells), *huawei, lte_params_zte(rows, cells),
                 lte_params_nokia(rows, cells)]
    return topo.union_all(parts)
