"""From the dump inbox to staged managed-object rows.

``parse_leaves`` takes the unpacked inbox, decides each leaf's format, runs the
parser of every format and returns one table of MO rows in the staging
layout ``(vendor, format, filename, dump_time, mo, params)`` together with
the rejected files and objects. Every parser is a narrow transformation of
the leaf table, so the whole intake is one scan of the inbox plus the shuffle
that drops repeated deliveries.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranscope.functions.attrs import has_attr, raw_attr
from ranscope.sources import archives, formats, staged_csv, text_dumps, workbooks, xml_dumps

MO_COLUMNS = ["vendor", "format", "filename", "dump_time", "mo", "params"]
REJECT_COLUMNS = ["filename", "reason"]

# Vendor of each dump format but bulk configuration, which two vendors write.
FORMAT_VENDOR = {"cnaiv2": "ERICSSON", "mml": "HUAWEI", "gexport": "HUAWEI", "rnp": "HUAWEI", "raml20": "NOKIA",
                 "xlsx": "ZTE"}
# How each of them spells the element that groups a network element's objects.
BULKCM_CONTEXT = {"ERICSSON": "MeContext id=", "ZTE": "meContext id="}
PARSED_FORMATS = (*FORMAT_VENDOR, "bulkcm")

GROUPING = "element without attributes, groups others"


def bulkcm_vendor(content: Column) -> Column:
    """Vendor of a bulk configuration file, from its element names; NULL when it has neither vendor's."""
    vendor = F.lit(None).cast("string")
    for name, element in BULKCM_CONTEXT.items():
        vendor = F.when(F.contains(content.cast("string"), F.lit(element)), F.lit(name)).otherwise(vendor)
    return vendor


def innermost_subnetwork(params: Column) -> Column:
    """``params`` with SubNetwork_2_id, the innermost subnetwork, also for objects under a single one."""
    alone = has_attr("SubNetwork_id") & ~has_attr("SubNetwork_2_id")
    entry = F.struct(F.lit("SubNetwork_2_id").alias("name"), raw_attr("SubNetwork_id").alias("value"))
    return F.when(alone, F.concat(F.array(entry), params)).otherwise(params)


def leaves_with_format(files: DataFrame) -> DataFrame:
    """Distinct leaves of the inbox with their detected format."""
    return formats.with_format(archives.distinct_leaves(files))


def of_format(leaves: DataFrame, fmt: str) -> DataFrame:
    return leaves.where(F.col("format") == fmt)


def is_vendor_workbook() -> Column:
    """Whether a leaf is a workbook (.xlsx / .xlsm) other than a planning workbook."""
    name = F.lower(F.col("member_path"))
    return (name.endswith(".xlsx") | name.endswith(".xlsm")) & (F.col("format") != "rnp")


def vendor_workbook_leaves(leaves: DataFrame) -> DataFrame:
    return leaves.where(is_vendor_workbook())


def _parsed(df: DataFrame, fmt: str, error: Column | None = None, vendor: str | None = None) -> DataFrame:
    """Staging layout plus ``error`` of one parser's rows."""
    time = F.col("dump_time") if "dump_time" in df.columns else F.lit(None).cast("timestamp").alias("dump_time")
    return df.select(F.lit(vendor or FORMAT_VENDOR[fmt]).alias("vendor"), F.lit(fmt).alias("format"), "filename", time, "mo",
                     F.col("params").cast(text_dumps.PARAMS_TYPE).alias("params"),
                     (F.lit(None) if error is None else error).cast("string").alias("error"))


def _rejected(df: DataFrame, filename: str, reason: Column) -> DataFrame:
    return df.select(*[F.lit(None).cast("string").alias(c) for c in ("vendor", "format")], F.col(filename).alias("filename"),
                     F.lit(None).cast("timestamp").alias("dump_time"), F.lit(None).cast("string").alias("mo"),
                     F.lit(None).cast(text_dumps.PARAMS_TYPE).alias("params"), reason.alias("error"))


def parse_leaves(leaves: DataFrame) -> DataFrame:
    """Every parsed object and every reject of the leaves, in one table.

    Columns: the staging layout plus ``error`` (NULL for objects, the reason
    for rejected files and objects). A leaf that no parser reads is a reject.
    """
    bulk = of_format(leaves, "bulkcm").withColumn("_vendor", bulkcm_vendor(F.col("content")))
    parts = [_rejected(bulk.where(F.col("_vendor").isNull()), "member_path", F.lit("bulk configuration of unknown vendor"))]
    for vendor in BULKCM_CONTEXT:
        parsed = xml_dumps.parse_xml(bulk.where(F.col("_vendor") == vendor), "bulkcm")
        # Ids come first and the object's own id last of them: nothing after it, no attributes.
        bare = F.element_at("params", -1)["name"] == F.concat("mo", F.lit("_id"))
        parts.append(_parsed(parsed.withColumn("params", innermost_subnetwork(F.col("params"))), "bulkcm",
                             F.coalesce("error", F.when(bare, F.lit(GROUPING))), vendor))
    for fmt in ("gexport", "raml20"):
        parts.append(_parsed(xml_dumps.parse_xml(of_format(leaves, fmt), fmt), fmt, F.col("error")))
    parts.append(_parsed(text_dumps.cnai_objects(of_format(leaves, "cnaiv2")), "cnaiv2",
                         F.when(F.col("mo").isNull(), F.lit("object without .class"))))
    parts.append(_parsed(text_dumps.ingest_mml(of_format(leaves, "mml")), "mml"))
    for fmt, books, read in (("xlsx", vendor_workbook_leaves(leaves), workbooks.ingest_vendor_workbooks),
                             ("rnp", of_format(leaves, "rnp"), workbooks.ingest_planning_workbooks)):
        objects, unreadable = read(workbooks.sheet_rows(books))
        parts += [_parsed(objects, fmt), _rejected(unreadable, "filename", F.col("reason"))]
    other = leaves.where(~F.col("format").isin(*PARSED_FORMATS) & ~is_vendor_workbook())
    parts.append(_rejected(other, "member_path", F.when(F.col("format") == formats.UNKNOWN, F.lit("unknown format"))
                           .otherwise(F.concat(F.lit("not loaded from the inbox: "), "format"))))
    return reduce(lambda a, b: a.unionByName(b), parts)


def split_staged(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(MO rows, rejects) of a :func:`parse_leaves` result."""
    rows = parsed.where(F.col("error").isNull()).select(*MO_COLUMNS)
    rejects = parsed.where(F.col("error").isNotNull()).select("filename", F.col("error").alias("reason"))
    return rows, rejects


def csv_values(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(values, malformed lines) of the CSV staging leaves."""
    return staged_csv.load_staged_csv(of_format(leaves, "csv"))
