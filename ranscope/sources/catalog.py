"""Column catalogs of the staged managed-object classes.

Dump parsers stage every object as an ordered list of (name, value) pairs.
A catalog lists, per vendor and class, the attribute names seen and their
order of first appearance; projecting the staged rows onto a catalog gives
the wide, one-column-per-attribute table of a class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ranscope.functions.attrs import attr

CATALOG_KEY = ["vendor", "mo", "parameter"]


def infer_catalog(records: DataFrame) -> DataFrame:
    """(vendor, mo, parameter, first_index, position, objects) over all rows.

    ``first_index`` is the smallest 1-based position of the name in any row;
    ``position`` ranks the names of a class by first_index, then name;
    ``objects`` counts rows holding a non-NULL value for the name. Both
    aggregates are partial-aggregated per task; the ranking window only sees
    one row per class attribute.
    """
    first = (records.select("vendor", "mo", F.posexplode("params").alias("pos", "p"))
             .groupBy("vendor", "mo", F.col("p.name").alias("parameter"))
             .agg((F.min("pos") + 1).cast("int").alias("first_index")))
    filled = F.array_distinct(F.transform(F.filter("params", lambda p: p["value"].isNotNull()),
                                          lambda p: p["name"]))
    objects = (records.select("vendor", "mo", F.explode(filled).alias("parameter"))
               .groupBy(*CATALOG_KEY).agg(F.count(F.lit(1)).alias("objects")))
    w = Window.partitionBy("vendor", "mo").orderBy("first_index", "parameter")
    return (first.join(objects, CATALOG_KEY, "left")
            .select(*CATALOG_KEY, "first_index", F.row_number().over(w).cast("int").alias("position"),
                    F.coalesce("objects", F.lit(0)).cast("bigint").alias("objects")))


# Columns of the wide table of the second vendor's GCELL class.
GCELL_COLUMNS = ("CELLID", "CELLNAME", "MCC", "MNC", "LAC", "CI", "NCC", "BCC")


def project_catalog(rows: DataFrame, vendor: str, mo: str, columns=GCELL_COLUMNS) -> DataFrame:
    """Wide table of one class: file columns plus one column per catalog attribute.

    Attributes absent from an object are NULL; attributes not in the catalog
    are dropped. Equal output rows are kept once.
    """
    picked = rows.where((F.col("vendor") == vendor) & (F.col("mo") == mo))
    return picked.select("filename", "load_id", "dump_time", *[attr(c).alias(c) for c in columns]).distinct()
