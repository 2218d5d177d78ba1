"""Selecting the staged objects a job works on.

The load registry is a small table (one row per daily load), so the load ids
it yields are broadcast into a semi join: with ``mo_records`` partitioned by
``load_id`` that join prunes partitions at runtime, and the other filters
(vendor, class) are pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranscope.functions.classes import normalized_mo
from ranscope.operators import versions
from ranscope.session import new_run_dir

# Digests of 8 bytes that every task can hold, about 100 MB in memory.
DIGESTS_SENT = 4_000_000

RECORD_COLUMNS = ["load_id", "vendor", "format", "filename", "dump_time", "mo", "params"]


def current_load(loads: DataFrame) -> DataFrame:
    """``load_id`` of the load flagged current."""
    return loads.where(F.col("is_current_load")).select("load_id")


def successful_loads(loads: DataFrame) -> DataFrame:
    """``load_id`` of every load with status SUCCESS."""
    return loads.where(F.col("load_status") == "SUCCESS").select("load_id").distinct()


def latest_successful_load(loads: DataFrame) -> DataFrame:
    """``load_id`` of the most recently started load with status SUCCESS."""
    return (loads.where(F.col("load_status") == "SUCCESS")
            .agg(F.max_by("load_id", F.struct("start_time", "load_id")).alias("load_id"))
            .where(F.col("load_id").isNotNull()))


def distinct_rows(rows: DataFrame) -> DataFrame:
    """``rows`` with exact repeats kept once.

    Objects are wide and few repeat, so only digests are shuffled to find those
    that may. Rows are compared in full where digests repeat, and the others stay
    where they were read: up to ``DIGESTS_SENT`` repeated digests are sent to all
    tasks, whatever size Spark sends on its own; with more, Spark picks the join.
    """
    marked = rows.withColumn("_digest", F.xxhash64(*rows.columns))
    repeated = marked.groupBy("_digest").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("_digest")
    repeated = versions.write(repeated, new_run_dir(rows.sparkSession, "repeated_rows"))
    if repeated.count() <= DIGESTS_SENT:
        repeated = F.broadcast(repeated)
    once = marked.join(repeated, "_digest", "left_anti")
    several = marked.join(repeated, "_digest", "left_semi").dropDuplicates()
    return once.unionByName(several).select(*rows.columns)


def rows_of_loads(records: DataFrame, load_ids: DataFrame, distinct: bool = True) -> DataFrame:
    """Staged rows of the given loads; exact repeated rows kept once if ``distinct``."""
    rows = records.join(F.broadcast(load_ids), "load_id", "left_semi")
    return distinct_rows(rows) if distinct else rows


def current_rows(records: DataFrame, loads: DataFrame, distinct: bool = True) -> DataFrame:
    """Rows of the current load.

    Extractors whose output is made distinct anyway pass ``distinct=False``
    and skip the full-row shuffle.
    """
    return rows_of_loads(records, current_load(loads), distinct)


def with_class(rows: DataFrame) -> DataFrame:
    """Adds ``cls``: the class name after export-name normalisation."""
    return rows.withColumn("cls", normalized_mo(F.col("mo"), F.col("format")))


# Controller, site and cell classes that only one technology of a vendor has.
TECHNOLOGY_CLASSES = {
    "ERICSSON": {"GSM": ("BSC", "SITE", "INTERNAL_CELL"), "UMTS": ("RncFunction", "NodeBFunction", "UtranCell"),
                 "LTE": ("ENodeBFunction", "EUtranCellFDD")},
    "HUAWEI": {"GSM": ("BSCBASIC", "BTS", "GCELL"), "UMTS": ("URNCBASIC", "UNODEB", "UCELL"),
               "LTE": ("ENODEBFUNCTION", "CELL", "eNodeBFunction", "Cell")},
    "ZTE": {"GSM": ("BtsSiteManager", "GsmCell"), "UMTS": ("NodeBFunction", "UtranCellFDD"),
            "LTE": ("ENBFunction", "EUtranCellFDD")},
    "NOKIA": {"GSM": ("BSC", "BCF", "BTS"), "UMTS": ("RNC", "WBTS", "WCEL"), "LTE": ("LNBTS", "LNCEL")},
}


def with_technology(records: DataFrame, supported: DataFrame) -> DataFrame:
    """Adds ``technology`` and ``unsupported``, the reason why a row belongs to no enabled technology.

    A controller, site or cell tells its technology by its class. Other
    classes (relations, external cells, subnetworks) occur in several and
    belong to those of their dump file; of several enabled ones the first in
    alphabetical order is named.
    """
    own = F.lit(None).cast("string")
    for vendor, technologies in TECHNOLOGY_CLASSES.items():
        for technology, classes in technologies.items():
            own = F.when((F.col("vendor") == vendor) & F.col("_cls").isin(*classes), F.lit(technology)).otherwise(own)
    key = ["load_id", "vendor", "filename"]
    rows = records.withColumn("_cls", normalized_mo(F.col("mo"), F.col("format"))).withColumn("_own", own).drop("_cls")
    of_file = rows.where(F.col("_own").isNotNull()).groupBy(*key).agg(F.collect_set("_own").alias("_file"))
    enabled = (supported.where(F.col("enabled")).groupBy(F.upper("vendor").alias("vendor"))
               .agg(F.collect_set(F.upper("technology")).alias("_enabled")))
    found = F.when(F.col("_own").isNotNull(), F.array("_own")).otherwise(F.col("_file"))
    return (rows.join(of_file, key, "left").join(enabled, "vendor", "left")
            .withColumn("technology", F.array_min(F.array_intersect(found, "_enabled")))
            .withColumn("unsupported", F.when(found.isNull(), F.lit("file without a class of a known technology"))
                        .when(F.col("technology").isNull(), F.lit("vendor and technology not enabled")))
            .select(*records.columns, "technology", "unsupported"))


def filter_supported(records: DataFrame, supported: DataFrame) -> DataFrame:
    """Rows of enabled (vendor, technology) pairs, with their ``technology``."""
    return with_technology(records, supported).where(F.col("unsupported").isNull()).drop("unsupported")
