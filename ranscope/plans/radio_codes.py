"""Radio codes that a phone could confuse: neighbours on one frequency with the same code."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranscope.plans.topology import GSM, LTE, UMTS, union_all

# Frequency and code columns of each technology's cell parameters.
CODES = {GSM: ("bcch", "bsic"), UMTS: ("uarfcn_dl", "scrambling_code"), LTE: ("dl_earfcn", "pci")}


def radio_code_conflicts(relations: DataFrame, params: dict[str, DataFrame]) -> DataFrame:
    """One row per serving cell, frequency and code that several cells of its neighbourhood share.

    The neighbourhood is the serving cell and its neighbours of the same
    technology. ``direct`` tells that the serving cell is itself among
    ``cells``; otherwise they clash through it as their common neighbour.
    Cells without a frequency or code take no part.
    """
    codes = union_all([params[tech].select(F.lit(tech).alias("technology"), "cell", F.col(f).cast("string").alias("frequency"),
                                           F.col(c).cast("string").alias("code")) for tech, (f, c) in CODES.items()])
    codes = codes.where(F.col("frequency").isNotNull() & F.col("code").isNotNull()).distinct()
    same = relations.where(F.col("source_technology") == F.col("target_technology"))
    near = same.select(F.col("source_technology").alias("technology"), F.col("source_cell").alias("serving_cell"), F.col("target_cell").alias("cell"))
    own = near.select("technology", "serving_cell", F.col("serving_cell").alias("cell"))
    return (near.union(own).distinct().join(codes, ["technology", "cell"])
            .groupBy("technology", "serving_cell", "frequency", "code").agg(F.array_sort(F.collect_set("cell")).alias("cells"))
            .where(F.size("cells") > 1)
            .withColumn("direct", F.array_contains("cells", F.col("serving_cell"))))
