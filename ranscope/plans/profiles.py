"""Range and typical values of numeric parameters over all loads, from one stored summary per load.

A summary holds a quantile sketch per parameter. Sketches of several loads
merge without loss of accuracy, so a new load is added by reading its rows
alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keeps the rank of an estimate within half a percent; the profiles allow one percent.
SKETCH_SIZE = 800
QUANTILES = {"p01": 0.01, "median": 0.5, "p99": 0.99}
NUMBER = r"^-?[0-9]+(\.[0-9]+)?$"
PARAMETER = ["vendor", "mo", "parameter"]


def load_summaries(rows: DataFrame) -> DataFrame:
    """Per load and parameter: count, smallest and largest number and a sketch of all; repeated rows count each time.

    Values that aren't plain decimal numbers are passed over.
    """
    entries = rows.select("load_id", "vendor", "mo", F.explode("params").alias("p")).select(
        "load_id", "vendor", "mo", F.col("p.name").alias("parameter"), F.trim("p.value").alias("value"))
    numbers = entries.where(F.col("value").rlike(NUMBER)).withColumn("number", F.col("value").cast("double"))
    return numbers.groupBy("load_id", *PARAMETER).agg(
        F.count(F.lit(1)).alias("numbers"), F.min("number").alias("min_value"), F.max("number").alias("max_value"),
        F.kll_sketch_agg_double("number", SKETCH_SIZE).alias("sketch"))


def merged_profiles(summaries: DataFrame) -> DataFrame:
    """One row per parameter over all summarised loads."""
    merged = summaries.where(F.col("sketch").isNotNull()).groupBy(*PARAMETER).agg(
        F.count(F.lit(1)).alias("loads"), F.sum("numbers").alias("numbers"), F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    quantiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()]
    return merged.select(*PARAMETER, "loads", "numbers", "min_value", "max_value", *quantiles)


def updated_summaries(kept: DataFrame | None, rows: DataFrame) -> tuple[DataFrame | None, bool]:
    """The kept summaries with those of loads that are new or have another number of rows, and whether any was.

    Of loads that are already summarised, only the ``load_id`` column is read.
    """
    sizes = rows.groupBy("load_id").agg(F.count(F.lit(1)).alias("load_rows"))
    if kept is not None:
        known = kept.select("load_id", "load_rows").distinct()
        current = kept.join(sizes, ["load_id", "load_rows"], "left_semi")
        sizes = sizes.join(known, ["load_id", "load_rows"], "left_anti")
    new = [(r["load_id"], r["load_rows"]) for r in sizes.collect()]
    if kept is not None and not new:
        return kept, False
    made = load_summaries(rows.where(F.col("load_id").isin([load for load, _ in new])))
    counted = rows.sparkSession.createDataFrame(new, "load_id long, load_rows long")
    # A load without numbers keeps a row of its own, so that it counts as summarised.
    made = counted.join(made, "load_id", "left")
    return (made if kept is None else current.unionByName(made)), True
