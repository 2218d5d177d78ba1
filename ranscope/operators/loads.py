"""The load registry: one row per configuration load.

Registering a load fails any load still marked RUNNING and makes the new load
the only current one; completing a load closes the running ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOAD_COLUMNS = ["load_id", "load_status", "is_current_load", "start_time", "end_time"]
FINAL_STATUSES = ("SUCCESS", "FAILED")


def register_load(loads: DataFrame, as_of) -> DataFrame:
    """The registry after registering a new load started at ``as_of``."""
    old = loads.select(
        "load_id",
        F.when(F.col("load_status") == "RUNNING", F.lit("FAILED")).otherwise(F.col("load_status"))
        .alias("load_status"),
        F.lit(False).alias("is_current_load"),
        "start_time", "end_time")
    new = (loads.agg(F.coalesce(F.max("load_id"), F.lit(0)).alias("top"))
           .select((F.col("top") + 1).cast("bigint").alias("load_id"), F.lit("RUNNING").alias("load_status"),
                   F.lit(True).alias("is_current_load"), F.lit(as_of).cast("timestamp").alias("start_time"),
                   F.lit(None).cast("timestamp").alias("end_time")))
    return old.unionByName(new).select(*LOAD_COLUMNS)


def complete_load(loads: DataFrame, status: str, as_of=None) -> DataFrame:
    """The registry with every RUNNING load closed as ``status``.

    ``status`` must be SUCCESS or FAILED; anything else is rejected before any
    work is planned. ``end_time`` of the closed loads becomes ``as_of`` when
    given, otherwise it stays as it is.
    """
    if status not in FINAL_STATUSES:
        raise ValueError(f"load status must be one of {FINAL_STATUSES}, not {status!r}")
    running = F.col("load_status") == "RUNNING"
    end = F.col("end_time")
    if as_of is not None:
        end = F.when(running, F.lit(as_of).cast("timestamp")).otherwise(end)
    return loads.select("load_id", F.when(running, F.lit(status)).otherwise(F.col("load_status"))
                        .alias("load_status"), "is_current_load", "start_time", end.alias("end_time"))
