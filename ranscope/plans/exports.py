"""What element exports tell: the current configuration, its changes and the global identities of cells.

The objects of one node with the same export time form one export.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARAMETER_KEY = ["node", "mo", "object_id", "parameter"]


def _values(with_object: bool) -> Column:
    """(parameter, value) entries of an object with a value; ``with_object`` adds one without parameter for the object."""
    trimmed = F.transform("params", lambda p: F.struct(p["name"].alias("parameter"), F.trim(p["value"]).alias("value")))
    filled = F.filter(F.coalesce(trimmed, F.array().cast("array<struct<parameter:string,value:string>>")), lambda p: p["value"] != "")
    own = F.array(F.struct(F.lit(None).cast("string").alias("parameter"), F.lit("").alias("value")))
    return F.concat(own, filled) if with_object else filled


def merged_configuration(kept: DataFrame | None, objects: DataFrame) -> DataFrame:
    """The configuration ``kept`` so far, brought up to date by newly arrived ``objects``.

    Each node keeps the parameters of its latest export. A row without
    parameter marks every node's latest export, so that an older one arriving
    later stays out even if the latest holds no values. Merging the same
    objects again changes nothing.
    """
    marks = objects.select("node", *[F.lit(None).cast("string").alias(c) for c in (*PARAMETER_KEY[1:], "value")], "exported_at")
    rows = (objects.select("node", "mo", "object_id", F.explode(_values(False)).alias("p"), "exported_at")
            .select("node", "mo", "object_id", "p.parameter", "p.value", "exported_at").union(marks))
    if kept is not None:
        rows = rows.unionByName(kept)
    latest = rows.groupBy("node").agg(F.max("exported_at").alias("exported_at"))
    return rows.join(latest, ["node", "exported_at"], "left_semi").groupBy(*PARAMETER_KEY, "exported_at").agg(F.min("value").alias("value"))


def configuration_rows(merged: DataFrame) -> DataFrame:
    """The parameters of a merged configuration, without its marks."""
    return merged.where(F.col("parameter").isNotNull()).select(*PARAMETER_KEY, "value", "exported_at")


def configuration_changes(objects: DataFrame) -> DataFrame:
    """Objects added and removed and parameters changed between consecutive exports of each node.

    Every value is counted once as the new one of its own export and once as
    the old one of the next, so one aggregation sets both side by side.
    """
    times = Window.partitionBy("node").orderBy("exported_at")
    exports = (objects.select("node", "exported_at").distinct()
               .select("node", "exported_at", F.lag("exported_at").over(times).alias("before"), F.lead("exported_at").over(times).alias("after")))
    sides = F.filter(F.array(F.struct(F.when(F.col("before").isNotNull(), F.col("exported_at")).alias("at"), F.lit(True).alias("new")),
                             F.struct(F.col("after").alias("at"), F.lit(False).alias("new"))), lambda s: s["at"].isNotNull())
    values = (objects.join(exports, ["node", "exported_at"]).select("node", "mo", "object_id", F.explode(sides).alias("side"), "params")
              .select("node", "mo", "object_id", "side", F.explode(_values(True)).alias("p"))
              .groupBy("node", F.col("side.at").alias("exported_at"), "mo", "object_id", F.col("p.parameter").alias("parameter"))
              .agg(F.min(F.when(~F.col("side.new"), F.col("p.value"))).alias("old_value"),
                   F.min(F.when(F.col("side.new"), F.col("p.value"))).alias("new_value"))
              .where(~F.col("old_value").eqNullSafe(F.col("new_value"))))
    come_or_gone = values.where(F.col("parameter").isNull())
    nothing = F.lit(None).cast("string")
    objects_changed = (come_or_gone.withColumn("change", F.when(F.col("old_value").isNull(), "added").otherwise("removed"))
                       .withColumn("old_value", nothing).withColumn("new_value", nothing))
    values_changed = (values.where(F.col("parameter").isNotNull())
                      .join(come_or_gone.select("node", "exported_at", "mo", "object_id"), ["node", "exported_at", "mo", "object_id"], "left_anti")
                      .withColumn("change", F.lit("changed")))
    return objects_changed.unionByName(values_changed).select("node", "exported_at", "mo", "object_id", "change", "parameter", "old_value", "new_value")


def _objects_of(configuration: DataFrame, mo: str, **parameters: str) -> DataFrame:
    """One row per object of a class with some of its parameters as columns."""
    picked = configuration.where(F.col("mo") == mo).groupBy("node", "object_id")
    return picked.agg(*[F.min(F.when(F.col("parameter") == p, F.col("value"))).alias(c) for c, p in parameters.items()])


def cell_global_identities(configuration: DataFrame) -> DataFrame:
    """Global identity of every 3G and 4G cell for each operator of its node, and how many cells hold it."""
    def with_operators(cells: DataFrame, operators: DataFrame, technology: str) -> DataFrame:
        return (cells.join(operators.select("node", "mcc", "mnc").distinct(), "node", "left")
                .withColumn("technology", F.lit(technology)))

    umts = with_operators(_objects_of(configuration, "UCELL", cell="CELLNAME", area="LAC", cell_id="CELLID"),
                          _objects_of(configuration, "UCNOPERATOR", mcc="MCC", mnc="MNC"), "UMTS")
    enodeb = _objects_of(configuration, "eNodeBFunction", area="eNodeBId").groupBy("node").agg(F.min("area").alias("area"))
    lte = with_operators(_objects_of(configuration, "Cell", cell="CellName", cell_id="CellId").join(enodeb, "node", "left"),
                         _objects_of(configuration, "CnOperator", mcc="Mcc", mnc="Mnc"), "LTE")
    dash = F.lit("-")
    cells = umts.unionByName(lte).withColumn("identity", F.concat("mcc", dash, "mnc", dash, "area", dash, "cell_id"))
    holders = (cells.where(F.col("identity").isNotNull()).select("technology", "identity", "node", "object_id").distinct()
               .groupBy("technology", "identity").agg(F.count(F.lit(1)).alias("holders")))
    return cells.join(holders, ["technology", "identity"], "left").select(
        "technology", "node", "object_id", "cell", "mcc", "mnc", "identity", "holders")


def configuration_history(objects: DataFrame) -> DataFrame:
    """Every parameter value with the period in which it was valid: ``valid_from`` up to, not including, ``valid_to``.

    An export is valid until the node's next one. A value that stays the same
    from export to export gives one row; ``valid_to`` is null while it lasts.
    """
    times = Window.partitionBy("node").orderBy("exported_at")
    exports = (objects.select("node", "exported_at").distinct()
               .select("node", "exported_at", F.row_number().over(times).alias("n"), F.lead("exported_at").over(times).alias("until")))
    values = (objects.select("node", "exported_at", "mo", "object_id", F.explode(_values(False)).alias("p"))
              .groupBy("node", "exported_at", "mo", "object_id", F.col("p.parameter").alias("parameter")).agg(F.min("p.value").alias("value"))
              .join(exports, ["node", "exported_at"]))
    # Unbroken runs of one value: the export's number less the row's number is the same in each.
    run = Window.partitionBy(*PARAMETER_KEY, "value").orderBy("n")
    return (values.withColumn("run", F.col("n") - F.row_number().over(run)).groupBy(*PARAMETER_KEY, "value", "run")
            .agg(F.min("exported_at").alias("valid_from"), F.max(F.struct("n", "until")).alias("last"))
            .select(*PARAMETER_KEY, "value", "valid_from", F.col("last.until").alias("valid_to")))


def configuration_at(history: DataFrame, at: Column) -> DataFrame:
    """The whole configuration at one time: for each node, its latest export by then."""
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def values_at(history: DataFrame, times: DataFrame) -> DataFrame:
    """``times`` (``node, at`` and any further columns) with the values that were valid then."""
    return configuration_at(times.join(history, "node"), F.col("at"))
