"""Parameter baselines: the most common value of every parameter per scope.

The whole baseline is one unpivot and one aggregation, whatever the number of
classes and parameters:

* objects are unpivoted into (parameter, value) rows in the map stage;
* value counts use map-side partial aggregation, so a hot controller
  contributes one row per distinct value and task to the shuffle;
* scopes that live in another object of the same dump file (HUAWEI's
  controller and tracking area) are attached *after* a per-file
  pre-aggregation, so the join sees counts, not objects;
* the mode is a ``min(struct(-count, value))`` per key: ties go to the
  smallest value in binary order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ranscope.functions.attrs import attr, clean_value, first_entries
from ranscope.functions.classes import normalized_mo
from ranscope.plans.topology import ERICSSON, GSM, HUAWEI, LTE, UMTS, ZTE

# Attribute names that identify objects or files rather than configure them;
# they never take part in a baseline (matched ignoring case).
EXCLUDED_PARAMETERS = ("LOADID", "VARDATE", "DATETIME", "REGION", "NENAME", "CELLID", "ID",
                       "FILENAME", "TECHNOLOGY", "VENDOR", "VERSION", "NETYPE", "CELLNAME")

SCOPED_VENDORS = (ERICSSON, HUAWEI, ZTE)

COUNT_COLUMNS = ["vendor", "nename", "mo", "parameter", "pvalue", "occurrence", "date_time"]
BASELINE_KEY = ["vendor", "nename", "mo", "parameter"]
FINDING_KEY = ["vendor", "technology", "nename", "mo", "parameter", "bvalue", "nvalue"]


def included(name: Column) -> Column:
    return ~F.upper(name).isin(*EXCLUDED_PARAMETERS)


def baseline_classes(config: DataFrame) -> DataFrame:
    """(vendor, technology, mo) enabled for the baseline."""
    return config.where(F.col("process")).select("vendor", "technology", "mo").distinct()


def ignored(ignore: DataFrame) -> DataFrame:
    return ignore.select("mo", "parameter").distinct()


def select_baseline_parameters(records: DataFrame, config: DataFrame, ignore: DataFrame) -> DataFrame:
    """Class attributes that take part in the baseline.

    Every attribute name seen in the rows of an enabled class, minus the ignore
    list and the identifying names.
    """
    classes = baseline_classes(config)
    names = (records.join(F.broadcast(classes.select("vendor", "mo").distinct()), ["vendor", "mo"], "left_semi")
             .select("vendor", "mo", F.explode(F.array_distinct(F.transform("params", lambda p: p["name"])))
                     .alias("parameter"))
             .where(F.col("parameter").isNotNull() & included(F.col("parameter")))
             .distinct())
    return (names.join(F.broadcast(ignored(ignore)), ["mo", "parameter"], "left_anti")
            .join(F.broadcast(classes), ["vendor", "mo"])
            .select("vendor", "technology", "mo", "parameter"))


def _long(objects: DataFrame, ignore: DataFrame, keep: list[str]) -> DataFrame:
    """One row per object and attribute (first entry of a name), value cleaned."""
    exploded = objects.select(*keep, F.explode(first_entries(F.col("params"))).alias("p"))
    long = (exploded.select(*keep, F.col("p.name").alias("parameter"), clean_value(F.col("p.value")).alias("value"))
            .where(included(F.col("parameter"))))
    return long.join(F.broadcast(ignored(ignore)), ["mo", "parameter"], "left_anti")


def unpivot_parameters(rows: DataFrame, config: DataFrame, ignore: DataFrame,
                       normalise: bool = False, with_technology: bool = False) -> DataFrame:
    """(vendor, filename, mo, parameter, value) of the baseline classes.

    ``rows`` are the distinct staged rows of one load. Values are trimmed;
    empty and no-value entries are NULL and kept.
    """
    classes = baseline_classes(config)
    objs = rows.withColumn("mo", _class_of(rows)) if normalise else rows
    objs = objs.join(F.broadcast(classes), ["vendor", "mo"])
    keep = ["vendor", "technology", "filename", "mo"]
    long = _long(objs, ignore, keep)
    cols = ["vendor"] + (["technology"] if with_technology else []) + ["filename", "mo", "parameter", "value"]
    return long.select(*cols)


def _class_of(rows: DataFrame) -> Column:
    """Normalised class: the snapshot's ``cls`` partition column when present (so joins on it prune partitions)."""
    return F.col("cls") if "cls" in rows.columns else normalized_mo(F.col("mo"), F.col("format"))


def _own_scope() -> Column:
    """Scope read from the object itself (ERICSSON and ZTE)."""
    return (F.when((F.col("vendor") == ERICSSON) & (F.col("technology") == GSM), attr("BSC_NAME"))
            .when(F.col("vendor").isin(ERICSSON, ZTE), attr("SubNetwork_2_id")))


def huawei_file_scopes(rows: DataFrame) -> DataFrame:
    """(load_id, filename, scope_tech, nename): controller of 2G/3G files, TAC of 4G files."""
    cls = _class_of(rows)
    hw = rows.where(F.col("vendor") == HUAWEI)
    ctrl = (hw.where(cls == "SYS").select("load_id", "filename", attr("SYSOBJECTID").alias("nename"))
            .withColumn("scope_tech", F.array(F.lit(GSM), F.lit(UMTS))))
    tac = (hw.where(cls == "CNOPERATORTA").select("load_id", "filename", attr("TAC").alias("nename"))
           .withColumn("scope_tech", F.array(F.lit(LTE))))
    both = ctrl.unionByName(tac).where(F.col("nename").isNotNull())
    return (both.select("load_id", "filename", F.explode("scope_tech").alias("technology"), "nename")
            .distinct())


def parameter_value_counts(rows: DataFrame, config: DataFrame, ignore: DataFrame,
                           vendors=SCOPED_VENDORS, technologies=None) -> DataFrame:
    """Objects per (vendor, nename, mo, parameter, pvalue) with their latest dump time.

    ``rows`` are the distinct staged rows of one load.
    """
    classes = baseline_classes(config).where(F.col("vendor").isin(*vendors))
    if technologies:
        classes = classes.where(F.col("technology").isin(*technologies))
    objs = (rows.where(F.col("vendor").isin(*vendors))
            .withColumn("mo", _class_of(rows))
            .join(F.broadcast(classes), ["vendor", "mo"])
            .withColumn("own_scope", _own_scope()))
    long = (_long(objs, ignore, ["vendor", "technology", "load_id", "filename", "dump_time", "mo", "own_scope"])
            .where(F.col("value").isNotNull()))

    direct = (long.where(F.col("vendor") != HUAWEI).where(F.col("own_scope").isNotNull())
              .groupBy("vendor", F.col("own_scope").alias("nename"), "mo", "parameter",
                       F.col("value").alias("pvalue"))
              .agg(F.count(F.lit(1)).alias("occurrence"), F.max("dump_time").alias("date_time")))

    per_file = (long.where(F.col("vendor") == HUAWEI)
                .groupBy("vendor", "technology", "load_id", "filename", "mo", "parameter", "value")
                .agg(F.count(F.lit(1)).alias("n"), F.max("dump_time").alias("dt")))
    scoped = (per_file.join(huawei_file_scopes(rows), ["load_id", "filename", "technology"])
              .groupBy("vendor", "nename", "mo", "parameter", F.col("value").alias("pvalue"))
              .agg(F.sum("n").alias("occurrence"), F.max("dt").alias("date_time")))
    return direct.unionByName(scoped).select(*COUNT_COLUMNS)


def network_baseline(counts: DataFrame) -> DataFrame:
    """Most frequent value per (vendor, nename, mo, parameter); ties to the smallest value."""
    best = F.min(F.struct((-F.col("occurrence")).alias("neg"), F.col("pvalue").alias("pvalue")))
    return (counts.groupBy(*BASELINE_KEY)
            .agg(best.alias("best"), F.max("date_time").alias("date_time"))
            .select(*BASELINE_KEY, F.col("best.pvalue").alias("bvalue"),
                    (-F.col("best.neg")).alias("occurrence"), "date_time"))


def baseline_discrepancies(counts: DataFrame, baseline: DataFrame | None, config: DataFrame) -> DataFrame:
    """Distinct values that differ, as text, from their scope's baseline value.

    Every distinct non-NULL value of a scope is already a row of ``counts``, so
    the audit never re-reads the objects. Without a written ``baseline`` the
    mode is taken over a window of each key's counts (the same rule as
    :func:`network_baseline`), so the counts are computed once, not once for
    the mode and once for the comparison. A window holds the distinct values
    of one parameter in one scope, never the objects.
    """
    tech = baseline_classes(config).select("vendor", "mo", "technology")
    if baseline is None:
        w = Window.partitionBy(*BASELINE_KEY)
        mode = F.min(F.struct((-F.col("occurrence")).alias("neg"), F.col("pvalue").alias("pvalue"))).over(w)
        with_mode = counts.withColumn("bvalue", mode["pvalue"])
    else:
        with_mode = counts.join(baseline.select(*BASELINE_KEY, "bvalue"), BASELINE_KEY)
    diff = with_mode.where(F.col("pvalue") != F.col("bvalue"))
    return (diff.join(F.broadcast(tech), ["vendor", "mo"])
            .select("vendor", "technology", "nename", "mo", "parameter", "bvalue",
                    F.col("pvalue").alias("nvalue"))
            .distinct())


def refresh_baseline(baseline: DataFrame, previous: DataFrame, as_of) -> DataFrame:
    """Today's baseline beside the kept one: new value, previous value, changed flag.

    Keys only in the kept baseline are dropped; a key kept several times
    counts with its latest row (ties to the smallest value).
    """
    w = Window.partitionBy(*BASELINE_KEY).orderBy(F.col("date_time").desc(), F.col("bvalue").asc())
    prev = (previous.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
            .select(*BASELINE_KEY, F.col("bvalue").alias("previous_bvalue")))
    out = baseline.select(*BASELINE_KEY, "bvalue").join(prev, BASELINE_KEY, "left")
    changed = F.col("previous_bvalue").isNull() | (F.col("previous_bvalue") != F.col("bvalue"))
    return out.select(*BASELINE_KEY, "bvalue", "previous_bvalue", changed.alias("changed"),
                      F.lit(as_of).cast("timestamp").alias("date_time"))


def global_baseline(long: DataFrame) -> DataFrame:
    """Network-wide mode per (vendor, technology, mo, parameter) of non-NULL values.

    ``long`` has vendor, technology, mo, parameter, value.
    """
    per_value = (long.where(F.col("value").isNotNull() & (F.col("value") != "####"))
                 .groupBy("vendor", "technology", "mo", "parameter", "value")
                 .agg(F.count(F.lit(1)).alias("n")))
    best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("value").alias("value")))
    return (per_value.groupBy("vendor", "technology", "mo", "parameter")
            .agg(best.alias("best"), F.sum("n").alias("total"))
            .select("vendor", "technology", "mo", "parameter", F.col("best.value").alias("bvalue"),
                    (-F.col("best.neg")).alias("occurrence"), "total"))


def baseline_drift(old_baseline: DataFrame, new_baseline: DataFrame) -> DataFrame:
    """Keys present in both baselines whose value changed."""
    old = old_baseline.select(*BASELINE_KEY, F.col("bvalue").alias("old_bvalue"))
    new = new_baseline.select(*BASELINE_KEY, F.col("bvalue").alias("new_bvalue"))
    return old.join(new, BASELINE_KEY).where(F.col("old_bvalue") != F.col("new_bvalue"))
