"""Streaming intake of element exports into lasting tables of the network's current configuration and usual values.

The tables are split into parts by a hash of the node. A batch of exports
reads and rewrites only the parts that its nodes lie in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranscope.operators import versions
from ranscope.plans.baseline import included
from ranscope.plans.exports import configuration_rows, merged_configuration
from ranscope.sources.object_exports import export_objects, parse_exports
from ranscope.streaming.inbox import file_stream

PARTS = 64


def _with_part(df: DataFrame) -> DataFrame:
    return df.withColumn("part", F.pmod(F.xxhash64("node"), F.lit(PARTS)).cast("int"))


def value_counts(configuration: DataFrame) -> DataFrame:
    """``part, mo, parameter, value, n``: how many objects of each part hold a value; identifying parameters are left out."""
    return (_with_part(configuration.where(included(F.col("parameter")))).groupBy("part", "mo", "parameter", "value")
            .agg(F.count(F.lit(1)).alias("n")))


def usual_values(counts: DataFrame) -> DataFrame:
    """``mo, parameter, bvalue, occurrence, total``: the most frequent value of each parameter; ties go to the smallest."""
    best = F.min(F.struct((-F.col("n")).alias("less"), "value"))
    return (counts.groupBy("mo", "parameter", "value").agg(F.sum("n").alias("n")).groupBy("mo", "parameter")
            .agg(best.alias("best"), F.sum("n").alias("total"))
            .select("mo", "parameter", F.col("best.value").alias("bvalue"), (-F.col("best.less")).alias("occurrence"), "total"))


def _follow(spark: SparkSession, source: str, folder: str, files_per_trigger: int, with_counts: bool) -> None:
    """Merge every export that has arrived in ``source`` into the tables below ``folder``.

    The merge neither depends on order nor minds repeats, and the counts of a
    part are taken anew from its merged rows. So a batch that is tried again
    after a failure does no harm, wherever it stopped.
    """
    table, counts = f"{folder}/table", f"{folder}/counts"

    def merge(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        arrived = versions.write(export_objects(parse_exports(batch)), f"{folder}/arrived")
        parts = [r["part"] for r in _with_part(arrived.select("node").distinct()).select("part").distinct().collect()]
        if not parts:
            return
        versions.write_parts(_with_part(merged_configuration(versions.latest_parts(session, table, parts), arrived)), table)
        if with_counts:
            left = configuration_rows(versions.latest_parts(session, table, parts))
            # A part in which no values are left keeps an empty count, which replaces its older ones.
            empty = session.createDataFrame([(p, None, None, None, 0) for p in parts], "part int, mo string, parameter string, value string, n long")
            versions.write_parts(value_counts(left).unionByName(empty), counts)

    (file_stream(spark, source, files_per_trigger).writeStream.option("checkpointLocation", f"{folder}/checkpoint")
     .foreachBatch(merge).trigger(availableNow=True).start().awaitTermination())


def _configuration(spark: SparkSession, folder: str) -> DataFrame:
    merged = versions.latest_parts(spark, f"{folder}/table")
    if merged is None:
        nothing = spark.createDataFrame([], "path string, content binary")
        merged = merged_configuration(None, export_objects(parse_exports(nothing)))
    return configuration_rows(merged)


def run_live_configuration(spark: SparkSession, source: str, folder: str | None = None, files_per_trigger: int = 64) -> DataFrame:
    """Bring the table up to date with every export that has arrived in ``source`` and return it.

    ``folder`` holds the stream's checkpoint and the table's versions.
    """
    folder = folder or versions.folder_of(spark, "live_configuration_parts", source)
    _follow(spark, source, folder, files_per_trigger, with_counts=False)
    return _configuration(spark, folder)


def run_live_baseline(spark: SparkSession, source: str, folder: str | None = None, files_per_trigger: int = 64) -> tuple[DataFrame, DataFrame]:
    """The usual value of every parameter in the current configuration, and the objects that hold another one.

    Value counts are kept per part, so values that were changed, removed or
    replaced no longer count and a batch recounts only the parts it touches.
    The deviating objects are written below ``folder`` and returned as written.
    """
    folder = folder or versions.folder_of(spark, "live_baseline", source)
    _follow(spark, source, folder, files_per_trigger, with_counts=True)
    configuration = _configuration(spark, folder)
    counts = versions.latest_parts(spark, f"{folder}/counts")
    usual = usual_values(value_counts(configuration) if counts is None else counts.where("n > 0"))
    other = configuration.join(usual, ["mo", "parameter"]).where(F.col("value") != F.col("bvalue"))
    return usual, versions.write(other.select(*configuration.columns, "bvalue"), f"{folder}/deviations")
