"""Deciding the dump format of each leaf file.

Formats are recognised by signatures in the first lines of the decoded text,
tested in a fixed order; the first match wins. All of it is a chain of Spark
expressions over the leaf's bytes: no Python runs per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "unknown"

# Dump format signatures, in test order: (format, kind, needles, lines to look at).
# kind "text" looks for any needle in the first lines, "name" tests the end of the file name.
SIGNATURES = [
    ("bulkcm", "text", ["<bulkCmConfigDataFile "], 2),
    ("cnaiv2", "text", ["..cnai "], 1),
    ("rnp", "name", [".xlsm"], 0),
    ("gexport", "text", ['object technique="'], 10),
    ("mml", "text", [" BSCBASIC:", " URNCBASIC:"], 20),
    ("cfgsyn", "text", ["bulkcm_xml_baseline_syn"], 5),
    ("raml20", "text", ["<raml "], 5),
    ("csv", "name", [".csv"], 0),
]
MAX_HEAD_LINES = max(n for _, _, _, n in SIGNATURES)


def utf8_text(content: Column) -> Column:
    """Text of file bytes read as UTF-8; invalid byte sequences become U+FFFD instead of failing."""
    return F.make_valid_utf8(content.cast("string"))


def head_lines(content: Column, n: int = MAX_HEAD_LINES) -> Column:
    """The first ``n`` lines of the UTF-8 text (the rest of the file stays one unsplit tail)."""
    return F.split(utf8_text(content), "\n", n + 1)


def format_of(head: Column, name: Column) -> Column:
    """Dump format of a leaf from its first lines (:func:`head_lines`) and its name; 'unknown' when nothing matches."""
    expr = F.lit(UNKNOWN)
    for fmt, kind, needles, lines in reversed(SIGNATURES):
        if kind == "name":
            test = F.lit(False)
            for needle in needles:
                test = test | name.endswith(needle)
        else:
            text = F.array_join(F.slice(head, 1, lines), "\n")
            test = F.lit(False)
            for needle in needles:
                test = test | F.contains(text, F.lit(needle))
        expr = F.when(test, F.lit(fmt)).otherwise(expr)
    return expr


def with_format(leaves: DataFrame) -> DataFrame:
    """Adds ``format`` to leaf rows (member_path, content)."""
    return (leaves.withColumn("_head", head_lines(F.col("content")))
            .withColumn("format", format_of(F.col("_head"), F.col("member_path"))).drop("_head"))


def detect_format(leaves: DataFrame) -> DataFrame:
    """(source_path, member_path, format), one row per distinct leaf."""
    return (with_format(leaves).select("source_path", "member_path", "format")
            .dropDuplicates(["source_path", "member_path"]))


def rejected(leaves_with_format: DataFrame) -> DataFrame:
    """Leaves of unknown format: the files routed to the rejected list."""
    return (leaves_with_format.where(F.col("format") == UNKNOWN)
            .select("source_path", "member_path", "size", F.lit("unknown format").alias("reason")))
