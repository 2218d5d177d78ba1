"""Loading headed per-class CSV staging files, with malformed lines quarantined.

Each leaf is split into lines and every line is checked against the RFC 4180
field grammar with a regular expression; fields are then extracted and
unquoted with Spark expressions. The header is line 1 of the same file, read
once per file before the lines are exploded, so no join or shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranscope.sources.formats import utf8_text

# One RFC 4180 field: quoted (doubled quotes inside) or bare (no quote, no comma).
# No part gives characters back, so fields of any length are matched without recursion.
FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
# A whole well-formed line, and the fields of one.
WELL_FORMED = rf"^{FIELD}(?:,{FIELD})*+$"
# A comma is put before the line, so an empty first field is found like any other.
FIELDS = rf",({FIELD})"


def _unquote(f: Column) -> Column:
    quoted = f.startswith('"')
    inner = F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(f)


def _fields(line: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELDS), 1)


def csv_lines(leaves: DataFrame) -> DataFrame:
    """(path, line_no, line, header fields, well_formed, fields) of every data line of the CSV leaves."""
    text = F.regexp_replace(utf8_text(F.col("content")), "\r\n", "\n")
    files = (leaves.select(F.col("member_path").alias("path"), text.alias("text"))
             .select("path", F.split(F.when(F.col("text").endswith("\n"),
                                            F.col("text").substr(F.lit(1), F.length("text") - 1))
                                     .otherwise(F.col("text")), "\n").alias("lines")))
    header = F.get(F.col("lines"), 0)
    lines = files.select("path", F.transform(_fields(header), _unquote).alias("header"),
                         F.posexplode(F.col("lines")).alias("idx", "line")).where(F.col("idx") > 0)
    fields = _fields(F.col("line"))
    ok = F.col("line").rlike(WELL_FORMED) & (F.size(fields) == F.size("header"))
    return lines.select("path", (F.col("idx") + 1).cast("int").alias("line_no"), "line", "header",
                        ok.alias("well_formed"), fields.alias("fields"))


def load_staged_csv(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(values, rejects) of CSV leaves; see :func:`split_lines`."""
    return split_lines(csv_lines(leaves))


def split_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(values, rejects) of :func:`csv_lines` rows.

    values: one row per field of each well-formed data line: path, line_no
    (the header is line 1), column (header name), value (unquoted; empty is
    NULL). rejects: path, line_no and text of every malformed line.
    """
    good = lines.where("well_formed")
    values = good.select("path", "line_no", F.posexplode(F.arrays_zip(
        F.col("header").alias("column"), F.transform("fields", _unquote).alias("value"))).alias("pos", "kv"))
    values = values.select("path", "line_no", F.col("kv.column").alias("column"),
                           F.when(F.col("kv.value") != "", F.col("kv.value")).alias("value"))
    rejects = lines.where(~F.col("well_formed")).select("path", "line_no", "line")
    return values, rejects
