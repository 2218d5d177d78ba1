"""Parsing line-oriented dumps: 2G text exports (cnaiv2) and command scripts (mml).

Both are parsed with Spark expressions only. A file is cut into objects by a
regular-expression split, each object becomes one row through ``posexplode``,
and its attribute lines become an ``array<struct<name, value>>`` through
``filter`` and ``transform``. File-level fields (the export's subnetwork and
domain, the script's SYSOBJECTID) are read once per file before the split, so
no window or shuffle is needed to carry them onto every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranscope.sources.formats import utf8_text

PARAMS_TYPE = "array<struct<name:string,value:string>>"


def _text(content: Column) -> Column:
    return utf8_text(content)


def _entry(name: Column, value: Column) -> Column:
    return F.struct(name.alias("name"), value.alias("value"))


def _nullif_empty(c: Column) -> Column:
    return F.when(c != "", c)


# ---------------------------------------------------------------- cnaiv2 text exports

def _cnai_header_field(header: Column, field: str) -> Column:
    return _nullif_empty(F.regexp_extract(header, rf"(?m)^\.{field} ([^\r\n]*)", 1))


def cnai_objects(leaves: DataFrame) -> DataFrame:
    """Every object of cnaiv2 leaves: filename, position, mo (NULL when '.class' is missing), params.

    '.set' lines open objects; '.class C' names one; every other non-empty
    line that does not start with '.' is 'NAME value' (value = the rest of
    the line after the first blank). '.subnetwork' and '.domain' lines before
    the first object come first on every row of the file.
    """
    text = F.concat(F.lit("\n"), F.regexp_replace(_text(F.col("content")), "\r\n", "\n"))
    parts = leaves.select(F.col("member_path").alias("filename"), F.split(text, r"\n(?=\.set)").alias("parts"))
    header = F.get(F.col("parts"), 0)
    file_fields = F.filter(F.array(_entry(F.lit("subnetwork"), _cnai_header_field(header, "subnetwork")),
                                   _entry(F.lit("domain"), _cnai_header_field(header, "domain"))),
                           lambda e: e["value"].isNotNull())
    objects = parts.select("filename", file_fields.alias("file_fields"),
                           F.posexplode(F.slice(F.col("parts"), 2, 2147483646)).alias("position", "chunk"))
    lines = F.split(F.col("chunk"), "\n")
    attr_lines = F.filter(lines, lambda l: (l != "") & ~l.startswith("."))
    attrs = F.transform(attr_lines, lambda l: _entry(
        F.substring_index(l, " ", 1),
        F.when(F.instr(l, " ") > 0, l.substr(F.instr(l, " ") + 1, F.lit(2147483647)))))
    mo = _nullif_empty(F.regexp_extract(F.col("chunk"), r"(?m)^\.class ([^\n]*)", 1))
    return objects.select("filename", "position", mo.alias("mo"),
                          F.concat(F.col("file_fields"), attrs).cast(PARAMS_TYPE).alias("params"))


def ingest_cnai(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, rejects) of cnaiv2 leaves; an object without '.class' is rejected."""
    objs = cnai_objects(leaves)
    rows = objs.where(F.col("mo").isNotNull()).select("filename", "mo", "params")
    rejects = objs.where(F.col("mo").isNull()).select("filename", "position",
                                                      F.lit("object without .class").alias("reason"))
    return rows, rejects


# ---------------------------------------------------------------- mml command scripts

# One command: 'ADD C:...;' or 'SET C:...;' on a line of its own.
MML_COMMAND = r"^(ADD|SET) ([^:\s]+):(.*);\s*$"
# One 'NAME=value' pair. Pairs are separated by a comma and a blank: a bare value may hold
# commas, a quoted one both.
MML_PAIR = r'(?:^|,\s)\s*([^=,\s]+)=("[^"]*"|[^,]*(?:,(?!\s)[^,]*)*)'


def _unquote(v: Column) -> Column:
    quoted = v.startswith('"') & v.endswith('"') & (F.length(v) >= 2)
    return F.when(quoted, v.substr(F.lit(2), F.length(v) - 2)).otherwise(v)


def mml_sysobjectid(text: Column) -> Column:
    """Value of SYSOBJECTID in the file's 'SET SYS' command, NULL if absent."""
    raw = F.regexp_extract(text, r'(?m)^SET SYS:(?:.*?,)?\s*SYSOBJECTID=("[^"]*"|[^,;]*)', 1)
    return F.when(raw != "", _unquote(raw))


def ingest_mml(leaves: DataFrame) -> DataFrame:
    """(filename, mo, params) of mml leaves: one row per ADD or SET command.

    Every row starts with (SYSOBJECTID, value of the file's SET SYS command);
    comment lines ('//') and other lines are skipped; class names keep their
    case and any _MOD suffix.
    """
    text = F.regexp_replace(_text(F.col("content")), "\r\n", "\n")
    files = leaves.select(F.col("member_path").alias("filename"), mml_sysobjectid(text).alias("sysobjectid"),
                          F.split(text, "\n").alias("lines"))
    commands = files.select("filename", "sysobjectid", F.explode(F.filter(
        F.col("lines"), lambda l: l.rlike(MML_COMMAND))).alias("line"))
    body = F.regexp_extract(F.col("line"), MML_COMMAND, 3)
    names = F.regexp_extract_all(body, F.lit(MML_PAIR), 1)
    values = F.regexp_extract_all(body, F.lit(MML_PAIR), 2)
    pairs = F.transform(F.arrays_zip(names.alias("n"), values.alias("v")),
                        lambda p: _entry(p["n"], _unquote(p["v"])))
    return commands.select(
        "filename", F.regexp_extract(F.col("line"), MML_COMMAND, 2).alias("mo"),
        F.concat(F.array(_entry(F.lit("SYSOBJECTID"), F.col("sysobjectid"))), pairs).cast(PARAMS_TYPE)
        .alias("params"))
