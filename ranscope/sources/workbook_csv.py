"""Workbooks as headed CSV, one per kind of workbook and class: the form in which classes are staged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranscope.sources.workbooks import COVER_SHEET, NE_VERSION_LABEL, TEMPLATE_SHEETS

KINDS = ("xlsx", "xlsm")
# First data row of each kind: explanations stand between the header and it.
FIRST_DATA_ROW = {"xlsx": 5, "xlsm": 2}
CLASS = ["kind", "mo"]


def latest_workbooks(files: DataFrame) -> DataFrame:
    """(member_path, content) of the last delivery of every workbook; of simultaneous ones the larger in binary order."""
    books = files.where(F.substring_index("path", ".", -1).isin(*KINDS) & F.contains("path", F.lit(".")))
    return books.groupBy(F.col("path").alias("member_path")).agg(F.max(F.struct("received", "content"))["content"].alias("content"))


def staged_rows(rows: DataFrame) -> DataFrame:
    """``kind, mo, path, sheet_row, ne_version, header, values`` of every data row of the sheets in ``rows``.

    ``header`` holds the column names of all sheets of the class in order of
    first appearance; a column that a sheet lacks is empty in its rows. Of
    equally named columns of one sheet the first counts.
    """
    rows = rows.where(F.col("error").isNull()).select(F.substring_index("filename", ".", -1).alias("kind"), F.col("sheet").alias("mo"),
                                                      F.col("filename").alias("path"), F.col("row_no").alias("sheet_row"), "cells")
    label = F.array_position(F.transform("cells", lambda c: F.upper(F.trim(c))), NE_VERSION_LABEL)
    version = (rows.where((F.col("kind") == "xlsm") & (F.col("mo") == COVER_SHEET) & (label > 0))
               .groupBy("path").agg(F.min_by(F.get("cells", label.cast("int")), "sheet_row").alias("ne_version")))
    classes = rows.where(~F.col("mo").isin(*TEMPLATE_SHEETS, COVER_SHEET))
    titles = classes.where(F.col("sheet_row") == 0).select(*CLASS, "path", F.col("cells").alias("titles"))
    header = (titles.select(*CLASS, "path", F.posexplode("titles").alias("at", "name")).where(F.col("name") != "")
              .groupBy(*CLASS, "name").agg(F.min(F.struct("path", "at")).alias("first"))
              .groupBy(*CLASS).agg(F.array_sort(F.collect_list(F.struct("first", "name")))["name"].alias("header")))
    layout = titles.join(header, CLASS).select(*CLASS, "path", "header", F.transform(
        "header", lambda name: F.array_position("titles", name).cast("int")).alias("places"))
    first_data_row = F.when(F.col("kind") == "xlsx", FIRST_DATA_ROW["xlsx"]).otherwise(FIRST_DATA_ROW["xlsm"])
    data = classes.where((F.col("sheet_row") >= first_data_row) & F.exists("cells", lambda c: F.trim(c) != ""))
    values = F.transform("places", lambda at: F.when(at > 0, F.coalesce(F.get("cells", at - 1), F.lit(""))).otherwise(""))
    return data.join(layout, [*CLASS, "path"]).join(version, "path", "left").select(
        *CLASS, "path", "sheet_row", "ne_version", "header", values.alias("values"))


def write_csv(staged: DataFrame, path: str) -> None:
    """Write ``staged`` as CSV folders ``kind=.../mo=...``, every line led by the workbook's file name.

    A class may span several part files: in name order they are one CSV, whose
    header line stands in the first of them alone.
    """
    def line(first, cells):
        quoted = F.transform(F.concat(F.array(first), cells), lambda c: F.when(
            c.rlike('[",\r\n]'), F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(c))
        return F.array_join(quoted, ",").alias("value")

    headers = staged.groupBy(*CLASS).agg(F.first("header").alias("header")).select(
        *CLASS, F.lit("").alias("path"), F.lit(-1).alias("sheet_row"), line(F.lit("filename"), F.col("header")))
    lines = staged.select(*CLASS, "path", "sheet_row", line(F.substring_index("path", "/", -1), F.col("values"))).union(headers)
    order = [*CLASS, "path", "sheet_row"]
    (lines.repartitionByRange(*order).sortWithinPartitions(*order).drop("path", "sheet_row")
     .write.partitionBy(*CLASS).text(path))
