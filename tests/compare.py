"""Helpers to compare a Spark job's rows with the rows of reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

INPUT_TABLES = ("mo_records", "dump_files", "cm_loads", "process_config", "parameter_ignore_list",
                "managed_objects", "supported_technologies", "lte_frequency_bands",
                "baseline_prev", "baseline_findings_prev")


def data_folder(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1``) or ``odd`` below TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in INPUT_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def diff_rows(spark_df, sql: str, folder: str, limit: int = 5) -> str:
    """Empty when both give the same columns and the same multiset of rows, else a report."""
    scols, srows = spark_rows(spark_df)
    dcols, drows = duckdb_rows(sql, folder)
    drows = [tuple(_norm(v) for v in r) for r in drows]
    if scols != dcols:
        return f"columns differ: spark {scols} vs sql {dcols}"
    a, b = Counter(srows), Counter(drows)
    if a == b:
        return ""
    only_s = list((a - b).elements())[:limit]
    only_d = list((b - a).elements())[:limit]
    return (f"rows differ: spark {len(srows)} vs sql {len(drows)}; "
            f"only in spark {only_s}; only in sql {only_d}")
