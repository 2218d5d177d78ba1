"""Streaming inbox counts survive restarts without double counting; the daily load builds a network."""

from __future__ import annotations

import datetime as dt
import os
import shutil
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from compare import data_folder
from ranscope import jobs
from ranscope.plans.load import register_cells
from ranscope.sources import archives
from ranscope.streaming import inbox as inbox_stream
from test_intake import _brute_force_format


def _expected(tables):
    seen, counts = set(), defaultdict(lambda: [0, 0])
    for table in tables:
        for row in table.to_pylist():
            for member, data in archives.leaves(row["path"], row["content"]):
                key = (member, data)
                if key in seen:
                    continue
                seen.add(key)
                fmt = _brute_force_format(member, data)
                counts[fmt][0] += 1
                counts[fmt][1] += len(data)
    return {k: tuple(v) for k, v in counts.items()}


def test_stream_restarts_without_double_counting(spark, tmp_path):
    source = tmp_path / "inbox"
    source.mkdir()
    base = pq.read_table(os.path.join(data_folder("sf0.001"), "dump_files.parquet"))
    shutil.copy(os.path.join(data_folder("sf0.001"), "dump_files.parquet"), source / "part-0.parquet")
    state = str(tmp_path / "stream")

    def counts():
        df = inbox_stream.run_format_counts(spark, str(source), folder=state)
        return {r["format"]: (r["files"], r["bytes"]) for r in df.collect()}

    first = counts()
    assert first == _expected([base])
    assert counts() == first  # a rerun resumes from the checkpoint and reads nothing twice

    # A second delivery: one file delivered again (same path and bytes) and one new file.
    again = base.slice(0, 1)
    new = pa.table({"path": ["inbox/late_note.txt"], "content": [b"made-up note for the test\n"],
                    "received": pa.array([dt.datetime(2026, 12, 9)], pa.timestamp("us"))})
    extra = pa.concat_tables([again.select(["path", "content", "received"]),
                              new.cast(again.select(["path", "content", "received"]).schema)])
    pq.write_table(extra, source / "part-1.parquet")
    assert counts() == _expected([base, extra])


def test_daily_load_accounts_for_every_object_and_links_the_network(spark):
    t = jobs.load_inbox(spark, data_folder("sf0.01"))
    assert t["cm_loads"].count() == t["cm_loads_running"].count()
    # Every parsed object is staged or rejected with a reason; only exact repeats go when they are merged.
    rejected = t["rejected"].agg(F.sum("objects")).first()[0]
    enabled = t["staged"].where("unsupported IS NULL")
    assert t["parsed"].count() == enabled.count() + rejected
    assert t["mo_records"].count() == enabled.drop("technology", "unsupported").distinct().count()
    assert t["rejected"].where("reason IS NULL").isEmpty()
    # Archive members are placed by what they hold, whatever their names.
    assert not t["staged"].where("vendor = 'NOKIA' AND technology = 'UMTS'").isEmpty()
    sites = t["sites"].where("vendor IN ('ERICSSON', 'ZTE') AND technology IN ('GSM', 'UMTS')")
    assert {tuple(r) for r in sites.select("vendor", "technology").distinct().collect()} == {
        (v, g) for v in ("ERICSSON", "ZTE") for g in ("GSM", "UMTS")}
    assert sites.where("node IS NULL").isEmpty()
    assert t["cells"].where("site IS NULL").isEmpty()
    assert t["cells"].groupBy("vendor", "technology", "cell").count().where("count > 1").isEmpty()
    assert not t["relations"].isEmpty()


def test_cells_missing_from_loads_stay_registered(spark, tmp_path):
    tables = [spark.createDataFrame([("ZTE", "GSM", c)], "vendor string, technology string, cell string") for c in "AB"]
    records = spark.read.parquet(f"{data_folder('sf0.001')}/mo_records.parquet").limit(0)
    loads = spark.read.parquet(f"{data_folder('sf0.001')}/cm_loads.parquet")
    first = register_cells(spark, str(tmp_path), records, loads, tables[0]).first()
    register_cells(spark, str(tmp_path), records, loads, tables[1])
    last = register_cells(spark, str(tmp_path), records, loads, tables[1])
    assert {r.cell: r.cell_pk for r in last.collect()}["A"] == first.cell_pk and last.count() == 2


def test_audits_a_day_apart_age_their_findings(spark):
    folder = data_folder("sf0.001")
    today, ages = dt.date(2026, 12, 9), []
    for day in (today, today + dt.timedelta(1), today + dt.timedelta(1), today):
        ages.append({r.age for r in jobs.redundant_externals(spark, folder, day).select("age").distinct().collect()})
    assert ages == [{0}, {1}, {1}, {0}]
