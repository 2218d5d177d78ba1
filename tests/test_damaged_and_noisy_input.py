"""Damaged deliveries, very long fields, sessions without presets and values that identify objects. All input is made up for the tests."""

from __future__ import annotations

import datetime as dt
import io
import os
import subprocess
import sys
import zipfile

from ranscope.operators.snapshot import with_class
from ranscope.plans import topology
from ranscope.sources.archives import expand_archives
from ranscope.sources.staged_csv import load_staged_csv


def zipped(name: str, data: bytes) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr(name, data)
    return out.getvalue()


def test_damaged_and_encrypted_archives_stay_leaves(spark):
    good = zipped("a.xml", b"<raml/>" * 500)
    damaged = bytearray(good)
    damaged[40:60] = b"\xff" * 20
    encrypted = bytearray(good)
    encrypted[6] |= 1
    encrypted[good.index(b"PK\x01\x02") + 8] |= 1
    files = [("in/good.zip", bytearray(good)), ("in/damaged.zip", damaged), ("in/encrypted.zip", encrypted)]
    rows = spark.createDataFrame([(p, c, dt.datetime(2026, 12, 1)) for p, c in files], "path string, content binary, received timestamp")
    got = {r.source_path: (r.member_path, r.size) for r in expand_archives(rows).collect()}
    assert got["in/good.zip"][1] == 3500
    for name, content in files[1:]:
        assert got[name] == (name, len(content))


def test_csv_fields_of_any_length(spark):
    long, quotes = "x," * 100_000, '"' * 60_000
    text = f'A,B\n"{long}",1\n"{quotes}",2\nbare "quote,3\n'
    leaf = spark.createDataFrame([("s/GCELL.csv", bytearray(text.encode()))], "member_path string, content binary")
    values, rejects = load_staged_csv(leaf)
    found = [v for r in values.collect() for v in r if isinstance(v, str)]
    assert long in found and '"' * 30_000 in found
    assert rejects.count() == 1


def test_session_starts_without_a_preset_shared_folder(tmp_path):
    code = ("from ranscope.session import build_session, shared_dir\n"
            f"spark = build_session('local[1]', checkpoint_dir='{tmp_path}/shared')\n"
            "print('shared', shared_dir(spark))")
    env = {**os.environ, "SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": os.pathsep.join([os.getcwd(), *sys.path])}
    done = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, timeout=120)
    assert f"shared {tmp_path}/shared" in done.stdout, done.stderr[-2000:]


def staged(spark, rows):
    """Rows of the second vendor's controller file: (class, attributes)."""
    data = [(1, "HUAWEI", "mml", "f1", dt.datetime(2026, 12, 1), mo, [(k, str(v)) for k, v in a.items()]) for mo, a in rows]
    return with_class(spark.createDataFrame(data, "load_id long, vendor string, format string, filename string, dump_time timestamp, mo string, "
                                                  "params array<struct<name:string,value:string>>"))


def test_class_filter_reaches_the_scan(spark, tmp_path):
    path = str(tmp_path / "rows")
    staged(spark, [("SYS", {"SYSOBJECTID": "BSC-1"})]).drop("cls").write.parquet(path)
    rows = with_class(spark.read.parquet(path))
    for vendor in ("ericsson", "huawei", "zte", "nokia"):
        for kind in ("nodes", "sites", "cells"):
            plan = getattr(topology, f"{kind}_{vendor}")(rows)._jdf.queryExecution().executedPlan().toString()
            scans = [line for line in plan.splitlines() if "PushedFilters" in line]
            assert scans and all("EqualTo(mo," in line for line in scans), (vendor, kind)
