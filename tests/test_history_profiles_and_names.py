"""Configuration history, numeric profiles and common attribute names. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ranscope.operators.snapshot import with_class
from ranscope.operators.state import write_version
from ranscope.plans import exports, profiles
from ranscope.streaming import configuration as live

PARAMS = "params array<struct<name:string,value:string>>"


def day(n):
    return dt.datetime(2026, 12, n)


@pytest.fixture(scope="module")
def exported(spark):
    """Exports of two nodes: days 1 to 5 of N1, in which values change, vanish and return; days 2 and 4 of N2."""
    rng = random.Random(2)
    rows = [("N2", "Cell", "c", [("A", " x "), ("A", "b"), ("E", "")], day(2)), ("N2", "Cell", "c", [("A", "b")], day(4)), ("N2", "Cell", "c", [("A", "b")], day(4))]
    for n in range(1, 6):
        for c in range(6):
            if rng.random() < 0.8:
                rows.append(("N1", "Cell", f"c{c}", [(p, rng.choice("12")) for p in "PQ" if rng.random() < 0.8], day(n)))
        rows.append(("N1", "Node", "n", [("ID", "1")], day(n)))
    rng.shuffle(rows)
    return rows, spark.createDataFrame(rows, f"node string, mo string, object_id string, {PARAMS}, exported_at timestamp")


def test_history_gives_back_every_export(spark, exported):
    rows, objects = exported
    history = exports.configuration_history(objects).cache()
    latest = {}
    for at in [dt.datetime(2026, 12, n, h) for n in range(1, 7) for h in (0, 12)]:
        want = set()
        for node in ("N1", "N2"):
            taken = max((r[4] for r in rows if r[0] == node and r[4] <= at), default=None)
            values = {}
            for _, mo, obj, params, when in (r for r in rows if r[0] == node):
                for name, value in params if when == taken else ():
                    if value.strip():
                        key = node, mo, obj, name
                        values[key] = min(values.get(key, value.strip()), value.strip())
            want |= {(*k, v) for k, v in values.items()}
        got = exports.configuration_at(history, F.lit(at)).select(*exports.PARAMETER_KEY, "value").collect()
        assert sorted(map(tuple, got)) == sorted(want), at
        latest[at] = {w for w in want if w[0] == "N1"}
    times = spark.createDataFrame([("N1", day(1), "first"), ("N1", dt.datetime(2026, 12, 3, 12), "later"), ("N9", day(1), "none")], "node string, at timestamp, note string")
    got = {(r.note, r.node, r.mo, r.object_id, r.parameter, r.value) for r in exports.values_at(history, times).collect()}
    assert got == {("first", *w) for w in latest[day(1)]} | {("later", *w) for w in latest[dt.datetime(2026, 12, 3, 12)]}
    # Each period is as long as it can be.
    periods = {(r.node, r.mo, r.object_id, r.parameter, r.value, r.valid_from) for r in history.collect()}
    assert not any((*exports_key, r.valid_to) in periods for r in history.collect() for exports_key in [(r.node, r.mo, r.object_id, r.parameter, r.value)])


def test_profiles_built_load_by_load_keep_their_error(spark, tmp_path):
    rng = random.Random(7)
    numbers = {load: [round(rng.lognormvariate(load, 1), 3) for _ in range(4000)] for load in (1, 2, 3)}
    rows = spark.createDataFrame([(load, "ZTE", "C", [("P", f" {x} "), ("T", "1e5" if x < 1 else "+3"), ("N", "-7")]) for load, xs in numbers.items() for x in xs]
                                 + [(4, "ZTE", "C", [("T", None)])], f"load_id long, vendor string, mo string, {PARAMS}")
    kept = None
    for load in (3, 1, 4, 2):
        seen = rows.where(F.col("load_id").isin([3, 1, 4, 2][:[3, 1, 4, 2].index(load) + 1]))
        summaries, changed = profiles.updated_summaries(kept, seen)
        assert changed
        summaries.write.parquet(f"{tmp_path}/{load}")
        kept = spark.read.parquet(f"{tmp_path}/{load}")
    assert not profiles.updated_summaries(kept, rows)[1]
    got = {r.parameter: r for r in profiles.merged_profiles(kept).collect()}
    every = sorted(x for xs in numbers.values() for x in xs)
    assert set(got) == {"P", "N"}
    assert (got["P"].loads, got["P"].numbers, got["P"].min_value, got["P"].max_value) == (3, 12000, every[0], every[-1])
    assert (got["N"].median, got["N"].p01, got["N"].max_value) == (-7, -7, -7)
    for name, q in profiles.QUANTILES.items():
        estimate = got["P"][name]
        assert estimate in every
        assert sum(x < estimate for x in every) / len(every) <= q + 0.01
        assert sum(x <= estimate for x in every) / len(every) >= q - 0.01
    # A load that was delivered again with other rows is summarised anew.
    shorter = rows.where("load_id <> 1 or params[0].value < ' 5'")
    again, changed = profiles.updated_summaries(kept, shorter)
    assert changed and {r.parameter: r.numbers for r in profiles.merged_profiles(again).collect()}["N"] == shorter.where("load_id < 4").count()


def cfgsyn(node, at, *cells):
    """A configuration export of one node; cells are dicts of attributes."""
    data = "".join(f'<syndata productVersion="V" nermVersion="N" objId="{node},Cell={i}"><Cell><attributes>'
                   + "".join(f"<{k}>{v}</{k}>" for k, v in c.items()) + "</attributes></Cell></syndata>" for i, c in enumerate(cells))
    return f'<bulkcm_xml_baseline_syn>\n<fileHeader dateTime="2026-12-0{at}T02:00:00"/><node name="{node}">{data}</node></bulkcm_xml_baseline_syn>'.encode()


DELIVERIES = [cfgsyn("E1", 1, {"Hyst": 1, "Mode": "a", "CellId": 7}, {"Hyst": 1}), cfgsyn("E2", 1, {"Hyst": 2, "Gone": 5}),
              cfgsyn("E1", 2, {"Hyst": 2, "Mode": "b"}), cfgsyn("E2", 3, {"Hyst": 3}), cfgsyn("E3", 1, {"Hyst": 3}), cfgsyn("E1", 1, {"Hyst": 1}, {"Hyst": 1})]


@pytest.mark.parametrize("order", list(itertools.islice(itertools.permutations(range(6)), 5, 720, 357)))
def test_live_baseline_equals_a_full_recount(spark, tmp_path, order):
    """Exports arrive one by one and in any order; older ones change nothing, vanished values no longer count."""
    source, folder = str(tmp_path / "in"), str(tmp_path / "state")
    for i in order:
        row = [(f"exports/{i}.xml", bytearray(DELIVERIES[i]), day(9))]
        spark.createDataFrame(row, "path string, content binary, received timestamp").coalesce(1).write.mode("append").parquet(source)
        usual, other = live.run_live_baseline(spark, source, folder)
        counts = Counter((r.mo, r.parameter, r.value) for r in live._configuration(spark, folder).collect() if r.parameter != "CellId")
        want = {}
        for (mo, parameter, value), n in counts.items():
            want.setdefault((mo, parameter), []).append((-n, value))
        assert {tuple(r) for r in usual.collect()} == {(*k, min(v)[1], -min(v)[0], -sum(n for n, _ in v)) for k, v in want.items()}
    assert {(r.parameter, r.bvalue, r.occurrence, r.total) for r in usual.collect()} == {("Hyst", "3", 2, 3), ("Mode", "b", 1, 1)}
    assert [(r.node, r.parameter, r.value, r.bvalue) for r in other.collect()] == [("E1", "Hyst", "2", "3")]


def test_a_batch_rewrites_only_the_parts_of_its_nodes(spark, tmp_path):
    source, folder = str(tmp_path / "in"), tmp_path / "state"
    for n, content in enumerate([*DELIVERIES[:2], DELIVERIES[4], DELIVERIES[2]]):
        row = [(f"exports/{n}.xml", bytearray(content), day(9))]
        spark.createDataFrame(row, "path string, content binary, received timestamp").coalesce(1).write.mode("append").parquet(source)
        live.run_live_configuration(spark, source, str(folder))
    written = [{p.name for p in v.glob("part=*")} for v in sorted((folder / "table").iterdir())]
    assert [len(w) for w in written] == [1, 1, 1, 1] and written[0] == written[3] and len(set().union(*written)) == 3
