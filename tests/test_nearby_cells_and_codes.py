"""Nearest cells by distance and new scrambling codes, compared with looking at all pairs. All rows are made up for the tests."""

from __future__ import annotations

import math
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ranscope.operators.snapshot import with_class
from ranscope.operators.state import write_version
from ranscope.plans import code_plan, nearby

CELLS = "vendor string, cell string, latitude double, longitude double"


def metres(a, b):
    (la, lo), (lb, mo) = [tuple(map(math.radians, x)) for x in (a, b)]
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((mo - lo) / 2) ** 2
    return round(2 * 6_371_000 * math.asin(min(1.0, math.sqrt(h))))


def cells_of(kind):
    rng = random.Random(kind)
    if kind == "few":
        places = [(1.0, 2.0), (1.0, 2.0), (-40.0, 170.0)]
    else:
        # A town, the date line, a pole, one crowded mast, and lonely cells far from it all.
        places = [(50 + rng.random() / 20, 8 + rng.random() / 20) for _ in range(60)]
        places += [(-17 + rng.random(), rng.choice([-179.9, 179.9]) + rng.random() / 20) for _ in range(20)]
        places += [(89.9 + rng.random() / 20, rng.uniform(-180, 180)) for _ in range(8)]
        places += [(50.02, 8.02)] * 30 + [(0.0, 0.0), (-60.0, 100.0)]
    return [(rng.choice(["ERICSSON", "HUAWEI"]), f"c{i}", *p) for i, p in enumerate(places)]


@pytest.mark.parametrize("kind", ["spread", "few", "none"])
def test_nearest_cells_equal_those_of_all_pairs(spark, kind):
    cells = [] if kind == "none" else cells_of(kind)
    got = nearby.nearest_cells(spark.createDataFrame(cells, CELLS), lambda df, name: write_version(df, spark, "nearby", name)).collect()
    want = set()
    for vendor, cell, *spot in cells:
        others = sorted((metres(spot, other[2:]), *other[:2]) for other in cells if other[:2] != (vendor, cell))
        want |= {(vendor, cell, v, c, rank, d) for rank, (d, v, c) in enumerate(others[:10], 1)}
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_positions_and_known_relations(spark):
    rows = [("ERICSSON", "a", "INTERNAL_CELL", {"CELL_NAME": "e1", "LATITUDE": "10.5", "LONGITUDE": "-3"}),
            ("ERICSSON", "b", "INTERNAL_CELL", {"CELL_NAME": "e1", "LATITUDE": "9.5", "LONGITUDE": "4"}),
            ("ERICSSON", "a", "INTERNAL_CELL", {"CELL_NAME": "e2", "LATITUDE": "?", "LONGITUDE": "4"}),
            ("ERICSSON", "a", "INTERNAL_CELL", {"CELL_NAME": "e3", "LATITUDE": "NaN", "LONGITUDE": "4"}),
            ("HUAWEI", "h", "GCELL", {"CELLID": "1", "CELLNAME": "h1"}), ("HUAWEI", "i", "GCELL", {"CELLID": "1", "CELLNAME": "h2"}),
            ("HUAWEI", "h", "GCELLLCS", {"CELLID": "1", "LATIINT": "9500000", "LONGIINT": "4000000"})]
    staged = with_class(spark.createDataFrame([(1, v, "mml", f, mo, list(p.items())) for v, f, mo, p in rows],
                                              "load_id long, vendor string, format string, filename string, mo string, params array<struct<name:string,value:string>>"))
    located = nearby.located_cells(staged)
    assert {tuple(r) for r in located.collect()} == {("ERICSSON", "e1", 9.5, 4.0), ("HUAWEI", "h1", 9.5, 4.0)}
    nearest = nearby.nearest_cells(located, lambda df, name: write_version(df, spark, "nearby", name))
    relations = spark.createDataFrame([("ERICSSON", "GSM", "e1", "GSM", "h1"), ("HUAWEI", "GSM", "h1", "UMTS", "e1")],
                                      "source_vendor string, source_technology string, source_cell string, target_technology string, target_cell string")
    assert [tuple(r) for r in nearby.missing_nearby_relations(nearest, relations).collect()] == [("HUAWEI", "h1", "ERICSSON", "e1", 1, 0)]


def network(seed, cells, relations, codes):
    """Parameters of random cells; the first one is related to a third of all."""
    rng = random.Random(seed)
    rows = []
    for i in range(cells):
        own = {"CELLID": i, "CELLNAME": f"c{i}", "UARFCNDOWNLINK": rng.choice([10700, 10700, 10700, 10712, None]), "PSCRAMBCODE": rng.choice([*range(codes), "x", None])}
        rows += [("N", "UCELL", f"cell{i}", k, str(v)) for k, v in own.items() if v is not None]
    pairs = [(0, i) for i in range(1, cells, 3)] + [(rng.randrange(cells), rng.randrange(cells + 1)) for _ in range(relations)]
    for n, (a, b) in enumerate(pairs):
        rows += [("N", "UINTRAFREQNCELL", f"rel{n}", "CELLID", str(a)), ("N", "UINTRAFREQNCELL", f"rel{n}", "NCELLID", str(b))]
    return rows, [(a, b) for a, b in pairs if a != b and b < cells]


@pytest.mark.parametrize("seed, cells, relations, codes, available", [(1, 90, 60, 6, 512), (2, 60, 90, 4, 512), (3, 60, 40, 5, 6), (4, 5, 0, 1, 512), (5, 0, 0, 1, 512)])
def test_new_codes_end_all_conflicts_without_needless_changes(spark, monkeypatch, seed, cells, relations, codes, available):
    monkeypatch.setattr(code_plan, "CODES", available)
    rows, pairs = network(seed, cells, relations, codes) if cells else ([], [])
    configuration = spark.createDataFrame(rows, "node string, mo string, object_id string, parameter string, value string")

    def write(df, name):
        return write_version(df, spark, "codes", name)

    found = write(code_plan.umts_cells(configuration), "cells")
    plan = {r.object_id: r for r in code_plan.scrambling_code_plan(found, code_plan.neighbourhoods(configuration, found), write).collect()}
    cell = {r.object_id: r for r in found.collect()}
    around = {}
    for a, b in pairs:
        around.setdefault(f"cell{a}", set()).add(f"cell{b}")
        around.setdefault(f"cell{b}", set()).add(f"cell{a}")
    near = {frozenset(p) for hub, others in around.items() for p in combinations({hub, *others}, 2)}
    near = [tuple(p) for p in near if len({cell[c].frequency for c in p}) == 1 and None not in {cell[c].frequency for c in p}]

    def conflicts(code):
        return {c for a, b in near if code[a] is not None and code[a] == code[b] for c in (a, b)}

    old = {c: r.code for c, r in cell.items()}
    new = {**old, **{c: r.new_code for c, r in plan.items()}}
    assert bool(plan) == bool(conflicts(old)) and set(plan) <= conflicts(old)
    assert not conflicts(new)
    for c, r in plan.items():
        assert r.old_code == old[c] != r.new_code and r.cell == cell[c].cell
        assert c in conflicts({**new, c: old[c]})
        if r.new_code is None:
            assert {new[b if a == c else a] for a, b in near if c in (a, b)} >= set(range(available))
        else:
            assert 0 <= r.new_code < available
    assert any(r.new_code is None for r in plan.values()) == (available < 512)


def test_a_crowded_position_stores_few_candidates(spark):
    """Thousands of cells with the same default position are found by their first names, not compared with each other."""
    stored = {}

    def write(df, name):
        stored[name] = write_version(df, spark, "nearby", name)
        return stored[name]

    cells = spark.range(5000).select(F.lit("HUAWEI").alias("vendor"), F.format_string("c%04d", "id").alias("cell"),
                                     F.lit(0.0).alias("latitude"), F.lit(0.0).alias("longitude"))
    nearest = nearby.nearest_cells(cells, write)
    assert nearest.count() == 50_000 and stored["candidates"].count() == 11
    assert [r.nearby_cell for r in nearest.where("cell = 'c0003'").orderBy("rank").collect()] == [f"c{i:04d}" for i in range(11) if i != 3]
