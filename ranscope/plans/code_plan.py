"""New scrambling codes for 3G cells that a phone could confuse with a nearby cell on their frequency.

Cells are near if they are related or share a related cell. So all cells
around one cell, itself included, are near each other, and each such
neighbourhood must use a code only once per frequency. Working on
neighbourhoods avoids listing all pairs of near cells.

In every round each open cell bids for a code, and gets it if it comes first
among the bidders of all its neighbourhoods. First the cells in conflict bid
for the code they have, then those that lost it for a free one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranscope.functions.attrs import try_int

CODES = 512
OBJECT = ["node", "object_id"]
AREA = ["node", "hub", "frequency"]


def _attributes(configuration: DataFrame, mo: str, **names: str) -> DataFrame:
    """One row per object of a class with the named parameters."""
    rows = configuration.where((F.col("mo") == mo) & F.col("parameter").isin(*names.values()))
    return rows.groupBy(*OBJECT).agg(*[F.min(F.when(F.col("parameter") == name, F.col("value"))).alias(c) for c, name in names.items()])


def umts_cells(configuration: DataFrame) -> DataFrame:
    """``node, object_id, cell_id, cell, frequency, code`` of the 3G cells; a code that is no integer is null."""
    cells = _attributes(configuration, "UCELL", cell_id="CELLID", cell="CELLNAME", frequency="UARFCNDOWNLINK", code="PSCRAMBCODE")
    return cells.withColumn("code", try_int(F.col("code")))


def neighbourhoods(configuration: DataFrame, cells: DataFrame) -> DataFrame:
    """``node, hub, object_id``: every cell that has relations (the hub) with itself and the cells related to it, in either direction."""
    related = _attributes(configuration, "UINTRAFREQNCELL", source="CELLID", target="NCELLID").select("node", "source", "target").distinct()
    pairs = (related.join(cells.select("node", F.col("cell_id").alias("source"), F.col("object_id").alias("hub")), ["node", "source"])
             .join(cells.select("node", F.col("cell_id").alias("target"), "object_id"), ["node", "target"])
             .where(F.col("hub") != F.col("object_id")).select("node", "hub", "object_id"))
    both = pairs.union(pairs.select("node", "object_id", "hub"))
    return both.union(both.select("node", "hub", "hub")).distinct()


def _first_bidders(bids: DataFrame) -> DataFrame:
    """The objects whose bid has the smallest ``turn`` of all bids for that code in each of their neighbourhoods."""
    first = bids.groupBy(*AREA, "code").agg(F.min("turn").alias("first"))
    return (bids.join(first, [*AREA, "code"]).groupBy(*OBJECT, "code").agg(F.every(F.col("turn") == F.col("first")).alias("wins"))
            .where("wins").select(*OBJECT, "code"))


def _lost_codes(members: DataFrame, write: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The objects that must give up their code, each near one that keeps the same code.

    Cells that share their code with few others come first, so that few cells change.
    """
    group = [*AREA, "code"]
    coded = members.where(F.col("code").isNotNull())
    shared = coded.groupBy(*group).agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    clashes = write(coded.join(shared, group), "clashes")
    # Rough numbers of rivals keep the chains of cells that wait for each other short.
    turn = F.struct(F.log2(F.sum("holders")).cast("int").alias("rivals"), F.xxhash64(*OBJECT).alias("draw"), F.col("object_id").alias("id"))
    bids = write(clashes.join(clashes.groupBy(*OBJECT).agg(turn.alias("turn")), OBJECT).drop("holders"), "bids_0")
    lost, n = [], 0
    while not bids.isEmpty():
        n += 1
        keeps = write(_first_bidders(bids).select(*OBJECT), f"keeps_{n}")
        decided = bids.join(keeps, OBJECT, "left_semi").select(*group).distinct()
        losers = write(bids.join(decided, group, "left_semi").select(*OBJECT).distinct().join(keeps, OBJECT, "left_anti"), f"lost_{n}")
        lost.append(losers)
        bids = write(bids.join(keeps.union(losers), OBJECT, "left_anti"), f"bids_{n}")
    found = members.select(*OBJECT).limit(0)
    for losers in lost:
        found = found.union(losers)
    return found


def scrambling_code_plan(cells: DataFrame, areas: DataFrame, write: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``node, object_id, cell, old_code, new_code`` of the cells that need another code.

    With the new codes no two near cells on one frequency share a code. Only
    cells that did so change, and none could have its old code back.
    ``new_code`` is null where near cells use up all codes. ``cells`` and
    ``areas`` have the columns of :func:`umts_cells` and
    :func:`neighbourhoods`; ``write`` stores a table under a name.
    """
    members = write(areas.join(cells.where(F.col("frequency").isNotNull()).select(*OBJECT, "frequency", "code"), OBJECT).select(*AREA, "object_id", "code"), "members")
    lost = write(_lost_codes(members, write), "lost")
    places = write(members.drop("code").join(lost, OBJECT, "left_semi"), "places")
    used = members.where(F.col("code").isNotNull()).join(lost, OBJECT, "left_anti").select(*AREA, "code").distinct()
    waiting, given, n = lost, lost.select(*OBJECT, F.lit(None).cast("int").alias("code")).limit(0), 0
    while not waiting.isEmpty():
        n += 1
        here = places.join(waiting, OBJECT, "left_semi")
        taken = here.join(used, AREA).groupBy(*OBJECT).agg(F.collect_set(F.when(F.col("code").between(0, CODES - 1), F.col("code"))).alias("taken"))
        free = F.array_except(F.sequence(F.lit(0), F.lit(CODES - 1)), F.col("taken"))
        # Near cells rarely draw the same code, so few rounds are needed.
        drawn = F.get("free", F.pmod(F.xxhash64(*OBJECT, F.lit(n)), F.size("free")).cast("int"))
        bids = write(taken.select(*OBJECT, free.alias("free")).select(*OBJECT, F.when(F.size("free") > 0, drawn).alias("code")), f"drawn_{n}")
        turn = F.struct(F.xxhash64(*OBJECT).alias("draw"), F.col("object_id").alias("id"))
        winners = _first_bidders(here.join(bids.where(F.col("code").isNotNull()), OBJECT).withColumn("turn", turn))
        settled = write(winners.union(bids.where(F.col("code").isNull())), f"given_{n}")
        given = given.union(settled)
        waiting = waiting.join(settled, OBJECT, "left_anti")
        used = write(used.union(places.join(settled.where(F.col("code").isNotNull()), OBJECT).select(*AREA, "code")), f"used_{n}")
    return (given.withColumnRenamed("code", "new_code").join(cells, OBJECT)
            .select(*OBJECT, "cell", F.col("code").alias("old_code"), "new_code"))
