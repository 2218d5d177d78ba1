"""Exact centroid clustering that scans only vectors whose nearest centroid may have changed.

Every vector keeps a lower bound of its distance to all centroids but its own.
When centroids move, the bound must be loosened by what any of them may have
come closer. Instead of the full way of the fastest centroid, geometry tells
how much that can be: all vectors of a cluster lie in a sphere around its old
centroid, and in the plane through the two centroids and the new place only
the part of the move that points towards the sphere counts. A vector that is
nearer to its own centroid than its bound needs no further look; all others
are compared with every centroid.

Components are whole numbers, so distances, sums and means are exact and the
result doesn't depend on how the rows are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranscope.llm.common import written

# Vectors kept together in one stored row.
ROWS = 4096
# Components beyond this count as this: squared distances of 64 components still fit into 64 bits.
LARGEST = 1 << 27
# Room for rounding in distances taken as floating-point numbers.
SLACK = 1e-9


def whole_vectors(table: DataFrame, id_col: str, vector_col: str, size: int, scale: int) -> DataFrame:
    """``id, vector array<long>``: floor(scale * x) of each component, of vectors with ``size`` finite components."""
    values = F.transform(vector_col, lambda x: x.cast("double"))
    usable = (F.size(vector_col) == size) & F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    rounded = F.transform(values, lambda x: F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), F.floor(x * scale).cast("double"))).cast("long"))
    return table.filter(F.coalesce(usable, F.lit(False))).select(F.col(id_col).alias("id"), rounded.alias("vector"))


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of all vectors to all centroids, as integers."""
    widest = max(int(np.abs(vectors).max(initial=0)), int(np.abs(centroids).max(initial=0)))
    if 4 * vectors.shape[1] * widest * widest < 1 << 53:
        # All sums are whole numbers that a double holds exactly.
        v, c = vectors.astype(np.float64), centroids.astype(np.float64)
        return ((v * v).sum(1)[:, None] - 2 * (v @ c.T) + (c * c).sum(1)).astype(np.int64)
    v, c = vectors.astype(np.int64), centroids.astype(np.int64)
    return np.stack([((v - row) ** 2).sum(1) for row in c], axis=1)


def approach(before: np.ndarray, after: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """For every cluster, how much nearer to one of its vectors another centroid can have come; may be negative.

    The vectors of cluster i lie within ``radius[i]`` of its old centroid.
    Seen from the old centroid j they lie within an angle of asin(radius /
    distance) around the direction to i. Moving by d at an angle t to a vector
    brings j nearer by at most d * cos(t), so the smallest possible angle counts.
    """
    before, after = before.astype(np.float64), after.astype(np.float64)
    step = after - before
    moved = np.sqrt((step ** 2).sum(1))
    towards = before[:, None] - before[None]
    distance = np.sqrt((towards ** 2).sum(2))
    with np.errstate(divide="ignore", invalid="ignore"):
        turn = np.arccos(np.clip(np.einsum("ijk,jk->ij", towards, step) / (distance * moved), -1, 1))
        spread = np.arcsin(np.clip(radius[:, None] / distance, 0, 1))
    nearer = moved * np.cos(np.clip(turn - spread, 0, np.pi))
    # From inside the sphere any direction may point at a vector.
    nearer = np.where(radius[:, None] >= distance, moved, nearer)
    nearer = np.where(moved == 0, 0.0, nearer)
    np.fill_diagonal(nearer, -np.inf)
    return nearer.max(axis=1, initial=-np.inf) + SLACK * (1 + moved.max(initial=0))


@dataclass
class Assigned:
    """Vectors with their cluster, squared distance and lower bound to all other centroids."""

    cluster: np.ndarray
    distance: np.ndarray
    others: np.ndarray
    scanned: int


def assign(vectors: np.ndarray, centroids: np.ndarray, cluster: np.ndarray | None, others: np.ndarray | None) -> Assigned:
    """Nearest centroids (ties: the smaller number); ``others`` are bounds that already allow for the centroids' moves."""
    if cluster is None:
        cluster, distance = np.zeros(len(vectors), np.int64), np.zeros(len(vectors), np.int64)
        others, unsure = np.zeros(len(vectors)), np.ones(len(vectors), bool)
    else:
        cluster, others = cluster.astype(np.int64), others.astype(np.float64)
        distance = ((vectors.astype(np.int64) - centroids[cluster]) ** 2).sum(1)
        unsure = np.sqrt(distance.astype(np.float64)) * (1 + SLACK) >= others
    if unsure.any():
        every = squared_distances(vectors[unsure], centroids)
        nearest = every.argmin(axis=1)
        row = np.arange(len(every))
        cluster[unsure], distance[unsure] = nearest, every[row, nearest]
        every[row, nearest] = np.iinfo(np.int64).max
        others[unsure] = np.sqrt(every.min(axis=1).astype(np.float64)) * (1 - SLACK)
    return Assigned(cluster, distance, others, int(unsure.sum()))


BLOCK = "ids array<{id}>, vectors binary, width int, cluster binary, others binary, distance binary, scanned long, {sums}"
SUMS = "clusters array<int>, counts array<long>, radii array<double>, sums array<array<long>>"


def _block(ids: pa.Array, vectors: np.ndarray, found: Assigned) -> dict:
    """One stored row: vectors in the smallest integer type that holds them, and per cluster count, radius and sum."""
    widest = int(np.abs(vectors).max(initial=0))
    width = next(w for w in (1, 2, 4) if widest < 1 << (8 * w - 1))
    there, group = np.unique(found.cluster, return_inverse=True)
    order = np.argsort(group, kind="stable")
    starts = np.searchsorted(group[order], np.arange(len(there)))
    farthest = np.maximum.reduceat(found.distance[order], starts)
    return {"ids": ids.to_pylist(), "vectors": vectors.astype(f"<i{width}").tobytes(), "width": width,
            "cluster": found.cluster.astype("<i4").tobytes(), "others": found.others.astype("<f8").tobytes(),
            "distance": found.distance.astype("<i8").tobytes(), "scanned": found.scanned,
            "clusters": there.tolist(), "counts": np.bincount(group).tolist(),
            "radii": (np.sqrt(farthest.astype(np.float64)) * (1 + SLACK)).tolist(),
            "sums": np.add.reduceat(vectors[order].astype(np.int64), starts, axis=0).tolist()}


def _pack(vectors: DataFrame, size: int, centroids: np.ndarray) -> DataFrame:
    """Blocks of vectors, each compared with all centroids."""
    schema = BLOCK.format(id=vectors.schema["id"].dataType.simpleString(), sums=SUMS)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                rows = part.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
                yield _record(_block(part.column(0), rows, assign(rows, centroids, None, None)), part.schema.field(0).type)

    return vectors.mapInArrow(run, schema)


def _record(block: dict, id_type: pa.DataType) -> pa.RecordBatch:
    types = {"ids": pa.list_(id_type), "width": pa.int32(), "clusters": pa.list_(pa.int32())}
    return pa.RecordBatch.from_arrays([pa.array([v], types.get(k)) for k, v in block.items()], list(block))


def _reassign(blocks: DataFrame, size: int, centroids: np.ndarray, nearer: np.ndarray) -> DataFrame:
    """The blocks with clusters and bounds for moved ``centroids``; ``nearer`` comes from :func:`approach`."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                vectors, width, cluster, others = (batch.column(k)[row].as_py() for k in range(1, 5))
                rows = np.frombuffer(vectors, f"<i{width}").reshape(-1, size)
                cluster = np.frombuffer(cluster, "<i4")
                found = assign(rows, centroids, cluster, np.frombuffer(others, "<f8") - nearer[cluster])
                yield _record(_block(batch.column(0)[row].values, rows, found), batch.schema.field(0).type.value_type)

    return blocks.mapInArrow(run, blocks.schema)


def _totals(blocks: DataFrame, size: int, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count, radius and component sums of every cluster; only these reach the driver."""
    parts = blocks.select(F.explode(F.arrays_zip("clusters", "counts", "radii", "sums")).alias("c"))
    rows = parts.groupBy(F.col("c.clusters").alias("cluster")).agg(
        F.sum("c.counts").alias("n"), F.max("c.radii").alias("radius"), *[F.sum(F.col("c.sums")[d]).alias(f"s{d}") for d in range(size)]).collect()
    count, radius, total = np.zeros(k, np.int64), np.zeros(k), np.zeros((k, size), np.int64)
    for row in rows:
        count[row["cluster"]], radius[row["cluster"]], total[row["cluster"]] = row["n"], row["radius"], row[3:]
    return count, radius, total


def cluster_vectors(vectors: DataFrame, size: int, k: int, order: Column, rounds: int = 5) -> DataFrame:
    """Cluster ``vectors`` (``id, vector`` of ``size`` whole numbers) around ``k`` centroids.

    The centroids start as the first ``k`` vectors by ``order`` (an expression
    over ``id``; equal ones by their components). Each round assigns every
    vector to its nearest centroid (ties: smaller number) and moves every
    centroid that has vectors to the floor of their mean; then vectors are
    assigned once more. With fewer than ``k`` vectors, each is a centroid.

    Returns ``id, cluster, distance`` (squared), ``cluster_inertia, inertia``
    and ``centroid`` for every row; ids may be null or repeat.
    """
    first = vectors.orderBy(order, "vector").limit(k).select("vector").collect()
    centroids = np.array([r["vector"] for r in first], np.int64).reshape(-1, size)
    if not len(centroids):
        return vectors.select("id", F.lit(0).alias("cluster"), *[F.lit(0).cast("long").alias(c) for c in ("distance", "cluster_inertia", "inertia")],
                              F.col("vector").alias("centroid"))
    blocks = written(_pack(vectors, size, centroids), "vector_blocks")
    for _ in range(rounds):
        count, radius, total = _totals(blocks, size, len(centroids))
        moved = np.where(count[:, None] > 0, total // np.maximum(count, 1)[:, None], centroids)
        nearer = approach(centroids, moved, radius)
        centroids = moved
        blocks = written(_reassign(blocks, size, centroids, nearer), "vector_blocks")

    rows = written(_unpack(blocks), "vector_clusters")
    inertia = rows.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    whole = inertia.agg(F.sum("cluster_inertia")).first()[0]
    table = rows.sparkSession.createDataFrame([(i, c) for i, c in enumerate(centroids.tolist())], "number int, centroid array<long>")
    # One row per centroid.
    of_cluster = inertia.join(table, F.col("cluster") == F.col("number")).select("number", "cluster_inertia", F.lit(whole).cast("long").alias("inertia"), "centroid")
    return rows.join(F.broadcast(of_cluster), F.col("cluster") == F.col("number")).drop("number")


def _unpack(blocks: DataFrame) -> DataFrame:
    id_type = blocks.schema["ids"].dataType.elementType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[row].values, pa.array(np.frombuffer(batch.column(1)[row].as_py(), "<i4")),
                     pa.array(np.frombuffer(batch.column(2)[row].as_py(), "<i8"))], ["id", "cluster", "distance"])

    return blocks.select("ids", "cluster", "distance").mapInArrow(run, f"id {id_type}, cluster int, distance long")


def centroid_digest(centroid: str = "centroid") -> Column:
    """SHA-256 of the components as decimal numbers joined by commas."""
    return F.sha2(F.array_join(F.transform(centroid, lambda x: x.cast("string")), ",").cast("binary"), 256)


def first_by_digest(salt: int) -> Column:
    """An order of ids that looks random and is the same in every run."""
    return F.sha2(F.concat(F.lit(f"{salt}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))).cast("binary"), 256)
