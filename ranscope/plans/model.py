"""The network model of the current load, written once and read by every job.

Extracting the topology touches dozens of classes of the staged objects, and
every audit, relation resolution and external-cell check needs the same
cells. Planning each job from the raw staged rows would rebuild the cells
inside every relation and audit (hundreds of scans in one plan). Instead the
model writes, below the shared folder:

* ``snapshot``: the current load's distinct objects with their normalised
  class, partitioned by vendor and class, so each extractor reads only its
  class's files;
* ``nodes``, ``sites``, ``cells``, ``relations``, the external definitions and the typed cell
  parameters of each technology, each built from the written snapshot and
  the written cells.

A table is built only when it is not there yet. Its folder is keyed by a
fingerprint of the input tables (path, size, modification time, file count)
and of the extraction code, so a new load, a changed table or changed code
gives a new folder and nothing stale is read. A table counts once its write
has finished, so concurrent jobs never read a partial table.
"""

from __future__ import annotations

import hashlib
from functools import cached_property
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranscope.operators import snapshot as snap
from ranscope.operators import versions
from ranscope.plans import externals as ext
from ranscope.plans import params as prm
from ranscope.plans import relations as rel
from ranscope.plans import topology as topo
from ranscope.session import shared_dir
from ranscope.tables import NetworkTables

INPUTS = ("mo_records", "cm_loads", "lte_frequency_bands")
# Modules whose logic decides the model's content.
CODE = (("ranscope.functions", ("attrs.py", "classes.py", "radio.py")),
        ("ranscope.operators", ("snapshot.py",)),
        ("ranscope.plans", ("topology.py", "relations.py", "externals.py", "params.py", "model.py")))


def _code_digest() -> str:
    h = hashlib.sha256()
    for pkg, names in CODE:
        for name in names:
            h.update((resources.files(pkg) / name).read_bytes())
    return h.hexdigest()[:16]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Digest of the inputs' metadata: path, length, modification time and, for folders, file count."""
    h = hashlib.sha256(_code_digest().encode())
    for path in paths:
        fs, hpath = _fs(spark, path)
        status = fs.getFileStatus(hpath)
        summary = fs.getContentSummary(hpath)
        h.update(f"{path}|{summary.getLength()}|{summary.getFileCount()}|{status.getModificationTime()}".encode())
    return h.hexdigest()[:24]


class NetworkModel:
    """Tables of the current load's network, materialised on first use."""

    def __init__(self, spark: SparkSession, tables: NetworkTables):
        self.spark = spark
        self.t = tables
        paths = [f"{tables.folder}/{name}.parquet" for name in INPUTS]
        self.base = f"{shared_dir(spark)}/ranscope/model/{input_fingerprint(spark, paths)}"

    def _table(self, name: str, build, partition_by: tuple[str, ...] = ()) -> DataFrame:
        folder = f"{self.base}/{name}"
        built = versions.latest(self.spark, folder)
        return built if built is not None else versions.write(build(), folder, partition_by=partition_by)

    @cached_property
    def snapshot(self) -> DataFrame:
        """Current load's distinct objects with ``cls``, partitioned by vendor and class."""
        return self._table("snapshot", lambda: snap.with_class(snap.current_rows(self.t.mo_records, self.t.cm_loads)),
                           ("vendor", "cls"))

    @cached_property
    def nodes(self) -> DataFrame:
        return self._table("nodes", lambda: topo.all_nodes(self.snapshot))

    @cached_property
    def sites(self) -> DataFrame:
        return self._table("sites", lambda: topo.all_sites(self.snapshot))

    @cached_property
    def cells(self) -> DataFrame:
        return self._table("cells", lambda: topo.all_cells(self.snapshot))

    @cached_property
    def relations(self) -> DataFrame:
        return self._table("relations", lambda: rel.all_relations(self.snapshot, self.cells))

    def externals(self, technology: str) -> DataFrame:
        """Definitions of one target technology, every vendor."""
        return self._table(f"{technology.lower()}_external_cells",
                           lambda: ext.external_definitions(self.snapshot, technology, cells=self.cells))

    def params(self, technology: str) -> DataFrame:
        """Typed cell parameters of one technology, every vendor."""
        return self._table(f"{technology.lower()}_cells_data",
                           lambda: prm.cell_params(self.snapshot, technology, self.t.lte_frequency_bands,
                                                   self.cells))


def vendor_rows(model: NetworkModel, vendor: str) -> DataFrame:
    """Snapshot rows of one vendor (partition pruned)."""
    return model.snapshot.where(F.col("vendor") == vendor)
