"""The daily configuration load: from the dump inbox to a vendor-neutral network.

Steps, each a DataFrame plan whose result is written as a table version in
the run's folder (so a lost executor only recomputes the step it was on and
later steps read what was written):

1. register a new load (a leftover RUNNING load becomes FAILED);
2. unpack and route the inbox, parse every dump format, stage the objects
   under the new load id and write the rejected files and objects;
3. keep enabled vendor and technology pairs, consolidate the formats into
   one table partitioned by vendor and class;
4. build controllers, sites, cells, typed cell parameters, neighbour
   relations and external cell definitions from the consolidated objects;
5. register the load's cells under stable keys next to those already known;
6. mark the load SUCCESS.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranscope.operators import loads as load_ops
from ranscope.operators import snapshot, state, versions
from ranscope.plans import externals as ext
from ranscope.plans import params as prm
from ranscope.plans import relations as rel
from ranscope.plans import topology as topo
from ranscope.plans.topology import GSM, LTE, UMTS
from ranscope.session import new_run_dir
from ranscope.sources import inbox

JOB = "daily_configuration_load"
REGISTRY_KEY = ["vendor", "technology", "cell"]


def consolidate(rows: DataFrame) -> DataFrame:
    """Staged objects of all formats as one table: exact repeats once, class names normalised.

    Columns: the staged columns plus ``cls`` (normalised class). Written
    partitioned by vendor and class, it is the one-table-per-vendor-and-class
    layout the extractors read with partition pruning.
    """
    return snapshot.with_class(snapshot.distinct_rows(rows))


def network_tables(rows: DataFrame, cells: DataFrame, bands: DataFrame) -> dict[str, DataFrame]:
    """The topology tables of one consolidated snapshot besides its cells, by table name.

    ``cells`` is the snapshot's written cells table: relations and external
    definitions resolve their ends against it instead of rebuilding it.
    """
    tables = {"nodes": topo.all_nodes(rows), "sites": topo.all_sites(rows),
              "relations": rel.all_relations(rows, cells)}
    for tech in (GSM, UMTS, LTE):
        name = tech.lower()
        tables[f"{name}_cells_data"] = prm.cell_params(rows, tech, bands, cells)
        tables[f"{name}_external_cells"] = ext.external_definitions(rows, tech, cells=cells)
    return tables


def register_cells(spark: SparkSession, folder: str, records: DataFrame, loads: DataFrame, cells: DataFrame) -> DataFrame:
    """Add the cells not yet known to the lasting registry in ``folder``; return its new version.

    The first version starts from the cells of every successful load in
    ``records``. Nothing is updated or deleted, so a cell keeps its key while
    it is missing from loads.
    """
    known = versions.latest(spark, folder)
    if known is None:
        earlier = snapshot.with_class(snapshot.rows_of_loads(records, snapshot.successful_loads(loads)))
        known = state.insert_new(None, topo.all_cells(earlier), REGISTRY_KEY, "cell_pk")
    return versions.write(state.insert_new(known, cells, REGISTRY_KEY, "cell_pk"), folder)


def daily_load(spark: SparkSession, files: DataFrame, records: DataFrame, loads: DataFrame,
               supported: DataFrame, bands: DataFrame, as_of, registry_folder: str) -> dict[str, DataFrame]:
    """Run the daily load; returns every table written, by name.

    ``files`` is the dump inbox, ``records`` the staged objects of earlier
    loads (they seed the cell registry), ``loads`` the load registry,
    ``supported`` the enabled vendor and technology pairs, ``bands`` the LTE
    band plan and ``registry_folder`` the place of the lasting cell registry.
    """
    run = new_run_dir(spark, JOB)
    written: dict[str, DataFrame] = {}

    def keep(name: str, df: DataFrame, *partition_by: str) -> DataFrame:
        written[name] = versions.write(df, f"{run}/{name}", partition_by=partition_by)
        return written[name]

    registry = keep("cm_loads_running", load_ops.register_load(loads, as_of))
    load_id = registry.where(F.col("is_current_load")).first()["load_id"]

    parsed = keep("parsed", inbox.parse_leaves(inbox.leaves_with_format(files)))
    staged, rejects = inbox.split_staged(parsed)
    staged = keep("staged", snapshot.with_technology(staged.withColumn("load_id", F.lit(load_id).cast("bigint")), supported))
    unsupported = staged.where(F.col("unsupported").isNotNull()).select("filename", F.col("unsupported").alias("reason"))
    keep("rejected", rejects.union(unsupported).groupBy("filename", "reason").agg(F.count(F.lit(1)).alias("objects")))
    enabled = staged.where(F.col("unsupported").isNull()).drop("technology", "unsupported")
    consolidated = keep("mo_records", consolidate(enabled), "vendor", "cls")

    cells = keep("cells", topo.all_cells(consolidated))
    for name, df in network_tables(consolidated, cells, bands).items():
        keep(name, df)

    written["cell_registry"] = register_cells(spark, registry_folder, records, loads, cells)

    keep("cm_loads", load_ops.complete_load(registry, "SUCCESS", as_of))
    return written


def table_sizes(tables: dict[str, DataFrame]) -> DataFrame:
    """(table, rows) of every table."""
    return topo.union_all([df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
                           for name, df in tables.items()])
