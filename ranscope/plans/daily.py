"""The daily runs: load registration, baseline, audits and the cell registry.

Each run reads the input tables of a folder, writes every table it produces
as a new version in a fresh folder below ``spark.checkpoint.dir`` (inputs are
never overwritten) and returns the written result read back, so the lineage
of what follows starts at a table on shared storage and a lost executor only
recomputes the step it was running.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranscope.operators import loads as load_ops
from ranscope.operators import state, versions
from ranscope.plans import audits
from ranscope.plans.load import register_cells
from ranscope.plans.model import NetworkModel
from ranscope.plans import baseline as bl
from ranscope.plans import relations as rel
from ranscope.plans import topology as topo
from ranscope.plans.topology import GSM, LTE, UMTS
from ranscope.session import new_run_dir
from ranscope.tables import NetworkTables


def registry_time(loads: DataFrame) -> _dt.datetime:
    """Latest time in the registry: a reproducible default ``as_of`` of registry runs."""
    row = loads.agg(F.max(F.greatest("start_time", F.coalesce("end_time", "start_time")))).first()
    return row[0] if row and row[0] is not None else _dt.datetime(1970, 1, 1)


def current_load_date(loads: DataFrame) -> _dt.date:
    """Start date of the current load: the default ``as_of`` of findings."""
    row = loads.where(F.col("is_current_load")).agg(F.max("start_time")).first()
    return (row[0] if row and row[0] is not None else _dt.datetime(1970, 1, 1)).date()


def register_load(spark: SparkSession, t: NetworkTables, as_of=None) -> DataFrame:
    """Register a new load; write the new registry version and return it."""
    loads = t.cm_loads
    as_of = as_of if as_of is not None else registry_time(loads)
    return state.write_version(load_ops.register_load(loads, as_of), spark, "load_registration", "cm_loads")


def complete_load(spark: SparkSession, t: NetworkTables, status: str = "SUCCESS", as_of=None) -> DataFrame:
    """Close the running load as ``status``; a status other than SUCCESS or FAILED writes nothing."""
    closed = load_ops.complete_load(t.cm_loads, status, as_of)
    return state.write_version(closed, spark, "load_completion", "cm_loads")


def _current_distinct(t: NetworkTables) -> DataFrame:
    """Distinct objects of the current load, read from the network model's written snapshot."""
    return NetworkModel(t.spark, t).snapshot


def reconcile_baseline_findings(t: NetworkTables, as_of=None) -> DataFrame:
    """Today's baseline findings aged against the previous findings table."""
    as_of = as_of if as_of is not None else current_load_date(t.cm_loads)
    counts = bl.parameter_value_counts(_current_distinct(t), t.process_config, t.parameter_ignore_list)
    current = bl.baseline_discrepancies(counts, None, t.process_config)
    return state.reconcile_findings(current, t.baseline_findings_prev, bl.FINDING_KEY, as_of)


def refresh_baseline(spark: SparkSession, t: NetworkTables, as_of=None) -> DataFrame:
    """Upsert the kept baseline with today's modes; write the new version and return the changes."""
    as_of = as_of if as_of is not None else _dt.datetime.combine(current_load_date(t.cm_loads), _dt.time())
    counts = bl.parameter_value_counts(_current_distinct(t), t.process_config, t.parameter_ignore_list)
    refreshed = bl.refresh_baseline(bl.network_baseline(counts), t.baseline_prev, as_of)
    run = new_run_dir(spark, "baseline_refresh")
    out = state.write_version(refreshed, spark, "baseline_refresh", "baseline_changes", run)
    state.write_version(out.select("date_time", *bl.BASELINE_KEY, "bvalue"), spark, "baseline_refresh",
                        "network_baseline", run)
    return out


def run_baseline(spark: SparkSession, t: NetworkTables, as_of=None) -> DataFrame:
    """Daily baseline: counts, modes and aged findings, each written as a table.

    Every step reads the table the step before wrote, so the counts (the
    only step that reads the staged objects) run once.
    """
    as_of = as_of if as_of is not None else current_load_date(t.cm_loads)
    run = new_run_dir(spark, "baseline_run")
    counts = state.write_version(
        bl.parameter_value_counts(_current_distinct(t), t.process_config, t.parameter_ignore_list),
        spark, "baseline_run", "parameter_value_counts", run)
    baseline = state.write_version(bl.network_baseline(counts), spark, "baseline_run", "network_baseline", run)
    current = bl.baseline_discrepancies(counts, baseline, t.process_config)
    aged = state.reconcile_findings(current, t.baseline_findings_prev, bl.FINDING_KEY, as_of)
    return state.write_version(aged, spark, "baseline_run", "baseline_findings", run)


# Finding keys of the audits.
EXTERNAL_KEY = ["ext_vendor", "owner_node", "name", "cell_vendor"]
ONE_WAY_KEY = rel.RELATION_COLUMNS
COSITE_KEY = ["vendor", "technology", "node", "site", "source_cell", "target_cell"]
REDUNDANT_KEY = ["vendor", "technology", "owner_node", "name"]


AUDITS = ("inconsistent_gsm_externals", "inconsistent_umts_externals", "inconsistent_lte_externals",
          "missing_one_way_relations", "missing_cosite_relations", "redundant_externals")


def aged_audit(t: NetworkTables, name: str, as_of=None) -> DataFrame:
    """One audit's findings aged against its last run before ``as_of``, kept for the next run."""
    as_of = as_of if as_of is not None else current_load_date(t.cm_loads)
    day = f"{as_of:%Y-%m-%d}"
    found, key = audit_findings_one(NetworkModel(t.spark, t), name)
    folder = versions.folder_of(t.spark, name, t.folder)
    return versions.write(state.reconcile_findings(found, versions.latest(t.spark, folder, before=day), key, as_of), folder, f"{day}-")


def audit_findings_one(model: NetworkModel, name: str):
    """Findings of one audit, from the model's written cells, relations, externals and parameters."""
    for tech in (GSM, UMTS, LTE):
        if name == f"inconsistent_{tech.lower()}_externals":
            found = audits.inconsistent_externals(model.externals(tech), model.params(tech), tech)
            return found, EXTERNAL_KEY + [c for c in found.columns if c not in EXTERNAL_KEY]
    if name == "redundant_externals":
        defs = topo.union_all([model.externals(tech).select("vendor", "technology", "owner_node", "name",
                                                            "matched_cell")
                               for tech in (GSM, UMTS, LTE)])
        return audits.redundant_externals(defs), REDUNDANT_KEY
    if name == "missing_one_way_relations":
        return audits.missing_one_way_relations(model.relations, model.cells), ONE_WAY_KEY
    if name == "missing_cosite_relations":
        return audits.missing_cosite_relations(model.cells, model.relations), COSITE_KEY
    raise ValueError(f"unknown audit {name!r}")


def run_audits(t: NetworkTables, as_of=None) -> DataFrame:
    """Daily audits, each aged against its last run; one row per audit with the number of findings."""
    summaries = [aged_audit(t, name, as_of).agg(F.count(F.lit(1)).alias("findings"), F.max("age").alias("oldest_age"))
                 .select(F.lit(name).alias("audit"), "findings", "oldest_age") for name in AUDITS]
    return topo.union_all(summaries)


def merge_cell_registry(spark: SparkSession, t: NetworkTables) -> DataFrame:
    """Register the cells of the current load in the folder's lasting registry and return it."""
    return register_cells(spark, versions.folder_of(spark, "cell_registry", t.folder), t.mo_records, t.cm_loads,
                          NetworkModel(spark, t).cells)
