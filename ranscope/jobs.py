"""Jobs over a network folder: each takes (spark, folder) and returns a DataFrame.

A folder holds the staged managed objects (``mo_records``), the load registry
(``cm_loads``), the raw dump inbox (``dump_files``) and the small settings
tables. Jobs read what they need lazily; stateful jobs write their new table
versions below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranscope.functions.classes import normalized_mo
from ranscope.operators import quality, snapshot, state, versions
from ranscope.plans import baseline as bl
from ranscope.plans import attribute_names, code_plan, exports, nearby, nearest_scope, profiles, radio_codes
from ranscope.plans import audits as aud
from ranscope.plans import daily
from ranscope.plans import load as daily_load
from ranscope.plans.model import NetworkModel, vendor_rows
from ranscope.plans import externals as ext
from ranscope.plans import params as prm
from ranscope.plans import relations as rel
from ranscope.plans import topology as topo
from ranscope.plans import trees
from ranscope.session import new_run_dir
from ranscope.sources import archives, catalog, formats, inbox, object_exports, staged_csv, text_dumps, workbook_csv, workbooks, xml_dumps
from ranscope.streaming import inbox as inbox_stream
from ranscope.streaming.configuration import run_live_baseline, run_live_configuration
from ranscope.tables import NetworkTables


def _tables(spark: SparkSession, folder: str) -> NetworkTables:
    return NetworkTables(spark, folder)


def _current(t: NetworkTables, distinct: bool = False) -> DataFrame:
    return snapshot.with_class(snapshot.current_rows(t.mo_records, t.cm_loads, distinct=distinct))


def current_load_start(t: NetworkTables) -> _dt.datetime:
    """Start time of the current load: the default ``as_of`` of stateful jobs.

    A scalar read of the registry (a few hundred rows a year), so every run over
    the same load is reproducible.
    """
    row = t.cm_loads.where(F.col("is_current_load")).agg(F.max("start_time")).first()
    return row[0] if row and row[0] is not None else _dt.datetime(1970, 1, 1)


# ------------------------------------------------------------------ topology

def nodes_ericsson(spark, folder):
    return topo.nodes_ericsson(_current(_tables(spark, folder)))


def nodes_huawei(spark, folder):
    return topo.nodes_huawei(_current(_tables(spark, folder)))


def nodes_zte(spark, folder):
    return topo.nodes_zte(_current(_tables(spark, folder)))


def nodes_nokia(spark, folder):
    return topo.nodes_nokia(_current(_tables(spark, folder)))


def sites_ericsson(spark, folder):
    return topo.sites_ericsson(_current(_tables(spark, folder)))


def sites_huawei(spark, folder):
    return topo.sites_huawei(_current(_tables(spark, folder)))


def sites_zte(spark, folder):
    return topo.sites_zte(_current(_tables(spark, folder)))


def sites_nokia(spark, folder):
    return topo.sites_nokia(_current(_tables(spark, folder)))


def cells_ericsson(spark, folder):
    return topo.cells_ericsson(_current(_tables(spark, folder)))


def cells_huawei(spark, folder):
    return topo.cells_huawei(_current(_tables(spark, folder)))


def cells_zte(spark, folder):
    return topo.cells_zte(_current(_tables(spark, folder)))


def cells_nokia(spark, folder):
    return topo.cells_nokia(_current(_tables(spark, folder)))


# ------------------------------------------------------------------ baseline

def _current_distinct(t: NetworkTables) -> DataFrame:
    """Distinct objects of the current load: the network model's snapshot, partitioned by vendor and class."""
    return NetworkModel(t.spark, t).snapshot


def select_baseline_parameters(spark, folder):
    t = _tables(spark, folder)
    return bl.select_baseline_parameters(t.mo_records, t.process_config, t.parameter_ignore_list)


def unpivot_parameters(spark, folder):
    t = _tables(spark, folder)
    return bl.unpivot_parameters(_current_distinct(t), t.process_config, t.parameter_ignore_list)


def _counts(t: NetworkTables, **kw) -> DataFrame:
    return bl.parameter_value_counts(_current_distinct(t), t.process_config, t.parameter_ignore_list, **kw)


def parameter_value_counts(spark, folder):
    return _counts(_tables(spark, folder))


def value_counts_by_controller(spark, folder):
    return _counts(_tables(spark, folder), vendors=[topo.HUAWEI], technologies=[topo.GSM, topo.UMTS])


def value_counts_by_tracking_area(spark, folder):
    return _counts(_tables(spark, folder), vendors=[topo.HUAWEI], technologies=[topo.LTE])


def network_baseline(spark, folder):
    return bl.network_baseline(_counts(_tables(spark, folder)))


def baseline_discrepancies(spark, folder):
    t = _tables(spark, folder)
    return bl.baseline_discrepancies(_counts(t), None, t.process_config)


def _current_all_classes(t: NetworkTables) -> DataFrame:
    """Distinct current objects read straight from the staged table.

    Jobs that read every class scan the staged table once and deduplicate;
    jobs that read a few classes use the model's snapshot, whose class
    partitions they prune.
    """
    return snapshot.current_rows(t.mo_records, t.cm_loads, distinct=True)


def global_parameter_baseline(spark, folder):
    t = _tables(spark, folder)
    long = bl.unpivot_parameters(_current_all_classes(t), t.process_config, t.parameter_ignore_list,
                                 with_technology=True)
    return bl.global_baseline(long)


def parameter_drift_between_loads(spark, folder):
    t = _tables(spark, folder)
    cfg, ign = t.process_config, t.parameter_ignore_list
    new = bl.network_baseline(bl.parameter_value_counts(_current_distinct(t), cfg, ign))
    old_rows = snapshot.rows_of_loads(t.mo_records, snapshot.latest_successful_load(t.cm_loads))
    old = bl.network_baseline(bl.parameter_value_counts(old_rows, cfg, ign))
    return bl.baseline_drift(old, new)


# ------------------------------------------------------------------ profiling and load hygiene

def normalize_mo_class_names(spark, folder):
    t = _tables(spark, folder)
    trip = t.mo_records.select("vendor", "format", "mo").distinct()
    return trip.select("vendor", "format", "mo", normalized_mo(F.col("mo"), F.col("format")).alias("normalized_mo"))


def current_load_objects(spark, folder):
    t = _tables(spark, folder)
    return quality.load_objects(snapshot.current_rows(t.mo_records, t.cm_loads, distinct=False))


def dirty_value_census(spark, folder):
    return quality.dirty_value_census(_tables(spark, folder).mo_records)


def repeated_object_report(spark, folder):
    return quality.repeated_object_report(_tables(spark, folder).mo_records)


def approx_distinct_parameter_values(spark, folder):
    return quality.approx_distinct_values(_tables(spark, folder).mo_records)


def load_inventory_summary(spark, folder):
    t = _tables(spark, folder)
    return quality.load_inventory_summary(t.mo_records, t.cm_loads)


def controller_object_volume(spark, folder):
    t = _tables(spark, folder)
    return quality.controller_object_volume(_current_distinct(t))


def filter_supported_technologies(spark, folder):
    t = _tables(spark, folder)
    return snapshot.filter_supported(t.mo_records, t.supported_technologies)


# ------------------------------------------------------------------ external cell definitions

def _model(spark, folder) -> NetworkModel:
    return NetworkModel(spark, _tables(spark, folder))


def _externals(spark, folder, technology, vendor):
    m = _model(spark, folder)
    return ext.vendor_externals(vendor_rows(m, vendor), technology, vendor, m.cells)


def gsm_externals_ericsson(spark, folder):
    return _externals(spark, folder, topo.GSM, topo.ERICSSON)


def umts_externals_ericsson(spark, folder):
    return _externals(spark, folder, topo.UMTS, topo.ERICSSON)


def lte_externals_ericsson(spark, folder):
    return _externals(spark, folder, topo.LTE, topo.ERICSSON)


def gsm_externals_huawei(spark, folder):
    return _externals(spark, folder, topo.GSM, topo.HUAWEI)


def umts_externals_huawei(spark, folder):
    return _externals(spark, folder, topo.UMTS, topo.HUAWEI)


def lte_externals_huawei(spark, folder):
    return _externals(spark, folder, topo.LTE, topo.HUAWEI)


def gsm_externals_nokia(spark, folder):
    return _externals(spark, folder, topo.GSM, topo.NOKIA)


def umts_externals_nokia(spark, folder):
    return _externals(spark, folder, topo.UMTS, topo.NOKIA)


def lte_externals_nokia(spark, folder):
    return _externals(spark, folder, topo.LTE, topo.NOKIA)


def externals_zte(spark, folder):
    m = _model(spark, folder)
    return ext.zte_externals(vendor_rows(m, topo.ZTE), m.cells)


# ------------------------------------------------------------------ neighbour relations

def _relations(fn):
    def job(spark, folder):
        return fn(_model(spark, folder).snapshot)
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


def relations_ericsson_2g(spark, folder):
    """NREL (to 2G) and UTRAN_NREL (to 3G) relations of 2G cells, unknown targets kept."""
    m = _model(spark, folder)
    return rel.relations_ericsson_2g(vendor_rows(m, topo.ERICSSON), m.cells)


relations_ericsson_3g3g = _relations(rel.relations_ericsson_3g3g)
relations_ericsson_3g_external = _relations(rel.relations_ericsson_3g_external)
relations_huawei_2g2g = _relations(rel.relations_huawei_2g2g)
relations_huawei_2g_irat = _relations(rel.relations_huawei_2g_irat)
relations_huawei_3g3g = _relations(rel.relations_huawei_3g3g)
relations_huawei_3g_irat = _relations(rel.relations_huawei_3g_irat)
relations_huawei_4g = _relations(rel.relations_huawei_4g)
relations_zte = _relations(rel.relations_zte)
relations_nokia_2g = _relations(rel.relations_nokia_2g)
relations_nokia_3g = _relations(rel.relations_nokia_3g)
relations_nokia_4g3g = _relations(rel.relations_nokia_4g3g)


# ------------------------------------------------------------------ cell parameters

def _params(fn, with_bands=False):
    def job(spark, folder):
        t = _tables(spark, folder)
        m = NetworkModel(spark, t)
        return fn(m.snapshot, t.lte_frequency_bands, m.cells) if with_bands else fn(m.snapshot, m.cells)
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


gsm_params_ericsson = _params(prm.gsm_params_ericsson)
gsm_params_huawei = _params(prm.gsm_params_huawei)
gsm_params_zte = _params(prm.gsm_params_zte)
gsm_params_nokia = _params(prm.gsm_params_nokia)
umts_params_ericsson = _params(prm.umts_params_ericsson)
umts_params_huawei = _params(prm.umts_params_huawei)
umts_params_zte = _params(prm.umts_params_zte)
umts_params_nokia = _params(prm.umts_params_nokia)
lte_params_ericsson = _params(prm.lte_params_ericsson)
lte_params_huawei = _params(prm.lte_params_huawei, with_bands=True)
lte_params_zte = _params(prm.lte_params_zte)
lte_params_nokia = _params(prm.lte_params_nokia)


# ------------------------------------------------------------------ audits

def _audit(name):
    def job(spark, folder, as_of=None):
        return daily.aged_audit(_tables(spark, folder), name, as_of)
    job.__name__ = name
    job.__doc__ = f"Findings of the {name.replace('_', ' ')} audit, aged against its last run."
    return job


inconsistent_gsm_externals = _audit("inconsistent_gsm_externals")
inconsistent_umts_externals = _audit("inconsistent_umts_externals")
inconsistent_lte_externals = _audit("inconsistent_lte_externals")
missing_one_way_relations = _audit("missing_one_way_relations")
missing_cosite_relations = _audit("missing_cosite_relations")
redundant_externals = _audit("redundant_externals")


def _level_discrepancies(spark, folder, level, with_config):
    t = _tables(spark, folder)
    m = NetworkModel(spark, t)
    return aud.discrepancies(m.snapshot, t.managed_objects, level, t.process_config if with_config else None,
                             cells=m.cells, ignore=t.parameter_ignore_list)


def cell_discrepancies(spark, folder):
    return _level_discrepancies(spark, folder, aud.CELL_LEVEL, True)


def site_discrepancies(spark, folder):
    return _level_discrepancies(spark, folder, aud.SITE_LEVEL, False)


def node_discrepancies(spark, folder):
    return _level_discrepancies(spark, folder, aud.NODE_LEVEL, False)


def normalized_param_discrepancies(spark, folder):
    t = _tables(spark, folder)
    long = bl.unpivot_parameters(_current_all_classes(t), t.process_config, t.parameter_ignore_list,
                                 with_technology=True)
    return aud.normalized_param_discrepancies(NetworkModel(spark, t).params(topo.UMTS), bl.global_baseline(long))


# ------------------------------------------------------------------ daily runs and state

def load_registration(spark, folder, as_of=None):
    return daily.register_load(spark, _tables(spark, folder), as_of)


def load_completion(spark, folder, status="SUCCESS", as_of=None):
    return daily.complete_load(spark, _tables(spark, folder), status, as_of)


def reconcile_baseline_findings(spark, folder, as_of=None):
    return daily.reconcile_baseline_findings(_tables(spark, folder), as_of)


def baseline_refresh(spark, folder, as_of=None):
    return daily.refresh_baseline(spark, _tables(spark, folder), as_of)


def baseline_run(spark, folder, as_of=None):
    return daily.run_baseline(spark, _tables(spark, folder), as_of)


def audit_run(spark, folder, as_of=None):
    return daily.run_audits(_tables(spark, folder), as_of)


def cell_registry_merge(spark, folder):
    return daily.merge_cell_registry(spark, _tables(spark, folder))


# ------------------------------------------------------------------ trees and catalogs

def mo_class_tree(spark, folder):
    return trees.mo_class_tree(spark, _tables(spark, folder).managed_objects)


def network_tree(spark, folder):
    m = _model(spark, folder)
    return trees.network_tree(m.nodes, m.sites, m.cells)


def network_tree_items(spark, folder):
    m = _model(spark, folder)
    return trees.network_tree_items(m.nodes, m.sites, m.cells)


def infer_mo_catalog(spark, folder):
    return catalog.infer_catalog(_tables(spark, folder).mo_records)


def wide_gcell_table(spark, folder):
    return catalog.project_catalog(_current_distinct(_tables(spark, folder)), topo.HUAWEI, "GCELL")


# ------------------------------------------------------------------ dump intake

def _leaves(t: NetworkTables) -> DataFrame:
    return inbox.leaves_with_format(t.dump_files)


def _staged(spark, job: str, parsed: DataFrame, columns: list[str]) -> DataFrame:
    """Write a parse result (objects and rejects) once, write its rejects, return its objects."""
    run = new_run_dir(spark, job)
    parsed = state.write_version(parsed, spark, job, "parsed", run)
    rows, rejects = xml_dumps.split_parsed(parsed, columns)
    state.write_version(rejects, spark, job, "rejected", run)
    return rows


def expand_archives(spark, folder):
    """Leaf files of the inbox: gzip, tar and zip unpacked recursively by content type."""
    return archives.expand_archives(_tables(spark, folder).dump_files)


def detect_dump_format(spark, folder):
    """Format of every leaf; leaves of unknown format are written to a rejected list."""
    t = _tables(spark, folder)
    run = new_run_dir(spark, "detect_dump_format")
    detected = state.write_version(_leaves(t).select("source_path", "member_path", "size", "format"),
                                   spark, "detect_dump_format", "leaves", run)
    state.write_version(formats.rejected(detected), spark, "detect_dump_format", "rejected", run)
    return detected.select("source_path", "member_path", "format").dropDuplicates(["source_path", "member_path"])


def _xml_job(fmt: str, job: str, columns: list[str]):
    def run(spark, folder):
        parsed = xml_dumps.parse_xml(inbox.of_format(_leaves(_tables(spark, folder)), fmt), fmt)
        return _staged(spark, job, parsed, columns)
    run.__name__ = job
    return run


ingest_bulkcm_dumps = _xml_job("bulkcm", "ingest_bulkcm_dumps", ["filename", "dump_time", "mo", "params"])
ingest_gexport_dumps = _xml_job("gexport", "ingest_gexport_dumps", ["filename", "mo", "params"])
ingest_raml_dumps = _xml_job("raml20", "ingest_raml_dumps", ["filename", "dump_time", "mo", "params"])
ingest_bulkcm_dumps.__doc__ = "Objects of bulk configuration XML dumps, ancestor ids first; rejects written."
ingest_gexport_dumps.__doc__ = "Objects of object-export XML dumps with technique and version; rejects written."
ingest_raml_dumps.__doc__ = "Managed objects of RAML 2.0 dumps with DISTNAME and VERSION; rejects written."


def ingest_cnai_exports(spark, folder):
    """Objects of 2G text exports; objects without a class are written to the rejects."""
    objs = text_dumps.cnai_objects(inbox.of_format(_leaves(_tables(spark, folder)), "cnaiv2"))
    parsed = objs.withColumn("error", F.when(F.col("mo").isNull(), F.lit("object without .class")))
    return _staged(spark, "ingest_cnai_exports", parsed, ["filename", "mo", "params"])


def ingest_mml_scripts(spark, folder):
    """Objects of command-script dumps, each carrying its file's SYSOBJECTID first."""
    return text_dumps.ingest_mml(inbox.of_format(_leaves(_tables(spark, folder)), "mml"))


def _workbook_job(spark, folder, job, leaves_of, read):
    rows = workbooks.sheet_rows(leaves_of(_leaves(_tables(spark, folder))))
    run = new_run_dir(spark, job)
    rows = state.write_version(rows, spark, job, "sheet_rows", run)
    objects, rejects = read(rows)
    state.write_version(rejects, spark, job, "rejected", run)
    return objects


def ingest_vendor_workbooks(spark, folder):
    """Objects of vendor configuration workbooks: a sheet per class, rows 1 to 4 skipped."""
    return _workbook_job(spark, folder, "ingest_vendor_workbooks", inbox.vendor_workbook_leaves,
                         workbooks.ingest_vendor_workbooks)


def ingest_planning_workbooks(spark, folder):
    """Objects of radio planning workbooks with the cover sheet's NE_VERSION first."""
    return _workbook_job(spark, folder, "ingest_planning_workbooks", lambda l: inbox.of_format(l, "rnp"),
                         workbooks.ingest_planning_workbooks)


def load_staged_csv(spark, folder):
    """Fields of headed per-class CSV files; malformed lines are written to a reject table."""
    leaves = inbox.of_format(_leaves(_tables(spark, folder)), "csv")
    run = new_run_dir(spark, "load_staged_csv")
    lines = state.write_version(staged_csv.csv_lines(leaves), spark, "load_staged_csv", "lines", run)
    values, rejects = staged_csv.split_lines(lines)
    state.write_version(rejects, spark, "load_staged_csv", "rejected", run)
    return values


def inbox_stream_format_counts(spark, folder):
    """Files and bytes per detected format, from a Structured Streaming read of the inbox."""
    return inbox_stream.run_format_counts(spark, f"{folder.rstrip('/')}/dump_files.parquet")


# ------------------------------------------------------------------ consolidation and the daily load

def consolidate_vendor_formats(spark, folder):
    """Staged objects of every load and format merged into one table partitioned by vendor and class."""
    merged = daily_load.consolidate(_tables(spark, folder).mo_records)
    return state.write_partitioned(merged, spark, "consolidate_vendor_formats", "mo_records", ["vendor", "cls"])


def load_inbox(spark, folder, as_of=None) -> dict[str, DataFrame]:
    """Daily load from the inbox to topology, parameters, relations and externals; the tables written, by name."""
    t = _tables(spark, folder)
    as_of = as_of if as_of is not None else daily.registry_time(t.cm_loads)
    return daily_load.daily_load(spark, t.dump_files, t.mo_records, t.cm_loads, t.supported_technologies,
                                 t.lte_frequency_bands, as_of, versions.folder_of(spark, "loaded_cells", t.folder))


def daily_configuration_load(spark, folder, as_of=None):
    """The daily load, reported as (table, rows) of everything written."""
    return daily_load.table_sizes(load_inbox(spark, folder, as_of))


# ------------------------------------------------------------------ element exports and workbooks

def _export_objects(spark, folder, job):
    """Objects of all element exports, written once; unreadable and unknown files go to the rejects."""
    run = new_run_dir(spark, job)
    parsed = state.write_version(object_exports.parse_exports(_tables(spark, folder).export_files), spark, job, "parsed", run)
    state.write_version(parsed.where(F.col("error").isNotNull()).select("filename", F.col("error").alias("reason")),
                        spark, job, "rejected", run)
    return object_exports.export_objects(parsed)


def ingest_object_exports(spark, folder):
    """One row per managed object of the northbound and configuration-synchronisation exports."""
    return _export_objects(spark, folder, "ingest_object_exports")


def configuration_change_log(spark, folder):
    """What was added, removed and changed between consecutive exports of each network element."""
    return exports.configuration_changes(_export_objects(spark, folder, "configuration_change_log"))


def live_configuration_stream(spark, folder):
    """Current configuration of every network element, from a Structured Streaming read of the exports."""
    return run_live_configuration(spark, f"{folder.rstrip('/')}/export_files.parquet")


def live_parameter_baseline(spark, folder):
    """The most common value of every parameter in the streamed current configuration; deviating objects are written too."""
    return run_live_baseline(spark, f"{folder.rstrip('/')}/export_files.parquet")[0]


def cell_global_identities(spark, folder):
    """Global identities of 3G and 4G cells per operator; more than one holder is a conflict."""
    merged = exports.merged_configuration(None, _export_objects(spark, folder, "cell_global_identities"))
    return exports.cell_global_identities(exports.configuration_rows(merged))


def workbook_csv_staging(spark, folder):
    """Data rows of all workbooks under one header per class, also written as headed CSV."""
    run = new_run_dir(spark, "workbook_csv_staging")
    books = workbook_csv.latest_workbooks(_tables(spark, folder).export_files)
    rows = state.write_version(workbooks.sheet_rows(books), spark, "workbook_csv_staging", "sheet_rows", run)
    staged = state.write_version(workbook_csv.staged_rows(rows), spark, "workbook_csv_staging", "staged", run)
    workbook_csv.write_csv(staged, f"{run}/csv")
    return staged


def radio_code_conflicts(spark, folder):
    """Neighbouring cells on one frequency that share a scrambling code, physical cell id or BSIC."""
    m = _model(spark, folder)
    return radio_codes.radio_code_conflicts(m.relations, {tech: m.params(tech) for tech in radio_codes.CODES})


def configuration_history(spark, folder):
    """Every parameter value of the element exports with the period in which it was valid, kept as a table."""
    history = exports.configuration_history(_export_objects(spark, folder, "configuration_history"))
    return state.write_version(history, spark, "configuration_history", "history")


def numeric_parameter_profiles(spark, folder):
    """Range and typical values of numeric parameters over all loads; loads that are already summarised aren't read again."""
    t = _tables(spark, folder)
    table = versions.folder_of(spark, "numeric_summaries", t.folder)
    summaries, changed = profiles.updated_summaries(versions.latest(spark, table), t.mo_records)
    return profiles.merged_profiles(versions.write(summaries, table) if changed else summaries)


def unify_attribute_names(spark, folder):
    """Attributes of different classes and formats that mean the same; objects are also written under the common names."""
    run = new_run_dir(spark, "unify_attribute_names")

    def write(df, table):
        return state.write_version(df, spark, "unify_attribute_names", table, run)

    rows = _model(spark, folder).snapshot
    pairs = write(attribute_names.same_meaning(write(attribute_names.described_cells(rows), "described_cells")), "pairs")
    write(attribute_names.with_unified_names(rows, attribute_names.unified_names(pairs, write)), "objects")
    return pairs


def nearest_scope_discrepancies(spark, folder):
    """Cell parameters that differ from what is usual at their site, else at their controller, else in the network."""
    t = _tables(spark, folder)
    values = nearest_scope.placed_values(_model(spark, folder).snapshot, t.process_config, t.parameter_ignore_list)
    return nearest_scope.nearest_scope_discrepancies(state.write_version(values, spark, "nearest_scope_discrepancies", "values"))


def missing_nearby_relations(spark, folder):
    """The ten nearest cells of each 2G cell with a position that it has no relation to."""
    run = new_run_dir(spark, "missing_nearby_relations")

    def write(df, table):
        return state.write_version(df, spark, "missing_nearby_relations", table, run)

    m = _model(spark, folder)
    return nearby.missing_nearby_relations(nearby.nearest_cells(write(nearby.located_cells(m.snapshot), "located"), write), m.relations)


def scrambling_code_plan(spark, folder):
    """New scrambling codes for 3G cells that share theirs with a nearby cell on the same frequency."""
    run = new_run_dir(spark, "scrambling_code_plan")

    def write(df, table):
        return state.write_version(df, spark, "scrambling_code_plan", table, run)

    configuration = live_configuration_stream(spark, folder)
    cells = write(code_plan.umts_cells(configuration), "cells")
    return code_plan.scrambling_code_plan(cells, code_plan.neighbourhoods(configuration, cells), write)
