"""ranscope: radio-network configuration analytics on Spark.

Multi-vendor 2G/3G/4G configuration dumps are staged as managed-object rows,
normalised into one topology (controllers, sites, cells, neighbour relations,
external cell definitions), profiled into per-scope parameter baselines and
audited for drift, inconsistent definitions and missing neighbours.

Every operator is a DataFrame -> DataFrame function; the job functions in
:mod:`ranscope.jobs` read the input tables from a folder and compose them.
"""

__all__ = ["jobs", "session"]
