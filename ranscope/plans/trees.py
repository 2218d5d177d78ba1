"""Browse trees: the managed-object class hierarchy and the network.

The class hierarchy is a recursive query over ``(pk, parent_pk)``: Spark
evaluates it as a series of joins, one per level, so no hierarchy is walked
on the driver. The network tree places every site and cell with joins; it is
given as one row per item, or bottom-up with grouped aggregations as one JSON
document per root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ranscope.plans.topology import union_all

CLASS_TREE_SQL = """
WITH RECURSIVE reach(pk, name, parent_pk, depth, path) AS (
  SELECT pk, name, parent_pk, 1, name FROM {classes} WHERE parent_pk = 0
  UNION ALL
  SELECT c.pk, c.name, c.parent_pk, r.depth + 1, concat(r.path, '/', c.name)
  FROM {classes} c JOIN reach r ON c.parent_pk = r.pk
)
SELECT pk, name, parent_pk, CAST(depth AS INT) AS depth, path FROM reach
"""


def mo_class_tree(spark: SparkSession, classes: DataFrame) -> DataFrame:
    """Classes reachable from root 0 with depth, path and whether they have children.

    A class whose parent chain never reaches 0 (missing parent or a cycle) is
    not reachable and is left out. ``inode`` is true when a reachable class
    names the class as its parent.
    """
    reach = spark.sql(CLASS_TREE_SQL, classes=classes.select("pk", "name", "parent_pk"))
    parents = reach.select(F.col("parent_pk").alias("pk")).distinct().withColumn("inode", F.lit(True))
    return (reach.join(parents, "pk", "left")
            .select("pk", "name", "parent_pk", "depth", "path",
                    F.coalesce("inode", F.lit(False)).alias("inode")))


def _label(name, count):
    return F.concat(name, F.lit("("), count.cast("string"), F.lit(")"))


ROOT = ["vendor", "technology", "root_type", "root"]
UNPLACED = "UNPLACED"


def _placed(nodes: DataFrame, sites: DataFrame, cells: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Roots, sites and cells, each with the root it hangs under.

    Roots are the controllers and the LTE sites that have none. Cells whose
    site is missing or unknown hang right under their controller, with a null
    ``site``, as do the cells of an LTE site. What has no known controller
    hangs under a root ``unplaced`` of its vendor and technology.
    """
    site_key = ["vendor", "technology", "site"]
    controllers = nodes.select("vendor", "technology", "node", "node_type").distinct()

    def hung(items: DataFrame) -> DataFrame:
        root = F.when(F.col("node_type").isNotNull(), F.col("node")).otherwise(F.lit("unplaced"))
        return (items.join(controllers, ["vendor", "technology", "node"], "left")
                .withColumns({"root": root, "root_type": F.coalesce("node_type", F.lit(UNPLACED))})
                .drop("node", "node_type").distinct())

    known = sites.select(*site_key, "node").distinct()
    is_root = F.col("node").isNull() & (F.col("technology") == "LTE")
    site_roots = known.where(is_root).select("vendor", "technology", F.lit("ENODEB").alias("root_type"), F.col("site").alias("root"))
    site_rows = hung(known.where(~is_root))
    in_site = cells.select(*site_key, "cell").distinct()
    no_site = F.lit(None).cast("string")
    loose = hung(cells.join(known, site_key, "left_anti").select("vendor", "technology", "cell", "node")).withColumn("site", no_site)
    cell_rows = union_all([
        in_site.join(site_rows, site_key),
        in_site.withColumnRenamed("site", "root").join(site_roots, ["vendor", "technology", "root"]).withColumn("site", no_site),
        loose])
    unplaced = site_rows.select(*ROOT).unionByName(loose.select(*ROOT)).where(F.col("root_type") == UNPLACED).distinct()
    roots = union_all([controllers.select("vendor", "technology", F.col("node_type").alias("root_type"), F.col("node").alias("root")),
                       site_roots, unplaced])
    return roots, site_rows, cell_rows


def network_tree_items(nodes: DataFrame, sites: DataFrame, cells: DataFrame) -> DataFrame:
    """The network tree as one row per item: its root, site and cell, its ``parent`` and number of ``children``.

    A root has neither site nor cell and no parent. Children are counted, not
    collected, so a controller with very many of them needs no large value.
    """
    roots, site_rows, cell_rows = _placed(nodes, sites, cells)
    below_site = F.col("site").isNotNull()
    per_site = cell_rows.where(below_site).groupBy(*ROOT, "site").agg(F.count("cell").alias("children"))
    per_root = (site_rows.select(*ROOT).unionByName(cell_rows.where(~below_site).select(*ROOT))
                .groupBy(*ROOT).agg(F.count("root").alias("children")))
    items = union_all([roots.join(per_root, ROOT, "left"),
                       site_rows.join(per_site, [*ROOT, "site"], "left").withColumn("parent", F.col("root")),
                       cell_rows.withColumn("parent", F.coalesce("site", "root"))])
    return items.select(*ROOT, "site", "cell", "parent", F.coalesce("children", F.lit(0)).alias("children"))


def network_tree(nodes: DataFrame, sites: DataFrame, cells: DataFrame) -> DataFrame:
    """One JSON document per root, see :func:`_placed`.

    Every tree item is ``{id, label, inode, open, branch}``; labels are
    ``name(child count)``, those of cells only the name. Branches are sorted
    by name. :func:`network_tree_items` gives the same tree as rows.
    """
    roots, site_rows, cell_rows = _placed(nodes, sites, cells)

    def item(name: str, branch: Column, is_open: bool = False) -> Column:
        return F.struct(F.col(name).alias("id"), _label(F.col(name), F.size(branch)).alias("label"),
                        (F.size(branch) > 0).alias("inode"), F.lit(is_open).alias("open"), branch.alias("branch"))

    def leaf(branch_type: str) -> Column:
        return F.struct(F.col("cell").alias("id"), F.col("cell").alias("label"), F.lit(False).alias("inode"),
                        F.lit(False).alias("open"), F.array().cast(branch_type).alias("branch"))

    below_site = F.col("site").isNotNull()
    per_site = (cell_rows.where(below_site).groupBy(*ROOT, "site")
                .agg(F.sort_array(F.collect_list(leaf("array<string>"))).alias("cells")))
    cells_type = per_site.schema["cells"].dataType.simpleString()
    site_items = (site_rows.join(per_site, [*ROOT, "site"], "left")
                  .withColumn("cells", F.coalesce("cells", F.array().cast(cells_type)))
                  .select(*ROOT, item("site", F.col("cells")).alias("item")))
    per_root = (site_items.unionByName(cell_rows.where(~below_site).select(*ROOT, leaf(cells_type).alias("item")))
                .groupBy(*ROOT).agg(F.sort_array(F.collect_list("item")).alias("items")))
    return (roots.join(per_root, ROOT, "left")
            .withColumn("items", F.coalesce("items", F.array().cast(per_root.schema["items"].dataType)))
            .select("vendor", "technology", "root", "root_type", F.size("items").alias("children"),
                    F.to_json(item("root", F.col("items"), is_open=True)).alias("tree")))
