"""Record linkage: connected entities through shared ids.

Two records are linked when they share a non-null value in one of the id
columns.  Each (column, value) group becomes a star around its least record
(a partial aggregate, so a hot value collapses before the shuffle), and the
components of the resulting graph are found with the alternating
large-star / small-star rounds of Kiveris et al., "Connected Components in
MapReduce and Beyond" (SoCC 2014), which converge in O(log^2 n) rounds.
Every round is checkpointed to the shared work folder to cut the lineage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sample_catalog.config import DEFAULT, CatalogConfig
from sample_catalog.functions.text import blank_to_null, col
from sample_catalog.session import work_dir

LINK_COLUMNS = ("subject_id", "biospecimen_id", "ext_biospecimen_id", "assay_material_id")


def link_edges(records: DataFrame, columns: Sequence[str] = LINK_COLUMNS,
               config: CatalogConfig = DEFAULT) -> DataFrame:
    """Edges (src, dst) joining each record to the least record sharing an id value with it."""
    present = [c for c in columns if c in records.columns]
    if not present:
        return records.sparkSession.createDataFrame([], "src string, dst string")
    melted = (records.select(col(config.key).alias("node"),
                             *[blank_to_null(col(c)).alias(c) for c in present])
              .unpivot(["node"], present, "__col", "__val")
              .filter(F.col("__val").isNotNull()))
    centres = melted.groupBy("__col", "__val").agg(F.min("node").alias("centre"))
    return (melted.join(centres, ["__col", "__val"])
            .filter(F.col("node") != F.col("centre"))
            .select(F.col("node").alias("src"), F.col("centre").alias("dst"))
            .distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    mins = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    return (both.join(mins, "src").filter(F.col("dst") > F.col("src"))
            .select(F.col("dst").alias("src"), F.col("m").alias("dst"))
            .filter(F.col("src") != F.col("dst")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct()
    mins = oriented.groupBy("src").agg(F.min("dst").alias("m"))
    moved = oriented.join(mins, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    centre = mins.select("src", F.col("m").alias("dst"))
    return moved.unionByName(centre).filter(F.col("src") != F.col("dst")).distinct()


def _converged(edges: DataFrame) -> bool:
    """True when the graph is a set of stars: every node has at most one smaller
    neighbour, and that neighbour has none."""
    oriented = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    several = (oriented.groupBy("src").agg(F.count(F.lit(1)).alias("n"))
               .filter(F.col("n") > 1).select(F.col("src").alias("node")))
    parents = oriented.select(F.col("src").alias("dst")).distinct()
    chained = oriented.join(parents, "dst", "left_semi").select(F.col("dst").alias("node"))
    return several.unionByName(chained).isEmpty()


def component_labels(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``node, component`` for every node with an edge; the component is its least node."""
    work_dir(edges.sparkSession)
    e = edges.checkpoint(eager=True)
    for _ in range(max_rounds):
        e = _small_star(_large_star(e)).checkpoint(eager=True)
        if _converged(e):
            break
    else:
        raise RuntimeError("connected components did not converge")
    oriented = e.select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("component"))
    roots = oriented.select(F.col("component").alias("node"), "component").distinct()
    return oriented.unionByName(roots).groupBy("node").agg(F.min("component").alias("component"))


def linkage_components(records: DataFrame, columns: Sequence[str] = LINK_COLUMNS,
                       config: CatalogConfig = DEFAULT) -> DataFrame:
    """One row per record: ``key, component_id`` (least key of its component), ``component_size``."""
    labels = component_labels(link_edges(records, columns, config))
    keyed = (records.select(col(config.key).alias("__node"))
             .join(labels, F.col("__node") == F.col("node"), "left")
             .select(F.col("__node").alias(config.key),
                     F.coalesce(F.col("component"), F.col("__node")).alias("component_id")))
    sizes = keyed.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return keyed.join(sizes, "component_id").select(col(config.key), "component_id", "component_size")
