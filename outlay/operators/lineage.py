"""Entity resolution across the codes that an entity has used over time.

Two codes are linked when both were declared with the same institution name in the same state.
A lineage is a connected component of the resulting graph.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    least,
    struct,
    when,
)

from outlay.functions.logic import none_null
from outlay.lookup import Lookup
from outlay.runtime import materialise

_NAME_KEYS = ["institution", "state"]


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    both_directions = array(
        struct("node", col("parent").alias("other")),
        struct(col("parent").alias("node"), col("node").alias("other")),
    )
    return edges.select(inline(both_directions))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map nodes to their component's root, given ``node, parent`` edges with ``parent < node``.

    Uses the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014). Each iteration halves path lengths without increasing the edge
    count. Neighbourhoods are aggregated to their minimum before the join, so a high-degree node's
    edges are never collected in a single task.
    """
    node = col("node")
    neighbour = col("other")
    min_node = col("smallest")
    while True:
        edges = materialise(edges)
        symmetric_edges = _symmetrise_edges(edges)
        neighbourhoods = Lookup(
            symmetric_edges.groupBy("node").agg(
                least(F.min("other"), node).alias("smallest"),
                count("*").alias("degree"),
            )
        )
        if neighbourhoods.table.filter(
            (min_node < node) & (col("degree") > 1)
        ).isEmpty():
            return edges

        large_star = neighbourhoods.attach(
            symmetric_edges.filter(neighbour > node), ["node"]
        ).select(neighbour.alias("node"), min_node.alias("parent"))
        min_parents = Lookup(
            large_star.groupBy("node").agg(F.min("parent").alias("smallest"))
        )
        child_node = when(col("parent") == min_node, node).otherwise(col("parent"))
        edges = (
            min_parents.attach(large_star, ["node"])
            .select(child_node.alias("node"), min_node.alias("parent"))
            .distinct()
        )


def build_entity_lineage(ledger: DataFrame) -> DataFrame:
    """Return each entity code with its lineage's ID (the smallest code), size and year range."""
    year_range_aggs = [
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
    ]
    entity_names = materialise(
        ledger.filter(col("entity_id").isNotNull())
        .groupBy("entity_id", *_NAME_KEYS)
        .agg(
            F.min("fiscal_year").alias("first_year"),
            F.max("fiscal_year").alias("last_year"),
        )
    )
    shared_names = (
        entity_names.filter(none_null(_NAME_KEYS))
        .groupBy(*_NAME_KEYS)
        .agg(F.min("entity_id").alias("parent"), count("*").alias("codes"))
        .filter(col("codes") > 1)
    )
    roots = connected_components(
        Lookup(shared_names)
        .attach(entity_names, _NAME_KEYS)
        .select(col("entity_id").alias("node"), "parent")
        .filter(col("node") != col("parent"))
        .distinct()
    )
    members = materialise(
        entity_names.groupBy("entity_id")
        .agg(*year_range_aggs)
        .join(roots.withColumnRenamed("node", "entity_id"), "entity_id", "left")
        .withColumn("lineage_id", coalesce("parent", "entity_id"))
    )
    lineages = members.groupBy("lineage_id").agg(
        count("*").alias("lineage_size"), *year_range_aggs
    )
    entity_to_lineage = members.select("entity_id", "lineage_id")
    return (
        Lookup(lineages)
        .attach(entity_to_lineage, ["lineage_id"])
        .select("entity_id", *lineages.columns)
    )
