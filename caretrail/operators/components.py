"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from caretrail.sources.staging import releases_staged, stage


@releases_staged
def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return (``node``, ``component``) rows for the undirected graph with edges (``a``, ``b``).

    Each component is identified by one of its nodes. Nodes with only self-loops are omitted.

    Each iteration merges every node into its lowest-hash neighbour. This removes a constant
    fraction of the nodes regardless of topology, so even a long chain takes a logarithmic number
    of iterations, and fully contracted components drop out of later ones. Adjacency lists are
    never materialised.
    """
    mappings = []
    edges_df = _stage_distinct_edges(edges_df)
    while not edges_df.isEmpty():
        mapping_df = stage(_find_min_hash_neighbours(edges_df, salt=len(mappings)))
        mappings.append(mapping_df)
        for endpoint in ("a", "b"):
            edges_df = edges_df.join(
                mapping_df.withColumnRenamed("node", endpoint), endpoint
            )
            edges_df = edges_df.drop(endpoint).withColumnRenamed("component", endpoint)
        edges_df = _stage_distinct_edges(edges_df)

    labels_df = mappings.pop() if mappings else edges_df.toDF("node", "component")
    for mapping_df in reversed(mappings):
        final_labels_df = labels_df.toDF("component", "final")
        labels_df = mapping_df.join(final_labels_df, "component", "left").select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels_df


def _stage_distinct_edges(edges_df: DataFrame) -> DataFrame:
    """Drop self-loops, deduplicate undirected edges and stage the result."""
    endpoints = [least("a", "b").alias("a"), greatest("a", "b").alias("b")]
    return stage(edges_df.where("a <> b").select(endpoints).distinct())


def _find_min_hash_neighbours(edges_df: DataFrame, salt: int) -> DataFrame:
    """Map each node to the node with the lowest salted hash among itself and its neighbours."""
    hashed_endpoints = [
        struct(xxhash64(endpoint, lit(salt)).alias("hash"), col(endpoint).alias("node"))
        for endpoint in ("a", "b")
    ]
    candidates_df = edges_df.select(
        explode(array("a", "b")).alias("node"), least(*hashed_endpoints).alias("to")
    )
    return candidates_df.groupBy("node").agg(
        min_by("to.node", "to.hash").alias("component")
    )
