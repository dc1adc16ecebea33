"""Graph algorithms that handle any depth in a logarithmic number of iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from tillbook.operators.joins import lookup_join
from tillbook.workspace import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node`, `component` (its smallest node) and component `size` for each node in the edge list (`a`, `b`).

    Uses randomized contraction (Boegeholz, Brand and Todor, ICDE 2020): each node is merged into the
    neighbor with the lowest hash, which shrinks the graph by a constant factor per iteration.
    """
    edges = checkpoint(edges.select("a", "b"))
    mappings = []
    while not mappings or not edges.isEmpty():
        mappings.append(checkpoint(_choose_representatives(edges, seed=len(mappings))))
        edges = checkpoint(_contract_edges(edges, mappings[-1]))

    assignments = mappings.pop()
    for representatives in reversed(mappings):
        final_representatives = assignments.select(
            col("node").alias("leader"), col("leader").alias("_final")
        )
        assignments = lookup_join(
            representatives, final_representatives, ["leader"], "left"
        ).select("node", coalesce("_final", "leader").alias("leader"))
    components = assignments.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return lookup_join(assignments, components, ["leader"]).drop("leader")


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def priority(node_col):
        return struct(
            xxhash64(lit(seed), node_col).alias("lot"), col(node_col).alias("node")
        )

    endpoints = edges.select(
        explode(array("a", "b")).alias("node"),
        least(priority("a"), priority("b")).alias("draw"),
    )
    return endpoints.groupBy("node").agg(F.min("draw")["node"].alias("leader"))


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        joined_df = lookup_join(
            edges, representatives.withColumnRenamed("node", endpoint), [endpoint]
        )
        edges = joined_df.drop(endpoint).withColumnRenamed("leader", endpoint)
    non_loop_edges = edges.where(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def resolve_root_paths(nodes: DataFrame) -> DataFrame:
    """Resolve each node's path to its root, given an adjacency list of unique `id`, `parent`, `name` and `flagged`.

    Returns each `id` with its `root`, `depth`, `path` and whether any node on that path is `flagged`. A root is
    a node whose parent is null or missing. All four columns are null if the ancestor chain reaches a cycle.
    Uses pointer jumping over non-leaf nodes only, doubling the distance covered in each iteration.
    """
    paths = nodes.select(
        "id",
        col("parent").alias("next"),
        col("id").alias("root"),
        lit(0).alias("depth"),
        col("name").alias("path"),
        "flagged",
    )
    parent_ids = nodes.select(col("parent").alias("id")).distinct()
    non_leaf_paths = checkpoint(paths.join(parent_ids, "id", "left_semi"))

    # Each iteration resolves at least one path while any can still reach a root, so no progress means only cycles remain.
    n_unresolved = non_leaf_paths.where(col("next").isNotNull()).count()
    previous_count = None
    while n_unresolved not in (0, previous_count):
        non_leaf_paths = checkpoint(_extend_paths(non_leaf_paths, non_leaf_paths))
        n_unresolved, previous_count = (
            non_leaf_paths.where(col("next").isNotNull()).count(),
            n_unresolved,
        )

    is_resolved = col("next").isNull()
    return _extend_paths(paths, non_leaf_paths).select(
        "id",
        *(
            when(is_resolved, col(name)).alias(name)
            for name in ("root", "depth", "path", "flagged")
        )
    )


def _extend_paths(paths: DataFrame, ancestor_paths: DataFrame) -> DataFrame:
    """Extend each path with the ancestor path that starts at its `next` node."""
    lookup_df = ancestor_paths.select(
        col("id").alias("next"), struct("*").alias("above")
    )
    ancestor = col("above")
    return lookup_join(paths, lookup_df, ["next"], "left").select(
        "id",
        ancestor["next"].alias("next"),
        coalesce(ancestor["root"], "root").alias("root"),
        coalesce(ancestor["depth"] + col("depth") + 1, "depth").alias("depth"),
        concat_ws("/", ancestor["path"], "path").alias("path"),
        (col("flagged") | coalesce(ancestor["flagged"], lit(False))).alias("flagged"),
    )
