"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration merges every node into the neighbour with the lowest hash, removing a constant
fraction of the nodes regardless of graph topology. Once each scope's remaining edges fit in a
single task, union-find computes the final components.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innledger.distributed.groups import has_oversized_group, lookup
from innledger.distributed.scan import scan_groups
from innledger.sources.scratch import materialize, release, replace_materialized


def connected_components(edges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return each ``node`` of the edges ``a``-``b`` with its ``component`` (lowest node id) and component ``size``.

    ``scope`` lists columns that partition the graph into independent subgraphs. Without it, the graph
    is always contracted at least once before union-find runs. Self-loops are ignored.
    """
    has_scope = bool(scope)
    if not has_scope:
        edges = edges.withColumn("whole", F.lit(True))
        scope = ["whole"]
    edges = materialize(_distinct_edges(edges, scope))

    leader_dfs = []
    while not (has_scope or leader_dfs) or has_oversized_group(edges, scope):
        leader_dfs.append(_choose_leaders(edges, seed=len(leader_dfs)))
        merged_df = edges
        for endpoint in ("a", "b"):
            merged_df = lookup(
                merged_df,
                leader_dfs[-1].withColumnRenamed("node", endpoint),
                [endpoint],
                "inner",
            )
            merged_df = merged_df.drop(endpoint).withColumnRenamed("leader", endpoint)
        edges = replace_materialized(edges, _distinct_edges(merged_df, scope))

    node_type = dict(edges.dtypes)["a"]
    roots_df = scan_groups(
        edges, scope, [], _union_find, f"node {node_type}, root {node_type}"
    )
    for leader_df in reversed(leader_dfs):
        merged_df = lookup(
            leader_df, roots_df.withColumnRenamed("node", "leader"), ["leader"]
        )
        roots_df = merged_df.selectExpr("node", "coalesce(root, leader) AS root")
    roots_df = materialize(roots_df)
    release(edges, *leader_dfs)
    components_df = roots_df.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup(roots_df, components_df, ["root"], "inner").drop("root")


def _distinct_edges(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    canonical_df = edges.where("a != b").select(
        *scope, F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return canonical_df.distinct()


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    lower_hash_expr = f"IF(xxhash64(a, {seed}) < xxhash64(b, {seed}), a, b) AS lower"
    endpoints_df = edges.selectExpr("explode(array(a, b)) AS node", lower_hash_expr)
    return materialize(
        endpoints_df.groupBy("node").agg(
            F.expr(f"min_by(lower, xxhash64(lower, {seed})) AS leader")
        )
    )


def _union_find(edges: Iterator) -> Iterator[tuple]:
    parent = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for edge in edges:
        parent[find_root(edge.a)] = find_root(edge.b)
    return ((node, find_root(node)) for node in parent)
