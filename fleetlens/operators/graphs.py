"""Graph algorithms on edge DataFrames: forest roots, connected components and shortest paths.

A transit network has a large diameter, so propagating messages one hop per Spark job would take as
many jobs as the longest line has stops. Instead, edges are partitioned into blocks of bounded size,
each task solves its block locally, and Spark merges the partial results. Every iteration is
materialized to shared storage, and every algorithm runs until convergence.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id, struct

from fleetlens.operators.joins import salted_join
from fleetlens.session import register_module_by_value
from fleetlens.sources.storage import materialize

register_module_by_value(__name__)

EDGES_PER_BLOCK = 200_000
MIN_BLOCKS = 4


def find_roots(forest: DataFrame) -> DataFrame:
    """Add ``root`` and ``depth`` to a forest given as one row per ``node`` with its ``parent`` (null for roots).

    Uses pointer jumping: each iteration advances a node's pointer to its ancestor's pointer, so a
    chain of length n takes log2(n) iterations.
    """
    nodes = materialize(
        forest.selectExpr(
            "node",
            "parent",
            "coalesce(parent, node) AS root",
            "if(parent IS NULL, 0L, 1L) AS depth",
            "parent IS NULL AS rooted",
        )
    )
    while not nodes.where("NOT rooted").isEmpty():
        unresolved = nodes.where("NOT rooted").selectExpr(
            "node", "parent", "root AS via", "depth AS climbed"
        )
        ancestors = nodes.selectExpr("node AS via", "root", "depth", "rooted")
        updated = unresolved.join(ancestors, "via").withColumn(
            "depth", expr("climbed + depth")
        )
        nodes = materialize(
            nodes.where("rooted").unionByName(updated.select(*nodes.columns))
        )
    return nodes.drop("rooted")


def _partition_edges(
    edges: DataFrame, edge_count: int, edges_per_block: int, least_blocks: int
) -> DataFrame:
    """Range-partition the edges and add the partition ID as ``block``.

    All columns form the partition key, in order. Leading columns such as a date or a map tile
    therefore co-locate adjacent edges, while the edges of a high-degree node can span multiple blocks.
    """
    num_blocks = max(least_blocks, math.ceil(edge_count / edges_per_block))
    return edges.repartitionByRange(num_blocks, *edges.columns).withColumn(
        "block", spark_partition_id()
    )


def _find_local_components(block: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Label each node with the smallest node connected to it within the block, using union-find."""
    parents: dict[int, int] = {}

    def find(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parent
        return node

    for edges in block:
        for source, target in zip(edges["source"].tolist(), edges["target"].tolist()):
            min_root, max_root = sorted((find(source), find(target)))
            parents[max_root] = min_root
    yield pd.DataFrame(
        [(node, find(node)) for node in parents],
        columns=["node", "component"],
        dtype="int64",
    )


def connected_components(
    edges: DataFrame,
    edges_per_block: int = EDGES_PER_BLOCK,
    least_blocks: int = MIN_BLOCKS,
) -> DataFrame:
    """Return each ``node`` with its ``component``, identified by the smallest node ID in that component.

    ``edges`` are undirected, with integer ``source`` and ``target``; any preceding columns act as
    locality keys for partitioning. An isolated node needs a self-loop to appear in the result.
    Each block is contracted to star graphs centred on the smallest node of each local component. Stars
    that share a node are merged, and the algorithm recurses on the edges that still join different groups.
    """
    edges = materialize(edges)
    if not (edge_count := edges.count()):
        return edges.selectExpr("source AS node", "target AS component")
    blocks = _partition_edges(edges, edge_count, edges_per_block, least_blocks)
    local_components = materialize(
        blocks.select("source", "target").mapInPandas(
            _find_local_components, "node bigint, component bigint"
        )
    )
    forest = local_components.groupBy("node").agg(
        expr("nullif(min(component), node) AS parent")
    )
    node_roots = find_roots(forest).select("node", "root")
    boundary_edges = (
        local_components.join(node_roots, "node")
        .select("component", "root")
        .distinct()
        .join(node_roots.toDF("component", "other_root"), "component")
        .where("root != other_root")
        .selectExpr(
            "least(root, other_root) AS source", "greatest(root, other_root) AS target"
        )
        .distinct()
    )
    merged = connected_components(boundary_edges, edges_per_block, least_blocks=1).toDF(
        "root", "component"
    )
    return salted_join(node_roots, merged, ["root"], "left").selectExpr(
        "node", "coalesce(component, root) AS component"
    )


def _run_dijkstra(block: pd.DataFrame) -> pd.DataFrame:
    """Run multi-source Dijkstra on a block's edges, starting from all sources whose ``start_hops`` is not -1."""
    adjacency = defaultdict(list)
    queue = set()
    best_paths = {}
    for edge in block.itertuples():
        adjacency[edge.source].append((edge.cost, edge.target))
        if edge.start_hops >= 0:
            queue.add((edge.start_cost, edge.start_hops, edge.source))
    queue = sorted(queue)
    while queue:
        cost, hops, node = heapq.heappop(queue)
        if node not in best_paths:
            best_paths[node] = (node, cost, hops)
            for edge_cost, target in adjacency[node]:
                heapq.heappush(queue, (cost + edge_cost, hops + 1, target))
    return pd.DataFrame(
        best_paths.values(), columns=["node", "cost", "hops"], dtype="int64"
    )


def shortest_paths(
    edges: DataFrame,
    origins: DataFrame,
    edges_per_block: int = EDGES_PER_BLOCK,
    least_blocks: int = MIN_BLOCKS,
) -> DataFrame:
    """Return each ``node`` reachable from an origin, with its minimum ``cost`` and the fewest ``hops`` at that cost.

    ``edges`` are directed, with integer ``source``, ``target`` and non-negative ``cost``; any preceding
    columns act as locality keys for partitioning. ``origins`` has a ``node`` column. Each iteration searches
    the blocks containing a node improved by the previous iteration, and materializes only the nodes it improves.
    """
    edges = materialize(edges)
    edges = materialize(
        _partition_edges(edges, edges.count(), edges_per_block, least_blocks)
    )
    edges = edges.select("block", "source", "target", "cost")
    known_paths = improved_paths = materialize(
        origins.selectExpr("node", "struct(0L AS cost, 0L AS hops) AS path")
    )
    while not improved_paths.isEmpty():
        frontier = improved_paths.selectExpr(
            "node AS source", "path.cost AS start_cost", "path.hops AS start_hops"
        )
        active_blocks = (
            edges.join(frontier, "source", "left_semi").select("block").distinct()
        )
        candidates = (
            edges.join(active_blocks, "block", "left_semi")
            .join(frontier, "source", "left")
            .fillna(-1)
            .groupBy("block")
            .applyInPandas(_run_dijkstra, "node bigint, cost bigint, hops bigint")
            .groupBy("node")
            .agg(F.min(struct("cost", "hops")).alias("path"))
        )
        not_improved = expr("node = known_node AND path >= known_path")
        improved_paths = materialize(
            candidates.join(
                known_paths.toDF("known_node", "known_path"), not_improved, "left_anti"
            )
        )
        known_paths = known_paths.union(improved_paths)
    return (
        known_paths.groupBy("node")
        .agg(F.min("path").alias("path"))
        .select("node", "path.*")
    )
