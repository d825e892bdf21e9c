"""Graph algorithms. Iterative ones materialize each pass, so a failure recomputes only that pass."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.scratch import materialize
from tripflow.shipping import ship_library

MAX_BROADCAST_EDGES = 100_000

_BATCHES_PER_CHUNK = 100
_NODE_KEY = ["layer", "node"]


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Expand a two-column edge list into (`node`, `neighbor`) rows in both directions."""
    src, dst = (F.col(name) for name in edges.columns)
    directed_edges = [
        F.struct(node.alias("node"), neighbor.alias("neighbor"))
        for node, neighbor in ((src, dst), (dst, src))
    ]
    return edges.select(F.inline(F.array(*directed_edges)))


def find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Map each node from 0 to `num_nodes` - 1 to the smallest node in its connected component."""
    parent = np.arange(num_nodes)
    while (parent[src] != parent[dst]).any():
        edge_roots = np.sort([parent[src], parent[dst]], axis=0)
        np.minimum.at(parent, edge_roots[1], edge_roots[0])
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return parent


def _merge_locally(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to the node with the lowest seeded hash reachable within one chunk of edges."""

    def merge_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            endpoints, hashes = np.hsplit(pd.concat(chunk).to_numpy(), 2)
            _, first_indices, ranks = np.unique(
                hashes.ravel(), return_index=True, return_inverse=True
            )
            nodes = endpoints.ravel()[first_indices]
            roots = find_component_roots(ranks[0::2], ranks[1::2], len(nodes))
            yield pd.DataFrame({"node": nodes, "component": nodes[roots]})

    def hash_node(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    return (
        edges.select(
            "node",
            "neighbor",
            hash_node("node").alias("a"),
            hash_node("neighbor").alias("b"),
        )
        .mapInPandas(merge_chunks, "node long, component long")
        .groupBy("node")
        .agg(F.min_by("component", hash_node("component")).alias("component"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a `component` label to each `node` in the two bigint columns of `edges`.

    Each pass assigns a new pseudo-random node order, contracts every node into the first one that
    any task finds it connected to, and drops self-loops. This shrinks the graph by a constant
    factor per pass regardless of how the edges are partitioned (Lacki, Mirrokni and
    Wlodarczyk, "Connected Components at Scale via Local Contractions", 2018).
    """
    ship_library(edges.sparkSession)
    graph = materialize(edges.toDF("node", "neighbor").distinct(), "links")
    mappings = []
    while not mappings or not graph.isEmpty():
        mapping = materialize(_merge_locally(graph, seed=len(mappings)), "merged")
        mappings.append(mapping)
        # Relabel one endpoint and reverse the edge; doing this twice relabels both endpoints.
        for _ in range(2):
            graph = (
                graph.join(mapping, "node")
                .select("neighbor", "component")
                .toDF(*graph.columns)
            )
        graph = materialize(
            graph.where(F.col("node") != F.col("neighbor")).distinct(), "links"
        )

    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.toDF("component", "final")
        labels = mapping.join(final_labels, "component", "left").select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


def nearest_sources(
    nodes: DataFrame, edges: DataFrame, max_broadcast_edges: int = MAX_BROADCAST_EDGES
) -> DataFrame:
    """Find each target's nearest `source` in its layer and the distance in `hops`.

    `nodes` has `layer`, numeric `node` and `is_source` columns; non-source rows are the targets.
    All layers share the undirected `edges`. Ties go to the smallest source ID, and both results are
    null if no source is reachable. Graphs with at most `max_broadcast_edges` edges are sent to the
    tasks and searched in memory, one layer at a time. Larger graphs are searched with joins.
    """
    edge_list = edges.take(max_broadcast_edges + 1)
    if len(edge_list) <= max_broadcast_edges:
        distances = _search_in_tasks(
            nodes.join(symmetrize_edges(edges), "node", "left_semi"), edge_list
        )
    else:
        distances = _search_with_joins(nodes, edges)
    return (
        nodes.where(~F.col("is_source"))
        .select(*_NODE_KEY)
        .join(distances, _NODE_KEY, "left")
    )


def _search_in_tasks(
    nodes: DataFrame, edge_list: Sequence[tuple[int, int]]
) -> DataFrame:
    """Run an in-memory BFS per layer. Layer size is bounded by the graph, which is small."""
    adjacency = defaultdict(list)
    for src, dst in edge_list:
        adjacency[src].append(dst)
        adjacency[dst].append(src)

    def run_bfs(sources: np.ndarray, targets: np.ndarray) -> list[tuple[int, int, int]]:
        # Enqueue sources in ascending order so that the smallest source wins distance ties.
        queue = [(source, 0, source) for source in sorted(sources.tolist())]
        visited = set(sources.tolist())
        target_nodes = set(targets.tolist())
        for node, hops, source in queue:
            for neighbor in adjacency[node]:
                if neighbor not in visited:
                    visited.add(neighbor)
                    queue.append((neighbor, hops + 1, source))
        return [entry for entry in queue if entry[0] in target_nodes]

    @F.pandas_udf("array<struct<node: long, hops: long, source: long>>")
    def search_layers(sources: pd.Series, targets: pd.Series) -> pd.Series:
        return pd.Series(map(run_bfs, sources, targets))

    source_target_cols = (
        F.when(F.col("is_source") == flag, F.col("node")) for flag in (True, False)
    )
    layers = nodes.groupBy("layer").agg(
        search_layers(*map(F.collect_set, source_target_cols)).alias("found")
    )
    return layers.select("layer", F.inline_outer("found"))


def _search_with_joins(
    nodes: DataFrame, edges: DataFrame, hops_per_pass: int = 4
) -> DataFrame:
    """Run a multi-source BFS with joins until each layer reaches all its targets or no new nodes."""
    adjacency = materialize(symmetrize_edges(edges).distinct(), "steps")
    targets = nodes.where(~F.col("is_source")).select(*_NODE_KEY)
    visited = nodes.where("is_source").select(
        *_NODE_KEY, F.lit(0).cast("long").alias("hops"), F.col("node").alias("source")
    )
    current_node = F.struct("node", "hops")
    next_node = F.struct(
        F.col("neighbor").alias("node"), (F.col("hops") + 1).alias("hops")
    )
    distances = visited.limit(0)
    pending_targets = targets
    depth = 0
    while not pending_targets.isEmpty():
        visited = visited.join(pending_targets.select("layer").distinct(), "layer")
        for _ in range(hops_per_pass):
            visited = (
                visited.join(adjacency, "node", "left")
                .select("layer", "source", F.inline(F.array(current_node, next_node)))
                .where(F.col("node").isNotNull())
                .groupBy(*_NODE_KEY)
                .agg(F.min(F.struct("hops", "source")).alias("best"))
                .select(*_NODE_KEY, "best.*")
            )
        visited = materialize(visited, "reached")
        distances = distances.unionByName(
            visited.where(F.col("hops") > depth).join(targets, _NODE_KEY)
        )
        depth += hops_per_pass
        active_layers = visited.where(F.col("hops") == depth).select("layer").distinct()
        pending_targets = targets.join(active_layers, "layer").join(
            visited, _NODE_KEY, "left_anti"
        )
    return distances
