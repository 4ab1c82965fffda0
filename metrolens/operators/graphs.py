"""Graph algorithms built on iterative joins: reachability, connected components and bounded shortest paths.

Each iteration is staged in the shared checkpoint directory, so losing an executor costs at most one iteration. Functions
that run inside tasks are nested so that Spark serializes them by value and workers do not need this package installed.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrolens.operators.relational import join_lookup, union_all
from metrolens.sources.scratch import stage

EDGES_PER_CHUNK_SETTING = "spark.metrolens.edgesPerChunk"
_DEFAULT_EDGES_PER_CHUNK = 2_000_000


def find_reachable_nodes(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``keys`` and ``node`` of every node reachable from a start node in one or more hops.

    ``edges`` has ``keys``, ``node``, ``next_node`` and ``is_start``. The graph must be acyclic, with at most one
    outgoing edge per node, and chains from different start nodes must be disjoint. Uses pointer doubling, so a chain
    of n edges takes about log2(n) iterations and no task has to hold an entire chain.
    """
    node_key = [*keys, "node"]
    edges = edges.select(*node_key, "next_node", F.col("is_start").alias("reached"))
    reachable_dfs = []
    while True:
        staged = stage(edges, reached=F.count_if("reached"))
        targets = staged.rows.where("reached").select(
            *keys, F.col("next_node").alias("node")
        )
        if not staged.measures["reached"]:
            return union_all(reachable_dfs or [targets.limit(0)])
        reachable_dfs.append(targets)
        next_hops = staged.rows.select(
            *keys, F.col("node").alias("next_node"), F.col("next_node").alias("beyond")
        )
        edges = (
            staged.rows.join(next_hops, [*keys, "next_node"])
            .join(targets.withColumn("hit", F.lit(True)), node_key, "left")
            .select(
                *node_key,
                F.col("beyond").alias("next_node"),
                F.expr("reached OR hit IS NOT NULL AS reached"),
            )
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge with its ``component``, identified by a representative node.

    ``edges`` has the BIGINT columns ``a`` and ``b``, and a ``neighbourhood`` partitioning key that edges in the same
    component tend to share. Tasks first run union-find locally on bounded chunks. The few edges between the resulting
    components are then contracted with joins (Boegeholz, Brand and Todor, "In-database connected component analysis",
    2020).
    """
    edges_per_chunk = int(
        edges.sparkSession.conf.get(
            EDGES_PER_CHUNK_SETTING, str(_DEFAULT_EDGES_PER_CHUNK)
        )
    )

    def find_roots(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(chunk)
        nodes, indices = np.unique(
            np.concatenate([table["a"].to_numpy(), table["b"].to_numpy()]),
            return_inverse=True,
        )
        a, b = np.split(indices, 2)
        parent = np.arange(len(nodes))
        while len(a):
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(parent, parent[parent]):
                parent = parent[parent]
            roots_differ = parent[a] != parent[b]
            a = parent[a[roots_differ]]
            b = parent[b[roots_differ]]
        return pa.record_batch({"node": nodes, "root": nodes[parent]})

    def find_local_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= edges_per_chunk:
                yield find_roots(chunk)
                chunk = []
        if chunk:
            yield find_roots(chunk)

    # Sort within partitions so that chunking is deterministic across task retries.
    partitioned = (
        edges.hint("rebalance", "neighbourhood")
        .sortWithinPartitions("neighbourhood", "a", "b")
        .select("a", "b")
    )
    local_roots = partitioned.mapInArrow(
        find_local_components, "node BIGINT, root BIGINT"
    )
    nodes = stage(
        local_roots.groupBy("node").agg(
            F.min("root").alias("component"), F.collect_set("root").alias("roots")
        ),
        shared=F.count_if(F.size("roots") > 1),
    )
    label_stack = [nodes.rows.select("node", "component")]
    if nodes.measures["shared"]:
        label_stack += _contract_graph(
            nodes.rows.select(
                F.col("component").alias("a"), F.explode("roots").alias("b")
            )
        )
    labels = label_stack.pop()
    while label_stack:
        labels = _relabel(label_stack.pop(), "component", labels)
    return labels.select("node", "component")


def _contract_graph(edges: DataFrame) -> list[DataFrame]:
    """Contract the graph until no edges remain, and return the labels from each iteration.

    Each iteration labels a node with whichever of itself and its neighbours has the minimum hash.
    """
    label_stack = []
    while True:
        distinct_edges = (
            edges.where("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        remaining = stage(distinct_edges)
        if not remaining.count:
            return label_stack
        candidates = remaining.rows.select(
            F.explode(F.array("a", "b")).alias("node"), "a", "b"
        ).select("node", F.explode(F.array("a", "b")).alias("choice"))
        representative = F.min_by(
            "choice", F.xxhash64("choice", F.lit(len(label_stack)))
        )
        labels = stage(
            candidates.groupBy("node").agg(representative.alias("component"))
        ).rows
        label_stack.append(labels)
        edges = remaining.rows
        for end in ("a", "b"):
            edges = (
                edges.join(labels.toDF(end, "label"), end)
                .withColumn(end, F.col("label"))
                .drop("label")
            )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = join_lookup(
        df,
        labels.select(F.col("node").alias(column), F.col("component").alias("label")),
        column,
    )
    return joined.withColumn(column, F.coalesce("label", column)).drop("label")


def shortest_paths(edges: DataFrame, sources: DataFrame, limit: int) -> DataFrame:
    """Compute the minimum ``cost`` from any source to each ``node`` reachable at a cost of at most ``limit``.

    ``edges`` has ``region``, ``node``, ``next_region``, ``next_node`` and a positive ``cost``; ``sources`` has
    ``region`` and ``node``. All are BIGINT, and each region must contain a bounded number of nodes. Each iteration
    runs Dijkstra's algorithm within every region that received a lower cost, so the iteration count depends on the
    number of region boundaries crossed rather than the number of edges.
    """

    def run_dijkstra(frontier: pa.Table, edge_table: pa.Table) -> pa.Table:
        local_region = frontier["region"][0].as_py() if len(frontier) else None
        adjacency = defaultdict(list)
        for node, *edge in zip(
            *(
                edge_table[name].to_pylist()
                for name in ("node", "next_region", "next_node", "cost")
            )
        ):
            adjacency[node].append(edge)
        heap = sorted(
            zip(*(frontier[name].to_pylist() for name in ("cost", "region", "node")))
        )
        visited = {}
        while heap:
            cost, region, node = heapq.heappop(heap)
            if node not in visited:
                visited[node] = {
                    "region": region,
                    "node": node,
                    "cost": cost,
                    "unexplored": region != local_region,
                }
                for next_region, next_node, edge_cost in adjacency[node]:
                    if cost + edge_cost <= limit:
                        heapq.heappush(heap, (cost + edge_cost, next_region, next_node))
        return pa.Table.from_pylist(list(visited.values()), frontier.schema)

    staged_edges = stage(edges).rows
    costs = sources.select(
        "region",
        "node",
        F.lit(0).cast("long").alias("cost"),
        F.lit(True).alias("unexplored"),
    )
    while True:
        staged = stage(costs, unexplored=F.count_if("unexplored"))
        if not staged.measures["unexplored"]:
            return staged.rows.select("node", "cost")
        frontier = staged.rows.where("unexplored")
        active_edges = staged_edges.join(frontier, "region", "left_semi")
        updates = (
            frontier.groupBy("region")
            .cogroup(active_edges.groupBy("region"))
            .applyInArrow(run_dijkstra, frontier.schema)
        )
        best = F.min(F.struct("cost", "unexplored")).alias("best")
        costs = (
            staged.rows.unionByName(updates)
            .groupBy("region", "node")
            .agg(best)
            .select("region", "node", "best.*")
        )
