"""Reachability, cycle detection and connected components over edges from ``src`` to ``dst``.

The number of iterations is logarithmic in the path length. Each iteration is checkpointed to shared
storage, which keeps query plans short and limits recomputation after executor loss to one iteration.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tidemill.operators.joins import lookup_join, with_group_totals
from tidemill.workspace import spooled

# Number of random node orderings used simultaneously to find strongly connected components (SCCs).
NUM_RANDOM_ORDERS = 2


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return all pairs of distinct nodes with a path from ``src`` to ``dst``, and the shortest distance in ``hops``.

    Once all distances up to n are known, any longer shortest path of up to 2n hops is a path of exactly
    n hops followed by a known path. The maximum distance therefore doubles in each iteration, and a
    tree produces no duplicate pairs.
    """
    paths = new_paths = spooled(
        edges.filter("src != dst").select("src", "dst", lit(1).alias("hops")).distinct()
    )
    max_hops = 1
    while not (frontier := new_paths.filter(col("hops") == max_hops)).isEmpty():
        new_paths = spooled(_expand_frontier(frontier, paths))
        paths = paths.union(new_paths)
        max_hops *= 2
    return paths


def find_cycles(edges: DataFrame) -> DataFrame:
    """Return each ``node`` on a cycle with its shortest cycle length, and the minimum node id and size of its SCC.

    No node pairs are generated for the acyclic part of the graph, or for components where every node has out-degree 1
    (e.g. a chain closed by an erroneous edge). Such a component is a simple cycle whose length is its node count.
    """
    edges = spooled(edges.select("src", "dst").distinct())
    scc_edges = links_on_cycles(edges.filter("src != dst"))
    totals = {
        "group_id": F.min("src"),
        "group_size": count("*"),
        "is_ring": F.max("count") == 1,
    }
    members = spooled(
        with_group_totals(
            scc_edges.groupBy("component", "src").count(),
            ["component"],
            "src",
            **totals,
        )
    )
    multi_cycle_edges = lookup_join(
        scc_edges, members.filter("NOT is_ring").select("src"), ["src"], "left_semi"
    )
    cycle_lengths = (
        _shortest_cycle_lengths(multi_cycle_edges)
        .union(members.filter("is_ring").selectExpr("src", "int(group_size)"))
        .union(edges.filter("src = dst").select("src", lit(1)))
    )
    shortest = cycle_lengths.groupBy("src").agg(F.min("hops").alias("cycle_length"))
    return shortest.join(members, "src", "left").selectExpr(
        "src AS node",
        "cycle_length",
        "coalesce(group_id, src) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )


def links_on_cycles(edges: DataFrame) -> DataFrame:
    """Find the edges within SCCs by label propagation, with a representative node as their ``component``.

    Each node is labelled with the first node, in a random ordering, that it can reach and the first that can
    reach it. Both labels are constant within an SCC, so an edge whose endpoints have different labels is on no
    cycle and is removed. When the forward and backward labels are the same node, that node's SCC is resolved.
    The search repeats on the remaining edges and never holds more than a few rows per edge.
    """
    results = [edges.limit(0).withColumn("component", col("src"))]
    remaining = edges
    while not (
        remaining.isEmpty()
        or (remaining := spooled(_prune_dead_ends(remaining))).isEmpty()
    ):
        labels = _propagate_labels(remaining, seed=len(results))
        for endpoint in ("src", "dst"):
            remaining = lookup_join(
                remaining,
                labels.toDF(endpoint, f"{endpoint}_labels"),
                [endpoint],
                "inner",
            )
        src_labels = [
            col("src_labels")[channel] for channel in range(2 * NUM_RANDOM_ORDERS)
        ]
        component = coalesce(
            *[
                when(fwd == bwd, fwd)
                for fwd, bwd in zip(src_labels[::2], src_labels[1::2])
            ]
        )
        same_label_edges = remaining.filter("src_labels = dst_labels")
        same_label_edges = spooled(
            same_label_edges.select("src", "dst", component.alias("component"))
        )
        results.append(same_label_edges.filter("component IS NOT NULL"))
        remaining = same_label_edges.filter("component IS NULL").drop("component")
    return reduce(lambda left, right: left.union(right), results)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the minimum id and size of the connected component of each distinct ``node_id``, ignoring direction."""
    labelled = nodes.join(find_component_leaders(edges), "node_id", "left").selectExpr(
        "node_id", "coalesce(leader, node_id) AS leader"
    )
    totals = {"component_id": F.min("node_id"), "component_size": count("*")}
    return with_group_totals(spooled(labelled), ["leader"], "node_id", **totals).drop(
        "leader"
    )


def find_component_leaders(edges: DataFrame) -> DataFrame:
    """Map each ``node_id`` adjacent to another node to a ``leader`` that represents its connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration maps every node to
    the node with the lowest hash among itself and its neighbours, which removes a constant fraction of the
    nodes regardless of graph topology. The algorithm terminates when no edges remain.
    """
    remaining, mappings = _to_undirected(edges), []
    while not mappings or not remaining.isEmpty():
        mappings.append(spooled(_lowest_neighbours(remaining, seed=len(mappings))))
        for endpoint in ("src", "dst"):
            labelled = lookup_join(
                remaining,
                mappings[-1].withColumnRenamed("node_id", endpoint),
                [endpoint],
                "inner",
            )
            remaining = labelled.drop(endpoint).withColumnRenamed("leader", endpoint)
        remaining = spooled(_to_undirected(remaining).distinct())

    roots = mappings.pop()
    for mapping in reversed(mappings):
        root_lookup = roots.selectExpr("node_id AS leader", "leader AS _root")
        roots = spooled(
            lookup_join(mapping, root_lookup, ["leader"]).selectExpr(
                "node_id", "coalesce(_root, leader) AS leader"
            )
        )
    return roots


def _expand_frontier(frontier: DataFrame, paths: DataFrame) -> DataFrame:
    """Extend the ``frontier`` with known ``paths`` and return the newly connected pairs with their minimum hops."""
    suffixes = paths.selectExpr("src AS _via", "dst", "hops AS _hops_on")
    extended = (
        frontier.withColumnRenamed("dst", "_via")
        .join(suffixes, "_via")
        .filter("src != dst")
    )
    shortest = extended.groupBy(*frontier.drop("hops").columns).agg(
        expr("min(hops + _hops_on) AS hops")
    )
    return shortest.join(paths, ["src", "dst"], "left_anti")


def _shortest_cycle_lengths(edges: DataFrame) -> DataFrame:
    """Return the shortest cycle length in ``hops`` for each ``src`` from :func:`links_on_cycles`. Rows may repeat.

    Joining outbound and return paths of up to n hops finds every cycle of up to 2n hops. Path doubling in a
    ``component`` therefore stops once each of its nodes has a cycle, without computing all-pairs distances.
    """
    paths = spooled(edges.withColumn("hops", lit(1)))
    max_hops = 1
    result = paths.select("src", "hops").limit(0)
    while not paths.isEmpty():
        return_paths = paths.selectExpr(
            "dst AS src", "src AS dst", "hops AS _hops_back"
        )
        cycles = paths.join(return_paths, ["src", "dst"], "left").groupBy(
            "component", "src"
        )
        cycles = spooled(cycles.agg(expr("min(hops + _hops_back) AS hops")))
        result = result.union(cycles.filter("hops IS NOT NULL").drop("component"))
        paths = lookup_join(
            paths,
            cycles.filter("hops IS NULL").select("component").distinct(),
            ["component"],
            "left_semi",
        )
        paths = spooled(
            paths.unionByName(
                _expand_frontier(paths.filter(col("hops") == max_hops), paths)
            )
        )
        max_hops *= 2
    return result


def _prune_dead_ends(edges: DataFrame) -> DataFrame:
    """Remove the edges of nodes whose only forward or backward path reaches a dead end. All cycles are preserved.

    Uses pointer jumping: ``via`` holds the furthest node reached along the path, or null at a dead end. Each
    iteration doubles that distance, so entire chains are pruned at once.
    """
    adjacency_expr = "stack(4, 0, src, dst, 0, dst, NULL, 1, dst, src, 1, src, NULL) AS (channel, node, via)"
    pointers = (
        edges.selectExpr(adjacency_expr)
        .groupBy("channel", "node")
        .agg(F.min("via").alias("via"), count("via").alias("n"))
    )
    pointers = spooled(pointers.filter("n <= 1").drop("n"))
    dead_end_count = 0
    while dead_end_count < (
        dead_end_count := (dead_ends := pointers.filter("via IS NULL")).count()
    ):
        next_pointers = lookup_join(
            pointers,
            pointers.toDF("channel", "via", "beyond"),
            ["channel", "via"],
            "inner",
        )
        pointers = spooled(
            dead_ends.union(next_pointers.select("channel", "node", "beyond"))
        )
    for endpoint in ("src", "dst"):
        edges = lookup_join(
            edges, dead_ends.selectExpr(f"node AS {endpoint}"), [endpoint], "left_anti"
        )
    return edges


def _propagate_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Compute one label per channel for each node. Even channels traverse edges forward, odd channels backward.

    In each iteration a node also reads its label's label (pointer jumping), so long chains converge quickly.
    """
    adjacency = edges.withColumn(
        "channel", explode(sequence(lit(0), lit(2 * NUM_RANDOM_ORDERS - 1)))
    )
    adjacency = adjacency.selectExpr(
        "channel",
        "if(channel % 2 = 0, src, dst) AS node",
        "if(channel % 2 = 0, dst, src) AS via",
    )
    candidates = adjacency.selectExpr(
        "channel", "stack(3, node, node, true, via, via, true, node, via, false)"
    )
    candidates = candidates.toDF("channel", "node", "label", "held")
    # Break ties in favour of the node's current label, so that an equal label does not count as a change.
    min_label = expr(
        f"min(struct(xxhash64({seed}, channel DIV 2, label) AS draw, label, NOT held AS changed)) AS best"
    )
    while True:
        labels = (
            candidates.groupBy("channel", "node")
            .agg(min_label)
            .select("channel", "node", "best.label", "best.changed")
        )
        labels = spooled(labels)
        if labels.filter("changed").isEmpty():
            return labels.groupBy("node").agg(
                sort_array(collect_list(struct("channel", "label")))["label"]
            )
        pointers = adjacency.union(
            labels.filter("node != label").select("channel", "node", "label")
        )
        messages = lookup_join(
            pointers,
            labels.selectExpr("channel", "node AS via", "label"),
            ["channel", "via"],
            "inner",
        )
        candidates = messages.selectExpr("channel", "node", "label", "false AS held")
        candidates = candidates.union(
            labels.selectExpr("channel", "node", "label", "true")
        )


def _to_undirected(edges: DataFrame) -> DataFrame:
    return edges.filter("src != dst").selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    )


def _lowest_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    priorities = [
        struct(xxhash64(lit(seed), endpoint).alias("draw"), col(endpoint).alias("id"))
        for endpoint in ("src", "dst")
    ]
    candidates = edges.select(
        explode(array("src", "dst")).alias("node_id"),
        least(*priorities).alias("_offer"),
    )
    return candidates.groupBy("node_id").agg(F.min("_offer")["id"].alias("leader"))
