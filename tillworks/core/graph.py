"""Bipartite graph algorithms over ``links``: distinct (``member``, ``group``) edges, such as account-device pairs.

Members are neighbours if they share a group. Member-to-member pairs are never generated, so a group of a million
members needs only a million rows. Intermediate results are materialized to truncate lineage and survive executor loss.
"""

from __future__ import annotations

import heapq
import itertools
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.core.joins import skew_join, union_by_name
from tillworks.core.scratch import materialize, materialize_observed

LINKS_PER_TASK = 50_000
PASSES_PER_STAGE = 3


def connected_components(links: DataFrame) -> DataFrame:
    """Label each member with its connected ``component``, omitting members that have no neighbours.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration maps every member to a
    representative: its first neighbour in a new pseudo-random order. The graph shrinks by a constant factor per
    iteration regardless of topology, and fully contracted components drop out. The mappings are then composed in
    reverse order, smallest first.
    """
    mappings = []
    for seed in itertools.count():
        groups = links.groupBy("group").agg(
            _pick_random_member("member", seed).alias("first"),
            F.count("*").alias("size"),
        )
        shared_links, metrics = materialize_observed(
            skew_join(links, groups.where(F.col("size") > 1).drop("size"), "group"),
            links=F.count("*"),
        )
        if mappings and not metrics["links"]:
            break
        mapping = shared_links.groupBy("member").agg(
            _pick_random_member("first", seed).alias("component")
        )
        mappings.append(mapping)
        links = (
            skew_join(shared_links, mapping, "member")
            .select(F.col("component").alias("member"), "group")
            .distinct()
        )

    labels = mappings.pop()
    for previous_mapping in reversed(mappings):
        labels = skew_join(
            previous_mapping, labels.toDF("component", "later"), "component", "left"
        ).select("member", F.coalesce("later", "component").alias("component"))
    return materialize(labels)


def hops_from_sources(
    links: DataFrame, *, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Compute the shortest-path distance, in ``hops``, from each member to its nearest source.

    ``links`` must also have ``component`` and the member's ``is_source`` flag, and every component must contain a
    source. Components with at most ``links_per_task`` links are searched in a single task. Larger ones are contracted
    iteratively, preserving distances. Each iteration settles the nodes nearest to the sources, which quickly shrinks
    dense components, and replaces a fraction of the low-degree nodes with shortcut edges, so long chains and trees
    take a logarithmic number of iterations. Distances for the removed nodes are then derived from their neighbours,
    in reverse order of removal.
    """
    member = F.concat(F.lit("m"), "member")
    group = F.concat(F.lit("g"), "group")
    # Members and groups are both nodes. An edge with a null ``other`` represents a known path to a source.
    edges = union_by_name(
        [
            links.select(
                "component",
                F.stack(F.lit(2), member, group, group, member).alias("node", "other"),
            ),
            links.where("is_source").select(
                "component", member.alias("node"), F.lit(0).alias("length")
            ),
        ]
    ).fillna(1, subset="length")

    partial_distances, removal_history = [], []
    for iteration in itertools.count():
        sizes = edges.groupBy("component").agg(
            (F.count("*") > 2 * links_per_task).alias("is_large")
        )
        flagged_edges, metrics = materialize_observed(
            skew_join(edges, sizes, "component"), large=F.count_if("is_large")
        )
        partial_distances.append(
            _bfs_per_component(flagged_edges.where(~F.col("is_large")))
        )
        if not metrics["large"]:
            break
        edges, removed_edges = _shrunk(
            flagged_edges.where("is_large").drop("is_large"), iteration
        )
        removal_history.append(removed_edges)

    distances = (
        materialize(union_by_name(partial_distances))
        if removal_history
        else partial_distances[0]
    )
    for removed_edges in reversed(removal_history):
        paths = skew_join(
            removed_edges, distances.toDF("other", "beyond"), "other", "left"
        )
        min_distances = paths.groupBy("node").agg(
            F.min(F.col("length") + F.zeroifnull("beyond")).alias("length")
        )
        distances = distances.unionByName(materialize(min_distances))
    return distances.where(F.col("node").startswith("m")).select(
        F.substr("node", F.lit(2))
        .cast(links.schema["member"].dataType)
        .alias("member"),
        (F.col("length") / 2).cast("int").alias("hops"),
    )


def propagate_levels(
    links: DataFrame, sources: DataFrame, *, damping: float, passes: int
) -> DataFrame:
    """Propagate a ``level`` score from the members in ``sources``, which are fixed at 1. All others start at 0.

    Each iteration sets every group to the mean level of its members, then every non-source member to ``damping`` times
    the mean of its groups. A member's singleton groups are equivalent, so they are merged into one weighted link.
    """
    sizes = links.groupBy("group").agg(F.count("*").alias("group_size"))
    is_shared = F.col("group_size") > 1
    hub_key = F.struct(
        F.when(is_shared, F.col("group")).alias("shared"),
        F.when(~is_shared, F.col("member")).alias("own"),
    )
    merged_links = (
        skew_join(links, sizes, "group")
        .groupBy("member", hub_key.alias("hub"), "group_size")
        .count()
    )
    members = (
        links.groupBy("member")
        .agg(F.count("*").alias("degree"))
        .join(
            sources.select("member", F.lit(True).alias("is_source")).distinct(),
            "member",
            "left",
        )
        .fillna(False, subset="is_source")
    )
    weighted_links = materialize(
        skew_join(merged_links, members, "member").select(
            "member",
            "hub",
            "is_source",
            "group_size",
            (F.col("count") / F.col("degree")).alias("share"),
        )
    )
    levels = weighted_links.select(
        "member", "is_source", F.col("is_source").cast("double").alias("level")
    ).distinct()
    for iteration in range(passes):
        if iteration and iteration % PASSES_PER_STAGE == 0:
            levels = materialize(levels)
        group_means = (
            skew_join(weighted_links, levels.select("member", "level"), "member")
            .groupBy("hub")
            .agg(F.sum(F.col("level") / F.col("group_size")).alias("mean"))
        )
        damped_level = damping * F.sum(F.col("mean") * F.col("share"))
        levels = (
            skew_join(weighted_links, group_means, "hub")
            .groupBy("member", "is_source")
            .agg(F.when(F.col("is_source"), 1.0).otherwise(damped_level).alias("level"))
        )
    return levels


def _pick_random_member(member_col: str, seed: int) -> Column:
    return F.min_by(member_col, F.xxhash64(F.lit(seed), member_col))


def _shrunk(steps: DataFrame, turn: int) -> tuple[DataFrame, DataFrame]:
    """Contract the graph once, returning the remaining edges and those needed to recover removed nodes' distances.

    A node's priority (``lot``) is -1 if it is nearest to a source, random in [0, 1) if it has a low degree, and 1
    otherwise. Nearest nodes are always removed. Any other node is contracted only if its priority is below that of all
    its neighbours, so contracted nodes form an independent set. The degree threshold grows with the iteration ``turn``.
    """
    known_distance = F.min(F.when(F.isnull("other"), F.col("length"))).alias("known")
    nodes = steps.groupBy("component", "node").agg(
        known_distance, F.count("other").alias("degree")
    )
    nodes = skew_join(
        nodes,
        steps.groupBy("component").agg(known_distance).toDF("component", "least"),
        "component",
    )
    random_priority = F.pmod(F.xxhash64(F.lit(turn), "node"), 2**50) / 2**50
    priority = (
        F.when(F.col("known") == F.col("least"), -1)
        .when(F.col("degree") <= 3 + turn, random_priority)
        .otherwise(1)
    )
    priorities = materialize(nodes.select("node", priority.alias("lot")))
    steps = materialize(
        skew_join(
            skew_join(steps, priorities, "node"),
            priorities.toDF("other", "other_lot"),
            "other",
            "left",
        )
    )

    is_nearest = F.col("lot") < 0
    neighbour_priorities = steps.groupBy("node", "lot").agg(
        F.least(F.min("other_lot"), F.lit(1)).alias("rival")
    )
    removed_nodes = materialize(
        neighbour_priorities.where(is_nearest | (F.col("lot") < F.col("rival"))).select(
            "node"
        )
    )
    incident_edges = skew_join(steps, removed_nodes, "node", "left_semi")
    removed_edges = (
        incident_edges.where(~is_nearest | F.isnull("other"))
        .select("node", "other", "length")
        .distinct()
    )
    boundary_edges = incident_edges.where(F.col("other_lot") >= 0).select(
        "component", "node", "other", "length"
    )
    shortcuts = (
        skew_join(
            boundary_edges.toDF("component", "node", "start", "lead"),
            removed_edges,
            "node",
        )
        .where(~F.col("start").eqNullSafe(F.col("other")))
        .select(
            "component",
            F.col("start").alias("node"),
            "other",
            (F.col("lead") + F.col("length")).alias("length"),
        )
    )
    remaining_edges = skew_join(
        skew_join(steps, removed_nodes, "node", "left_anti"),
        removed_nodes.toDF("other"),
        "other",
        "left_anti",
    )
    shortest_edges = (
        union_by_name([remaining_edges, shortcuts])
        .groupBy("component", "node", "other")
        .agg(F.min("length").alias("length"))
    )
    return shortest_edges, removed_edges


def _bfs_per_component(steps: DataFrame) -> DataFrame:
    def run_dijkstra(component: pa.Table) -> pa.Table:
        adjacency, distances = defaultdict(list), {}
        for node, other, length in zip(
            *component.select(["node", "other", "length"]).to_pydict().values()
        ):
            adjacency[other].append((length, node))
        queue = sorted(adjacency[None])
        while queue:
            distance, node = heapq.heappop(queue)
            if node not in distances:
                distances[node] = distance
                for length, neighbour in adjacency[node]:
                    heapq.heappush(queue, (distance + length, neighbour))
        return pa.table(
            {
                "node": list(distances),
                "length": pa.array(distances.values(), pa.int32()),
            }
        )

    return steps.groupBy("component").applyInArrow(
        run_dijkstra, "node string, length int"
    )
