"""Path algorithms on a directed graph given as distinct edges (`source_id`, `target_id`).

Each operator iterates a join until convergence, and handles cycles and arbitrary depth. Every
iteration is materialized to shared scratch storage, so query plans stay small and a lost executor
costs at most one iteration. A high-degree node's incoming and outgoing edges are spread over tasks.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)

from tallyhouse.operators.joins import join_many_to_many, join_salted
from tallyhouse.sources.scratch import materialize

_MAX_HOPS = 2**31 - 1


def shortest_paths(
    edges: DataFrame,
    checkpoint: Callable[[DataFrame], DataFrame] = partial(materialize, label="paths"),
) -> DataFrame:
    """Return every reachable (`source_id`, `target_id`) pair with its minimum `hops`.

    A node reaches itself only through a cycle. Uses path doubling: extending the paths of exactly
    n hops by all paths of up to n hops gives all paths of up to 2n, so a depth of 45 takes six
    iterations. Each iteration passes only its new pairs to `checkpoint`, which must write them and
    return the stored DataFrame.
    """
    all_paths = new_paths = checkpoint(
        edges.select("source_id", "target_id", lit(1).alias("hops"))
    )
    frontier_hops = 1
    while not (frontier := new_paths.filter(col("hops") == frontier_hops)).isEmpty():
        prefixes = frontier.select("source_id", col("target_id").alias("via"))
        extended_paths = (
            join_many_to_many(
                prefixes, all_paths.withColumnRenamed("source_id", "via"), "via"
            )
            .groupBy("source_id", "target_id")
            .agg((F.min("hops") + frontier_hops).alias("hops"))
        )
        new_paths = checkpoint(
            extended_paths.join(all_paths, ["source_id", "target_id"], "left_anti")
        )
        all_paths = all_paths.unionByName(new_paths)
        frontier_hops = 2 * frontier_hops
    return all_paths


def find_nearest_origins(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each `node_id` reachable from `origins`, with its nearest `origin_id` and `hops`.

    `origins` has a single column, `node_id`. Ties are broken by the smallest origin id. The
    working set is bounded by the number of edges plus nodes.
    """
    # An edge into an origin can never give a shorter path.
    candidate_edges = join_salted(
        edges, origins.toDF("target_id"), "target_id", "left_anti"
    )
    state = _build_initial_state(candidate_edges, origins)
    while True:
        state = materialize(_run_iteration(state, F.min), "origins")
        if state.filter("improved").isEmpty():
            return _extract_labels(state).select("node_id", "hops", "origin_id")


def depths(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return `nodes` (`node_id`) with `depth`, the length of the longest path to each node.

    The depth is null for nodes on or downstream of a cycle, which have no longest path. The
    working set is bounded by the number of edges plus nodes.
    """
    non_roots = edges.select(col("target_id").alias("node_id")).distinct()
    roots = nodes.join(non_roots, "node_id", "left_anti")
    state = _build_initial_state(edges, roots)
    while True:
        state = materialize(_run_iteration(state, F.max), "depths")
        if state.filter("settled").isEmpty():
            break
    node_depths = state.groupBy(col("target_id").alias("node_id")).agg(
        when(count("source_id") == 0, F.max("hops")).cast("int").alias("depth")
    )
    return nodes.join(node_depths, "node_id", "left")


def _build_initial_state(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Combine the edges and initial node labels into one DataFrame.

    A row with a `source_id` is an edge of length `hops`. A row without one is a label: the best
    path found so far from `origin_id` to `target_id`.
    """
    labels = start_nodes.select(
        col("node_id").alias("target_id"),
        lit(0).cast("bigint").alias("hops"),
        col("node_id").alias("origin_id"),
    )
    weighted_edges = edges.select(
        "source_id", "target_id", lit(1).cast("bigint").alias("hops")
    )
    return weighted_edges.unionByName(labels, allowMissingColumns=True)


def _extract_labels(state: DataFrame) -> DataFrame:
    return state.filter(col("source_id").isNull()).select(
        col("target_id").alias("node_id"), col("hops").cast("int"), "origin_id"
    )


def _run_iteration(state: DataFrame, agg_func: Callable[[Column], Column]) -> DataFrame:
    """Propagate labels once, then deduplicate node labels and parallel edges using `agg_func`.

    `improved` flags updated labels, and `settled` flags those reached by an edge just removed.
    """
    is_label = isnull("source_id")
    cleared_flags = {"is_new": lit(False), "settled": lit(False)}
    return (
        _propagate_labels(state)
        .unionByName(state.filter(is_label).drop("improved").withColumns(cleared_flags))
        .groupBy("source_id", "target_id")
        .agg(
            agg_func(struct("hops", "origin_id", "is_new")).alias("best"),
            bool_or("settled").alias("settled"),
        )
        .select(
            "source_id",
            "target_id",
            "best.hops",
            "best.origin_id",
            (is_label & col("best.is_new")).alias("improved"),
            "settled",
        )
    )


def _propagate_labels(state: DataFrame) -> DataFrame:
    """Propagate each edge's source label to its target, and compress paths where possible.

    An edge whose source has in-degree 0 is no longer needed and is removed. If the in-degree is 1,
    it is rewired to the source's predecessor (pointer jumping), halving chains in each iteration.
    """

    def build_state_row(source: Column, added_hops: Column, origin: Column) -> Column:
        # Edge lengths on a cycle double until the graph converges, so cap them to avoid overflow.
        hops = least(col("hops") + added_hops, lit(_MAX_HOPS))
        return struct(
            source.alias("source_id"), hops.alias("hops"), origin.alias("origin_id")
        )

    null_id = lit(None).cast("bigint")
    in_degree = coalesce("feeders", lit(0))
    propagated_label = build_state_row(null_id, col("label_hops"), col("label_origin"))
    rewired_edge = build_state_row(col("feeder"), col("feeder_hops"), null_id)
    unchanged_edge = build_state_row(col("source_id"), lit(0), null_id)
    output_rows = array(
        when(isnotnull("label_hops"), propagated_label),
        when(in_degree == 1, rewired_edge).when(in_degree > 1, unchanged_edge),
    )
    edges = state.filter(isnotnull("source_id"))
    return join_salted(
        edges, _summarize_source_nodes(state), "source_id", "left"
    ).select(
        "target_id",
        inline(array_compact(output_rows)),
        lit(True).alias("is_new"),
        (in_degree == 0).alias("settled"),
    )


def _summarize_source_nodes(state: DataFrame) -> DataFrame:
    """Return each node's label, in-degree (`feeders`) and incoming edge (valid at in-degree 1)."""
    is_label = isnull("source_id")
    nodes = state.groupBy("target_id").agg(
        F.max(when(is_label, col("hops"))).alias("label_hops"),
        F.max("origin_id").alias("label_origin"),
        count("source_id").alias("feeders"),
        F.max("source_id").alias("feeder"),
        F.max(when(~is_label, col("hops"))).alias("feeder_hops"),
    )
    return nodes.withColumnRenamed("target_id", "source_id")
