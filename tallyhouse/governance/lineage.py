"""Dataset lineage derived from recorded job runs.

Dataset ids that are missing from the catalog are still included in the graph.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    lit,
)

from tallyhouse.governance.catalog import has_pii
from tallyhouse.operators import graph
from tallyhouse.operators.joins import join_salted, union_with_label
from tallyhouse.session import create_small_df
from tallyhouse.sources.store import TableStore

DEPENDANTS_TABLE = "dataset_dependants"


def _get_lineage_edges(runs: DataFrame) -> DataFrame:
    return runs.select("source_id", "target_id").distinct()


def upstream(runs: DataFrame) -> DataFrame:
    """List all upstream datasets of each dataset, with the shortest-path hop count."""
    return graph.shortest_paths(_get_lineage_edges(runs)).select(
        col("target_id").alias("dataset_id"),
        col("source_id").alias("upstream_id"),
        "hops",
    )


def store_dependants(store: TableStore, runs: DataFrame) -> DataFrame:
    """Save all downstream dependants of each dataset, with the shortest-path hop count."""
    with store.transaction() as txn:
        txn.tables.pop(DEPENDANTS_TABLE, None)

        def append_paths(paths: DataFrame) -> DataFrame:
            dependants = paths.toDF("dataset_id", "dependant_id", "hops")
            return txn.append(DEPENDANTS_TABLE, dependants).toDF(*paths.columns)

        graph.shortest_paths(_get_lineage_edges(runs), append_paths)
        return txn.read(DEPENDANTS_TABLE)


def trace_lineage(datasets: DataFrame, runs: DataFrame, dataset_id: int) -> DataFrame:
    """List one dataset's upstream and downstream datasets without computing all-pairs paths."""
    start_node = create_small_df(runs.sparkSession, [(dataset_id,)], "node_id bigint")
    forward_edges = _get_lineage_edges(runs)
    edges_by_direction = {
        "upstream": forward_edges.toDF("target_id", "source_id"),
        "downstream": forward_edges,
    }
    reachable = {
        name: graph.find_nearest_origins(edges, start_node)
        for name, edges in edges_by_direction.items()
    }
    return (
        union_with_label(reachable, "direction")
        .filter(col("hops") > 0)
        .select(col("node_id").alias("dataset_id"), "direction", "hops")
        .join(datasets.select("dataset_id", "name", "owner"), "dataset_id", "left")
    )


def analyse_impact(
    store: TableStore, datasets: DataFrame, runs: DataFrame
) -> DataFrame:
    """Save each dataset's dependants and count the datasets and owners a change would affect."""
    dependants = store_dependants(store, runs)
    owners = datasets.filter(col("owner") != "").select(
        col("dataset_id").alias("dependant_id"), "owner"
    )
    impact_counts = (
        join_salted(dependants, owners, "dependant_id", "left")
        .groupBy("dataset_id")
        .agg(
            count_if(col("hops") == 1).alias("direct_count"),
            count("*").alias("downstream_count"),
            F.max("hops").alias("max_hops"),
            count_distinct("owner").alias("owner_count"),
        )
    )
    return (
        datasets.select("dataset_id", "name")
        .join(impact_counts, "dataset_id", "left")
        .fillna(0)
    )


def compute_build_levels(datasets: DataFrame, runs: DataFrame) -> DataFrame:
    """Assign each dataset the earliest build level after its inputs, or flag it as cycle-blocked.

    Self-loops, such as an incremental table reading itself, do not block a dataset.
    """
    catalog_nodes = datasets.select(
        col("dataset_id").alias("node_id"), lit(True).alias("listed")
    )
    edges = _get_lineage_edges(runs)
    edge_nodes = edges.select(explode(array("source_id", "target_id")), lit(False))
    nodes = (
        catalog_nodes.union(edge_nodes)
        .groupBy("node_id")
        .agg(bool_or("listed").alias("in_catalog"))
    )
    return graph.depths(
        edges.filter(col("source_id") != col("target_id")), nodes
    ).select(
        col("node_id").alias("dataset_id"),
        "in_catalog",
        isnull("depth").alias("blocked"),
        col("depth").alias("wave"),
    )


def find_pii_exposure(datasets: DataFrame, runs: DataFrame) -> DataFrame:
    """List datasets that contain PII or derive from one that does, with the nearest PII source."""
    pii_nodes = datasets.filter(has_pii()).select(col("dataset_id").alias("node_id"))
    reachable = graph.find_nearest_origins(_get_lineage_edges(runs), pii_nodes).toDF(
        "dataset_id", "hops", "origin_id"
    )
    return reachable.join(
        datasets.select("dataset_id", "name", "owner"), "dataset_id", "left"
    )


def summarize_lineage_steps(datasets: DataFrame, runs: DataFrame) -> DataFrame:
    """Aggregate run and record counts by source, target and process, and add dataset names."""
    group_keys = ["source_id", "target_id", "process_name", "process_type"]
    measures = {
        "run_count": count("*"),
        "records_in": F.sum("records_in"),
        "records_out": F.sum("records_out"),
        "last_executed_at": F.max("executed_at"),
    }
    steps = (
        runs.distinct()
        .groupBy(*group_keys)
        .agg(*(m.alias(name) for name, m in measures.items()))
    )
    for side in ("source", "target"):
        names = datasets.select("dataset_id", "name").toDF(f"{side}_id", f"{side}_name")
        steps = join_salted(steps, names, f"{side}_id", "left", like=runs)
    return steps.select(*group_keys, "source_name", "target_name", *measures)
