"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into its lowest-hash neighbour, until no edges remain. A star graph takes two
iterations regardless of its degree, and the iteration count for a path is logarithmic in its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.operators.joins import salted_join
from starmill.sources.filesystem import temporary_folder
from starmill.sources.scratch import materialize, get_scratch_root


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Assign a ``component`` label to each ``node`` in an undirected edge list (``left``, ``right``).

    The label is the ID of one node in the component. Nodes with only self-loops are omitted.
    """
    spark = edges_df.sparkSession
    with temporary_folder(spark, get_scratch_root(spark), "contraction") as temp_dir:
        leader_dfs: list[DataFrame] = []
        graph_df = materialize(_normalize_edges(edges_df), "edges", temp_dir.path)
        while not graph_df.isEmpty():
            iteration = len(leader_dfs)
            leader_dfs.append(
                materialize(
                    _choose_leaders(graph_df), f"leaders-{iteration}", temp_dir.path
                )
            )
            graph_df = materialize(
                _contract_graph(graph_df, leader_dfs[-1]),
                f"edges-{iteration}",
                temp_dir.path,
            )

        # No edges remain after the final iteration, so each of its leaders represents a whole component.
        final_leaders_df = leader_dfs.pop() if leader_dfs else _choose_leaders(graph_df)
        labels_df = final_leaders_df.select("node", F.col("leader").alias("component"))
        for iteration, leaders_df in reversed(list(enumerate(leader_dfs))):
            clusters_df = leaders_df.groupBy("leader").agg(
                F.count("*").alias("members")
            )
            clusters_df = clusters_df.join(
                labels_df.withColumnRenamed("node", "leader"), "leader", "left"
            )
            clusters_df = materialize(clusters_df, f"teams-{iteration}", temp_dir.path)
            joined_df = salted_join(
                leaders_df, clusters_df, key="leader", size="members", spread_by="node"
            )
            labels_df = joined_df.select(
                "node", F.coalesce("component", "leader").alias("component")
            )
        return materialize(labels_df, "components")


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    endpoints = ("left", "right")
    non_loop_df = edges_df.filter(F.col("left") != F.col("right"))
    return non_loop_df.select(
        F.least(*endpoints).alias("left"), F.greatest(*endpoints).alias("right")
    ).distinct()


def _choose_leaders(graph_df: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``degree`` and ``leader``, the lowest-hash node among it and its neighbours."""
    priorities = (
        F.struct(F.xxhash64(side).alias("hash"), F.col(side).alias("id"))
        for side in ("left", "right")
    )
    endpoints_df = graph_df.select(
        F.explode(F.array("left", "right")).alias("node"),
        F.least(*priorities).alias("ticket"),
    )
    return endpoints_df.groupBy("node").agg(
        F.min("ticket")["id"].alias("leader"), F.count("*").alias("degree")
    )


def _contract_graph(graph_df: DataFrame, leaders_df: DataFrame) -> DataFrame:
    for side, other_side in (("left", "right"), ("right", "left")):
        joined_df = salted_join(
            graph_df,
            leaders_df.withColumnRenamed("node", side),
            side,
            "degree",
            spread_by=other_side,
        )
        # Deduplicate so the opposite endpoint is unique per edge of a high-degree node and still works as a salt.
        graph_df = joined_df.select(F.col("leader").alias(side), other_side).distinct()
    return _normalize_edges(graph_df)
