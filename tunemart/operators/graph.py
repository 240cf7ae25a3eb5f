"""Iterative graph algorithms on edge DataFrames, checkpointed to the shared folder."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    isnull,
    least,
    lit,
    when,
    zeroifnull,
)

from tunemart.operators.joins import lookup_join, salted_join
from tunemart.operators.skew import find_hot_keys, key_hash
from tunemart.sources.folders import materialize, successive_tables, temporary_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges (``source``, ``target``) with its ``component``.

    The label is the component's smallest node, which has no output row of its own. Large-star and
    small-star steps alternate (Kiveris et al., "Connected Components in MapReduce and Beyond"), so
    a long chain converges in about log(length) iterations and the edge count never grows.
    """
    with successive_tables() as checkpoint:
        links = checkpoint(
            edges.filter(col("source") != col("target"))
            .select(greatest("source", "target"), least("source", "target"))
            .toDF("high", "low")
            .distinct()
        )
        while not _is_star_forest(links):
            links = checkpoint(_small_star(checkpoint(_large_star(links))))
        return materialize(links.toDF("node", "component"))


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` per ``node`` over edges (``source``, ``target``, ``weight``).

    A node distributes its score over its outgoing edges in proportion to their weight. Dangling
    nodes distribute theirs evenly over all nodes. Scores start uniform and always sum to 1.
    """
    uniform_score = 1 / max(nodes.count(), 1)
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    transitions = lookup_join(
        edges, out_weights, ["source"], spread_by=["target"]
    ).select(
        col("source").alias("node"),
        "target",
        (col("weight") / col("outflow")).alias("share"),
    )
    flagged_nodes = nodes.join(
        out_weights.toDF("node", "outflow"), "node", "left"
    ).select("node", isnull("outflow").alias("is_dead_end"))
    with (
        temporary_table(transitions) as links,
        temporary_table(flagged_nodes) as all_nodes,
        successive_tables() as checkpoint,
    ):
        (salts,) = find_hot_keys(links, [key_hash(links, ["node"])])
        scores = all_nodes.withColumn("score", lit(uniform_score))
        for _ in range(iterations):
            # The dangling nodes' total score is a scalar, so observe it during the write.
            dangling = Observation()
            dangling_sum = F.sum(when(col("is_dead_end"), col("score")))
            scores = checkpoint(
                scores.observe(dangling, zeroifnull(dangling_sum).alias("score"))
            )
            teleport_score = uniform_score * (
                1 - damping + damping * dangling.get["score"]
            )
            contributions = salted_join(
                links, scores, ["node"], "inner", salts, ["target"]
            ).select("target", lit(False), damping * col("score") * col("share"))
            scores = (
                all_nodes.withColumn("score", lit(teleport_score))
                .union(contributions)
                .groupBy("node")
                .agg(
                    F.max("is_dead_end").alias("is_dead_end"),
                    F.sum("score").alias("score"),
                )
            )
        return materialize(scores.drop("is_dead_end"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = links.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("lowest")
    )
    joined = lookup_join(links, min_neighbours, ["low"], spread_by=["high"])
    return joined.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_neighbours = links.groupBy("high").agg(F.min("low").alias("lowest"))
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = lookup_join(links, min_neighbours, ["high"], spread_by=["low"])
    return joined.select(new_high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = links.unpivot([], ["high", "low"], "end", "node")
    violation = bool_or(col("end") == "high") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(violation.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
