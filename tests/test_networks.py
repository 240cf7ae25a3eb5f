import random
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.comparing import assert_same_rows
from tests.conftest import BROADCAST_THRESHOLD
from tests.samples import make_df
from tunemart.operators import graph
from tunemart.operators.graph import connected_components, page_rank
from tunemart.operators.overlap import candidate_matches, most_similar_sets
from tunemart.operators.overlap_tiles import TopKMatcher


def test_connected_components_of_chain_star_and_cycle_graphs(spark):
    chain_nodes = random.Random(2).sample(range(100, 400), 300)
    star_edges = [(2000, leaf) for leaf in range(1000, 1050)]
    cycle_edges = [(1, 2), (2, 3), (3, 1), (3, 1), (9, 9), (9, None)]
    edges = make_df(
        spark,
        "source bigint, target bigint",
        [*pairwise(chain_nodes), *star_edges, *cycle_edges],
    )
    expected = [
        *((node, 100) for node in range(101, 400)),
        *((node, 1000) for node in [*range(1001, 1050), 2000]),
        (2, 1),
        (3, 1),
    ]
    assert_same_rows(connected_components(edges), expected)


@pytest.mark.parametrize("iterations", [1, 7])
def test_page_rank_matches_power_iteration(spark, iterations):
    edges = [(0, 1, 3), (0, 2, 1), (1, 2, 1), (2, 0, 2), (2, 3, 5), (5, 0, 1)]
    num_nodes = 6
    weights = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        weights[source, target] = weight
    weights[weights.sum(axis=1) == 0] = 1
    scores = np.full(num_nodes, 1 / num_nodes)
    for _ in range(iterations):
        scores = 0.15 / num_nodes + 0.85 * scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )

    ranks_df = page_rank(
        make_df(spark, "node int", [(node,) for node in range(num_nodes)]),
        make_df(spark, "source int, target int, weight int", edges),
        iterations,
    )
    assert_same_rows(ranks_df, enumerate(scores.tolist()))


def test_page_rank_salts_hot_node_and_adds_no_edges_for_dangling_nodes(
    spark, monkeypatch
):
    def salted_join_spy(*args):
        joined_df = salted_join(*args)
        if joined_df.sparkSession is session:
            counts_df = joined_df.groupBy(spark_partition_id()).count()
            partition_counts.extend(count for _, count in counts_df.collect())
        return joined_df

    partition_counts = []
    salted_join = graph.salted_join
    monkeypatch.setattr(graph, "salted_join", salted_join_spy)
    session = spark.newSession()
    session.conf.set(BROADCAST_THRESHOLD, "-1")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    star_edges = session.range(1, 4001).selectExpr(
        "0L AS source", "id AS target", "1 AS weight"
    )
    page_rank(session.range(4001).toDF("node"), star_edges, iterations=1)
    assert sum(partition_counts) == 4000
    assert max(partition_counts) < 1000


@pytest.mark.parametrize(
    "layout",
    [(64, 1000, 8), (4, 1000, 2), (4, 25, 3), (4, 25, 0)],
    ids=["one tile", "many tiles", "sharded tiles", "no heavy members"],
)
def test_most_similar_sets_matches_brute_force_search(spark, layout):
    rng = random.Random(4)
    names = [f"set {i:02}" for i in range(25)]
    memberships = [(name, member) for name in names for member in (0, 1)]
    memberships += [
        (names[int(rng.expovariate(0.25)) % 25], rng.randrange(40)) for _ in range(200)
    ]
    memberships.append(("alone", 0))
    sets = defaultdict(set)
    for name, member in memberships:
        sets[name].add(member)

    expected = []
    for name, members in sets.items():
        matches = sorted(
            (
                -len(members & other_members) / len(members | other_members),
                other_name,
                len(members & other_members),
            )
            for other_name, other_members in sets.items()
            if other_name != name and len(members & other_members) >= 2
        )
        expected += [
            (name, rank, other_name, overlap, -neg_jaccard)
            for rank, (neg_jaccard, other_name, overlap) in enumerate(
                matches[:3], start=1
            )
        ]
    memberships_df = make_df(spark, "name string, member bigint", memberships)
    assert_same_rows(most_similar_sets(memberships_df, 3, 2, *layout), expected)


@pytest.mark.parametrize("sets", [500, 2000])
def test_candidate_count_stays_linear_with_heavy_hitters(spark, sets):
    # Members -1 and -2 appear in every set; every other member appears in four consecutive sets.
    memberships_df = spark.range(sets).selectExpr(
        "id AS name", "explode(array(-1, -2, id div 4)) AS member"
    )
    _, candidates = candidate_matches(
        memberships_df, TopKMatcher(5, 2, 32), members_per_task=50, heavy_members=8
    )
    assert candidates.count() <= 10 * sets
