import math
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    LONG_TEXT,
    awkward_documents,
    documents,
    no_documents,
    random_text,
    vocabulary,
)
from tests.samples import make_df
from tunemart.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_similar_documents,
    find_similar_pairs,
)
from tunemart.llm.lsh_forest import (
    DEPTH,
    LSHForest,
    find_candidate_branches,
    shingle_sets,
)
from tunemart.llm.set_overlap import jaccard_matrix
from tunemart.sources.folders import materialize


def shingles(text):
    words = text.lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def jaccard(left, right):
    return len(left & right) / len(left | right)


def brute_force(texts, threshold):
    sets = list(map(shingles, texts))
    adjacency = [
        [n for n, right in enumerate(sets) if jaccard(left, right) >= threshold]
        for left in sets
    ]
    cluster_ids = list(range(len(sets)))
    for _ in sets:
        cluster_ids = [
            min(cluster_ids[n] for n in neighbours) for neighbours in adjacency
        ]
    return [(n, cluster_ids[n], len(adjacency[n]) - 1) for n in range(len(sets))]


@pytest.fixture(scope="module")
def texts():
    """Generate borderline near-duplicates, a transitive chain, duplicates, and texts sharing a passage."""
    rng = random.Random(5)
    words = vocabulary(rng)
    original = rng.choices(words, k=120)
    chain = rng.choices(words, k=220)
    variants = [
        [rng.choice(words) if rng.random() < 0.02 else w for w in original]
        for _ in range(70)
    ]
    texts = [
        " ".join(text)
        for text in variants + [chain[i : i + 94] for i in range(0, 120, 10)]
    ]
    passage = random_text(rng, words, 60)
    texts += [
        f"{passage} {random_text(rng, words, rng.randrange(40))}" for _ in range(40)
    ]
    texts += [random_text(rng, words, rng.randrange(12)) for _ in range(30)] + 15 * [
        texts[3].upper()
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(forest=LSHForest(crowd=5), block_sets=8),
        SimilarityConfig(threshold=0.5, block_shingles=2000),
    ],
    ids=["whole groups", "crowds and many tiles", "low threshold"],
)
def test_clusters_and_neighbour_counts_match_brute_force(session, texts, similarity):
    actual = cluster_similar_documents(documents(session, texts), similarity)
    assert_same_rows(actual, brute_force(texts, similarity.threshold))


def test_each_similar_pair_of_representatives_appears_once(session, texts):
    edges_df, members_df = find_similar_pairs(
        documents(session, texts), SimilarityConfig(block_sets=16)
    )
    sets = list(map(shingles, texts))
    assert_same_rows(
        members_df, [(n, sets.index(shingle_set)) for n, shingle_set in enumerate(sets)]
    )
    pairs = combinations(sorted(map(sets.index, set(sets))), 2)
    scored_pairs = [
        (left, right, jaccard(sets[left], sets[right])) for left, right in pairs
    ]
    assert_same_rows(edges_df, [pair for pair in scored_pairs if pair[2] >= 0.8])


def test_edge_case_rows_are_deduplicated_to_one_row_per_cluster(session):
    docs = awkward_documents(session)
    blank_rows = [(doc_id, 1, 3) for doc_id in (1, 2, 3, None)]
    whitespace_variants = [(doc_id, 4, 3) for doc_id in (4, 4, 5, None)]
    unique_rows = [(doc_id, doc_id, 0) for doc_id in (6, 6, -7, 2**62)]
    assert_same_rows(
        cluster_similar_documents(docs), blank_rows + whitespace_variants + unique_rows
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(
        deduped_df, set(map(tuple, docs.filter("doc_id NOT IN (2, 3, 5)").collect()))
    )


def test_empty_input_returns_no_rows(session):
    assert cluster_similar_documents(no_documents(session)).isEmpty()


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8])
def test_uses_longest_prefixes_that_meet_target_recall(threshold):
    def compute_recall(depths):
        return 1 - math.prod(1 - threshold**depth for depth in depths)

    depths = LSHForest(tiers=(32,)).depths(threshold, 32)
    assert (
        compute_recall(depths)
        >= LSHForest().recall
        > compute_recall([depths[0] + 1, *depths[1:]])
    )


def test_unreachable_recall_raises():
    with pytest.raises(ValueError, match="too few"):
        LSHForest().depths(0.5, trees=2)


def test_candidate_recall_at_threshold_matches_target():
    forest = LSHForest(tiers=(8,), recall=0.9)
    unions = np.random.default_rng(1).integers(2**64, size=(3000, 100), dtype=np.uint64)
    differing_bits = forest.labels(list(unions[:, :90])) ^ forest.labels(
        list(unions[:, 10:])
    )
    matches = differing_bits >> 8 * (DEPTH - np.array(forest.depths(0.8, 8))) == 0
    assert 0.89 < matches.any(axis=1).mean() < 0.94


def test_longer_prefixes_reduce_candidate_pairs_for_common_passage(spark):
    shingle_hashes = np.random.default_rng(2).integers(
        2**64, size=(3000, 100), dtype=np.uint64
    )
    shingle_hashes[:, :55] = shingle_hashes[0, :55]
    labels = LSHForest().labels(list(shingle_hashes)).tolist()
    labels_df = make_df(
        spark, "node bigint, labels array<bigint>", list(enumerate(labels))
    )

    def count_candidate_pairs(forest):
        sizes_df = (
            find_candidate_branches(forest, labels_df, 0.8, materialize)
            .groupBy("branch")
            .count()
        )
        return sum(math.comb(size, 2) for _, size in sizes_df.collect())

    assert (
        count_candidate_pairs(LSHForest())
        < count_candidate_pairs(LSHForest(crowd=3000)) / 2
    )


def test_labels_are_independent_of_other_texts_in_batch():
    sets = shingle_sets(pa.array(["", LONG_TEXT, "a b", LONG_TEXT, LONG_TEXT]), 5)
    unbatched_labels = np.vstack(
        [LSHForest().labels([shingle_set]) for shingle_set in sets]
    )
    assert (LSHForest().labels(sets) == unbatched_labels).all()


def test_jaccard_matrix_is_exact_for_common_and_rare_values():
    rng = random.Random(6)
    sets = [{int(rng.paretovariate(0.3)) % 5000 for _ in range(60)} for _ in range(200)]
    arrays = [np.array(sorted(values), np.uint64) for values in sets]
    expected = [[jaccard(left, right) for right in sets[90:]] for left in sets[:90]]
    assert jaccard_matrix(arrays[:90], arrays[90:]).tolist() == expected
