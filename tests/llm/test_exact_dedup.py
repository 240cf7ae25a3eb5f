import hashlib
import random
import re
from collections import defaultdict

import pytest

from tests.comparing import assert_same_rows, to_sorted_rows
from tests.llm.corpora import (
    awkward_documents,
    documents,
    no_documents,
    uses_python_udf,
)
from tunemart.llm.columns import WHITESPACE_PATTERN
from tunemart.llm.exact_dedup import (
    drop_exact_duplicates,
    find_heavy_hitters,
    mark_exact_duplicates,
)


def brute_force(texts):
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[re.sub(WHITESPACE_PATTERN, "", text or "")].append(
            (-len(text or ""), doc_id)
        )
    for normalised, members in groups.items():
        digest, (_, keep_id) = hashlib.sha256(normalised.encode()).hexdigest(), min(
            members
        )
        for _, doc_id in members:
            yield doc_id, keep_id, len(members), doc_id == keep_id, digest


@pytest.mark.parametrize(
    "heavy_share", [1e-4, 0.1, 1.0], ids=["all heavy", "split", "none heavy"]
)
def test_dedup_matches_brute_force_for_any_heavy_hitter_threshold(session, heavy_share):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("ab \n\x0b\u00a0😀", k=rng.randrange(7)))
        for _ in range(400)
    ]
    texts += [
        rng.choice(["hot text", "hottext", "h o t\ttext", None]) for _ in range(250)
    ]
    rng.shuffle(texts)
    docs = documents(session, texts)
    expected = list(brute_force(texts))
    assert_same_rows(mark_exact_duplicates(docs, heavy_share), expected)
    expected_deduped = [
        (doc_id, texts[doc_id]) for doc_id, _, _, is_kept, _ in expected if is_kept
    ]
    assert_same_rows(drop_exact_duplicates(docs, heavy_share), expected_deduped)


def test_finds_only_verified_heavy_hitters(session):
    digests_df = session.range(900).selectExpr(
        "IF(id % 3 = 2, -1, id) AS digest", "id AS claim"
    )
    assert to_sorted_rows(find_heavy_hitters(digests_df, 0.05)) == [(-1, 2, 300)]


def test_edge_case_rows_are_deduplicated_to_one_row_per_group(session):
    docs = awkward_documents(session)
    marked_df = mark_exact_duplicates(docs).drop("text_sha256")
    blank_rows = [
        (1, 3, 4, False),
        (2, 3, 4, False),
        (3, 3, 4, True),
        (None, 3, 4, False),
    ]
    whitespace_variants = [
        (4, 5, 4, False),
        (4, 5, 4, False),
        (5, 5, 4, True),
        (None, 5, 4, False),
    ]
    unique_rows = [(doc_id, doc_id, 1, True) for doc_id in (6, 6, -7, 2**62)]
    assert_same_rows(marked_df, blank_rows + whitespace_variants + unique_rows)

    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(deduped_df, docs.filter("doc_id NOT IN (1, 2, 4)"))
    assert not uses_python_udf(deduped_df)


def test_identical_rows_are_deduplicated_to_one(session):
    docs = session.range(50).selectExpr("7L AS doc_id", "'same' AS text")
    assert (
        mark_exact_duplicates(docs).filter("kept").count()
        == drop_exact_duplicates(docs).count()
        == 1
    )


def test_unique_texts_stay_in_their_input_partition(session):
    docs = session.range(3000, numPartitions=3).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 'hot', string(id)) AS text"
    )
    deduped_df = drop_exact_duplicates(docs).selectExpr(
        "spark_partition_id() = doc_id DIV 1000 AS stayed"
    )
    in_input_partition = [row.stayed for row in deduped_df.collect()]
    assert len(in_input_partition) == 2001
    assert sum(in_input_partition) > 1950


def test_empty_input_returns_no_rows(session):
    assert mark_exact_duplicates(no_documents(session)).isEmpty()
    assert drop_exact_duplicates(no_documents(session)).isEmpty()
