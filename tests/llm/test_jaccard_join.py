"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from refinery.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from refinery.llm.shingles import (
    Similarity,
    overlap,
    bitmap_signatures,
    find_similar_pairs_in_tile,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    generate_random_text,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows_equal


def get_shingles(text, width=5):
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return frozenset(
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, min(len(tokens), 1)))
    )


def brute_force_jaccard_join(rows, similarity=Similarity()):
    """Compute the expected ``groups`` and ``pairs`` rows by comparing every pair of documents."""
    shingle_sets = {
        doc_id: get_shingles(text, similarity.width) for doc_id, text in sorted(rows)
    }
    class_ids = {
        shingles: doc_id for doc_id, shingles in reversed(shingle_sets.items())
    }
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    pairs = set()
    for (left_id, left_set), (right_id, right_set) in combinations(
        shingle_sets.items(), 2
    ):
        if (
            left_set & right_set
            and (
                jaccard := Fraction(
                    len(left_set & right_set), len(left_set | right_set)
                )
            )
            >= similarity.threshold
        ):
            groups.update(
                dict.fromkeys(merged := groups[left_id] | groups[right_id], merged)
            )
            if jaccard < 1:
                pairs.add(
                    (
                        *sorted([class_ids[left_set], class_ids[right_set]]),
                        float(jaccard),
                    )
                )
    return [
        (doc_id, len(shingle_sets[doc_id]), min(groups[doc_id]))
        for doc_id in shingle_sets
    ], pairs


def generate_near_duplicates(seed):
    """Generate clusters of randomly edited texts, with many pairs close to the similarity threshold."""
    rng, texts = random.Random(seed), []
    boilerplate = words(rng, 40)
    for length, num_variants in [(3, 4), (9, 15), (36, 50), (68, 90), (130, 40)]:
        cluster = [words(rng, length)]
        for _ in range(num_variants):
            tokens = list(rng.choice(cluster))
            offset = rng.choice([0, len(tokens), rng.randint(0, len(tokens))])
            tokens[offset : offset + rng.randint(0, 3)] = words(rng, rng.randint(0, 4))
            cluster.append(tokens)
        texts += cluster
    texts += [boilerplate + words(rng, rng.randint(1, 12)) for _ in range(80)]
    rng.shuffle(texts)
    return [(doc_id, " ".join(tokens)) for doc_id, tokens in enumerate(texts)]


@pytest.mark.parametrize(
    "similarity, limits",
    [
        (Similarity(), {}),
        (Similarity(), {"block_sets": 6, "task_shingles": 300}),
        (Similarity(2, 0.4), {"block_sets": 20}),
    ],
)
def test_matches_brute_force_regardless_of_tile_size(spark, similarity, limits):
    rows = generate_near_duplicates(len(limits))
    expected_groups, expected_pairs = brute_force_jaccard_join(rows, similarity)
    join = JaccardJoin.of(documents(spark, rows), similarity, **limits)
    assert_rows_equal(join.groups(), expected_groups)
    assert_rows_equal(join.pairs(), expected_pairs)


def test_handles_edge_cases(spark):
    nine_words = "a b c d e f g h i"
    long_text = generate_random_text(random.Random(9), 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "One two"),
        (5, "one\x0bTWO "),
        (6, "one\xa0two"),
        (7, "É"),
        (8, "é"),
    ]
    rows += [
        (9, nine_words),
        (10, nine_words[:-2]),
        (11, nine_words[4:]),
        (12, long_text),
        (13, f"{long_text} more"),
    ]
    expected_groups, _ = brute_force_jaccard_join(rows)
    assert {
        doc_id: min_id for doc_id, _, min_id in expected_groups if doc_id != min_id
    } == {5: 4, 10: 9, 13: 12}
    join = JaccardJoin.of(
        documents(spark, [*rows, (9, nine_words), (None, nine_words), (None, "alone")])
    )
    assert_rows_equal(
        join.groups(), [*expected_groups, (9, 5, 9), (None, 5, 9), (None, 1, None)]
    )
    assert_rows_equal(
        join.classes().filter("NOT doc_id <=> class_id"), [(5, 4), (None, 9)]
    )
    nonzero_counts = [
        (4, 1),
        (5, 1),
        (9, 3),
        (9, 3),
        (None, 3),
        (10, 3),
        (12, 1),
        (13, 1),
    ]
    assert_rows_equal(
        join.link_counts(),
        [*nonzero_counts, *((doc_id, 0) for doc_id in (1, 2, 3, 6, 7, 8, 11, None))],
    )
    assert JaccardJoin.of(documents(spark, [])).groups().isEmpty()


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    text = generate_random_text(random.Random(10), 60)
    rows = [
        (3, text),
        (2, f"{text} end"),
        (2, f"{text} end"),
        (None, text),
        (4, None),
        (5, None),
        (6, "other"),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows), "label", "leader")
    )
    assert_extra_columns_preserved(deduplicated_df, "label", "leader")
    assert_rows_equal(deduplicated_df.select("doc_id"), [(2,), (4,), (5,), (6,)])


def test_shared_boilerplate_produces_no_candidates(spark):
    rng = random.Random(11)
    boilerplate = generate_random_text(rng, 60)
    docs = documents(
        spark,
        [
            (doc_id, f"{boilerplate} {generate_random_text(rng, 30)}")
            for doc_id in range(200)
        ],
    )
    assert JaccardJoin.of(docs).seated.isEmpty()


def test_near_duplicates_are_connected_with_a_linear_number_of_comparisons():
    text = generate_random_text(random.Random(12), 200)
    similarity = Similarity()
    shingle_sets = [similarity.shingles(f"{text} {i}".encode()) for i in range(100)]
    results = [
        list(
            find_similar_pairs_in_tile(
                shingle_sets, np.ones(100), np.arange(100), similarity, merge
            )
        )
        for merge in (True, False)
    ]
    assert [len(pairs) for pairs in results] == [99, 4950]


@given(*[st.sets(st.integers(0, 2**64 - 1), min_size=1)] * 3)
def test_signatures_give_an_upper_bound_on_overlap(shared, left_extra, right_extra):
    left, right = (
        np.array(sorted(shared | extra), np.uint64)
        for extra in (left_extra, right_extra)
    )
    hamming_distance = np.bitwise_count(
        np.bitwise_xor(*bitmap_signatures([left, right]))
    ).sum()
    assert (
        len((shared | left_extra) & (shared | right_extra))
        == overlap(left, right)
        <= (len(left) + len(right) - hamming_distance) // 2
    )
