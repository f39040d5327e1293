"""Tests for substring deduplication against a sliding-window reference, and for merging front-coded runs."""

import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from refinery.llm.suffix_dedup import remove_repeated_substrings
from refinery.llm.suffix_runs import (
    common_prefixes,
    front_code,
    merge_runs,
    read_run,
    sort_rows,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal


def brute_force_substring_dedup(rows, length=100):
    seen = set()
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                duplicate_mask[start : start + length] = b"x" * length
            seen.add(window)
        deduplicated = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        yield doc_id, [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], deduplicated


def run_substring_dedup(spark, rows, *args, **kwargs):
    return remove_repeated_substrings(documents(spark, rows), *args, **kwargs).select(
        "doc_id", "spans", "kept"
    )


def generate_overlapping_texts(length):
    """Generate ``(doc_id, text)`` rows with overlapping content.

    Texts mix random segments, excerpts of about ``length`` characters from earlier texts,
    repeating patterns, and one substring common to all of them.
    """
    rng, texts = random.Random(length), []
    common_substring = generate_random_text(rng, 100)[: length - 3]
    for _ in range(250):
        parts = [common_substring]
        for _ in range(rng.randint(0, 5)):
            source = rng.choice(texts or [common_substring])
            start = rng.randrange(len(source))
            excerpt = source[
                start : start + rng.choice([length - 1, length, length + 1, 3 * length])
            ]
            random_text = "".join(rng.choices("ab\x00é", k=rng.randint(1, 2 * length)))
            parts.append(
                rng.choice(
                    [
                        excerpt,
                        excerpt,
                        random_text,
                        random_text,
                        random_text[: rng.randint(1, 5)] * (length // 2),
                    ]
                )
            )
        rng.shuffle(parts)
        texts.append("".join(parts))
    return list(zip(rng.sample(range(-125, 125), 250), texts, strict=True))


@pytest.mark.parametrize(
    "length, task_suffixes", [(100, 10**6), (100, 900), (8, 300), (21, 200)]
)
def test_matches_brute_force_regardless_of_partitioning(spark, length, task_suffixes):
    rows = generate_overlapping_texts(length)
    assert_rows_equal(
        run_substring_dedup(spark, rows, length, task_suffixes=task_suffixes),
        brute_force_substring_dedup(rows, length),
    )


def test_skewed_seed_is_split_without_missing_duplicates(spark):
    rng = random.Random(13)
    rows = [
        (
            doc_id,
            f"{generate_random_text(rng, 2, 'ab')}{'-' * 92}{generate_random_text(rng, 2, 'ab')}",
        )
        for doc_id in range(600)
    ]
    assert_rows_equal(
        run_substring_dedup(spark, rows), brute_force_substring_dedup(rows)
    )


def test_handles_very_long_texts(spark):
    text = generate_random_text(random.Random(14), 60_000)
    rows = [
        (1, text + text[1000:200_000]),
        (2, "a" * 150_000),
        (3, text[65_000:66_000]),
    ]
    assert_rows_equal(
        run_substring_dedup(spark, rows), brute_force_substring_dedup(rows)
    )


def test_handles_edge_case_rows(spark):
    text = generate_random_text(random.Random(15), 50)[:120]
    rows = [
        (None, text),
        (1, text),
        (1, text),
        (2, None),
        (3, ""),
        (4, text[:60]),
        (5, text[60:]),
    ]
    expected = [
        (doc_id, [], (doc_text or "").encode()) for doc_id, doc_text in rows[1:]
    ]
    result_df = remove_repeated_substrings(
        with_conflicting_columns(documents(spark, rows), "spans", "suffix")
    )
    assert_extra_columns_preserved(result_df, "suffix")
    assert_rows_equal(
        result_df.select("doc_id", "spans", "kept"),
        [(None, [(0, 120)], b""), *expected],
    )
    assert_rows_equal(run_substring_dedup(spark, []), [])


@given(
    st.lists(
        st.lists(st.lists(st.sampled_from([0, 1, 255]), min_size=5, max_size=5)),
        max_size=7,
    )
)
def test_merging_front_coded_runs_returns_sorted_order_and_lcp_lengths(unsorted_runs):
    runs = [np.array(strings, np.uint8).reshape(-1, 5) for strings in unsorted_runs]
    runs = [run[sort_rows(run)] for run in runs]
    encoded_runs = [
        (
            front_code(run, common_prefixes(run))[0].tobytes(),
            common_prefixes(run).tolist(),
        )
        for run in runs
    ]
    run_indices, lcp_lengths = merge_runs(
        [read_run(*run, 5) for run in encoded_runs], 5
    )
    readers = [iter(run.tolist()) for run in runs]
    merged = [next(readers[run_index]) for run_index in run_indices]
    assert merged == sorted(string for strings in unsorted_runs for string in strings)
    assert (
        lcp_lengths.tolist()
        == common_prefixes(np.array(merged, np.uint8).reshape(-1, 5)).tolist()
    )


def test_merge_tree_skips_known_common_prefixes():
    slice_starts = []

    class SliceTrackingBytes(bytes):
        def __getitem__(self, key):
            slice_starts.append(key.start)
            return super().__getitem__(key)

    runs = [
        iter(
            [
                (0, SliceTrackingBytes(b"common%d0" % run_index)),
                (6, SliceTrackingBytes(b"common9%d" % run_index)),
            ]
        )
        for run_index in range(4)
    ]
    assert merge_runs(runs, 8)[0].tolist() == [0, 1, 2, 3] * 2
    assert slice_starts[:6] == [0] * 6 and min(slice_starts[6:]) >= len(b"common")
