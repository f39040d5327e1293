"""Tests for sliding-window line deduplication."""

import random

import pytest

from refinery.llm.line_dedup import remove_repeated_lines
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    get_physical_plan,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal


def run_line_dedup(spark, rows, window=3):
    return remove_repeated_lines(documents(spark, rows), window).select(
        "doc_id", "text", "n_lines", "n_removed"
    )


def brute_force_line_dedup(rows, window):
    seen = set()
    for doc_id, text in sorted(rows):
        lines, duplicate_indices = text.split("\n"), set()
        for start in range(len(lines) - window + 1):
            window_lines = tuple(lines[start : start + window])
            if window_lines in seen and "".join(window_lines).strip():
                duplicate_indices.update(range(start, start + window))
            seen.add(window_lines)
        yield doc_id, "\n".join(
            line for i, line in enumerate(lines) if i not in duplicate_indices
        ), len(lines), len(duplicate_indices)


@pytest.mark.parametrize("window", [1, 3])
def test_matches_brute_force(spark, window):
    rng = random.Random(1)
    line_pool = ["", " ", "a", "a ", "b", "é", "ab", "c\r"]
    rows = [
        (doc_id, "\n".join(rng.choices(line_pool, k=rng.randint(1, 12))))
        for doc_id in range(-20, 60)
    ]
    assert_rows_equal(
        run_line_dedup(spark, rows, window), brute_force_line_dedup(rows, window)
    )


def test_handles_edge_cases(spark):
    block = "a\nb\nc"
    rows = [(None, block), (1, block), (1, block), (2, None), (3, ""), (4, "a\nb")]
    rows += [(5, f"x\n{block}\ny"), (6, "\n" * 9)]
    expected = [
        (None, "", 3, 3),
        (1, block, 3, 0),
        (1, block, 3, 0),
        (2, None, 0, 0),
        (3, "", 1, 0),
        (4, "a\nb", 2, 0),
    ]
    assert_rows_equal(
        run_line_dedup(spark, rows),
        [*expected, (5, "x\ny", 5, 3), (6, "\n" * 9, 10, 0)],
    )
    assert_rows_equal(run_line_dedup(spark, []), [])


def test_shared_window_is_kept_once_across_texts_with_the_same_id(spark):
    result_df = run_line_dedup(spark, [(1, "a\nb\nc\nd"), (1, "a\nb\nc\ne")])
    assert sorted(row.n_removed for row in result_df.collect()) == [0, 3]


def test_very_long_texts_take_linear_time(spark):
    lines = [f"line {i}" for i in range(150_000)]
    rows = [(1, "\n".join(lines[:75_000])), (2, "\n".join(lines))]
    assert_rows_equal(run_line_dedup(spark, rows), brute_force_line_dedup(rows, 3))


def test_preserves_extra_columns_and_uses_no_python_udfs(spark):
    docs = with_conflicting_columns(
        documents(spark, [(1, "a\nb\nc"), (2, "a\nb\nc")]), "N_Removed", "start", "high"
    )
    result_df = remove_repeated_lines(docs)
    assert_extra_columns_preserved(result_df, "start", "high")
    assert_rows_equal(result_df.select("doc_id", "n_removed"), [(1, 0), (2, 3)])
    assert "Python" not in get_physical_plan(
        result_df
    ) and "InArrow" not in get_physical_plan(result_df)
