"""Test that sketch-based estimates stay within their documented error bounds."""

import math
from collections import defaultdict

from refinery.plans import estimates
from refinery.plans.cleaning_sql import BUSINESS_CLEAN, REVIEW_CLEAN
from refinery.plans.text_sql import REVIEW_TEXT_TOKENS
from tests.support import assert_rows_equal, collect_rows, fetch_sql_rows


def test_reviewer_counts_are_within_tolerance_at_each_rollup_level(spark, data_dir):
    users_by_group = defaultdict(set)
    businesses_by_group = defaultdict(set)
    for state, category, business_id, user_id in fetch_sql_rows(
        data_dir,
        f"""SELECT state, categories, business_id, user_id
            FROM ({BUSINESS_CLEAN}) JOIN ({REVIEW_CLEAN}) USING (business_id)""",
    ):
        if state and category and business_id and user_id:
            for group in ((state, category), (state, None), (None, None)):
                users_by_group[group].add(user_id)
                businesses_by_group[group].add(business_id)

    result_df = estimates.approx_reviewer_counts(spark, data_dir)
    assert_rows_equal(
        result_df.drop("approx_reviewers"),
        [(*group, len(ids)) for group, ids in businesses_by_group.items()],
    )
    for state, category, _, approx_count in collect_rows(result_df):
        exact_count = len(users_by_group[state, category])
        assert abs(approx_count - exact_count) <= max(2, 0.05 * exact_count)


def test_quantiles_are_within_rank_error_bounds(spark, data_dir):
    quantiles = defaultdict(dict)
    for table, column, percentile, count, value in collect_rows(
        estimates.approx_numeric_quantiles(spark, data_dir)
    ):
        quantiles[table, column][percentile] = (count, value)
    for table, columns in estimates.NUMERIC_COLUMNS_BY_TABLE.items():
        for column in columns:
            values = [
                value
                for (value,) in fetch_sql_rows(
                    data_dir, f"SELECT {column} FROM {table}"
                )
                if value is not None
            ]
            assert tuple(quantiles[table, column]) == (
                estimates.PERCENTILES if values else ()
            )
            for percentile, (count, quantile) in quantiles[table, column].items():
                assert count == len(values) and quantile in values
                assert (
                    sum(value < quantile for value in values)
                    <= (percentile / 100 + 0.001) * count + 1
                )
                assert (
                    sum(value <= quantile for value in values)
                    >= (percentile / 100 - 0.001) * count - 1
                )


def test_quantiles_ignore_nan_and_null(spark):
    df = spark.createDataFrame(
        [(math.nan,), (math.nan,), (None,), (2.0,)], "stars double"
    )
    assert_rows_equal(
        estimates.estimate_quantiles(df, ["stars"], [99]), [("stars", 99, 1, 2.0)]
    )


def assert_frequent_terms(result_rows, exact_counts):
    total_tokens = sum(exact_counts.values())
    approx_counts = {term: approx_count for term, approx_count, _ in result_rows}
    assert {num_tokens for *_, num_tokens in result_rows} <= {total_tokens}
    assert {
        term for term, count in exact_counts.items() if count >= 0.002 * total_tokens
    } <= approx_counts.keys()
    for term, approx_count in approx_counts.items():
        assert exact_counts[term] >= 0.001 * total_tokens
        assert abs(approx_count - exact_counts[term]) <= math.ceil(0.001 * total_tokens)


def test_frequent_review_terms_are_within_error_bounds(spark, data_dir):
    terms_sql = f"SELECT unnest(text) AS term FROM ({REVIEW_TEXT_TOKENS})"
    exact_counts = dict(
        fetch_sql_rows(
            data_dir,
            f"SELECT term, count(*) FROM ({terms_sql}) WHERE term <> '' GROUP BY term",
        )
    )
    assert_frequent_terms(
        collect_rows(estimates.approx_frequent_terms(spark, data_dir)), exact_counts
    )


def test_frequent_terms_when_cardinality_exceeds_sketch_capacity(spark):
    term_expr = "CASE WHEN id % 500 = 0 THEN 'just in' WHEN id % 1010 = 1 THEN 'just out' ELSE string(id) END AS term"
    terms_df = spark.range(400_000).selectExpr(term_expr)
    result_rows = collect_rows(estimates.estimate_frequent_terms(terms_df))
    assert_frequent_terms(
        result_rows, dict(collect_rows(terms_df.groupBy("term").count()))
    )
    assert [term for term, *_ in result_rows] == ["just in"]
