"""Tests for physical plan properties that are negligible on small tables but determine performance at scale."""

import re

import pytest

from refinery.plans.audits import merge_key_check, orphan_report
from refinery.plans.cleaning import review_quality_report, reviewed_user_count
from refinery.plans.estimates import approx_numeric_quantiles, approx_reviewer_counts
from refinery.plans.integration import unified_table, unify
from refinery.sources.inputs import RawData
from tests.support import settings


@pytest.fixture
def final_plan(spark, sample_dir, capsys):
    """Provide a function that runs a job and returns its final AQE plan, including subqueries."""

    def get_final_plan(job):
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df = job(spark, sample_dir)
            df.collect()
            df.explain()
        return capsys.readouterr().out.partition("\n+- == Initial Plan ==")[0]

    return get_final_plan


@pytest.mark.parametrize(
    "job",
    [
        reviewed_user_count,
        review_quality_report,
        orphan_report,
        merge_key_check,
        approx_numeric_quantiles,
        approx_reviewer_counts,
    ],
)
def test_unused_review_text_column_is_pruned(final_plan, job):
    read_schemas = re.findall(r"review_raw\.parquet.*ReadSchema: (.*)", final_plan(job))
    assert read_schemas and not any("text:" in schema for schema in read_schemas)


def test_unified_table_scans_review_text_once_and_avoids_expensive_operators(
    final_plan,
):
    plan = final_plan(unified_table)
    assert len(re.findall(r"review_raw\.parquet.*ReadSchema: .*text:", plan)) == 1
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Subquery|Python", plan)


def test_unified_table_parts_reuse_scans(spark, sample_dir):
    # Some parts are materialized before the final plan runs, so use accumulators to count the rows actually read.
    def with_row_counter(df, accumulator):
        def count_rows(batches):
            for batch in batches:
                accumulator.add(len(batch))
                yield batch

        return df.mapInArrow(count_rows, df.schema)

    raw_dfs = vars(RawData.read(spark, sample_dir))
    accumulators = {name: spark.sparkContext.accumulator(0) for name in raw_dfs}
    unify(
        RawData(
            **{
                name: with_row_counter(df, accumulators[name])
                for name, df in raw_dfs.items()
            }
        )
    ).collect()
    scan_counts = {
        name: accumulators[name].value / df.count() for name, df in raw_dfs.items()
    }
    assert scan_counts == {
        "business": 1,
        "checkin": 1,
        "tip": 1,
        "user": 1,
        "review": 2,
    }
