"""Tests for rerunning pipeline stages after a failure or an input change."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import concat, lit, raise_error

from refinery.llm.stages import run_stages
from tests.llm.corpus import documents
from tests.support import assert_rows_equal


def make_append_stage(letter, calls):
    def stage(spark, docs, data_dir):
        calls.append(letter)
        return docs.withColumn("text", concat("text", lit(letter)))

    return letter, stage


def crashing(spark, docs, data_dir):
    return docs.withColumn("text", raise_error("crash").cast("string"))


def test_run_resumes_after_last_completed_stage(spark, tmp_path):
    documents(spark, [(1, "x"), (2, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    calls = []
    dirs = (str(tmp_path), f"{tmp_path}/out")
    with pytest.raises(PySparkException, match="crash"):
        run_stages(spark, [make_append_stage("a", calls), ("b", crashing)], *dirs)
    tables = run_stages(
        spark, [make_append_stage(letter, calls) for letter in "abc"], *dirs
    )
    assert calls == ["a", "b", "c"]
    assert_rows_equal(
        tables["c"].read().select("doc_id", "text"), [(1, "xabc"), (2, None)]
    )


def test_stage_reruns_only_when_input_changes(spark, tmp_path):
    def run_pipeline(letters):
        calls = []
        tables = run_stages(
            spark,
            [make_append_stage(letter, calls) for letter in letters],
            str(tmp_path),
            f"{tmp_path}/out",
        )
        return "".join(calls), [
            row.text for row in tables[letters[-1]].read().collect()
        ]

    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert run_pipeline("ac") == ("ac", [])
    documents(spark, [(1, "x")]).write.parquet(
        f"{tmp_path}/documents.parquet", mode="append"
    )
    assert run_pipeline("ac") == ("ac", ["xac"])
    assert run_pipeline("ac") == ("", ["xac"])
    assert run_pipeline("abc") == ("bc", ["xabc"])
    with pytest.raises(ValueError, match="distinct"):
        run_pipeline("aa")
