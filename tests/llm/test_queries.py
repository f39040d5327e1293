"""Tests for the predefined jobs, run on the sample tables."""

import hashlib
import re
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from refinery.llm import queries, queries_sql
from refinery.llm.__main__ import main
from tests.llm.test_mixing import compute_expected_targets
from tests.llm.test_neighbours import compute_recall
from tests.llm.test_suffix_dedup import brute_force_substring_dedup as without_repeats
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def texts(sample_dir):
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }


@pytest.mark.parametrize(
    "job, statement",
    [
        (queries.top_inner_products, queries_sql.TOP_INNER_PRODUCTS),
        (queries.deduplicated_lines, queries_sql.DEDUPLICATED_LINES),
        (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_job_matches_reference_sql(spark, sample_dir, job, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.register(name, pq.read_table(f"{sample_dir}/{name}.parquet"))
        expected = connection.sql(statement)
        result_df = job(spark, sample_dir)
        assert result_df.columns == expected.columns
        assert_rows_equal(result_df, expected.fetchall())


def test_secret_report_contains_exactly_the_injected_tokens(spark, sample_dir, texts):
    def build_expected_row(doc_id, text):
        matches = list(re.finditer(r'(?i:token) = "([0-9a-f]{40})', text))
        spans = ",".join(
            f"assign:{match.start()}:{match.end()},hex:{match.start(1)}:{match.end()}"
            for match in matches
        )
        return (
            doc_id,
            len(matches),
            0,
            len(matches),
            hashlib.sha256(spans.encode()).hexdigest(),
            spans,
        )

    assert_rows_equal(
        queries.secret_report(spark, sample_dir),
        [build_expected_row(*document) for document in texts.items()],
    )


def test_language_predictions_are_accurate_on_holdout_set(spark, sample_dir, texts):
    labels_df = queries.read_table(spark, sample_dir, "documents").select(
        "doc_id", "lang"
    )
    rows = (
        queries.language_predictions(spark, sample_dir)
        .join(labels_df, "doc_id")
        .collect()
    )
    assert len(rows) == len(texts) and all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.97


def test_every_document_is_assigned_a_shard(spark, sample_dir, texts):
    sharded_df = queries.sharded_documents(spark, sample_dir)
    assert_rows_equal(sharded_df.select("doc_id", "text"), texts.items())
    assert sharded_df.select("shard").distinct().dropna().count() == queries.SHARDS


def test_source_mix_meets_target_sizes(spark, sample_dir, texts):
    mix = queries.source_mix(spark, sample_dir).toPandas()
    by_source = mix.groupby("source")
    assert dict(zip(mix["doc_id"], mix["size"], strict=True)) == {
        doc_id: len(text.split()) for doc_id, text in texts.items()
    }
    assert by_source["target"].first().to_dict() == pytest.approx(
        compute_expected_targets(by_source["size"].sum().to_dict())
    )
    assert (
        (by_source["taken"].sum() - by_source["target"].first()).abs()
        <= by_source["size"].max() / 2
    ).all()
    assert (mix["taken"] <= 2 * mix["size"]).all()


def test_substring_report_matches_brute_force(spark, sample_dir, texts):
    expected = [
        (
            doc_id,
            size := len(texts[doc_id].encode()),
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, spans, deduplicated in without_repeats(texts.items())
    ]
    assert_rows_equal(queries.repeated_substring_report(spark, sample_dir), expected)


def test_every_document_is_tokenized_losslessly(spark, sample_dir, texts):
    tokenized_df = queries.tokenized_documents(spark, sample_dir)
    assert_rows_equal(
        tokenized_df.selectExpr("doc_id", "lossless AND n_pieces > 0"),
        [(doc_id, True) for doc_id in texts],
    )


def test_nearest_embeddings_meet_recall_target(spark, sample_dir):
    embeddings = np.array(
        pq.read_table(f"{sample_dir}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    neighbours = queries.nearest_embeddings(spark, sample_dir).collect()
    assert (
        compute_recall(neighbours, embeddings, range(0, len(embeddings), 50), 5) >= 0.9
    )


def test_cli_writes_job_output(spark, sample_dir, tmp_path, texts):
    main(
        ["sharded_documents", "--data", sample_dir, "--out", str(tmp_path / "out")],
        spark,
    )
    assert pq.read_table(tmp_path / "out").num_rows == len(texts)
