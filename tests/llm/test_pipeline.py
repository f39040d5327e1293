"""Per-stage and end-to-end tests for the corpus pipeline."""

import json
import random
from collections import Counter

import pytest

import corpus_pipeline
from refinery.llm.pieces import decode_pieces, load_vocabulary
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    generate_random_text,
    with_conflicting_columns,
)

RESULT_COLUMNS = (
    "lang_pred",
    "score",
    "n_lines",
    "n_removed",
    "size",
    "target",
    "positions",
    "position",
    "epoch",
)


@pytest.mark.parametrize(
    "stage, expected",
    [
        (corpus_pipeline.filter_languages, {None: 1, 3: 2, 4: 1}),
        (corpus_pipeline.drop_repeated_lines, {None: 1, 1: 1, 2: 1, 3: 2, 4: 1}),
        (corpus_pipeline.keep_one_of_each_group, {None: 1, 1: 1, 2: 1, 3: 1, 4: 1}),
        (corpus_pipeline.mix_sources, {None: 2, 3: 4, 4: 1}),
        (corpus_pipeline.tokenize, {None: 1, 1: 1, 2: 1, 3: 2, 4: 1}),
    ],
)
def test_stage_handles_edge_case_rows(spark, stage, expected):
    rows = [
        (None, "a fig"),
        (1, None, "en", "a"),
        (2, "", "en", "a"),
        *[(3, "a big fig", "en", "a")] * 2,
    ]
    docs = documents(
        spark, [*rows, (4, generate_random_text(random.Random(22), 100_000), "xx", "b")]
    )
    docs = with_conflicting_columns(docs, *RESULT_COLUMNS)
    result_df = stage(spark, docs, "unused").cache()
    assert (
        Counter(row.doc_id for row in result_df.select("doc_id").collect()) == expected
    )
    if stage is not corpus_pipeline.tokenize:
        assert result_df.dtypes == docs.dtypes and result_df.subtract(docs).isEmpty()
        assert_extra_columns_preserved(result_df, *RESULT_COLUMNS)
    result_df.unpersist()


def test_pipeline_applies_all_stages(spark, tmp_path):
    rng = random.Random(23)
    boilerplate = "\n".join(generate_random_text(rng, 8) for _ in range(3))
    texts = {doc_id: generate_random_text(rng, 80) for doc_id in range(30)} | {
        30: boilerplate
    }
    dirty_texts = {
        31: "### 404",
        32: boilerplate,
        33: texts[1],
        34: f"{texts[2]} end",
        35: f"{boilerplate}\n{generate_random_text(rng, 40)}",
    }
    rows = [
        (doc_id, text, "xx", "web") for doc_id, text in (texts | dirty_texts).items()
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result = decode_pieces(
        corpus_pipeline.run(spark, str(tmp_path)), load_vocabulary()
    ).collect()
    expected = texts | {35: dirty_texts[35].removeprefix(f"{boilerplate}\n")}
    assert {row.doc_id: row.text for row in result} == expected
    assert sorted(row.sequence for row in result) == list(range(len(result)))
    assert {
        row.doc_id for row in result if row.sequence < len(expected)
    } == expected.keys()
    clean_word_count, sampled_word_count = (
        sum(len(text.split()) for text in corpus)
        for corpus in (expected.values(), [row.text for row in result])
    )
    assert abs(sampled_word_count - 1.5 * clean_word_count) <= 40


def test_line_deduplication_updates_n_chars(spark):
    docs = documents(spark, [(1, "a\nb\nc"), (2, "a\nb\nc\nrést")])
    rows = corpus_pipeline.drop_repeated_lines(spark, docs, "unused").collect()
    assert sorted((row.text, row.n_chars) for row in rows) == [
        ("a\nb\nc", 5),
        ("rést", 4),
    ]


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_cli_reports_each_stage_and_reuses_output_on_rerun(spark, tmp_path, capsys):
    rng = random.Random(24)
    texts = [generate_random_text(rng, 60) for _ in range(10)]
    rows = [
        (doc_id, text, "xx", "web")
        for doc_id, text in enumerate([*texts, texts[0], "404"])
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    def run_cli():
        corpus_pipeline.main(
            ["--data", str(tmp_path), "--out", str(tmp_path / "out")], spark
        )
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    first_report = run_cli()
    assert [line["stage"] for line in first_report] == [
        name for name, _ in corpus_pipeline.STAGES
    ]
    assert [line["rows"] for line in first_report] == [11, 11, 10, 15, 15]
    assert sorted(
        row.sequence
        for row in spark.read.parquet(*first_report[-1]["folders"]).collect()
    ) == list(range(15))
    assert run_cli() == first_report
