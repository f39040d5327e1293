"""Corpus pipeline that converts raw documents to token ids in training order.

Each stage takes a SparkSession, the previous stage's output and the input directory. All stages except the last
preserve the input columns. Every stage accepts nulls in any column, empty and very long texts, duplicate rows, extra
columns and empty input; see each stage's docstring for how these are handled.

``python corpus_pipeline.py --data <folder> --out <folder>`` runs all stages and saves their outputs.
"""

import argparse
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, when

from refinery.llm.documents import unpack_row, pack_row
from refinery.llm.jaccard_join import drop_near_duplicates
from refinery.llm.language_id import keep_known_languages, train_language_model
from refinery.llm.line_dedup import remove_repeated_lines
from refinery.llm.mixing import (
    assign_schedules_round_robin,
    number_rows,
    plan_curriculum,
    training_order,
)
from refinery.llm.queries import CURRICULUM, tokenized
from refinery.llm.stages import run_stages
from refinery.session import build_session
from refinery.sources.scratch import resolve_output_folder


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language identifier on the labelled documents and drop those that match no known language.

    Null texts and texts without letters are dropped. A null ``lang`` only excludes a row from training, but if no
    row is labelled, the result is empty. Duplicate rows are either all kept or all dropped.
    """
    filtered_df = keep_known_languages(
        docs.select(pack_row(), "text"), train_language_model(docs)
    )
    return unpack_row(filtered_df, {})


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen spans of three or more lines and drop documents that become blank.

    ``n_chars`` is recomputed for modified texts. Null and empty texts pass through unchanged, and duplicate rows
    are treated identically.
    """
    deduped_df = remove_repeated_lines(_pack_operator_inputs(docs, "doc_id", "text"))
    is_unchanged = col("n_removed") == 0
    n_chars = when(is_unchanged, col("row.n_chars")).otherwise(length("text"))
    return unpack_row(
        deduped_df.filter(is_unchanged | col("text").rlike(r"\S")),
        {"text": col("text"), "n_chars": n_chars},
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of exact or near duplicates.

    Documents without words never match other documents and are kept. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, each sampled zero, one or two times according to the curriculum.

    Documents without words are excluded. Null is treated as a distinct source, and duplicate rows count separately.
    """
    plan = plan_curriculum(
        _pack_operator_inputs(docs, "doc_id", "text", "source"),
        assign_schedules_round_robin(docs, CURRICULUM),
    )
    return unpack_row(training_order(plan), {"text": col("text")})


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, training-order ``sequence`` and sampled piece ids, verified by decoding.

    Null text yields null and empty text yields no pieces. Duplicate rows get the same pieces.
    """
    return tokenized(number_rows(docs.select("doc_id", "text")))


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", keep_one_of_each_group),
    ("mix_sources", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each output as Parquet.

    Outputs go to a temporary location in the shared directory, or to ``out_dir``, from which a later run can resume.
    """
    *_, final_table = run_stages(
        spark, STAGES, sf_dir, resolve_output_folder(spark, out_dir)
    ).values()
    return final_table.read()


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run any incomplete stages and print one JSON line per stage with its row count and output paths."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids in training order."
    )
    parser.add_argument("--data", required=True, help="folder with documents.parquet")
    parser.add_argument(
        "--out",
        required=True,
        help="folder for the stages' tables; finished ones are not redone",
    )
    args = parser.parse_args(argv)
    for name, table in run_stages(
        spark or build_session(), STAGES, args.data, args.out
    ).items():
        print(
            json.dumps(
                {"stage": name, "rows": table.read().count(), "folders": table.paths()}
            )
        )


def _pack_operator_inputs(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select an operator's input columns and pack the full row into a struct so its outputs can't overwrite a column.

    The struct's ``text`` field is blanked to avoid carrying the text twice.
    """
    return docs.select(*input_cols, pack_row().withField("text", lit("")).alias("row"))


if __name__ == "__main__":
    main()
