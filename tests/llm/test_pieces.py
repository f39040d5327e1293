"""Tests for subword sampling: distribution, reproducibility and round-trip decoding."""

import math
import random
import tracemalloc
from collections import Counter
from dataclasses import replace
from os import environ
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from refinery.llm.arrays import byte_view, mix64
from refinery.llm.piece_lattice import sample_pieces
from refinery.llm.pieces import (
    DEFAULT_MODEL,
    decode_pieces,
    encode_pieces,
    load_vocabulary,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    get_physical_plan,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=str(Path(environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )


def sample_segmentations(vocabulary, texts, alpha, **options):
    seeds = mix64(np.arange(len(texts), dtype=np.uint64))
    pieces, offsets = sample_pieces(
        vocabulary, *byte_view(pa.array(texts, pa.string())), seeds, alpha, **options
    )
    return [tuple(piece_ids.tolist()) for piece_ids in np.split(pieces, offsets[1:-1])][
        : len(texts)
    ]


def enumerate_segmentations(processor, text):
    if not text:
        yield ()
    for end in range(1, len(text) + 1):
        if piece := processor.piece_to_id(text[:end]):
            yield from (
                (piece, *rest)
                for rest in enumerate_segmentations(processor, text[end:])
            )


@pytest.mark.parametrize("alpha", [0, 0.2, 50])
def test_segmentations_are_sampled_in_proportion_to_weight(vocabulary, library, alpha):
    scores = {
        segmentation: alpha * vocabulary.log_probabilities[list(segmentation)].sum()
        for segmentation in enumerate_segmentations(library, "▁thée▁in")
    }
    weights = {
        segmentation: math.exp(score - max(scores.values()))
        for segmentation, score in scores.items()
    }
    sample_counts = Counter(
        sample_segmentations(vocabulary, [" thée in"] * 40_000, alpha)
    )
    assert len(weights) > 20 and sample_counts.keys() <= weights.keys()
    assert all(
        abs(sample_counts[segmentation] / 40_000 - weight / sum(weights.values()))
        < 0.008
        for segmentation, weight in weights.items()
    )


@settings(deadline=None)
@given(st.lists(st.text() | st.text(" ▁the\n")))
def test_sampling_is_lossless_and_independent_of_other_batch_rows(vocabulary, texts):
    segmentations = sample_segmentations(vocabulary, texts, 0.1)
    assert [
        vocabulary.spell(np.array(pieces, int))[0].tobytes().decode()
        for pieces in segmentations
    ] == texts
    assert (
        sample_segmentations(vocabulary, ["other", *texts[1:]], 0.1)[1:]
        == segmentations[1:]
    )


@pytest.mark.parametrize("alpha", [0, 0.5, 50])
@pytest.mark.parametrize("stretch_bytes", [1, 7, 100])
def test_chunking_long_words_does_not_change_samples(vocabulary, alpha, stretch_bytes):
    texts = [
        "a" * 301,
        "",
        f"so{' ' * 333}far {'-' * 250}{'=' * 250}",
        "─" * 90,
        "internationalisé" * 20,
        "🙂 the",
    ]
    assert sample_segmentations(
        vocabulary, texts, alpha, stretch_bytes=stretch_bytes
    ) == sample_segmentations(vocabulary, texts, alpha)


def test_long_whitespace_run_uses_bounded_memory(vocabulary):
    tracemalloc.start()
    try:
        (pieces,) = sample_segmentations(vocabulary, [" " * 200_000], 0.5)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (
        vocabulary.spell(np.array(pieces))[0].tobytes() == b" " * 200_000
        and peak_bytes < 60e6
    )


def test_edge_case_rows_round_trip_with_spark_and_sentencepiece_decoders(
    spark, vocabulary, library
):
    texts = ["", " ", "  two  blanks ", "a▁b", "<s> <0x41>", "ﬁ 𝔘 🙂\x00\r\n"]
    texts += ["x" * 5000, generate_random_text(random.Random(16), 400_000)]
    docs = documents(
        spark, [*enumerate(texts), (None, "no id"), (None, "no id"), (99, None)]
    )
    encoded_df = encode_pieces(with_conflicting_columns(docs, "piece_ids"), vocabulary)
    assert_extra_columns_preserved(encoded_df.filter("doc_id IS NULL"))
    rows = decode_pieces(encoded_df, vocabulary, into="decoded").collect()
    assert len(rows) == 11 and all(row.decoded == row.text for row in rows)
    assert all(library.decode(row.piece_ids) == row.text for row in rows if row.text)
    assert {row.text: row.piece_ids for row in rows if not row.text} == {
        None: None,
        "": [],
    }
    assert len({tuple(row.piece_ids) for row in rows if row.doc_id is None}) == 1
    assert decode_pieces(
        encode_pieces(documents(spark, []), vocabulary), vocabulary
    ).isEmpty()


def test_sampling_is_deterministic_per_key_and_seed(spark, vocabulary):
    rows = [
        (doc_id, "internationalization of tokenizers " * 20) for doc_id in range(30)
    ]
    baseline, repartitioned, reseeded = (
        sorted(
            encode_pieces(
                documents(spark, rows, num_partitions), vocabulary, seed=seed
            ).collect()
        )
        for num_partitions, seed in [(1, 0), (7, 0), (1, 1)]
    )
    assert (
        baseline == repartitioned
        and len({tuple(row.piece_ids) for row in baseline + reseeded}) == 60
    )


def test_verify_encodes_once_and_detects_lossy_encoding(spark, vocabulary):
    # Simulate a corrupt model by swapping the piece IDs of two bytes.
    swapped_ids = vocabulary.single_bytes[
        [
            {ord("1"): ord("2"), ord("2"): ord("1")}.get(byte, byte)
            for byte in range(256)
        ]
    ]
    docs = documents(spark, [(1, "text"), (2, "12"), (3, None)])
    encoded_df = encode_pieces(
        docs, replace(vocabulary, single_bytes=swapped_ids), verify=True
    )
    assert get_physical_plan(encoded_df).count("sampled_pieces(") == 1
    assert_rows_equal(
        encoded_df.select("doc_id", "lossless"), [(1, True), (2, False), (3, True)]
    )


def test_decode_skips_control_and_invalid_ids(spark, vocabulary, library):
    rows = [
        ([1, *library.encode("Hi there"), None, -5, 10**6, 2],),
        ([library.piece_to_id("<0xC3>")],),
    ]
    decoded_df = decode_pieces(
        spark.createDataFrame(rows, "piece_ids array<int>"), vocabulary
    )
    assert_rows_equal(decoded_df.select("text"), [("Hi there",), ("�",)])
