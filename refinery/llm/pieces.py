"""Encode texts as reproducibly sampled SentencePiece ids and decode them losslessly."""

import os
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, make_valid_utf8, xxhash64

from refinery.llm.arrays import (
    binary_array,
    byte_lengths,
    byte_view,
    list_view,
    lengths_to_offsets,
    slice_by_size,
)
from refinery.llm.documents import unpack_row, pack_row
from refinery.llm.exchange import limit_arrow_batch_size
from refinery.llm.piece_lattice import Vocabulary, sample_pieces

DEFAULT_MODEL = "piece_bpe_32k.model"

_WORD_MARK = "▁"
_SLICE_BYTES, _SLICE_PIECES = 1 << 20, 1 << 17


def load_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Load a SentencePiece model with byte fallback. Defaults to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory.

    Only the driver reads the file. A unigram model's scores are log-probabilities and are used unchanged. A BPE model
    only ranks its pieces, so their probabilities are derived from those ranks using Zipf's law.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=str(model_file))
    fallback_ids = model.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
    if not all(model.is_byte(fallback_ids)):
        raise ValueError(
            f"{model_file} has no byte fallback, so it cannot encode every text without loss"
        )
    ids = list(range(len(model)))
    is_special = np.any(
        [model.is_control(ids), model.is_unknown(ids), model.is_unused(ids)], axis=0
    )
    pieces = enumerate(model.id_to_piece(ids))
    spellings = [
        b"" if is_special[piece_id] else piece.replace(_WORD_MARK, " ").encode()
        for piece_id, piece in pieces
    ]
    for byte, piece_id in enumerate(fallback_ids):
        spellings[piece_id] = bytes([byte])
    scores = np.array(model.get_score(ids))
    if np.array_equal(scores, scores.round()):
        zipf = 1 / np.arange(1, len(ids) + 1)
        scores = np.log(zipf / zipf.sum())
    return Vocabulary.build(
        spellings,
        scores,
        fallback_ids,
        model.encode("a", out_type=str)[0].startswith(_WORD_MARK),
    )


def encode_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    alpha: float = 0.5,
    keys: Sequence[str] = ("doc_id",),
    seed: int = 0,
    verify: bool = False,
) -> DataFrame:
    """Add ``piece_ids``, a segmentation of the full ``text`` sampled from all those the vocabulary allows.

    An ``alpha`` of 0 samples uniformly, and a large value picks the most probable segmentation. Sampling depends only
    on the text, its ``keys`` and ``seed``, so reruns, task retries and duplicate rows get the same result; change the
    seed for each epoch. Texts are not normalised. Out-of-vocabulary characters and literal word boundary markers use
    byte fallback. With ``verify``, the same task decodes the ids as ``decode_pieces`` does and adds a ``lossless``
    flag for the round trip.

    All rows are returned. A null text encodes to null and an empty text to an empty array. Null keys are treated as
    regular values. There is no length limit on texts, words or runs of whitespace.
    """
    if not 0 <= alpha <= 100:
        raise ValueError("alpha must be between 0 and 100")

    @arrow_udf("piece_ids array<int>, lossless boolean")
    def encode_batch(texts: pa.Array, seeds: pa.Array) -> pa.Array:
        results = []
        for chunk in slice_by_size(byte_lengths(texts), _SLICE_BYTES):
            id_lists = _encode(vocabulary, texts[chunk], seeds[chunk], alpha)
            lossless = (
                pc.equal(_decode(vocabulary, id_lists), texts[chunk])
                if verify
                else pa.nulls(len(id_lists), "bool")
            )
            results.append(
                pa.StructArray.from_arrays(
                    [id_lists, lossless.fill_null(True)], ["piece_ids", "lossless"]
                )
            )
        return pa.concat_arrays(results)

    limit_arrow_batch_size(docs.sparkSession)
    encoded = encode_batch(col("text").cast("binary"), xxhash64(lit(seed), *keys))
    output_cols = {
        name: col("encoded")[name]
        for name in (["piece_ids", "lossless"] if verify else ["piece_ids"])
    }
    return unpack_row(docs.select(pack_row(), encoded.alias("encoded")), output_cols)


def decode_pieces(
    df: DataFrame, vocabulary: Vocabulary, into: str = "text"
) -> DataFrame:
    """Add the text decoded from ``piece_ids``. For the output of ``encode_pieces``, this is exactly the original text.

    All rows are returned. Null decodes to null and an empty array to an empty string. Control pieces, null ids and
    out-of-vocabulary ids are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """

    @arrow_udf("binary")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return _decode(vocabulary, id_lists)

    limit_arrow_batch_size(df.sparkSession)
    return df.withColumn(
        into, make_valid_utf8(decode_batch("piece_ids").cast("string"))
    )


def _encode(
    vocabulary: Vocabulary, texts: pa.Array, seeds: pa.Array, alpha: float
) -> pa.Array:
    if vocabulary.leading_space:
        texts = pc.if_else(
            byte_lengths(texts) > 0, pc.binary_replace_slice(texts, 0, 0, " "), texts
        )
    pieces, offsets = sample_pieces(
        vocabulary, *byte_view(texts), seeds.to_numpy(), alpha
    )
    return pa.ListArray.from_arrays(offsets, pieces, mask=texts.is_null())


def _decode(vocabulary: Vocabulary, id_lists: pa.Array) -> pa.Array:
    results = []
    for chunk in slice_by_size(
        pc.list_value_length(id_lists).fill_null(0).to_numpy(), _SLICE_PIECES
    ):
        pieces, counts = list_view(id_lists[chunk])
        in_vocabulary = (pieces >= 0) & (pieces < len(vocabulary.is_fallback))
        data, piece_offsets = vocabulary.spell(pieces[in_vocabulary].astype(np.intp))
        results.append(
            binary_array(
                data,
                piece_offsets[
                    lengths_to_offsets(in_vocabulary)[lengths_to_offsets(counts)]
                ],
            )
        )
    texts = pa.concat_arrays(results)
    if vocabulary.leading_space:
        texts = pc.if_else(
            pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, ""), texts
        )
    return pc.if_else(id_lists.is_valid(), texts, None)
