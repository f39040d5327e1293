"""Language identification with hyperdimensional profiles.

As in Joshi et al., "Language Geometry Using Random Indexing" (2016), every letter has a random vector of +1 and -1.
An n-gram's vector is the product of its letters' vectors, each rotated by its position, and a text's profile is the
sum over its n-grams. A language's prototype is the sum of its texts' profiles, so training is a single aggregation.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    exists,
    make_valid_utf8,
    sort_array,
    struct,
)

from refinery.llm.arrays import byte_lengths, mix64, lengths_to_offsets, slice_by_size
from refinery.llm.documents import unpack_row, pack_row
from refinery.llm.exchange import limit_arrow_batch_size

UNDETERMINED = "und"
# Caps the number of prototypes collected to the driver and sent to every task.
MAX_LANGUAGES = 8192

# Encode a few dozen texts at a time to bound the size of the n-gram count matrix.
_SLICE_BYTES = 1 << 18
_ROW_BYTES = 2048
_CHUNK_CHARACTERS = 1 << 20
_NGRAM_BATCH_SIZE = 512
_WORD_SEPARATOR = " "


@dataclass(frozen=True)
class ProfileEncoder:
    """Encodes texts as profiles, ignoring case and collapsing the characters between words into one separator."""

    dimensions: int = 2048
    order: int = 3
    seed: int = 0

    def __post_init__(self):
        if self.dimensions < 64 or self.dimensions % 64 or self.order < 1:
            raise ValueError(
                "dimensions must be a positive multiple of 64, and order at least 1"
            )

    def bundle(
        self,
        texts: Sequence[str],
        group_ids: np.ndarray,
        chunk_size: int = _CHUNK_CHARACTERS,
    ) -> np.ndarray:
        """Sum n-gram vectors by group. Row ``g`` of the result is the sum over all texts with group id ``g``.

        Texts are processed ``chunk_size`` characters at a time. Chunking doesn't affect the result, because each
        chunk only needs the last few preceding symbols as context.
        """
        profiles = self._bundle_at_once(
            [text[:chunk_size] for text in texts], group_ids
        )
        for text, group_id in zip(texts, group_ids, strict=True):
            chunk = text[:chunk_size]
            for start in range(chunk_size, len(text), chunk_size):
                overlap = _last_symbols(chunk, self.order)
                chunk = overlap + text[start : start + chunk_size]
                overlap_profile, chunk_profile = self._bundle_at_once(
                    [overlap, chunk], np.arange(2)
                )
                profiles[group_id] += chunk_profile - overlap_profile
        return profiles

    def _bundle_at_once(
        self, texts: Sequence[str], group_ids: np.ndarray
    ) -> np.ndarray:
        alphabet, symbols, lengths = _encode_symbols(texts, self.order)
        num_ngrams = len(symbols) - self.order + 1
        ngram_ids = symbols[:num_ngrams].astype(np.int64)
        for pos in range(1, self.order):
            # Periodically re-factorize the n-gram ids to avoid int64 overflow.
            ngram_ids = (ngram_ids if pos % 3 else pd.factorize(ngram_ids)[0]) * len(
                alphabet
            ) + symbols[pos : pos + num_ngrams]
        ngram_ids, unique_ngrams = pd.factorize(ngram_ids)
        ngram_offsets = np.empty(len(unique_ngrams), np.int64)
        ngram_offsets[ngram_ids] = np.arange(num_ngrams)
        flat_indices = (
            np.repeat(group_ids * len(unique_ngrams), lengths)[:num_ngrams] + ngram_ids
        )
        counts = np.bincount(
            flat_indices, minlength=(group_ids.max() + 1) * len(unique_ngrams)
        ).reshape(-1, len(unique_ngrams))

        letter_vectors = self._letter_vectors(alphabet)
        rotated = [
            np.roll(letter_vectors, self.order - 1 - pos, axis=1)
            for pos in range(self.order)
        ]
        profiles = np.zeros((len(counts), self.dimensions))
        for start in range(0, len(unique_ngrams), _NGRAM_BATCH_SIZE):
            batch_slice = slice(start, start + _NGRAM_BATCH_SIZE)
            ngram_vectors = rotated[0][symbols[ngram_offsets[batch_slice]]]
            for pos in range(1, self.order):
                ngram_vectors *= rotated[pos][symbols[ngram_offsets[batch_slice] + pos]]
            profiles += counts[:, batch_slice].astype(
                np.float32
            ) @ ngram_vectors.astype(np.float32)
        return profiles

    def _letter_vectors(self, alphabet: np.ndarray) -> np.ndarray:
        """Derive a vector from each code point and the seed. Padding (code point 0) maps to the zero vector."""
        letter_seeds = mix64(
            alphabet.astype(np.uint64) + np.uint64((self.seed << 21) % 2**64)
        )
        bits = mix64(
            letter_seeds[:, None] + np.arange(self.dimensions // 64, dtype=np.uint64)
        )
        vectors = np.unpackbits(bits.view(np.uint8), axis=1).astype(np.int8) * 2 - 1
        vectors[alphabet == 0] = 0
        return vectors


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: languages in ascending order, each with a unit-length prototype vector."""

    encoder: ProfileEncoder
    languages: tuple[str, ...]
    prototypes: np.ndarray

    @property
    def chance_score(self) -> float:
        """The three-sigma upper bound on cosine similarity for a text that shares no n-grams with a language."""
        return 3 / self.encoder.dimensions**0.5

    def predict(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest language and its cosine similarity for each text."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_indices = [
            i for i, text in enumerate(texts) if text and any(map(str.isalpha, text))
        ]
        if valid_indices and self.languages:
            profiles = self.encoder.bundle(
                [texts[i] for i in valid_indices], np.arange(len(valid_indices))
            )
            similarities = np.einsum(
                "td,ld->tl", _normalize_rows(profiles), self.prototypes
            )
            languages[valid_indices] = np.array(self.languages, object)[
                similarities.argmax(axis=1)
            ]
            scores[valid_indices] = similarities.max(axis=1).clip(0, 1)
        return languages, scores


def train_language_model(
    labelled_df: DataFrame, encoder: ProfileEncoder = ProfileEncoder()
) -> LanguageModel:
    """Train one prototype per ``lang`` by summing the profiles of each row's full ``text``.

    Each task emits one partial sum per language, so a dominant language causes no shuffle skew. Rows with a null in
    either column are ignored, duplicate rows are counted each time, and languages with no letters are omitted.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(int)
        for batch in batches:
            for row_slice in _slices(batch["text"]):
                group_ids, languages = pd.factorize(
                    batch["lang"][row_slice].to_numpy(zero_copy_only=False)
                )
                for lang, profile in zip(
                    languages,
                    encoder.bundle(batch["text"][row_slice].to_pylist(), group_ids),
                    strict=True,
                ):
                    sums[lang] += profile.astype(np.int64)
        for lang, profile in sums.items():
            yield pa.record_batch(
                {
                    "lang": [lang] * len(profile),
                    "axis": np.arange(len(profile)),
                    "value": profile,
                }
            )

    limit_arrow_batch_size(labelled_df.sparkSession)
    train_df = labelled_df.select(
        col("lang").cast("string"), make_valid_utf8("text").alias("text")
    ).dropna()
    partial_sums_df = train_df.mapInArrow(
        compute_partial_sums, "lang string, axis long, value long"
    )
    totals_df = partial_sums_df.groupBy("lang", "axis").agg(
        F.sum("value").alias("value")
    )
    vectors_df = totals_df.groupBy("lang").agg(
        sort_array(collect_list(struct("axis", "value")))["value"].alias("sum")
    )
    prototype_rows = (
        vectors_df.where(exists("sum", lambda value: value != 0))
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(prototype_rows) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    prototypes = np.array([row["sum"] for row in prototype_rows], float).reshape(
        -1, encoder.dimensions
    )
    return LanguageModel(
        encoder, tuple(row.lang for row in prototype_rows), _normalize_rows(prototypes)
    )


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the predicted language of the full ``text``, and ``score``, its cosine similarity in [0, 1].

    All rows are returned, each classified by its text alone. Null texts and texts without letters get ``und`` and a
    score of 0, as do all texts if the model has no languages. Ties are broken by language sort order.
    """

    @arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        predictions = [
            model.predict(texts[row_slice].to_pylist()) for row_slice in _slices(texts)
        ]
        languages, scores = map(np.concatenate, zip(*predictions, strict=True))
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), scores], ["lang_pred", "score"]
        )

    limit_arrow_batch_size(docs_df.sparkSession)
    predictions_df = docs_df.select(
        pack_row(), predict_language(make_valid_utf8("text")).alias("found")
    )
    return unpack_row(
        predictions_df, {name: col("found")[name] for name in ("lang_pred", "score")}
    )


def keep_known_languages(
    docs_df: DataFrame, model: LanguageModel, min_score: float | None = None
) -> DataFrame:
    """Run ``identify_languages`` and keep the rows that match one of the model's languages.

    By default, a row is dropped only if its text has no letters or scores below chance level for every language.
    """
    threshold = model.chance_score if min_score is None else min_score
    return identify_languages(docs_df, model).where(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= threshold)
    )


def _slices(texts: pa.Array) -> Iterator[slice]:
    return slice_by_size(byte_lengths(texts) + _ROW_BYTES, _SLICE_BYTES)


def _encode_symbols(
    texts: Sequence[str], order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the alphabet of code points, the concatenated texts as alphabet indices, and each text's symbol count.

    Each text is wrapped in separators and padded with code point 0, which zeroes out n-grams that cross its boundary.
    """
    padded = [
        f"{_WORD_SEPARATOR}{text}{_WORD_SEPARATOR}{_WORD_SEPARATOR * order}"
        for text in texts
    ]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )
    unique_points = np.flatnonzero(np.bincount(code_points))
    alphabet, inverse = np.unique(
        [0, *(ord(_normalize_character(chr(point))) for point in unique_points)],
        return_inverse=True,
    )
    symbol_lookup = np.zeros(unique_points[-1] + 1, np.int32)
    symbol_lookup[unique_points] = inverse[1:]
    symbols = symbol_lookup[code_points]
    offsets = lengths_to_offsets([len(text) for text in padded])
    symbols[offsets[1:, None] - 1 - np.arange(order)] = 0
    is_separator = symbols == symbol_lookup[ord(_WORD_SEPARATOR)]
    extra_separators = np.flatnonzero(is_separator[1:] & is_separator[:-1]) + 1
    return (
        alphabet,
        np.delete(symbols, extra_separators),
        np.diff(offsets - np.searchsorted(extra_separators, offsets)),
    )


def _last_symbols(text: str, count: int) -> str:
    """Return the last ``count`` normalized symbols of a chunk, as context for the next chunk."""
    # Append a sentinel letter so that a trailing separator isn't collapsed into the closing separator.
    alphabet, symbols, _ = _encode_symbols([f"{text}x"], 0)
    return "".join(map(chr, alphabet[symbols[:-2][-count:]]))


def _normalize_character(character: str) -> str:
    return (
        character.lower()[0]
        if unicodedata.category(character)[0] in "LM"
        else _WORD_SEPARATOR
    )


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
