"""Porter stemmer for English, following the original 1980 algorithm without its later revisions."""

import sys
from collections.abc import Iterator, Mapping
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Suffix replacement rules for steps 1a, 2, 3 and 4 of the algorithm.
_PLURALS = {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}
_DOUBLE_SUFFIXES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}
_DERIVATIONS = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
_ENDINGS = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split(),
    "",
)

_STEM_CACHE_SIZE = 100_000

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def stem_words(words: Column | str) -> Column:
    """Stem an array of lowercase words, preserving order. Null input returns null.

    Only the distinct words in each batch are converted to Python objects, and each task keeps an LRU cache of stems.
    """

    @arrow_udf("array<string>")
    def stem_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cached_stem = lru_cache(_STEM_CACHE_SIZE)(stem)
        for batch in batches:
            encoded = batch.flatten().dictionary_encode()
            stemmed = pa.array(
                [cached_stem(word) for word in encoded.dictionary.to_pylist()],
                pa.string(),
            )
            offsets = pc.subtract(batch.offsets, batch.offsets[0])
            yield pa.ListArray.from_arrays(
                offsets, stemmed.take(encoded.indices), mask=batch.is_null()
            )

    return stem_batches(words)


def stem(word: str) -> str:
    """Return the stem of a lowercase word. Words of one or two letters are returned unchanged."""
    if len(word) <= 2:
        return word
    word = _strip_verb_suffix(_replace_suffix(word, _PLURALS, min_measure=0))
    if word.endswith("y") and "v" in _consonant_vowel_pattern(word[:-1]):
        word = word[:-1] + "i"
    word = _replace_suffix(word, _DOUBLE_SUFFIXES, min_measure=1)
    word = _replace_suffix(word, _DERIVATIONS, min_measure=1)
    if not word.endswith("ion") or word.endswith(("sion", "tion")):
        word = _replace_suffix(word, _ENDINGS, min_measure=2)
    if word.endswith("e") and _measure(word[:-1]) and not _is_short(word[:-1]):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word


def _consonant_vowel_pattern(word: str) -> str:
    """Map each vowel to ``v`` and each consonant to ``c``. A y after a consonant counts as a vowel."""
    pattern = []
    for letter in word:
        pattern.append(
            "v"
            if letter in "aeiou" or (letter == "y" and pattern[-1:] == ["c"])
            else "c"
        )
    return "".join(pattern)


def _measure(word: str) -> int:
    """Return the Porter measure: the number of vowel-consonant sequences, roughly the syllable count."""
    return _consonant_vowel_pattern(word).count("vc")


def _is_short(word: str) -> bool:
    """Check whether the word is a single short syllable, where a final e is significant (hop vs. hope)."""
    return (
        _measure(word) == 1
        and _consonant_vowel_pattern(word).endswith("cvc")
        and word[-1] not in "wxy"
    )


def _replace_suffix(word: str, rules: Mapping[str, str], min_measure: int) -> str:
    """Replace the longest matching suffix if the stem meets ``min_measure``, with no fallback to shorter suffixes."""
    suffix = max(filter(word.endswith, rules), key=len, default="")
    base = word.removesuffix(suffix)
    return base + rules[suffix] if suffix and _measure(base) >= min_measure else word


def _strip_verb_suffix(word: str) -> str:
    if word.endswith("eed"):
        return _replace_suffix(word, {"eed": "ee"}, min_measure=1)
    base = word.removesuffix("ed" if word.endswith("ed") else "ing")
    if base == word or "v" not in _consonant_vowel_pattern(base):
        return word
    if base.endswith(("at", "bl", "iz")) or _is_short(base):
        return base + "e"
    ends_with_double_consonant = base.endswith(
        2 * base[-1]
    ) and _consonant_vowel_pattern(base).endswith("c")
    return base[:-1] if ends_with_double_consonant and base[-1] not in "lsz" else base
