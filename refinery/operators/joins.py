"""Skew-aware equi-joins that stay parallel on hot keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from refinery.functions.logic import all_of

_SPLITTABLE = ("inner", "left", "left_semi", "left_anti")

# Bloom filter size in 64-bit words. The false positive rate is about 1% at five million keys.
_FILTER_WORDS = 1 << 20


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
    where: Column | None = None,
) -> DataFrame:
    """Equi-join on ``keys`` with a plan that lets adaptive query execution (AQE) split hot keys across tasks.

    Spark splits a skewed join only if both sides come directly from a shuffle. A side that was just
    aggregated on the join key needs no further shuffle, so a plain join against it would leave the
    hot key in a single task. A null-safe comparison partitions on derived expressions, which forces
    a shuffle on both sides; a side that turns out small is still broadcast. The exception is a side
    that this function has just joined on the same keys: use a plain join for that earlier step.

    Only the left side of an outer, semi or anti join can be split, so pass the skewed input as
    ``left``. Null keys never match unless ``match_nulls`` is set. ``where`` is an additional join
    condition. The result has the left columns followed by the right's non-key columns.
    """
    if how not in _SPLITTABLE:
        raise ValueError(
            f"a {how} join cannot split hot keys; use one of {', '.join(_SPLITTABLE)}"
        )
    if not match_nulls:
        right = right.filter(all_of(col(key).isNotNull() for key in keys))
    right_keys = {key: f"_right_{key}" for key in keys}
    keys_match = all_of(
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    )
    condition = keys_match if where is None else keys_match & where
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def left_join_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str], slice_rows: int = 1_000_000
) -> DataFrame:
    """Left join like ``join_on``, for a right side whose rows are distinct but may be heavily skewed by key.

    Spark cannot split the right side of a left join, so this salts it. A key with more than ``slice_rows``
    right rows is hashed into salt buckets of about that size, and its left rows are replicated per bucket. The
    hot keys are broadcast, as there is at most one per ``slice_rows`` rows. Usually there are none, and a
    plain join is used. Hot keys are detected eagerly, so ``right`` should be materialized.
    """
    right = right.filter(all_of(col(key).isNotNull() for key in keys))
    salt_counts = right.groupBy(*keys).agg(
        ceil(count("*") / slice_rows).alias("_slices")
    )
    hot_keys = salt_counts.filter(col("_slices") > 1)
    if hot_keys.isEmpty():
        value_cols = [name for name in right.columns if name not in keys]
        return left.join(right, list(keys), "left").select(*left.columns, *value_cols)
    hot_keys = broadcast(hot_keys)
    num_salts = coalesce("_slices", lit(1))
    replicated = join_on(left, hot_keys, keys, "left").withColumn(
        "_slice", explode(sequence(lit(0), num_salts - 1))
    )
    salt = pmod(xxhash64(*right.columns), num_salts).alias("_slice")
    salted = join_on(right, hot_keys, keys, "left").select(
        *right.columns, salt, lit(True).alias("_matched")
    )
    joined = join_on(replicated, salted, [*keys, "_slice"], "left", match_nulls=True)
    # Drop replicas whose salt bucket is empty, so they aren't mistaken for unmatched left rows.
    return joined.filter(col("_matched") | (num_salts == 1)).drop(
        "_slices", "_slice", "_matched"
    )


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``other``, using null-safe equality."""
    # Use an inner join: Spark would push a semi join below the projections on ``rows`` and shuffle the wide rows.
    return join_on(rows, other.select(*keys).distinct(), keys, match_nulls=True)


def selective_semi_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run ``semi_join`` after a Bloom filter, so only candidate rows are shuffled. Use when few rows match."""
    candidates, _ = split_by_candidate_keys(rows, other, keys)
    return semi_join(candidates, other, keys)


def split_by_candidate_keys(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible key matches in ``other`` and definite non-matches."""
    flagged = flag_candidate_keys(rows, other, keys, "_possible")
    is_candidate = col("_possible")
    return flagged.filter(is_candidate).drop("_possible"), flagged.filter(
        ~is_candidate
    ).drop("_possible")


def flag_candidate_keys(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` for whether each row's key may exist in ``other``, without shuffling ``rows``.

    Matching is null-safe, and rows with the same key get the same flag. The check uses a broadcast Bloom filter of
    bounded size, so more keys only raise the false positive rate. An exact join must follow.
    """
    key_hash = xxhash64(*keys)
    one = lit(1).cast("long")
    word_index = pmod(key_hash, lit(_FILTER_WORDS))
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (32, 40, 48)
    )
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    # Cast the keys first: equal values only have the same hash if their types match.
    other_keys = other.select(
        *(col(key).try_cast(rows.schema[key].dataType).alias(key) for key in keys)
    )
    bloom_filter = other_keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    joined = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    return joined.withColumn(
        flag_column, col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    ).drop("_word", "_bits")
