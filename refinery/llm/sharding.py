"""Shard assignment by consistent hashing, so that few rows move when shards are added or removed.

The lookup table is built as in Eisenbud et al., "Maglev" (NSDI 2016): each shard has its own permutation of the slots
and claims its first free slot in round-robin order. Slot counts per shard therefore differ by at most one.
"""

import math
from collections.abc import Sequence
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from refinery.llm.documents import unpack_row, pack_row

DEFAULT_SLOTS = 65_537
# Limits the size of the broadcast lookup table.
MAX_SLOTS = 2_000_003


def shard_names(count: int) -> list[str]:
    """Return ``count`` shard names. Existing names stay the same when the count increases."""
    return [f"shard-{index:05d}" for index in range(count)]


def build_lookup_table(shards: Sequence[str], slots: int = DEFAULT_SLOTS) -> list[str]:
    """Build the slot-to-shard lookup table. The result is independent of the order of ``shards``.

    ``slots`` must be prime so that every stride visits all slots. At least 100 slots per shard keeps the shards
    balanced to within 1%. Keep ``slots`` fixed when adding or removing shards.
    """
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("shards must be one or more distinct names")
    if not max(2, len(shards)) <= slots <= MAX_SLOTS or any(
        slots % n == 0 for n in range(2, math.isqrt(slots) + 1)
    ):
        raise ValueError(
            f"slots must be a prime between the number of shards and {MAX_SLOTS}"
        )
    probe_start = {
        shard: xxhash.xxh64_intdigest(shard.encode(), 1) % slots for shard in shards
    }
    stride = {
        shard: xxhash.xxh64_intdigest(shard.encode(), 2) % (slots - 1) + 1
        for shard in shards
    }
    slot_to_shard = [None] * slots
    for shard in islice(cycle(sorted(shards)), slots):
        slot = probe_start[shard]
        while slot_to_shard[slot] is not None:
            slot = (slot + stride[shard]) % slots
        slot_to_shard[slot], probe_start[shard] = shard, slot
    return slot_to_shard


def assign_shards(
    df: DataFrame,
    shards: Sequence[str],
    keys: Sequence[str] = ("doc_id",),
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add a ``slot`` column (a hash of the key columns) and the ``shard`` it maps to, without a shuffle.

    All rows are preserved regardless of their text. Rows with equal keys, including duplicates, go to the same shard,
    and null keys are treated like any other value. Empty input produces an empty result.
    """
    lookup_table = pa.table(
        {
            "slot": np.arange(slots, dtype=np.int32),
            "shard": build_lookup_table(shards, slots),
        }
    )
    hashed_df = df.select(
        pack_row(), pmod(xxhash64(*keys), lit(slots)).cast("int").alias("slot")
    )
    sharded_df = hashed_df.join(
        broadcast(df.sparkSession.createDataFrame(lookup_table)), "slot", "left"
    )
    return unpack_row(sharded_df, {"slot": col("slot"), "shard": col("shard")})


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write rows as Parquet to a new directory, with one ``shard=<name>`` partition per non-empty shard.

    Uses a rebalance hint rather than a plain repartition so that a shard skewed by a hot key is split across tasks.
    """
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
