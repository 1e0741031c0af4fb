"""A log-frequency Bloom filter: approximate counts in a few bits per key.

A count is quantised to its *level*, 1 + floor(log2(count)), and the pairs (key, 1) to (key, level)
are inserted. A lookup probes (key, 1), (key, 2) and so on until one is absent. Levels are never
underestimated, and each level of overestimation requires a separate false positive. See Talbot and
Osborne, "Smoothed Bloom filter language models" (2007).

Each probe costs a random memory access, so it tests several bits of a single 64-bit word, as in
Putze, Sanders and Singler, "Cache-, hash- and space-efficient Bloom filters".
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.batches import to_list_array, lengths_to_offsets, iter_sorted_groups
from tillstar.llm.frames import checkpoint_with_shuffle_cleanup
from tillstar.llm.hashed_words import GOLDEN_GAMMA, mix64

MAX_FILTER_BYTES = 128 * 2**20

# With four bits tested per probe, these settings give a false positive rate below 0.5%.
_BITS_PER_ITEM = 12
_NUM_PROBES = 2
_TWO_BIT_MASKS = np.array(
    [1 << i | 1 << j for i in range(64) for j in range(64)], np.uint64
)

_WORD_BYTES = 8
# Maximum size of a filter block. Each block is built by one task from the keys assigned to it.
_BLOCK_BYTES = 2**16
_BLOCKS_PER_FETCH = 128
# Number of Arrow batches whose keys are packed into one row per block before the shuffle.
_BATCHES_PER_SHUFFLE_CHUNK = 50
_SHUFFLE_CHUNK_SCHEMA = "block bigint, keys array<bigint>, levels array<tinyint>"

_CACHE_SLOTS = 2**21


@dataclass(frozen=True)
class CountFilter:
    """Bloom filter of all keys at or above `min_level`. Tasks serialise only a broadcast handle."""

    bits: Broadcast
    blocks: int
    min_level: int

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Return the level of each 64-bit key, or 0 if it is not in the filter."""
        words = np.frombuffer(self.bits.value, np.uint64)
        words_per_block = len(words) // self.blocks
        block_starts = keys % self.blocks * words_per_block
        levels = np.zeros(len(keys), np.int8)
        active_indices = np.arange(len(keys))
        for level in range(self.min_level, 64):
            hits = np.ones(len(keys), bool)
            for word_offsets, mask in _iter_probes(keys, level, words_per_block):
                hits &= words.take(block_starts + word_offsets) & mask == mask
            if not len(hits := np.flatnonzero(hits)):
                break
            active_indices = active_indices[hits]
            keys = keys[hits]
            block_starts = block_starts[hits]
            levels[active_indices] = level
        return levels


class LevelCache:
    """Per-task lookup cache for hot keys, which need the most probes and occur most often.

    The cache is direct-mapped: each key has one slot and can be evicted by a colliding key.
    """

    def __init__(self, count_filter: CountFilter):
        self._filter = count_filter
        self._keys = np.zeros(_CACHE_SLOTS, np.int64)
        self._levels = np.zeros(_CACHE_SLOTS, np.int8)

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Return the same result as `CountFilter.levels`, probing only on cache misses."""
        slots = keys & _CACHE_SLOTS - 1
        levels = self._levels.take(slots) * (self._keys.take(slots) == keys)
        miss_indices = np.flatnonzero(levels == 0)
        levels[miss_indices] = self._filter.levels(keys[miss_indices])
        hot_indices = miss_indices[levels[miss_indices] > self._filter.min_level + 1]
        self._keys[slots[hot_indices]], self._levels[slots[hot_indices]] = (
            keys[hot_indices],
            levels[hot_indices],
        )
        return levels


def dequantize_counts(levels: np.ndarray) -> np.ndarray:
    """Return the geometric mean of each level's minimum and maximum count, or 0 for level 0."""
    upper_bounds = np.exp2(np.arange(64))
    return np.sqrt(upper_bounds / 2 * (upper_bounds - 1))[levels]


def build_filter(
    counts_df: DataFrame, max_bytes: int = MAX_FILTER_BYTES
) -> tuple[CountFilter, DataFrame]:
    """Build a filter of at most `max_bytes` from `key` and `n`; return it with the overflow rows.

    If not all keys fit, the filter keeps the most frequent. The rest are returned as `key` and
    `level`, to be looked up with a join.
    """
    levels_df = counts_df.select(
        "key", F.length(F.bin("n")).cast("tinyint").alias("level")
    )
    key_counts_by_level = dict(levels_df.groupBy("level").count().collect())

    def required_bytes(cutoff_level: int) -> int:
        num_items = sum(
            num_keys * max(0, level - cutoff_level + 1)
            for level, num_keys in key_counts_by_level.items()
        )
        return _WORD_BYTES * max(1, math.ceil(num_items * _BITS_PER_ITEM / 64))

    min_level = next(
        level for level in range(1, 65) if required_bytes(level) <= max_bytes
    )
    num_blocks = math.ceil(required_bytes(min_level) / _BLOCK_BYTES)
    block_bytes = required_bytes(min_level) // num_blocks // _WORD_BYTES * _WORD_BYTES
    fill_blocks = partial(_fill_blocks, min_level=min_level, block_bytes=block_bytes)
    blocks_df = checkpoint_with_shuffle_cleanup(
        levels_df.filter(F.col("level") >= min_level)
        .mapInArrow(partial(_pack_by_block, blocks=num_blocks), _SHUFFLE_CHUNK_SCHEMA)
        .repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(fill_blocks, "block bigint, bits binary")
    )
    bits = bytearray(num_blocks * block_bytes)
    num_fetches = math.ceil(num_blocks / _BLOCKS_PER_FETCH)
    for block_id, block_bits in blocks_df.repartition(num_fetches).toLocalIterator():
        bits[block_id * block_bytes : (block_id + 1) * block_bytes] = block_bits
    broadcast_bits = counts_df.sparkSession.sparkContext.broadcast(bits)
    return CountFilter(broadcast_bits, num_blocks, min_level), levels_df.filter(
        F.col("level") < min_level
    )


def _pack_by_block(
    batches: Iterator[pa.RecordBatch], blocks: int
) -> Iterator[pa.RecordBatch]:
    """Pack keys and levels into per-block arrays to avoid shuffling and sorting one row per key."""
    for entries in map(pa.concat_batches, batched(batches, _BATCHES_PER_SHUFFLE_CHUNK)):
        block_ids = (entries["key"].to_numpy() % blocks).astype(
            np.min_scalar_type(blocks)
        )
        key_counts = np.bincount(block_ids)
        used_blocks, sorted_entries = np.flatnonzero(key_counts), entries.take(
            np.argsort(block_ids, kind="stable")
        )
        keys, levels = (
            to_list_array(column, lengths_to_offsets(key_counts[used_blocks]))
            for column in sorted_entries.columns
        )
        yield pa.record_batch({"block": used_blocks, "keys": keys, "levels": levels})


def _fill_blocks(
    batches: Iterator[pa.RecordBatch], min_level: int, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for group in iter_sorted_groups(batches, ["block"]):
        keys, levels = (group[name].flatten().to_numpy() for name in ("keys", "levels"))
        words = np.zeros(block_bytes // _WORD_BYTES, np.uint64)
        for level in range(min_level, levels.max() + 1):
            keys = keys[levels >= level]
            levels = levels[levels >= level]
            for word_offsets, mask in _iter_probes(keys, level, len(words)):
                np.bitwise_or.at(words, word_offsets, mask)
        yield pa.record_batch({"block": group["block"][:1], "bits": [words.tobytes()]})


def _iter_probes(
    keys: np.ndarray, level: int, words_per_block: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each probe's word offsets within the block and bit masks, derived from SplitMix64."""
    for step in range(level * _NUM_PROBES, (level + 1) * _NUM_PROBES):
        hashes = mix64(keys.view(np.uint64) + np.uint64(step * GOLDEN_GAMMA % 2**64))
        hashes = (hashes >> 16).view(np.int64)
        mask = _TWO_BIT_MASKS.take(hashes & 4095) | _TWO_BIT_MASKS.take(
            hashes >> 12 & 4095
        )
        yield (hashes >> 24) * words_per_block >> 24, mask
