"""SimHash near-duplicate detection using meet-in-the-middle ball hashing.

Two fingerprints are within Hamming distance r only if some *variant* is within ceil(r / 2) of both.
Each distinct fingerprint therefore emits all variants in its Hamming ball of that radius (2,081 for
r = 4), and a shuffle co-locates equal variants. Colliding pairs are deduplicated, verified and
merged into connected components.

Variants are partitioned by bit prefix. A fingerprint's variants that share a prefix are shuffled as
one row and expanded by the receiving task, giving 79 rows instead of 2,081. A prefix range with too
many variants is split on longer prefixes, down to single variants, whose fingerprint count is
bounded by the ball size. Task size therefore doesn't grow with the corpus or a duplicate group.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm import corpus
from tillstar.llm.batches import iter_sorted_groups
from tillstar.llm.expressions import lower_ascii, extract_words
from tillstar.llm.frames import (
    PassthroughColumns,
    checkpoint_with_shuffle_cleanup,
    with_columns_evaluated_once,
)
from tillstar.llm.linking import local_connected_components
from tillstar.operators.components import connected_components
from tillstar.operators.joins import lookup_join, clear_partitioning
from tillstar.operators.ranking import get_first_per_key
from tillstar.operators.rows import union_all

VARIANTS_PER_RANGE = 1_000_000

_FINGERPRINT_BITS = 64
# Successive prefix lengths used to split variant ranges.
_PREFIX_BITS = (12, 18, 24, 28, 32, 40, 48, 56, 64)
_FINGERPRINTS_PER_TASK = 100_000
# Small enough to avoid overflowing 16-bit counters.
_SHINGLES_PER_CHUNK = 60_000


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return each row's document `key` and `fingerprint`, a signed long (0 if there are no words).

    A bit is set if it is set in more than half of the shingles' XXH64 hashes, after ASCII
    lowercasing. A text with fewer than `shingle_words` words is treated as a single shingle.
    """

    @F.arrow_udf("bigint")
    def compute_simhash(hash_lists: pa.Array) -> pa.Array:
        return pa.array(
            [_bitwise_majority(hashes.values.to_numpy()) for hashes in hash_lists],
            pa.int64(),
        )

    def hash_shingle(start: Column) -> Column:
        words = [F.get("words", start + offset) for offset in range(shingle_words)]
        return F.xxhash64(F.concat_ws(" ", *words))

    keyed_docs = docs.select(corpus.document_key().alias("key"), "text")
    tokenized = with_columns_evaluated_once(
        keyed_docs, words=extract_words(lower_ascii(corpus.text()))
    )
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - shingle_words, F.lit(0)))
    hashes = F.when(F.size("words") > 0, F.transform(starts, hash_shingle)).otherwise(
        F.array()
    )
    return tokenized.select("key", compute_simhash(hashes).alias("fingerprint"))


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id`, the connected component's smallest id.

    Null and empty texts have fingerprint 0 and are matched like any other; long texts are not
    truncated. Every row is fingerprinted independently and returned, even if its id is duplicated
    or null. A group with only null ids has a null `component_id`. Other columns are ignored.
    """
    groups = _assign_duplicate_groups(docs, shingle_words, max_distance)
    return groups.selectExpr(
        "key.doc_id", "fingerprint", "keeper.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per near-duplicate group (smallest id, nulls last), with all columns."""
    canonical_keys = (
        _assign_duplicate_groups(docs, shingle_words, max_distance)
        .filter("key = keeper")
        .select("key")
    )
    passthrough = PassthroughColumns(docs, key=corpus.document_key())
    unique_docs = get_first_per_key(
        passthrough.rows, ["key"], [passthrough.tie_break()]
    )
    return passthrough.restore(
        unique_docs.join(canonical_keys.distinct(), "key", "left_semi")
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    variants_per_range: int = VARIANTS_PER_RANGE,
) -> DataFrame:
    """Return edges between near-duplicate fingerprints. The input must be deduplicated.

    The edges produce the same connected components as all pairs within `max_distance` would.
    """
    ranges = _assign_variant_ranges(
        fingerprints, (max_distance + 1) // 2, variants_per_range
    )
    return (
        ranges.repartition("bits", "prefix")
        .sortWithinPartitions("prefix", "bits")
        .mapInArrow(
            partial(_find_edges_in_ranges, max_distance=max_distance),
            "one bigint, other bigint",
        )
        .distinct()
    )


def _bitwise_majority(hashes: np.ndarray) -> int:
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `key`, `fingerprint` and `keeper`, the key of its group's canonical row."""
    if shingle_words < 1 or max_distance < 0:
        raise ValueError("A shingle needs a word, and the distance can't be negative.")
    doc_fingerprints = checkpoint_with_shuffle_cleanup(
        compute_fingerprints(docs, shingle_words)
    )
    min_key = F.min(F.struct(F.isnull("key.doc_id"), "key"))["key"]
    unique_fingerprints = checkpoint_with_shuffle_cleanup(
        doc_fingerprints.groupBy("fingerprint").agg(min_key.alias("key"))
    )

    components = connected_components(
        find_near_duplicate_edges(
            unique_fingerprints.select("fingerprint"), max_distance
        )
    )
    labelled = lookup_join(
        unique_fingerprints,
        components.toDF("fingerprint", "label"),
        "fingerprint",
        "left",
    )
    labelled = labelled.withColumn("label", F.coalesce("label", "fingerprint"))
    canonical_keys = (
        clear_partitioning(labelled).groupBy("label").agg(min_key.alias("keeper"))
    )
    canonical_by_fingerprint = lookup_join(labelled, canonical_keys, "label").select(
        "fingerprint", "keeper"
    )
    return lookup_join(doc_fingerprints, canonical_by_fingerprint, "fingerprint")


def _bit_flip_masks(width: int, max_flips: int) -> list[int]:
    """Return all `width`-bit masks with at most `max_flips` bits set."""
    bit_combinations = (
        bits
        for count in range(max_flips + 1)
        for bits in combinations(range(width), count)
    )
    return [sum(1 << bit for bit in bits) for bits in bit_combinations]


def _assign_variant_ranges(
    fingerprints: DataFrame, radius: int, variants_per_range: int
) -> DataFrame:
    """Return one row per fingerprint and variant `prefix`, with the prefix length in `bits`."""
    num_fingerprints = fingerprints.count()
    parallelism = fingerprints.sparkSession.sparkContext.defaultParallelism
    repartitioned = fingerprints.repartition(
        max(parallelism, num_fingerprints // _FINGERPRINTS_PER_TASK), "fingerprint"
    )
    pending = repartitioned.selectExpr(
        "fingerprint", "0L AS prefix", f"{radius} AS flips_left"
    )
    ranges = []
    for previous_bits, prefix_bits in pairwise((0, *_PREFIX_BITS)):
        pending = _extend_prefixes(pending, previous_bits, prefix_bits, radius)
        mean_exceeds_limit = (
            num_fingerprints * _hamming_ball_size(_FINGERPRINT_BITS, radius)
            > variants_per_range << prefix_bits
        )
        if mean_exceeds_limit or prefix_bits == _FINGERPRINT_BITS:
            continue
        skewed_prefixes = _find_skewed_prefixes(
            pending, _FINGERPRINT_BITS - prefix_bits, radius, variants_per_range
        )
        if skewed_prefixes.isEmpty():
            break
        ranges.append(lookup_join(pending, skewed_prefixes, "prefix", "left_anti"))
        pending = checkpoint_with_shuffle_cleanup(
            lookup_join(pending, skewed_prefixes, "prefix", "left_semi")
        )
    return union_all([*ranges, pending]).select("bits", "prefix", "fingerprint")


def _extend_prefixes(
    prefixes: DataFrame, previous_bits: int, prefix_bits: int, radius: int
) -> DataFrame:
    """Extend each prefix to `prefix_bits` bits in every way its remaining bit flips allow."""
    width = prefix_bits - previous_bits
    masks = F.lit([_bit_flip_masks(width, flips) for flips in range(radius + 1)])
    next_bits_sql = f"shiftrightunsigned(fingerprint, {_FINGERPRINT_BITS - prefix_bits}) & {2**width - 1}"
    return prefixes.withColumn(
        "mask", F.explode(masks[F.col("flips_left")])
    ).selectExpr(
        "fingerprint",
        f"{prefix_bits} AS bits",
        f"shiftleft(prefix, {width}) | (({next_bits_sql}) ^ mask) AS prefix",
        "flips_left - bit_count(mask) AS flips_left",
    )


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(comb(width, count) for count in range(radius + 1))


def _find_skewed_prefixes(
    prefixes: DataFrame, suffix_bits: int, radius: int, max_variants: int
) -> DataFrame:
    ball_sizes = F.lit(
        [_hamming_ball_size(suffix_bits, flips) for flips in range(radius + 1)]
    )
    variant_counts = prefixes.groupBy("prefix").agg(
        F.sum(ball_sizes[F.col("flips_left")]).alias("variants")
    )
    return checkpoint_with_shuffle_cleanup(
        variant_counts.filter(F.col("variants") > max_variants).select("prefix")
    )


def _find_edges_in_ranges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    radius, mask_cache = (max_distance + 1) // 2, {}
    for group in iter_sorted_groups(batches, ["prefix", "bits"]):
        if len(group) < 2:
            continue
        suffix_bits = _FINGERPRINT_BITS - group["bits"][0].as_py()
        if suffix_bits not in mask_cache:
            mask_cache[suffix_bits] = [
                np.array(_bit_flip_masks(suffix_bits, n), np.int64)
                for n in range(radius + 1)
            ]
        fingerprints = np.sort(group["fingerprint"].to_numpy())
        centres = group["prefix"].to_numpy() << suffix_bits | fingerprints & (
            2**suffix_bits - 1
        )
        src, dst = _find_variant_collisions(
            fingerprints, centres, mask_cache[suffix_bits]
        )
        is_match = (
            _hamming_distance(fingerprints[src], fingerprints[dst]) <= max_distance
        )
        if is_match.any():
            roots = fingerprints[
                local_connected_components(
                    len(fingerprints), src[is_match], dst[is_match]
                )
            ]
            yield pa.record_batch(
                {
                    "one": fingerprints[roots != fingerprints],
                    "other": roots[roots != fingerprints],
                }
            )


def _find_variant_collisions(
    fingerprints: np.ndarray, centres: np.ndarray, masks: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct index pairs of fingerprints that share a variant.

    `centres` holds the fingerprints with their leading bits replaced by the range's prefix.
    Fingerprints that share a variant are paired only with the one nearest to that variant. If any
    two are within the distance threshold, both are also within it of the nearest one, so
    connectivity is preserved.
    """
    flips_left = len(masks) - 1 - _hamming_distance(fingerprints, centres)
    indices_by_flips = [
        np.flatnonzero(flips_left == flips) for flips in range(len(masks))
    ]
    variants = np.concatenate(
        [
            (centres[indices, None] ^ flip_masks).ravel()
            for indices, flip_masks in zip(indices_by_flips, masks)
        ]
    )
    source_idx = np.concatenate(
        [
            np.repeat(indices, len(flip_masks))
            for indices, flip_masks in zip(indices_by_flips, masks)
        ]
    )

    sort_order = np.argsort(variants)
    duplicate_positions = np.flatnonzero(np.diff(variants[sort_order]) == 0)
    collision_idx = sort_order[np.union1d(duplicate_positions, duplicate_positions + 1)]
    variants = variants[collision_idx]
    source_idx = source_idx[collision_idx]
    source_idx = source_idx[
        np.lexsort((_hamming_distance(variants, fingerprints[source_idx]), variants))
    ]
    nearest_idx = source_idx[np.searchsorted(variants, variants)]
    return np.divmod(
        np.unique(
            (nearest_idx * len(fingerprints) + source_idx)[nearest_idx != source_idx]
        ),
        len(fingerprints),
    )


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))
