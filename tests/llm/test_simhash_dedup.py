"""Test SimHash fingerprints and duplicate groups against a brute-force pairwise comparison."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.support import (
    assert_extra_columns_preserved,
    create_documents_df,
    sort_rows,
    lower_ascii,
    make_edge_case_rows,
    prose,
    reference_connected_components,
    with_conflicting_columns,
    words_of,
)
from tillstar.llm.simhash_dedup import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_near_duplicate_edges,
)


def to_signed_int64(value: int) -> int:
    return value - 2**64 if value >= 2**63 else value


def simhash(text: str | None) -> int:
    words = words_of(lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 4])
        for i in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return to_signed_int64(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_duplicate_groups(fingerprints: set[int], radius: int) -> dict[int, int]:
    return reference_connected_components(
        fingerprints,
        [
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if hamming_distance(a, b) <= radius
        ],
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    near_duplicates = [
        (10 * seed + n, prose(seed, 900) + " tail" * n)
        for seed in range(8)
        for n in range(5)
    ]
    return [
        *near_duplicates,
        (500, prose(0, 900).replace("k", "K")),
        (None, prose(1, 900)),
        *make_edge_case_rows(),
    ]


def test_groups_match_brute_force(spark, rows):
    doc_fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    groups = reference_duplicate_groups(
        {fingerprint for _, fingerprint in doc_fingerprints}, 4
    )

    def get_min_doc_id(fingerprint):
        ids = [
            n
            for n, other in doc_fingerprints
            if n is not None and groups[other] == groups[fingerprint]
        ]
        return min(ids, default=None)

    assert len(set(groups.values())) < len(groups) - 10
    expected = [
        (doc_id, fingerprint, get_min_doc_id(fingerprint))
        for doc_id, fingerprint in doc_fingerprints
    ]
    assert sort_rows(
        find_near_duplicate_groups(
            with_conflicting_columns(create_documents_df(spark, rows))
        )
    ) == sort_rows(expected)


def test_keeps_one_row_per_duplicate_group(spark, rows):
    groups = reference_duplicate_groups({simhash(text) for _, text in rows}, 4)
    result = drop_near_duplicates(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    deduped_rows = result.collect()
    assert Counter(groups[simhash(row.text)] for row in deduped_rows) == Counter(
        set(groups.values())
    )
    assert {0, 10, 1000} <= {row.doc_id for row in deduped_rows}
    assert_extra_columns_preserved(result)


@pytest.mark.parametrize(
    "radius, variants_per_range", [(4, 10**6), (4, 1), (3, 4000), (0, 10**6)]
)
def test_edges_yield_same_components_as_brute_force(spark, radius, variants_per_range):
    rng = random.Random(radius)
    fingerprints = {0, -1, -(2**63), 2**63 - 1}
    for width in [64] * 30 + [14] * 10:
        fingerprint = rng.getrandbits(64)
        for _ in range(6):
            fingerprint ^= sum(
                1 << (63 - bit) for bit in rng.sample(range(width), rng.randint(1, 6))
            )
            fingerprints.add(to_signed_int64(fingerprint))
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": sorted(fingerprints)})
    )
    edges = find_near_duplicate_edges(
        fingerprints_df, radius, variants_per_range
    ).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_duplicate_groups(fingerprints, radius)


def test_empty_input(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []
