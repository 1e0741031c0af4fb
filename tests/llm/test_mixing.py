"""Test source targets against iterative redistribution, and verify the sampling properties."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    assert_extra_columns_preserved,
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    with_conflicting_columns,
    words_of,
)
from tillstar.llm.mixing import allocate_copies, measure, mix, plan_mix

# Sorted by code point, nulls last. The first source is heavily overrepresented; small ones hit the cap.
SOURCES = {"B": 900, "a": 200, "b": 4, "é": 150, "￿": 90, "😀": 300, None: 120}


def reference_source_targets(sizes: dict, weights: dict, max_repeats: int) -> dict:
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            uncapped_weights.values()
        )
        newly_capped = {
            source: max_repeats * sizes[source]
            for source in uncapped_weights
            if scale * uncapped_weights[source] > max_repeats * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped_weights.items()
            }
        capped |= newly_capped


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = np.random.default_rng(0)
    sources = [source for source, count in SOURCES.items() for _ in range(count)]
    return [
        (n, "w " * int(rng.lognormal(4, 1)), source) for n, source in enumerate(sources)
    ]


def collect_allocations(docs, weights=(1, 2, 3), preference=None, **options):
    measured_docs = measure(docs, preference)
    return allocate_copies(
        measured_docs, plan_mix(measured_docs, weights, **options)
    ).collect()


def test_mix_approximates_capped_targets_and_is_deterministic(spark, rows):
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for _, text, source in rows:
        sizes[source] += len(words_of(text))
    targets = reference_source_targets(
        sizes, {source: i % 3 + 1 for i, source in enumerate(SOURCES)}, 3
    )
    allocations = collect_allocations(create_documents_df(spark, rows))
    for row in allocations:
        rows_by_source[row.source].append(row)
    assert targets["b"] == 3 * sizes["b"] and len(allocations) == len(rows)
    for source, source_rows in rows_by_source.items():
        rate = targets[source] / sizes[source]
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert source_rows[0].target == pytest.approx(targets[source], rel=1e-12)
        assert sum(row.size * row.copies for row in source_rows) == pytest.approx(
            targets[source], rel=0.02
        )
        assert {row.copies for row in source_rows if row.size} <= {
            np.floor(rate),
            np.ceil(rate),
        }

    mixed_df = mix(create_documents_df(spark, rows[::-1], parts=7), (1, 2, 3)).select(
        "doc_id"
    )
    assert sort_rows(mixed_df) == sort_rows(
        (row.doc_id,) for row in allocations for _ in range(row.copies)
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_sample_has_fixed_size_and_unequal_inclusion_probabilities(spark, seed):
    docs = create_documents_df(spark, [(n, "two words") for n in range(2000)])
    allocations = collect_allocations(
        docs, {"web": 1}, F.col("doc_id") % 2, share=0.4, draws=1, seed=seed
    )
    sampled_counts = Counter(row.doc_id % 2 for row in allocations if row.copies)
    assert sampled_counts.total() == 800
    assert sampled_counts[1] == pytest.approx(600, abs=40)


def test_handles_edge_case_rows_and_empty_or_unweighted_sources(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "", "silent"),
        (2, "left out", "unknown"),
        (3, "no source", None),
    ]
    result_df = mix(
        with_conflicting_columns(create_documents_df(spark, rows)),
        {"web": 1, "silent": 5, None: 1},
        share=9.0,
    )
    expected = [row[:2] for row in rows if words_of(row[1]) and row[0] != 2]
    assert sort_rows(result_df.select("doc_id", "text")) == sort_rows(expected * 3)
    assert_extra_columns_preserved(result_df)


def test_handles_empty_input(spark):
    assert mix(create_documents_df(spark, []), (1, 2, 3)).collect() == []
