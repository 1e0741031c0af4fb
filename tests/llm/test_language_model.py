"""Test language model scores against exact n-gram counts, and the count filter's error rate."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    create_documents_df,
    lower_ascii,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    words_of,
)
from tillstar.llm.count_filter import LevelCache, build_filter, dequantize_counts
from tillstar.llm.language_model import score_texts, train_language_model


def tokenize(text: str | None) -> list[str]:
    return [*words_of(lower_ascii(text)), " end"]


def make_ngrams(text: str | None, n: int) -> list[tuple]:
    padded = [" start"] * (n - 1) + tokenize(text)
    return list(zip(*[padded[i:] for i in range(n)]))


class ExactModel:
    """Reference Witten-Bell model that uses quantized counts without a probabilistic filter."""

    def __init__(self, texts: list, order: int):
        self.order = order
        self.totals = Counter()
        self.followers = Counter()
        self.counts = Counter(
            ngram
            for text in texts
            for n in range(order)
            for ngram in make_ngrams(text, n + 1)
        )
        for ngram, count in self.counts.items():
            self.totals[ngram[:-1]] += count
            self.followers[ngram[:-1]] += 1
        self.mass = self.totals[()] + 0.5 * (self.followers[()] + 1)
        self.typical = dequantize_counts(np.arange(64)).tolist()

    def base(self, text: str | None) -> tuple:
        counts = [self.counts[token,] for token in tokenize(text)]
        score = sum(math.log10((count + 0.5) / self.mass) for count in counts)
        return len(counts), np.count_nonzero(counts), pytest.approx(score, rel=1e-10)

    def score(self, text: str | None) -> float:
        return sum(
            math.log10(self._probability(ngram))
            for ngram in make_ngrams(text, self.order)
        )

    def _probability(self, ngram: tuple) -> float:
        ngram_count, context_count, n_continuations = (
            self.typical[count.bit_length()]
            for count in (
                self.counts[ngram],
                self.totals[ngram[:-1]],
                self.followers[ngram[:-1]],
            )
        )
        if len(ngram) == 1:
            return (ngram_count + 0.5) / self.mass
        backoff_prob = self._probability(ngram[1:])
        return (
            (ngram_count + n_continuations * backoff_prob)
            / (context_count + n_continuations)
            if context_count
            else backoff_prob
        )


@pytest.mark.parametrize(
    "order, limits",
    [
        (2, {}),
        (3, {"max_filter_bytes": 3000, "max_broadcast_words": 50}),
        (1, {"max_broadcast_words": 0}),
    ],
)
def test_scores_match_reference_model(spark, order, limits):
    train_rows = [(n, prose(n, 300)) for n in range(40)] + make_edge_case_rows()
    held_out_rows = [(100 + n, prose(500 + n, 400) + " Never-Seen") for n in range(10)]
    model = train_language_model(
        with_conflicting_columns(create_documents_df(spark, train_rows)),
        order,
        **limits,
    )
    reference = ExactModel([text for _, text in train_rows], order)
    assert model.train_tokens == reference.totals[()]
    assert len(model.count_filter.bits.value) <= limits.get(
        "max_filter_bytes", math.inf
    )

    scored_rows = score_texts(
        with_conflicting_columns(
            create_documents_df(spark, train_rows + held_out_rows)
        ),
        model,
    ).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        n for n, _ in train_rows + held_out_rows
    )
    for doc_id, text in train_rows + held_out_rows:
        matches = [
            row
            for row in scored_rows
            if row.doc_id == doc_id and tuple(row[1:4]) == reference.base(text)
        ]
        # One in 200 lookups is a false positive, shifting a token's log10 probability by a few units.
        tolerance = 0.5 + 0.02 * len(tokenize(text))
        assert matches and matches[0].score == pytest.approx(
            reference.score(text), abs=tolerance
        )


def test_held_out_text_scores_higher_than_shuffled_text(spark):
    rng = random.Random(0)
    phrases = [prose(seed, 6) for seed in range(60)]
    texts = [" ".join(rng.choices(phrases, k=20)) for _ in range(51)]
    model = train_language_model(create_documents_df(spark, list(enumerate(texts[1:]))))
    shuffled_text = " ".join(rng.sample(texts[0].split(), 120))
    original_row, shuffled_row = sorted(
        score_texts(
            create_documents_df(spark, [(1, texts[0]), (2, shuffled_text)]), model
        ).collect()
    )
    assert (
        original_row.score
        > original_row.base_score
        == pytest.approx(shuffled_row.base_score)
    )
    assert shuffled_row.score < shuffled_row.base_score


def test_count_filter_never_undercounts_and_rarely_overcounts(spark):
    counts_df = spark.range(1, 60_000).selectExpr(
        "xxhash64(id) AS key", "1 + 100000 DIV id AS n"
    )
    count_filter, overflow_df = build_filter(counts_df)
    keys, exact_counts = np.array(counts_df.collect()).T
    level_errors = count_filter.levels(keys) - np.array(
        [int(count).bit_length() for count in exact_counts]
    )
    assert overflow_df.isEmpty() and count_filter.blocks > 1
    assert level_errors.min() == 0 and np.mean(level_errors > 0) < 0.01
    assert np.mean(count_filter.levels(keys + 1) > 0) < 0.01
    cache = LevelCache(count_filter)
    for lookup_keys in (keys, keys[::-1], keys ^ 2**40):
        assert np.array_equal(
            cache.levels(lookup_keys), count_filter.levels(lookup_keys)
        )


def test_handles_empty_input(spark):
    model = train_language_model(create_documents_df(spark, []))
    assert score_texts(create_documents_df(spark, []), model).collect() == []
    assert tuple(
        score_texts(create_documents_df(spark, [(1, "a b")]), model).first()
    ) == (1, 3, 0, 0.0, 0.0)
