"""Text scoring with an n-gram model whose counts are stored in a log-frequency Bloom filter.

Spark counts every n-gram in the training texts. The quantized counts are stored in a broadcast
filter, and each task computes Witten-Bell probabilities from membership queries:

    P(word | context) = (n(context, word) + T * P(word | shorter context)) / (n(context) + T)

where T is the number of distinct words seen after the context. An exact unigram score is also
returned as a baseline that is unaffected by filter errors.

The filter and the unigram counts are both broadcast up to a fixed size limit, most frequent entries
first. Rarer entries stay in DataFrames and are fetched by joins, which therefore have no hot keys.
Nothing is pruned. Words are identified by 64-bit hashes.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm import corpus
from tillstar.llm.batches import (
    to_list_array,
    list_lengths,
    lengths_to_offsets,
    parent_indices_and_positions,
    slice_by_size,
    sorted_lookup,
)
from tillstar.llm.count_filter import (
    MAX_FILTER_BYTES,
    CountFilter,
    LevelCache,
    build_filter,
    dequantize_counts,
)
from tillstar.llm.frames import checkpoint_with_shuffle_cleanup
from tillstar.llm.hashed_words import hash_words
from tillstar.operators.joins import lookup_join, clear_partitioning
from tillstar.operators.rows import union_all

MAX_BROADCAST_WORDS = 500_000

# Start-of-text and end-of-text tokens.
_START = 0x243F6A8885A308D3
_END = 0x13198A2E03707344
# Key types: n-gram count, total count for a context, and distinct followers of a context.
_GRAM = 0x24093822299F31D0
_CONTEXT = 0x082EFA98EC4E6C89
_FOLLOWERS = 0x452821E638D01377

_TEXT_BYTES_AT_ONCE = 2 * 2**20
# A fetched entry packs its quantization level into this many low bits of its key.
_LEVEL_BITS = 6
_SCORES_SCHEMA = "score double, n_tokens bigint, n_common bigint, common_sum double, rare array<bigint>"


@dataclass(frozen=True)
class LanguageModel:
    """A trained n-gram model, with frequent entries broadcast and rare entries in DataFrames."""

    order: int
    train_tokens: int
    distinct_tokens: int
    count_filter: CountFilter
    rare_levels: DataFrame | None
    common_words: Broadcast
    rare_words: DataFrame


def train_language_model(
    docs: DataFrame,
    order: int = 2,
    max_filter_bytes: int = MAX_FILTER_BYTES,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> LanguageModel:
    """Train a model by counting all n-grams up to `order` in the full text of each document.

    Tokens are ASCII-lowercased words plus one end token per text. Null text is treated as empty,
    and duplicate rows are counted each time they occur.
    """
    if order < 1:
        raise ValueError("The order must be at least 1.")
    names = [f"token_{i}" for i in range(order)]
    ngrams = (
        docs.select(corpus.text().alias("text"))
        .mapInArrow(
            partial(_generate_ngrams, names=names),
            ", ".join(f"{name} bigint" for name in names),
        )
        .selectExpr("*", "1L AS n")
    )
    count_dfs = []
    for length in range(order, 0, -1):
        *context_cols, word_col = names[-length:]
        ngrams = checkpoint_with_shuffle_cleanup(
            ngrams.groupBy(*context_cols, word_col).agg(F.sum("n").alias("n"))
        )
        count_dfs.append(
            ngrams.select(_key_column(_GRAM, [*context_cols, word_col]), "n")
        )
        if context_cols:
            count_dfs.append(_compute_context_counts(ngrams, context_cols))

    word_counts = ngrams.toDF("token", "n")
    train_tokens, distinct_tokens = word_counts.agg(F.sum("n"), F.count("*")).first()
    common_words, rare_words = _split_common_and_rare_words(
        word_counts, max_broadcast_words
    )
    count_filter, rare_levels = build_filter(union_all(count_dfs), max_filter_bytes)
    return LanguageModel(
        order,
        train_tokens or 0,
        distinct_tokens,
        count_filter,
        rare_levels if count_filter.min_level > 1 else None,
        docs.sparkSession.sparkContext.broadcast(common_words),
        rare_words,
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each row, returning `doc_id`, `n_tokens`, `n_known`, `base_score` and `score`.

    `n_known` counts tokens seen in training. Both scores are log10 probabilities of the full text:
    `score` uses the n-gram model, and `base_score` uses exact unigram counts with add-0.5 smoothing.

    Null or empty text consists of the end token only. Rows are scored independently, so IDs may be
    null or duplicated. A model trained on an empty corpus scores every row 0. Other columns are
    ignored.
    """
    df = docs.select(corpus.doc_id().alias("doc_id"), corpus.text().alias("text"))
    if model.rare_levels is None:
        df = df.withColumn("fetched", F.array().cast("array<bigint>"))
    else:
        # Hash collisions are harmless: the affected documents just fetch extra entries.
        df = df.withColumn("document", F.xxhash64("doc_id", "text"))
        df = lookup_join(df, _fetch_rare_levels(df, model), "document", "left")
    normalizer = model.train_tokens + 0.5 * (model.distinct_tokens + 1)
    order = model.order
    count_filter = model.count_filter
    common_words = model.common_words

    @F.arrow_udf(_SCORES_SCHEMA)
    def score_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        cache = LevelCache(count_filter)
        for texts, fetched in batches:
            for row_slice, tokens in _tokenize_in_chunks(texts):
                lookup_counts = _make_count_lookup(cache, fetched[row_slice])
                yield _score_chunk(
                    tokens, order, normalizer, lookup_counts, common_words.value
                )

    scored_df = checkpoint_with_shuffle_cleanup(
        df.withColumn(
            "scores", score_batches.asNondeterministic()("text", "fetched")
        ).select(F.monotonically_increasing_id().alias("row"), "doc_id", "scores.*")
    )
    return _with_base_score(scored_df, model.rare_words, normalizer)


def _with_base_score(
    scored_df: DataFrame, rare_words: DataFrame, normalizer: float
) -> DataFrame:
    """Join in the rare token counts to compute `n_known` and `base_score`.

    Each token contributes the out-of-vocabulary (OOV) score plus log10(2 * count + 1).
    """
    rare_counts = lookup_join(
        scored_df.select("row", F.explode("rare").alias("token")), rare_words, "token"
    )
    # Sum as decimals so the result does not depend on row order.
    rare_sum = F.expr(
        "double(sum(cast(log10(2 * n + 1) AS decimal(18, 15)))) AS rare_sum"
    )
    rare_totals = (
        clear_partitioning(rare_counts)
        .groupBy("row")
        .agg(F.count("*").alias("n_rare"), rare_sum)
    )
    oov_score = F.col("n_tokens") * math.log10(0.5 / normalizer)
    return scored_df.join(rare_totals, "row", "left").select(
        "doc_id",
        "n_tokens",
        F.expr("n_common + coalesce(n_rare, 0) AS n_known"),
        (oov_score + F.expr("common_sum + coalesce(rare_sum, 0)")).alias("base_score"),
        "score",
    )


def _tokenize_in_chunks(texts: pa.Array) -> Iterator[tuple[slice, pa.ListArray]]:
    """Tokenize texts in chunks, yielding each chunk's row slice and token hashes."""
    for row_slice in slice_by_size(
        pc.binary_length(texts).to_numpy(), _TEXT_BYTES_AT_ONCE
    ):
        word_hashes = hash_words(pc.ascii_lower(texts[row_slice]))
        lengths = list_lengths(word_hashes)
        tokens = np.insert(word_hashes.flatten().to_numpy(), np.cumsum(lengths), _END)
        yield row_slice, to_list_array(tokens, lengths_to_offsets(lengths + 1))


def _generate_ngrams(
    batches: Iterator[pa.RecordBatch], names: list[str]
) -> Iterator[pa.RecordBatch]:
    """Emit one n-gram row per token, with the context first and the token in the last column."""
    for batch in batches:
        for _, token_lists in _tokenize_in_chunks(batch["text"]):
            columns = [token_lists.flatten().to_numpy()]
            starts = lengths_to_offsets(list_lengths(token_lists))[:-1]
            while len(columns) < len(names):
                columns.insert(0, np.roll(columns[0], 1))
                columns[0][starts] = _START
            yield pa.record_batch(columns, names)


def _compute_context_counts(ngrams: DataFrame, context_cols: list[str]) -> DataFrame:
    """Return (`key`, `n`) rows for each context's total count and distinct follower count."""
    aggs = F.sum("n").alias("total"), F.count("*").alias("followers")
    context_counts = checkpoint_with_shuffle_cleanup(
        ngrams.groupBy(context_cols).agg(*aggs)
    )
    totals = context_counts.select(_key_column(_CONTEXT, context_cols), "total")
    return totals.union(
        context_counts.select(_key_column(_FOLLOWERS, context_cols), "followers")
    ).toDF("key", "n")


def _salt(key_type: int, length: int) -> int:
    """Return the salt that is XORed with the hash of `length` tokens to form a key."""
    return key_type * length % 2**63


def _key_column(key_type: int, token_cols: Sequence[str]) -> Column:
    """Build a salted key, rotating the hash left by 21 bits before XORing in each next token."""
    hashed = F.col(token_cols[0])
    for token_col in token_cols[1:]:
        rotated = F.shiftleft(hashed, 21).bitwiseOR(F.shiftrightunsigned(hashed, 43))
        hashed = rotated.bitwiseXOR(F.col(token_col))
    return hashed.bitwiseXOR(_salt(key_type, len(token_cols))).alias("key")


def _extend_hashes(hashes: np.ndarray, tokens: np.ndarray | int) -> np.ndarray:
    """Apply the same rotate-and-XOR step as `_key_column`, using NumPy within a task."""
    unsigned = hashes.view(np.uint64)
    return (unsigned << 21 | unsigned >> 43).view(np.int64) ^ tokens


def _split_common_and_rare_words(
    word_counts: DataFrame, limit: int
) -> tuple[tuple[np.ndarray, np.ndarray], DataFrame]:
    """Split the vocabulary into at most `limit` of the most frequent tokens and the rest.

    Returns (tokens, counts) arrays sorted by token, and a DataFrame of the remaining tokens.
    """
    level = F.length(F.bin("n"))
    min_level, cumulative_count = 1, 0
    for current_level, count in sorted(
        word_counts.groupBy(level).count().collect(), reverse=True
    ):
        cumulative_count += count
        if cumulative_count > limit:
            min_level = current_level + 1
            break
    common = word_counts.where(level >= min_level).toArrow().sort_by("token")
    return (common["token"].to_numpy(), common["n"].to_numpy()), word_counts.where(
        level < min_level
    )


def _iter_lookup_keys(
    token_lists: pa.ListArray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield distinct keys and per-token indices into them for each Witten-Bell term.

    Unigram keys come first. Each longer context then yields keys for its total count, its distinct
    follower count and the n-gram it forms with the token.
    """
    tokens = token_lists.flatten().to_numpy()
    starts = lengths_to_offsets(list_lengths(token_lists))[:-1]
    indices, ngrams = pd.factorize(tokens)
    yield ngrams ^ _salt(_GRAM, 1), indices
    start_context = np.array([_START])
    for length in range(1, order):
        # A token's context is the n-gram ending at the previous token.
        contexts = np.append(ngrams, start_context)
        indices = np.roll(indices, 1)
        indices[starts] = len(ngrams)
        yield contexts ^ _salt(_CONTEXT, length), indices
        yield contexts ^ _salt(_FOLLOWERS, length), indices
        indices, ngrams = pd.factorize(_extend_hashes(contexts[indices], tokens))
        yield ngrams ^ _salt(_GRAM, length + 1), indices
        start_context = _extend_hashes(start_context, _START)


def _fetch_rare_levels(df: DataFrame, model: LanguageModel) -> DataFrame:
    """Fetch the keys and levels each document needs that did not fit in the Bloom filter.

    Keys at the filter's minimum level are also looked up, since they may be false positives.
    """
    order = model.order
    count_filter = model.count_filter

    def find_candidate_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, token_lists in _tokenize_in_chunks(batch["text"]):
                doc_hashes = batch["document"][row_slice]
                parent_indices, _ = parent_indices_and_positions(
                    list_lengths(token_lists)
                )
                for keys, indices in _iter_lookup_keys(token_lists, order):
                    needs_lookup = (
                        count_filter.levels(keys) <= count_filter.min_level
                    )[indices]
                    pairs = pd.unique(
                        parent_indices[needs_lookup] * np.int64(len(keys))
                        + indices[needs_lookup]
                    )
                    doc_indices, key_indices = np.divmod(pairs, len(keys))
                    yield pa.record_batch(
                        {
                            "document": doc_hashes.take(doc_indices),
                            "key": keys[key_indices],
                        }
                    )

    docs = df.select("document", "text")
    candidate_keys = docs.mapInArrow(find_candidate_keys, "document bigint, key bigint")
    # The collected set is bounded: at most a few entries per token in the document.
    fetched = F.expr(f"collect_set(key & {-1 << _LEVEL_BITS} | level) AS fetched")
    return checkpoint_with_shuffle_cleanup(
        lookup_join(candidate_keys, model.rare_levels, "key")
        .groupBy("document")
        .agg(fetched)
    )


def _make_count_lookup(cache: LevelCache, fetched: pa.ListArray) -> Callable:
    """Return a function that maps keys to their approximate counts."""
    fetched_keys, fetched_levels = np.divmod(
        np.sort(fetched.flatten().to_numpy()), 1 << _LEVEL_BITS
    )

    def lookup_counts(keys: np.ndarray) -> np.ndarray:
        levels = sorted_lookup(fetched_keys, fetched_levels, keys >> _LEVEL_BITS)
        missing_indices = np.flatnonzero(levels == 0)
        levels[missing_indices] = cache.levels(keys[missing_indices])
        return dequantize_counts(levels)

    return lookup_counts


def _score_chunk(
    token_lists: pa.ListArray,
    order: int,
    normalizer: float,
    lookup_counts: Callable,
    common_words: tuple[np.ndarray, np.ndarray],
) -> pa.StructArray:
    lengths = list_lengths(token_lists)
    tokens = token_lists.flatten().to_numpy()
    starts = lengths_to_offsets(lengths)[:-1]

    lookup_keys = list(_iter_lookup_keys(token_lists, order))
    counts = (lookup_counts(keys)[indices] for keys, indices in lookup_keys)
    ngram_count = next(counts)
    probability = np.minimum((ngram_count + 0.5) / normalizer, 1)
    for context_count, n_followers, raw_count in zip(counts, counts, counts):
        # An n-gram cannot be more frequent than its parts, so capping corrects most false positives.
        ngram_count = np.minimum(raw_count, np.minimum(ngram_count, context_count))
        n_followers = np.clip(n_followers, 1, np.maximum(context_count, 1))
        probability = (ngram_count + n_followers * probability) / (
            context_count + n_followers
        )

    word_keys, indices = lookup_keys[0]
    exact_counts = sorted_lookup(*common_words, word_keys ^ _salt(_GRAM, 1))[indices]
    n_common = np.add.reduceat(exact_counts > 0, starts, dtype=np.int64)
    fields = {
        "score": np.add.reduceat(np.log10(probability), starts),
        "n_tokens": lengths.astype(np.int64),
        "n_common": n_common,
        "common_sum": np.add.reduceat(np.log10(2 * exact_counts + 1), starts),
        "rare": to_list_array(
            tokens[exact_counts == 0], lengths_to_offsets(lengths - n_common)
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
