"""Cross-document substring deduplication using Rabin-Karp hashes of sliding word windows.

1. Each task hashes every window of its documents and resolves local duplicates before the shuffle.
2. Spark shuffles the windows by hash and finds the first document for each hash.
3. Duplicate windows in later documents are merged into maximal intervals and removed.

Windows are compared by hash only. Among n windows, the false positive probability per window is
about n / 2**64, which is one in a million at 100 TB; `wide_hashes` reduces it to n / 2**128.
"""

import re
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm import corpus
from tillstar.llm.batches import list_lengths, slice_by_size
from tillstar.llm.expressions import WHITESPACE_PATTERN, WORD_PATTERN, word_hashes
from tillstar.llm.frames import PassthroughColumns, checkpoint_with_shuffle_cleanup
from tillstar.operators.joins import lookup_join

# The bases must be odd to be invertible modulo 2**64.
_HASH_BASES = {"hash": 0x9E3779B97F4A7C13, "second_hash": 0xC2B2AE3D27D4EB4B}
_WORDS_PER_CHUNK = 500_000

_REMOVAL_SCHEMA = "removed array<struct<start: int, end: int>>, kept_text string"
_INTERVAL_ARROW_TYPE = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_REMOVAL_ARROW_TYPE = pa.struct(
    [("removed", pa.list_(_INTERVAL_ARROW_TYPE)), ("kept_text", pa.string())]
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, wide_hashes: bool = False
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs under a smaller doc_id.

    Adds `removed` (maximal zero-based, end-exclusive intervals of word positions), `n_removed`
    and `kept_text`, in which the remaining words keep their trailing whitespace.

    Duplicates are detected on the original input, and repeats within one document are kept. Null,
    empty and short texts are returned unchanged, and long texts are not truncated. Rows that share
    an id are not deduplicated against each other, and rows with a null id are excluded from
    matching. Other columns pass through unless their name collides with an output column.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    passthrough = PassthroughColumns(
        docs, doc_id=corpus.doc_id(), text=corpus.nullable_text()
    )
    hash_columns = list(_HASH_BASES) if wide_hashes else ["hash"]
    repeated_windows = checkpoint_with_shuffle_cleanup(
        _find_repeated_windows(passthrough.rows, window, hash_columns)
    )
    # The size of each collected set is bounded by the length of its document.
    hashes_by_doc = repeated_windows.groupBy("doc_id").agg(
        F.collect_set("hash").alias("repeated")
    )

    @F.arrow_udf(_REMOVAL_SCHEMA)
    def remove_passages(
        texts: pa.Array, words: pa.Array, repeated_hashes: pa.Array
    ) -> pa.Array:
        rows = zip(texts, words, repeated_hashes)
        return pa.array(
            [
                _remove_repeated_windows(*row, window) if row[0].is_valid else None
                for row in rows
            ],
            _REMOVAL_ARROW_TYPE,
        )

    affected_text = F.when(F.col("repeated").isNotNull(), F.col("text"))
    removed = F.coalesce("cut.removed", F.array())
    deduplicated = (
        lookup_join(passthrough.rows, hashes_by_doc, "doc_id", "left")
        .withColumn(
            "cut",
            remove_passages(affected_text, word_hashes(affected_text), "repeated"),
        )
        .withColumns(
            {
                "removed": removed,
                "n_removed": F.aggregate(
                    removed, F.expr("0L"), lambda acc, span: acc + span.end - span.start
                ),
                "kept_text": F.coalesce("cut.kept_text", "text"),
            }
        )
    )
    return passthrough.restore(deduplicated, "removed", "n_removed", "kept_text")


def rolling_hashes(
    words: np.ndarray, window: int, base: int = _HASH_BASES["hash"]
) -> np.ndarray:
    """Compute each window's polynomial hash in `base`, modulo 2**64, from a single prefix sum."""
    if len(words) < window:
        return np.empty(0, np.int64)
    powers = np.full(len(words), base, np.uint64).cumprod()
    inverse_powers = np.full(len(words), pow(base, -1, 2**64), np.uint64).cumprod()
    prefix_sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words.view(np.uint64) * inverse_powers, out=prefix_sums[1:])
    return ((prefix_sums[window:] - prefix_sums[:-window]) * powers[window - 1 :]).view(
        np.int64
    )


def _find_repeated_windows(
    docs: DataFrame, window: int, hash_columns: Sequence[str]
) -> DataFrame:
    """Return the doc_id and hash of each window that also occurs in an earlier document."""
    schema = ", ".join(
        f"{name} bigint" for name in [*hash_columns, "contender", "settled"]
    )
    windows = (
        docs.filter("doc_id IS NOT NULL AND text IS NOT NULL")
        .select("doc_id", word_hashes(F.col("text")).alias("words"))
        .mapInArrow(
            partial(_hash_windows, window=window, hash_columns=hash_columns), schema
        )
    )
    # `settled` salts known duplicates with their doc_id, so frequent windows do not cause skew.
    first_doc_id = F.min("contender").over(Window.partitionBy(*hash_columns, "settled"))
    return (
        windows.withColumn("first", first_doc_id)
        .filter("settled IS NOT NULL OR contender > first")
        .selectExpr("coalesce(settled, contender) AS doc_id", "hash")
    )


def _hash_windows(
    batches: Iterator[pa.RecordBatch], window: int, hash_columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per document and distinct window hash.

    The doc_id goes in `contender` if it is the smallest one with that window in the current chunk.
    Otherwise the window is a known duplicate and the doc_id goes in `settled`.
    """
    for batch in batches:
        for chunk in slice_by_size(list_lengths(batch["words"]), _WORDS_PER_CHUNK):
            words, lengths = batch["words"][chunk].flatten(), list_lengths(
                batch["words"][chunk]
            )
            row_indices = np.repeat(np.arange(len(lengths)), lengths)
            end_row_indices = row_indices[window - 1 :]
            within_document = row_indices[: len(end_row_indices)] == end_row_indices
            hashes = {
                name: rolling_hashes(words.to_numpy(), window, _HASH_BASES[name])[
                    within_document
                ]
                for name in hash_columns
            }
            doc_ids = batch["doc_id"][chunk].to_numpy()[
                end_row_indices[within_document]
            ]
            is_distinct, is_first = _first_occurrence_masks(hashes["hash"], doc_ids)
            doc_ids = doc_ids[is_distinct]
            is_first = is_first[is_distinct]
            yield pa.record_batch(
                {name: values[is_distinct] for name, values in hashes.items()}
                | {
                    "contender": pa.array(doc_ids, mask=~is_first),
                    "settled": pa.array(doc_ids, mask=is_first),
                }
            )


def _first_occurrence_masks(
    hashes: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks selecting one entry per (hash, id) pair and one smallest-id entry per hash."""
    order = np.lexsort((doc_ids, hashes))
    pair_mask, hash_mask = np.ones((2, len(order)), bool)
    is_new_hash = np.diff(hashes[order]) != 0
    hash_mask[order[1:]] = is_new_hash
    pair_mask[order[1:]] = is_new_hash | (np.diff(doc_ids[order]) != 0)
    return pair_mask, hash_mask


def _remove_repeated_windows(
    text: pa.Scalar, words: pa.Scalar, repeated_hashes: pa.Scalar, window: int
) -> dict | None:
    hashes = rolling_hashes(words.values.to_numpy(), window)
    match_positions = np.flatnonzero(np.isin(hashes, repeated_hashes.values.to_numpy()))
    if not len(match_positions):
        return None
    has_gap_after = np.diff(match_positions) > window
    starts = match_positions[np.concatenate([[True], has_gap_after])].tolist()
    ends = (match_positions[np.concatenate([has_gap_after, [True]])] + window).tolist()
    word_texts = re.findall(
        rf"(?:\A{WHITESPACE_PATTERN}+)?{WORD_PATTERN}{WHITESPACE_PATTERN}*",
        text.as_py(),
    )
    kept_segments = [
        "".join(word_texts[start:stop])
        for start, stop in zip([0, *ends], [*starts, None])
    ]
    return {"removed": list(zip(starts, ends)), "kept_text": "".join(kept_segments)}
