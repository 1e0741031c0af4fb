"""Token counts per field or section, computed by tokenizing each full document once.

Tokenizing sections separately yields different tokens than a model sees, because tokens can span
section boundaries. Instead, each document is encoded once and every token is mapped to its
character span. Tokens and sections are both sorted by offset and processed in the same task, so
their interval join is a binary search and tokens are never shuffled.
"""

import operator
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.batches import (
    to_list_array,
    list_lengths,
    lengths_to_offsets,
    parent_indices_and_positions,
)
from tillstar.llm.expressions import let, prefix_scan
from tillstar.llm.frames import PassthroughColumns, with_columns_evaluated_once
from tillstar.llm.vocabulary import SPLIT_PATTERN, Vocabulary, WordSplitter

# How to attribute a token that overlaps multiple sections:
# - largest_overlap: to the section with most of its characters, with ties going to the first;
# - first, last: to the first or last overlapping section;
# - proportional: to each section, in proportion to the number of overlapping characters.
ATTRIBUTION_RULES = ("largest_overlap", "first", "last", "proportional")

_SECTIONS_SCHEMA = "array<struct<start: int, end: int, name: string>>"
_COUNTS_SCHEMA = (
    "n_tokens bigint, n_crossing bigint, n_outside bigint, by_section array<double>"
)

# tiktoken's pre-tokenizer overflows its stack on whitespace runs not much longer than this.
_LONG_WHITESPACE_PATTERN = r"(?<!\s)\s{100000}"
_LONG_WHITESPACE_LENGTH = 100_000


def attribute_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text: Column,
    sections: Column,
    rule: str = "largest_overlap",
) -> DataFrame:
    """Attribute each text's tokens to its sections, given as structs of start, end and name.

    Offsets are zero-based, end-exclusive code point positions. Adds `n_tokens`, `n_crossing`
    (tokens that overlap multiple sections), `n_outside` (tokens that overlap none) and `sections`,
    sorted by offset and each with its own `n_tokens`. The section counts and `n_outside` sum to
    the document total. A token containing only some bytes of a character covers that character.

    Null text is treated as empty, and long texts are not truncated. A null section array is
    treated as empty. A section that is empty or has a null bound gets no tokens, and characters
    in overlapping sections belong to the earlier one. Rows are processed independently, so ids
    may be null or duplicated. Other columns pass through unless their name collides with an
    output column.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"The rule must be one of {', '.join(ATTRIBUTION_RULES)}.")
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(vocabulary.ranks)

    @F.arrow_udf(_COUNTS_SCHEMA)
    def count_tokens(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        encoder = SpanEncoder(Vocabulary(broadcast_ranks.value))
        for texts, section_lists in batches:
            yield _count_batch(encoder, texts, section_lists, rule)

    section_structs = F.transform(
        sections, lambda s: F.struct(s["start"], s["end"], s["name"])
    )
    passthrough = PassthroughColumns(
        docs,
        text=F.coalesce(F.make_valid_utf8(text.cast("string")), F.lit("")),
        given=F.coalesce(section_structs.cast(_SECTIONS_SCHEMA), F.array()),
    )
    token_counts = (
        with_columns_evaluated_once(passthrough.rows, ordered=F.sort_array("given"))
        .withColumn("counts", count_tokens.asNondeterministic()("text", "ordered"))
        .select("*", "counts.*")
        .withColumn(
            "sections",
            F.zip_with(
                "ordered", "by_section", lambda s, n: s.withField("n_tokens", n)
            ),
        )
    )
    return passthrough.restore(
        token_counts, "n_tokens", "n_crossing", "n_outside", "sections"
    )


def concat_fields_with_sections(
    fields: Sequence[str], separator: str = "\n"
) -> tuple[Column, Column]:
    """Return the concatenated columns and one section per column, excluding the separators."""
    values = [F.coalesce(F.col(field).cast("string"), F.lit("")) for field in fields]
    sections, start = [], F.lit(0)
    for field, value in zip(fields, values):
        end = start + F.length(value)
        sections.append(
            F.struct(start.alias("start"), end.alias("end"), F.lit(field).alias("name"))
        )
        start = end + len(separator)
    return F.concat_ws(separator, *values), F.array(*sections)


def sentence_sections(text: Column) -> Column:
    """Split the full text into sections that end with a newline or the space after . ! or ?."""
    sentences = F.regexp_extract_all(
        text, F.lit(r"(?s).+?(?:(?<=\n)|(?<=[.!?] )|\z)"), 0
    )

    def build_section(ends: Column, end: Column, i: Column) -> Column:
        start = F.coalesce(F.get(ends, i - 1), F.lit(0))
        return F.struct(
            start.alias("start"), end.alias("end"), i.cast("string").alias("name")
        )

    end_offsets = prefix_scan(
        F.transform(sentences, lambda sentence: F.length(sentence)), operator.add
    )
    return let(
        end_offsets,
        lambda ends: F.transform(ends, lambda end, i: build_section(ends, end, i)),
    )


class SpanEncoder:
    """Tokenizer that maps each token to its character span."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        ranks = vocabulary.ranks
        self._encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._byte_lengths = np.zeros(max(ranks.values()) + 1, np.int32)
        self._byte_lengths[list(ranks.values())] = list(map(len, ranks))

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each token, in code points."""
        lengths = self._byte_lengths[self._ids(text)]
        ends = lengths.cumsum()
        if text.isascii():
            return ends - lengths, ends
        is_lead_byte = np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80
        cumulative_chars = is_lead_byte.cumsum(dtype=np.int32)
        return cumulative_chars[ends - lengths] - 1, cumulative_chars[ends - 1]

    def _ids(self, text: str) -> np.ndarray | list[int]:
        if len(text) >= _LONG_WHITESPACE_LENGTH and regex.search(
            _LONG_WHITESPACE_PATTERN, text
        ):
            (words,) = WordSplitter().split([text])
            return [
                token_id
                for word in words
                for token_id in self._vocabulary.encode_word(word.encode())
            ]
        return self._encoding.encode_to_numpy(text, disallowed_special=())


def _count_batch(
    encoder: SpanEncoder, texts: pa.Array, section_lists: pa.ListArray, rule: str
) -> pa.StructArray:
    start, end, _ = section_lists.flatten().flatten()
    has_bounds = np.asarray(start.is_valid()) & np.asarray(end.is_valid())
    starts, ends = (
        bound.fill_null(0).to_numpy() * has_bounds for bound in (start, end)
    )
    offsets = lengths_to_offsets(list_lengths(section_lists))
    totals = np.zeros((3, len(texts)), np.int64)
    by_section = np.zeros(offsets[-1])
    for row, text in enumerate(texts):
        row_slice = slice(offsets[row], offsets[row + 1])
        token_spans = encoder.spans(text.as_py())
        token_idx, section_idx, overlap = _interval_join(
            *token_spans, starts[row_slice], ends[row_slice]
        )
        match_counts = np.bincount(token_idx, minlength=len(token_spans[0]))
        totals[:, row] = (
            len(match_counts),
            np.count_nonzero(match_counts > 1),
            np.count_nonzero(match_counts == 0),
        )
        shares = np.ones(len(token_idx))
        is_crossing = match_counts[token_idx] > 1
        shares[is_crossing] = _allocate_token_shares(
            token_idx[is_crossing], overlap[is_crossing], rule
        )
        by_section[row_slice] = np.bincount(
            section_idx, shares, row_slice.stop - row_slice.start
        )
    fields = [*map(pa.array, totals), to_list_array(by_section, offsets)]
    return pa.StructArray.from_arrays(
        fields, ["n_tokens", "n_crossing", "n_outside", "by_section"]
    )


def _interval_join(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the token index, section index and length of each overlap, ordered by section."""
    starts = np.maximum(starts, np.maximum.accumulate(np.concatenate([[0], ends]))[:-1])
    first_token_idx = np.searchsorted(token_ends, starts, side="right")
    match_counts = np.where(
        starts < ends, np.searchsorted(token_starts, ends) - first_token_idx, 0
    )
    section_idx, positions = parent_indices_and_positions(match_counts)
    token_idx = first_token_idx[section_idx] + positions
    overlap_start = np.maximum(token_starts[token_idx], starts[section_idx])
    return (
        token_idx,
        section_idx,
        np.minimum(token_ends[token_idx], ends[section_idx]) - overlap_start,
    )


def _allocate_token_shares(
    token_idx: np.ndarray, overlap: np.ndarray, rule: str
) -> np.ndarray:
    """Return the fraction of the token attributed to each (token, section) pair."""
    if rule == "proportional":
        return overlap / np.bincount(token_idx, overlap)[token_idx]
    pair_idx = np.arange(len(token_idx))
    priority = {"largest_overlap": overlap, "first": -pair_idx, "last": pair_idx}[rule]
    order = np.lexsort((-priority, token_idx))
    shares = np.zeros(len(token_idx))
    shares[order[np.diff(token_idx[order], prepend=-1) != 0]] = 1
    return shares
