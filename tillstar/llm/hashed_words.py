"""Vectorized 64-bit word hashing for text batches, without creating a Python object per word."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstar.llm.batches import (
    to_list_array,
    list_lengths,
    lengths_to_offsets,
    parent_indices_and_positions,
)

# SplitMix64 constants.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_SHIFTS_AND_FACTORS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))

_CHUNK_BYTES = 8
_LOW_BYTE_MASKS = np.array(
    [256**count - 1 for count in range(_CHUNK_BYTES + 1)], np.uint64
)


def hash_words(texts: pa.Array) -> pa.ListArray:
    """Split each non-null text on ASCII whitespace and hash each word."""
    split_texts = pc.ascii_split_whitespace(texts.cast(pa.string()))
    strings = split_texts.flatten()
    lengths = pc.binary_length(strings).to_numpy()
    # Leading or trailing whitespace produces an empty string.
    is_word = lengths > 0
    hashes = _hash_packed_words(_get_string_bytes(strings), lengths[is_word])
    return to_list_array(
        hashes,
        lengths_to_offsets(is_word)[lengths_to_offsets(list_lengths(split_texts))],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix uint64 values bijectively so that each high output bit depends on all input bits."""
    for shift, factor in _SHIFTS_AND_FACTORS:
        values = (values ^ values >> shift) * np.uint64(factor)
    return values


def _get_string_bytes(strings: pa.StringArray) -> bytes:
    _, offsets, data = strings.buffers()
    start, stop = np.frombuffer(offsets, np.int32)[
        [strings.offset, strings.offset + len(strings)]
    ]
    return data[start:stop].to_pybytes()


def _hash_packed_words(data: bytes, lengths: np.ndarray) -> np.ndarray:
    """Hash each word in a buffer of concatenated words.

    The hash is the sum of a word's 8-byte chunks, each mixed with its offset from the word's end.
    """
    sliding_windows = np.ndarray(
        len(data), "<u8", data + bytes(_CHUNK_BYTES), strides=(1,)
    )
    chunk_counts = -(-lengths // _CHUNK_BYTES)
    word_indices, chunk_indices = parent_indices_and_positions(chunk_counts)
    remaining_bytes = lengths[word_indices] - _CHUNK_BYTES * chunk_indices
    chunks = sliding_windows[np.cumsum(lengths)[word_indices] - remaining_bytes]
    chunks &= _LOW_BYTE_MASKS.take(remaining_bytes, mode="clip")
    mixed = mix64(chunks + remaining_bytes.astype(np.uint64) * np.uint64(GOLDEN_GAMMA))
    prefix_sums = lengths_to_offsets((mixed ^ mixed >> 31).view(np.int64))
    return np.diff(prefix_sums[lengths_to_offsets(chunk_counts)])
