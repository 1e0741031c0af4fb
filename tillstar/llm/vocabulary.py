"""A byte-level BPE vocabulary, read from a rank file."""

import base64
import heapq
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken

from tillstar.llm.batches import to_list_array

# Pre-tokenization pattern that splits text into words before BPE merges are applied.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_LETTER_OR_DIGIT = r"[\p{L}\p{N}]"
_ASCII = bytes(range(128))

# The UTF-8 lead bytes of all whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"
_BYTES_PER_SCAN = 2**20

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# Limit the file size because the vocabulary is broadcast.
MAX_RANK_FILE_BYTES = 32 * 2**20


@dataclass(frozen=True)
class Vocabulary:
    """Mapping from each token to its merge rank, which is also its token id."""

    ranks: dict[bytes, int]

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for every single byte."
            )

    def encode_word(self, word: bytes) -> list[int]:
        """Encode a word by merging the leftmost lowest-ranked pair until no merges remain.

        Rescanning the word after each merge is quadratic, so candidate pairs are kept in a heap
        to handle the rare word that is thousands of bytes long.
        """
        if word in self.ranks:
            return [self.ranks[word]]
        stop_by_start = {start: start + 1 for start in range(len(word))}
        start_by_stop = {stop: start for start, stop in stop_by_start.items()}
        merge_heap = []

        def push_merge_candidate(boundary: int) -> None:
            if boundary in start_by_stop and boundary in stop_by_start:
                start = start_by_stop[boundary]
                stop = stop_by_start[boundary]
                if (rank := self.ranks.get(word[start:stop])) is not None:
                    heapq.heappush(merge_heap, (rank, start, boundary, stop))

        for boundary in range(1, len(word)):
            push_merge_candidate(boundary)
        while merge_heap:
            _, start, boundary, stop = heapq.heappop(merge_heap)
            if (
                stop_by_start.get(start) == boundary
                and stop_by_start.get(boundary) == stop
            ):
                del stop_by_start[boundary], start_by_stop[boundary]
                stop_by_start[start], start_by_stop[stop] = stop, start
                push_merge_candidate(start)
                push_merge_candidate(stop)
        return [self.ranks[word[start:stop]] for start, stop in stop_by_start.items()]


def read_vocabulary(rank_file: str | Path | None = None) -> Vocabulary:
    """Read a file with one base64 token and its rank per line, by default from TOKENIZER_DIR.

    The file only needs to exist on the driver.
    """
    path = Path(rank_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE))
    if path.stat().st_size > MAX_RANK_FILE_BYTES:
        raise ValueError(f"{path} is too large to be sent to every executor.")
    lines = filter(None, map(bytes.split, path.read_bytes().splitlines()))
    return Vocabulary({base64.b64decode(token): int(rank) for token, rank in lines})


class WordSplitter:
    """Pre-tokenizer that matches SPLIT_PATTERN the same way tiktoken does.

    The `regex` module may support a newer Unicode version. tiktoken treats the letters and digits
    added since its own version as symbols, so they are replaced with a placeholder symbol during
    splitting.
    """

    def __init__(self):
        self._pattern = regex.compile(SPLIT_PATTERN)
        single_byte_ranks = {bytes([byte]): byte for byte in range(256)}
        self._letters_only = tiktoken.Encoding(
            "letters",
            pat_str=_LETTER_OR_DIGIT,
            mergeable_ranks=single_byte_ranks,
            special_tokens={},
        )

    def split(self, texts: Sequence[str]) -> Iterator[list[str]]:
        """Split each text into words."""
        placeholders = dict.fromkeys(map(ord, self._too_new("".join(texts))), "#")
        if not placeholders:
            return map(self._pattern.findall, texts)
        matches_per_text = (
            self._pattern.finditer(text.translate(placeholders)) for text in texts
        )
        return (
            [text[slice(*match.span())] for match in matches]
            for text, matches in zip(texts, matches_per_text)
        )

    def _too_new(self, text: str) -> set[str]:
        non_ascii_chars = "".join(set(text.encode().translate(None, _ASCII).decode()))
        recognized_chars = bytes(
            self._letters_only.encode_ordinary(non_ascii_chars)
        ).decode()
        return set(regex.findall(_LETTER_OR_DIGIT, non_ascii_chars)) - set(
            recognized_chars
        )


def split_at_word_boundaries(texts: pa.StringArray) -> pa.ListArray:
    """Split each non-null text into chunks, breaking before spaces not followed by whitespace.

    SPLIT_PATTERN starts a match at each such space, so a chunk is pre-tokenized the same way in
    isolation as in its full text. Repeated chunks therefore only need to be pre-tokenized once.
    The chunks are zero-copy views of the input.
    """
    _, offsets_buffer, data_buffer = texts.buffers()
    text_offsets = np.frombuffer(offsets_buffer, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer, np.uint8)[: text_offsets[-1]]
    starts_word = ~np.isin(np.arange(256), list(_WHITESPACE_LEAD_BYTES))
    boundaries = [np.unique(text_offsets)]
    for start in range(text_offsets[0], text_offsets[-1], _BYTES_PER_SCAN):
        block = data[start : start + _BYTES_PER_SCAN + 1]
        space_positions = np.flatnonzero(block[:-1] == ord(" ")).astype(np.int32)
        boundaries.append(
            start + space_positions[starts_word[block[space_positions + 1]]]
        )
    chunk_offsets = np.sort(np.concatenate(boundaries), kind="stable")
    chunks = pa.StringArray.from_buffers(
        len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), data_buffer
    )
    return to_list_array(chunks, np.searchsorted(chunk_offsets, text_offsets))
