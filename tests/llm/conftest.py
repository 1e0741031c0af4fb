"""Fixtures for the public BPE vocabulary and the tiktoken reference encoder."""

import pytest
import tiktoken

from tillstar.llm.vocabulary import SPLIT_PATTERN, Vocabulary, read_vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return read_vocabulary()


@pytest.fixture(scope="session")
def encoding(vocabulary) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "yardstick",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
