"""Test word hashing against regex tokenization."""

import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_TEXTS, prose, words_of
from tillstar.llm.hashed_words import hash_words

# Synthetic words that differ only in length, last byte or chunk order.
SIMILAR_WORDS = [
    " ".join(char * count for char in ("a", "\0") for count in range(1, 40)),
    "aaaaaaaabbbbbbbb bbbbbbbbaaaaaaaa aaaaaaaabbbbbbbc",
]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text("aab\0é😀  \t\n\v\f\r\x1c\x85", max_size=30), min_size=1, max_size=20
    )
)
@example(
    [*filter(None, EDGE_CASE_TEXTS), *SIMILAR_WORDS, "x" * 100_000, prose(1, 50_000)]
)
def test_word_hashes_are_deterministic_and_collision_free(texts):
    hashes = hash_words(pa.array(["left out", *texts])[1:]).to_pylist()
    pairs = {
        pair
        for text, text_hashes in zip(texts, hashes, strict=True)
        for pair in zip(words_of(text), text_hashes, strict=True)
    }
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )
    assert (
        hash_words(pa.array(texts[-1:], pa.large_string())).to_pylist() == hashes[-1:]
    )
