"""Test substring deduplication against a reference that compares words instead of hashes."""

import numpy as np
import pytest

from tests.llm.support import (
    assert_extra_columns_preserved,
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    words_of,
)
from tillstar.llm.substring_dedup import remove_repeated_passages, rolling_hashes


def reference_substring_dedup(rows: list[tuple], window: int) -> list[tuple]:
    def get_windows(text):
        words = words_of(text)
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    first_doc_ids, results = {}, []
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for passage in get_windows(text):
            first_doc_ids.setdefault(passage, doc_id)
    for doc_id, text in rows:
        removed_positions = {
            start + offset
            for start, passage in enumerate(get_windows(text))
            if doc_id is not None and first_doc_ids[passage] < doc_id
            for offset in range(window)
        }
        kept_words = [
            word for i, word in enumerate(words_of(text)) if i not in removed_positions
        ]
        results.append((doc_id, len(removed_positions), kept_words))
    return results


@pytest.mark.parametrize("window, wide_hashes", [(13, False), (3, True), (1, False)])
def test_dedup_matches_brute_force(spark, window, wide_hashes):
    passage = prose(1, 60)
    rows = [
        (i, f"{prose(100 + i, i)} {passage} {prose(200 + i, 20)}") for i in range(30)
    ]
    rows += [
        (40, passage),
        (41, passage.upper()),
        (None, passage),
        (42, "a " * 500),
        (43, "a " * 14),
    ]
    rows += make_edge_case_rows() + [(2000, prose(-1, 70_000))]
    result = remove_repeated_passages(
        create_documents_df(spark, rows), window, wide_hashes
    ).collect()
    actual = [(row.doc_id, row.n_removed, words_of(row.kept_text)) for row in result]
    assert sort_rows(actual) == sort_rows(reference_substring_dedup(rows, window))


def test_merges_windows_into_maximal_intervals_and_preserves_whitespace(spark):
    rows = [
        (1, "a b c d"),
        (2, "x y z"),
        (3, " top\na b c d x y z\tmid\n\nb c d end"),
        (4, "p q r p q r"),
    ]
    result = {
        row.doc_id: row
        for row in remove_repeated_passages(
            create_documents_df(spark, rows), 3
        ).collect()
    }
    assert list(map(tuple, result[3].removed)) == [(1, 8), (9, 12)]
    assert result[3].kept_text == " top\nmid\n\nend"
    assert (result[4].removed, result[4].kept_text) == ([], "p q r p q r")


def test_rolling_hash_matches_polynomial_hash_of_each_window():
    word_hashes = np.random.default_rng(0).integers(-(2**63), 2**63, 20)
    expected = [
        sum(int(w) * 7 ** (3 - i) for i, w in enumerate(word_hashes[n : n + 4]))
        for n in range(17)
    ]
    assert rolling_hashes(word_hashes, 4, 7).view(np.uint64).tolist() == [
        h % 2**64 for h in expected
    ]


def test_empty_input_and_conflicting_columns(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []
    result = remove_repeated_passages(
        with_conflicting_columns(create_documents_df(spark, [(1, None)]))
    )
    assert_extra_columns_preserved(result, "removed")
    assert result.first().kept_text is None
