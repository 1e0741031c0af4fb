"""Test token attribution against a brute-force count over all token-section pairs."""

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tillstar.llm import corpus
from tillstar.llm.token_counts import (
    ATTRIBUTION_RULES,
    attribute_tokens,
    concat_fields_with_sections,
    sentence_sections,
)


def sections(*bounds: tuple):
    structs = [
        F.struct(
            F.lit(start).alias("start"),
            F.lit(end).alias("end"),
            F.lit("").alias("name"),
        )
        for start, end in bounds
    ]
    return F.array(*structs)


def reference_token_counts(
    encoding, text: str, bounds: list[tuple], rule: str
) -> tuple:
    byte_to_char = [i for i, char in enumerate(text) for _ in char.encode()]
    counts = [0.0] * len(bounds)
    n_crossing = 0
    n_outside = 0
    offset = 0
    for token in encoding.decode_tokens_bytes(encoding.encode_ordinary(text)):
        char_indices, offset = set(
            byte_to_char[offset : offset + len(token)]
        ), offset + len(token)
        overlaps = {
            i: len(char_indices & set(range(*bound))) for i, bound in enumerate(bounds)
        }
        matched_sections = [i for i in overlaps if overlaps[i]]
        n_crossing = n_crossing + (len(matched_sections) > 1)
        n_outside = n_outside + (not matched_sections)
        if matched_sections and rule == "proportional":
            for i in matched_sections:
                counts[i] += overlaps[i] / sum(overlaps.values())
        elif matched_sections:
            section_by_rule = {
                "first": matched_sections[0],
                "last": matched_sections[-1],
            }
            counts[
                section_by_rule.get(rule, max(matched_sections, key=overlaps.get))
            ] += 1
    return pytest.approx(counts), n_crossing, n_outside


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_attribution_rule_matches_brute_force(spark, vocabulary, encoding, rule):
    bounds = [(0, 1), (1, 2), (2, 7), (9, 10), (10, 10), (10, 18), (30, 33), (33, 400)]
    docs = create_documents_df(
        spark,
        list(enumerate([*EDGE_CASE_TEXTS, prose(1, 90), "international cooperation"])),
    )
    for row in attribute_tokens(
        docs, vocabulary, F.col("text"), sections(*bounds[::-1]), rule
    ).collect():
        actual = (
            [section.n_tokens for section in row.sections],
            row.n_crossing,
            row.n_outside,
        )
        assert actual == reference_token_counts(encoding, row.text or "", bounds, rule)


def test_sentence_sections_cover_all_text_and_tokens(spark, vocabulary, encoding):
    docs = create_documents_df(
        spark, [*make_edge_case_rows(), (1, "One. Two!\nThree? ")]
    )
    for row in attribute_tokens(
        docs, vocabulary, F.col("text"), sentence_sections(corpus.text())
    ).collect():
        sentences = [row.text[section.start : section.end] for section in row.sections]
        assert "".join(sentences) == (row.text or "")
        assert row.doc_id != 1 or sentences == ["One. ", "Two!\n", "Three? "]
        assert row.n_tokens == len(encoding.encode_ordinary(row.text or ""))
        assert row.n_tokens == sum(section.n_tokens for section in row.sections)


def test_fields_are_concatenated_before_tokenization(spark, vocabulary):
    docs = spark.sql(
        "SELECT 'inter' AS title, 'national news' AS body, string(NULL) AS note"
    )
    row = attribute_tokens(
        docs, vocabulary, *concat_fields_with_sections(["title", "body", "note"], "")
    ).first()
    assert {section.name: section.n_tokens for section in row.sections} == {
        "title": 0,
        "body": 2,
        "note": 0,
    }
    assert (row.n_tokens, row.n_crossing) == (2, 1)


def test_null_and_overlapping_sections(spark, vocabulary):
    docs = create_documents_df(spark, [(1, "one two three")])
    edge_case_sections = F.array_append(
        sections((None, 5), (0, 7), (3, 99), (9, 2)), F.lit(None)
    )
    row = attribute_tokens(docs, vocabulary, F.col("text"), edge_case_sections).first()
    assert [section.n_tokens for section in row.sections] == [0, 0, 2, 1, 0]
    row = attribute_tokens(
        docs, vocabulary, F.col("text"), F.when(F.lit(False), edge_case_sections)
    ).first()
    assert (row.sections, row.n_outside) == ([], 3)


def test_very_long_single_character_runs(spark, vocabulary):
    docs = create_documents_df(
        spark, [(1, " " * 1_100_000 + "x"), (2, "a" * 1_100_000)]
    )
    result = attribute_tokens(
        docs, vocabulary, F.col("text"), sentence_sections(F.col("text"))
    )
    assert dict(result.select("doc_id", "n_tokens").collect()) == {
        1: 1_100_000,
        2: 275_000,
    }


def test_empty_input_and_conflicting_columns(spark, vocabulary):
    args = vocabulary, F.col("text"), sections((0, 1))
    assert attribute_tokens(create_documents_df(spark, []), *args).collect() == []
    result = attribute_tokens(
        with_conflicting_columns(create_documents_df(spark, [(1, "a")])), *args
    )
    assert_extra_columns_preserved(result, "n_tokens", "sections")
