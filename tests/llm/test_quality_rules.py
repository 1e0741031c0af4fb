"""Test text statistics against a Python reference, and learned rules on held-out documents."""

from collections import Counter

import numpy as np
import pyarrow as pa

from tests.llm.support import (
    assert_extra_columns_preserved,
    create_documents_df,
    junk,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    words_of,
)
from tillstar.llm.decision_lists import Condition, Rule, learn_rules
from tillstar.llm.quality_rules import (
    apply_quality_rules,
    learn_quality_rules,
    with_statistics,
)


def reference_statistics(text: str) -> dict:
    words = words_of(text)
    lines = list(filter(words_of, text.split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }


def test_statistics_match_brute_force(spark):
    half_repeated = " ".join(map(str, [*range(15), *range(15), *range(100, 130)]))
    texts = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "x\n\n \nx\nx \n \nx",
        "ab c d a bc d",
        half_repeated,
    ]
    rows = [
        *enumerate([*texts, junk(0, 80), junk(2, 80), "z " * 200_000]),
        *make_edge_case_rows(),
    ]
    result = with_statistics(create_documents_df(spark, rows)).collect()
    assert len(result) == len(rows)
    for row in result:
        expected = reference_statistics(row.text or "")
        assert {name: row[name] for name in expected} == expected


def test_rules_generalize_and_use_no_python_udfs(spark):
    rows = [
        (n, junk(n, 70 + n) if n % 4 == 0 else prose(n, 70 + n)) for n in range(400)
    ]
    label_rows = [(n, int(n % 4 > 0)) for n in range(200)] + [
        (1, 1),
        (3, None),
        (None, 0),
        (9999, 0),
    ]
    labels_df = spark.createDataFrame(
        pa.table(list(zip(*label_rows)), ["doc_id", "quality"])
    )
    stats_df = with_statistics(create_documents_df(spark, rows))
    result_df = apply_quality_rules(stats_df, learn_quality_rules(stats_df, labels_df))
    held_out_df = result_df.filter("doc_id >= 200")
    assert (
        np.mean([row.kept == (row.doc_id % 4 > 0) for row in held_out_df.collect()])
        >= 0.98
    )
    assert "Python" not in held_out_df._jdf.queryExecution().executedPlan().toString()


def test_sequential_covering_recovers_rules_despite_label_noise():
    rng = np.random.default_rng(0)
    examples = {name: rng.random(6000) for name in "abcd"}
    true_labels = (examples["a"] > 0.6) & (examples["b"] <= 0.4) | (
        examples["c"] > 0.95
    )
    rules = learn_rules(examples, true_labels ^ (rng.random(6000) < 0.03), min_cover=20)
    assert sorted(sorted(c.statistic for c in rule.conditions) for rule in rules) == [
        ["a", "b"],
        ["c"],
    ]
    assert (
        np.mean((rules[0].holds(examples) | rules[1].holds(examples)) == true_labels)
        > 0.99
    )


def test_first_matching_rule_sets_rejection_reason(spark):
    rules = [
        Rule((Condition("symbols_per_word", True, threshold),))
        for threshold in (2, 0.1)
    ]
    docs = create_documents_df(
        spark, [(1, junk(0, 90)), (2, junk(2, 90)), (3, prose(0, 90)), (4, "#")]
    )
    result_df = apply_quality_rules(with_statistics(docs), rules).select(
        "doc_id", "rejected_by"
    )
    assert dict(result_df.collect()) == {
        1: "symbols_per_word > 2",
        2: "symbols_per_word > 0.1",
        3: None,
        4: "base",
    }


def test_handles_empty_input_and_conflicting_columns(spark):
    labels_df = spark.sql("SELECT 1L AS doc_id, 1 AS quality")
    assert (
        learn_quality_rules(with_statistics(create_documents_df(spark, [])), labels_df)
        == []
    )
    stats_df = with_statistics(
        with_conflicting_columns(create_documents_df(spark, [(1, prose(1, 60))]))
    )
    assert learn_quality_rules(stats_df, with_conflicting_columns(labels_df)) == []
    assert_extra_columns_preserved(apply_quality_rules(stats_df, []), "n_words", "kept")
