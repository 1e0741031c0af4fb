"""Filter documents with interpretable rules learned from labelled text statistics.

Statistics and rules are row-level Spark expressions, so applying them needs no shuffle and no
Python worker. Only rule learning runs on the driver, on a bounded sample.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm import corpus
from tillstar.llm.decision_lists import Rule, first_matching_rule, learn_rules
from tillstar.llm.expressions import WORD_PATTERN, extract_words
from tillstar.llm.frames import (
    PassthroughColumns,
    checkpoint_with_shuffle_cleanup,
    with_columns_evaluated_once,
)
from tillstar.operators.joins import lookup_join
from tillstar.operators.sampling import sample_exactly

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_EXAMPLES = 50_000

# Minimum coverage per rule, as a fraction of the examples. This also bounds the number of rules.
_MIN_COVER_SHARE = 0.001

# Regex for each character count column.
_CHARACTER_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"[0-9]",
    "n_sentence_marks": r"[.!?]",
}
STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    *_CHARACTER_PATTERNS,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the STATISTIC_COLUMNS, computed over each document's full text.

    `n_lines` counts lines containing a word, and `n_dup_lines` those that duplicate an earlier
    line. `n_repeat_words` counts words covered by a repeated trigram. `base_failed` flags texts
    that are too short or too repetitive, regardless of the learned rules. Null and empty texts
    have zero counts and therefore fail.

    Rows are processed independently, so ids may be null or duplicated. Other columns are preserved
    unless their names collide with an output column.
    """
    passthrough = PassthroughColumns(docs, text=corpus.text())
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    tokenized = with_columns_evaluated_once(
        passthrough.rows, words=extract_words(text), lines=lines
    )
    count_exprs = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        **{
            name: F.regexp_count(text, F.lit(pattern))
            for name, pattern in _CHARACTER_PATTERNS.items()
        },
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_words_in_repeated_trigrams(F.col("triples")),
    }
    counts_df = with_columns_evaluated_once(
        with_columns_evaluated_once(
            tokenized, triples=_sorted_trigrams(F.col("words"))
        ),
        **{name: expr.cast("bigint") for name, expr in count_exprs.items()},
    )
    base_failed_sql = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return passthrough.restore(
        counts_df.withColumn("base_failed", F.expr(base_failed_sql)), *STATISTIC_COLUMNS
    )


def learn_quality_rules(
    statistics: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> list[Rule]:
    """Learn rules that reject documents which pass the base checks but have a `quality` label of 0.

    Uses at most `max_examples` labelled documents, sampled and ordered by hash. Returns no rules
    unless the sample contains both good and bad examples.
    """
    ratios = _ratio_features()
    features_df = statistics.filter("NOT base_failed").select(
        corpus.doc_id().alias("doc_id"),
        *[ratio.alias(name) for name, ratio in ratios.items()],
    )
    labelled = checkpoint_with_shuffle_cleanup(
        lookup_join(features_df, corpus.resolve_quality_labels(labels), "doc_id")
    )
    sample = (
        sample_exactly(labelled, max_examples, seed=0).select("good", *ratios).collect()
    )
    is_good, *feature_values = np.array(sample, float).reshape(-1, len(ratios) + 1).T
    min_coverage = max(2, round(_MIN_COVER_SHARE * len(sample)))
    return learn_rules(dict(zip(ratios, feature_values)), is_good == 0, min_coverage)


def apply_quality_rules(statistics: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add a `kept` flag and a `rejected_by` reason: "base", the first matching rule, or null."""
    reason = F.when(F.col("base_failed"), "base").otherwise(
        first_matching_rule(rules, _ratio_features())
    )
    return statistics.withColumns({"kept": reason.isNull(), "rejected_by": reason})


def _ratio_features() -> dict[str, Column]:
    """Return the length-normalized features that rules can test."""
    ratio_columns = {
        "symbols_per_word": ("n_symbols", "n_words"),
        "capital_share": ("n_capitals", "word_chars"),
        "dup_line_share": ("n_dup_lines", "n_lines"),
        "repeat_word_share": ("n_repeat_words", "n_words"),
        "digit_share": ("n_digits", "word_chars"),
        "sentence_marks_per_word": ("n_sentence_marks", "n_words"),
        "mean_word_length": ("word_chars", "n_words"),
        "words_per_line": ("n_words", "n_lines"),
    }
    return {
        name: F.col(numerator) / F.greatest(denominator, F.lit(1))
        for name, (numerator, denominator) in ratio_columns.items()
    }


def _sorted_trigrams(words: Column) -> Column:
    """Return word trigrams with their positions, sorted so that duplicates are adjacent."""
    num_trigrams = F.size(words) - 2
    shifted_words = [
        F.slice(words, offset + 1, num_trigrams).alias(f"word_{offset}")
        for offset in range(3)
    ]
    trigrams = F.arrays_zip(
        *shifted_words, F.sequence(F.lit(0), num_trigrams - 1).alias("at")
    )
    return F.when(num_trigrams > 0, F.sort_array(trigrams))


def _count_words_in_repeated_trigrams(trigrams: Column) -> Column:
    def get_duplicate_positions(trigram: Column, index: Column) -> Column:
        next_trigram = F.get(trigrams, index + 1)
        last_equal, middle_equal, first_equal = (
            trigram[f"word_{n}"] == next_trigram[f"word_{n}"] for n in (2, 1, 0)
        )
        return F.when(
            last_equal & middle_equal & first_equal,
            F.array(trigram["at"], next_trigram["at"]),
        )

    starts = F.flatten(F.array_compact(F.transform(trigrams, get_duplicate_positions)))
    word_positions = F.flatten(
        F.transform(starts, lambda start: F.array(start, start + 1, start + 2))
    )
    return F.coalesce(F.array_size(F.array_distinct(word_positions)), F.lit(0))
