"""Predefined corpus jobs. Each applies one operator to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm import (
    byte_bpe,
    corpus,
    embedding_dedup,
    language_model,
    mixing,
    quality_classifier,
    quality_rules,
    secret_scan,
    simhash_dedup,
    substring_dedup,
    token_counts,
)
from tillstar.llm.expressions import extract_words
from tillstar.llm.frames import (
    checkpoint_with_shuffle_cleanup,
    with_columns_evaluated_once,
)
from tillstar.llm.vocabulary import read_vocabulary

PASSAGE_WORDS = 13
COSINE_THRESHOLD = 0.93
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
SOURCE_WEIGHTS, MAX_REPEATS = (1, 2, 3), 3
CLASSIFIER_FOLDS, LANGUAGE_MODEL_FOLDS = 3, 5

# DuckDB equivalent of `repeated_passages`, comparing words instead of hashes.
REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, if(count(*) OVER ahead = 13, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM numbered
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeated
    FROM windows
), covered AS (
    SELECT *, bool_or(repeated) OVER behind AS removed
    FROM judged
    WINDOW behind AS (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING)
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents; return word counts and a hash of what remains."""
    docs = corpus.documents(spark, data_dir).select("doc_id", "text")
    deduplicated = substring_dedup.remove_repeated_passages(docs, PASSAGE_WORDS)
    remaining_words = extract_words(F.coalesce("kept_text", F.lit("")))
    return with_columns_evaluated_once(deduplicated, kept=remaining_words).selectExpr(
        "doc_id",
        "size(kept) + n_removed AS n_words",
        "n_removed",
        "sha2(concat_ws(' ', kept), 256) AS kept_sha256",
    )


def tokens_by_sentence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count with a per-sentence breakdown."""
    docs = corpus.documents(spark, data_dir)
    text = corpus.text()
    sections = token_counts.sentence_sections(text)
    counts_df = token_counts.attribute_tokens(docs, read_vocabulary(), text, sections)
    return counts_df.select("doc_id", "n_tokens", "n_crossing", "n_outside", "sections")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the corpus for evaluation."""
    docs = corpus.documents(spark, data_dir)
    model = train_quality_model_from_labels(docs, corpus.read_labels(spark, data_dir))
    scored = quality_classifier.with_quality(docs, model)
    held_out = corpus.held_out(CLASSIFIER_FOLDS).alias("held_out")
    return scored.select("doc_id", held_out, "score", "predicted")


def train_quality_model_from_labels(
    docs: DataFrame, labels: DataFrame
) -> quality_classifier.QualityModel:
    """Train a model with documents labelled good as positives, excluding the held-out set."""
    train_docs = docs.filter(~corpus.held_out(CLASSIFIER_FOLDS))
    trusted_ids = corpus.resolve_quality_labels(labels).filter("good")
    return quality_classifier.train_quality_model(train_docs, trusted_ids)


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicates within its label, its group and whether it is kept."""
    vectors = corpus.embeddings(spark, data_dir)
    return embedding_dedup.find_near_duplicate_vectors(vectors, COSINE_THRESHOLD)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base checks and learned rules."""
    docs_with_stats = quality_rules.with_statistics(corpus.documents(spark, data_dir))
    statistics = checkpoint_with_shuffle_cleanup(
        docs_with_stats.select("doc_id", *quality_rules.STATISTIC_COLUMNS)
    )
    rules = quality_rules.learn_quality_rules(
        statistics, corpus.read_labels(spark, data_dir)
    )
    return quality_rules.apply_quality_rules(statistics, rules).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rejected_by",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    docs = corpus.documents(spark, data_dir)
    groups = simhash_dedup.find_near_duplicate_groups(
        docs, SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix with source weights cycling 1, 2, 3."""
    doc_sizes = mixing.measure(corpus.documents(spark, data_dir))
    plan = mixing.plan_mix(doc_sizes, SOURCE_WEIGHTS, max_repeats=MAX_REPEATS)
    return mixing.allocate_copies(doc_sizes, plan).selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hashes of each document's token ids and of the bytes they decode to."""
    return byte_bpe.round_trip(
        corpus.documents(spark, data_dir), read_vocabulary()
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a bigram model fit on 80% of the corpus."""
    docs = corpus.documents(spark, data_dir)
    held_out = corpus.held_out(LANGUAGE_MODEL_FOLDS)
    model = language_model.train_language_model(docs.filter(~held_out))
    return language_model.score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the secrets found in each document.

    Returns counts by kind and a hash of the strong findings, plus all spans, including weak ones.
    """
    findings = secret_scan.find_secrets(corpus.documents(spark, data_dir))
    strong_kinds = [detector.name for detector in secret_scan.STRONG_DETECTORS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(span_strings, ",")

    return findings.select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in strong_kinds
        ],
        F.sha2(format_spans(filter_spans(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


JOBS = (
    repeated_passages,
    tokens_by_sentence,
    quality_scores,
    similar_embeddings,
    rule_verdicts,
    simhash_groups,
    source_mix,
    bpe_round_trip,
    language_model_scores,
    secret_findings,
)
