"""Corpus preprocessing pipeline: filter, deduplicate, redact, mix and tokenize raw documents.

Each stage takes a SparkSession, the previous stage's output and the data directory. Stage output is
checkpointed to Parquet, so losing an executor requires recomputing at most part of one stage.
Every stage except the last preserves its input columns, regardless of their names, and every stage
returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm import (
    byte_bpe,
    cli,
    corpus,
    mixing,
    queries,
    secret_scan,
    simhash_dedup,
)
from tillstar.llm.frames import checkpoint_with_shuffle_cleanup
from tillstar.llm.quality_classifier import drop_low_quality
from tillstar.llm.vocabulary import read_vocabulary


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on positive labels.

    Null text is scored as an empty string. If there are no positive examples, all rows are kept.
    """
    return drop_low_quality(
        docs,
        queries.train_quality_model_from_labels(
            docs, corpus.read_labels(spark, sf_dir)
        ),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster, by lowest ID. Null and empty texts form one cluster."""
    return simhash_dedup.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and update `n_chars`. Other rows are unchanged."""
    return secret_scan.redact_secrets(docs, length_column="n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights, dropping those with no words.

    Upsampled copies keep the original document ID.
    """
    return mixing.mix(docs, queries.SOURCE_WEIGHTS, max_repeats=queries.MAX_REPEATS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return doc_id, source, n_tokens, token_ids and a lossless round-trip flag for each row.

    Null or empty text produces no tokens.
    """
    encoded_df = byte_bpe.round_trip(docs, read_vocabulary())
    is_lossless = F.col("decoded") == corpus.text().cast("binary")
    return encoded_df.select(
        "doc_id", "source", "n_tokens", "token_ids", is_lossless.alias("lossless")
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in `sf_dir`."""
    docs = corpus.documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = checkpoint_with_shuffle_cleanup(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    cli.main(jobs=[run])
