"""Corpus table readers and the column expressions shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: doc_id, text, lang, source and n_chars."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read doc_id and the 0/1 quality and toxic labels. Not every document is labelled."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: vec_id, embedding and label."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def doc_id() -> Column:
    """Return the document id cast to bigint."""
    return F.col("doc_id").cast("bigint")


def nullable_text() -> Column:
    """Return the document text with invalid UTF-8 bytes replaced by U+FFFD."""
    return F.make_valid_utf8(F.col("text").cast("string"))


def text() -> Column:
    """Return `nullable_text` with null replaced by an empty string."""
    return F.coalesce(nullable_text(), F.lit(""))


def document_key() -> Column:
    """Build a non-null join key that distinguishes different texts with the same id."""
    # Match the type of persisted keys. An implicit cast in a join would add a shuffle.
    return F.struct(doc_id(), F.xxhash64(text())).cast(
        "struct<doc_id: bigint, text_hash: bigint>"
    )


def held_out(num_folds: int) -> Column:
    """Check whether a document hashes to the holdout fold; false if its id is null."""
    return (F.crc32(doc_id().cast("string")) % num_folds).eqNullSafe(1)


def resolve_quality_labels(labels_df: DataFrame) -> DataFrame:
    """Aggregate quality labels to one `good` flag per doc_id. Conflicts resolve to false."""
    non_null_df = labels_df.filter("doc_id IS NOT NULL AND quality IS NOT NULL")
    is_good = F.bool_and(F.col("quality").cast("int") == 1)
    return non_null_df.groupBy(doc_id().alias("doc_id")).agg(is_good.alias("good"))
