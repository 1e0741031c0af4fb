"""Test the built-in corpus jobs on the sample datasets."""

import hashlib
import struct
import zlib

import duckdb
import numpy as np
import pytest

from tests.llm.support import (
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tillstar.llm import cli, corpus, queries

EXPECTED_SCHEMAS = {
    queries.repeated_passages: """doc_id bigint, n_words bigint, n_removed bigint,
        kept_sha256 string""",
    queries.tokens_by_sentence: """doc_id bigint, n_tokens bigint, n_crossing bigint,
        n_outside bigint""",
    queries.quality_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.similar_embeddings: "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    queries.rule_verdicts: """doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint,
        n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean""",
    queries.simhash_groups: "doc_id bigint, fingerprint string, component_id bigint",
    queries.source_mix: """doc_id bigint, size bigint, source_size bigint, target double,
        taken bigint""",
    queries.bpe_round_trip: """doc_id bigint, n_tokens bigint, ids_sha256 string,
        decoded_sha256 string""",
    queries.language_model_scores: """doc_id bigint, held_out boolean, n_tokens bigint,
        n_known bigint, train_tokens bigint, base_score double, score double""",
    queries.secret_findings: """doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint,
        base_sha256 string, spans string""",
}


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


@pytest.fixture(scope="module")
def odd_corpus(spark, small_dir, tmp_path_factory) -> str:
    """Write the sample corpus with edge-case documents, adding conflicting columns to every table."""
    data_dir = tmp_path_factory.mktemp("odd_corpus")
    tables = {
        "documents": corpus.documents(spark, small_dir).union(
            create_documents_df(spark, make_edge_case_rows())
        ),
        "labels": corpus.read_labels(spark, small_dir),
        "embeddings": corpus.embeddings(spark, small_dir),
    }
    for name, df in tables.items():
        with_conflicting_columns(df).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("job", queries.JOBS, ids=lambda job: job.__name__)
def test_job_returns_expected_schema_and_one_row_per_input(spark, odd_corpus, job):
    expected_dtypes = [
        tuple(column.split()) for column in EXPECTED_SCHEMAS[job].split(",")
    ]
    result_df = job(spark, odd_corpus)
    read_input = (
        corpus.embeddings if job is queries.similar_embeddings else corpus.documents
    )
    rows = [row[: len(expected_dtypes)] for row in result_df.collect()]
    input_ids_df = read_input(spark, odd_corpus).select(result_df.columns[0])
    assert result_df.dtypes[: len(expected_dtypes)] == expected_dtypes
    assert sort_rows(row[:1] for row in rows) == sort_rows(input_ids_df)
    assert not any(None in row for row in rows if row[0] is not None)


def test_repeated_passages_cli_matches_reference_sql(spark, small_dir, tmp_path):
    conn = duckdb.connect()
    conn.execute(f"CREATE VIEW documents AS FROM '{small_dir}/documents.parquet'")
    expected = conn.execute(queries.REPEATED_PASSAGES_SQL).fetchall()
    cli.main(["repeated_passages", small_dir, str(tmp_path / "result")])
    assert sort_rows(spark.read.parquet(str(tmp_path / "result"))) == sort_rows(
        expected
    )


def test_quality_predictions_match_held_out_labels(spark, samples):
    data_dir = str(samples / "sf0.01")
    rows = (
        queries.quality_scores(spark, data_dir)
        .join(corpus.read_labels(spark, data_dir), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    r.predicted == quality
                    for r in rows
                    if r.held_out and r.quality == quality
                ]
            )
            >= 0.9
        )


def test_held_out_labels_do_not_leak_into_training(spark, small_dir):
    docs = corpus.documents(spark, small_dir)
    labels_df = corpus.read_labels(spark, small_dir)
    train_labels_df = labels_df.filter(~corpus.held_out(queries.CLASSIFIER_FOLDS))
    assert np.array_equal(
        *[
            queries.train_quality_model_from_labels(docs, df).weights
            for df in (labels_df, train_labels_df)
        ]
    )


def test_digests_of_token_ids_and_secret_findings(spark, tmp_path):
    # This token is a fake test credential.
    text = f"é token={'ab12' * 6} user=ann"
    create_documents_df(spark, [(1, text), (2, "Hello world")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    base_spans = "assign:2:32,hex:8:32"
    assert sort_rows(queries.secret_findings(spark, str(tmp_path))) == [
        (1, 1, 0, 1, sha256(base_spans.encode()), f"{base_spans},account:38:41"),
        (2, 0, 0, 0, sha256(b""), ""),
    ]
    encoded_row = sort_rows(queries.bpe_round_trip(spark, str(tmp_path)))[1]
    assert encoded_row == (
        2,
        2,
        sha256(struct.pack("<2I", 15496, 995)),
        sha256(b"Hello world"),
    )
