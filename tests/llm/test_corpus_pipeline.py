"""End-to-end pipeline tests on a synthetic corpus seeded with known cases."""

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.support import (
    create_documents_df,
    sort_rows,
    junk,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tillstar.sources.scratch import materialize

CLEAN, JUNK = range(150), range(200, 240)
COPY, NEAR_COPY, WITH_SECRET = 300, 301, 302


def write_corpus(spark, data_dir, rows: list[tuple]) -> str:
    with_conflicting_columns(create_documents_df(spark, rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = pa.table({"doc_id": list(CLEAN[::2]), "quality": [1] * len(CLEAN[::2])})
    spark.createDataFrame(labels).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory) -> dict:
    rows = [(n, prose(n, 100 + 9 * n), "abc"[n % 3]) for n in CLEAN] + [
        (n, junk(n, 150), "a") for n in JUNK
    ]
    rows += [
        (COPY, rows[0][1], "b"),
        (NEAR_COPY, rows[149][1] + " End.", "b"),
        *make_edge_case_rows(),
    ]
    # This password is a fake test credential.
    rows.append(
        (WITH_SECRET, f"{prose(302, 200)} password=madeUp42 {prose(303, 200)}", "c")
    )
    data_dir = write_corpus(spark, tmp_path_factory.mktemp("corpus"), rows)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    stage_outputs = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage_outputs[name] = materialize(stage(spark, docs, data_dir))
    return stage_outputs


def collect_doc_ids(docs) -> set:
    return {row.doc_id for row in docs.select("doc_id").collect()}


def test_all_stages_except_last_preserve_schema(outputs):
    assert all(
        docs.dtypes == outputs["input"].dtypes for docs in list(outputs.values())[:-1]
    )


def test_drops_only_low_quality_and_duplicate_documents(outputs):
    seeded_ids = {*CLEAN, *JUNK, COPY, NEAR_COPY, WITH_SECRET}
    assert collect_doc_ids(
        outputs["quality_classifier"]
    ) & seeded_ids == seeded_ids - set(JUNK)
    assert collect_doc_ids(outputs["simhash_near_dedup"]) & seeded_ids == {
        *CLEAN,
        WITH_SECRET,
    }


def test_redaction_changes_only_row_with_secret(outputs):
    (changed_row,) = (
        outputs["secret_scan"].exceptAll(outputs["simhash_near_dedup"]).collect()
    )
    assert "password=[REDACTED] " in changed_row.text and changed_row.n_chars == len(
        changed_row.text
    )
    assert outputs["secret_scan"].count() == outputs["simhash_near_dedup"].count()


def test_mix_matches_source_weights_and_is_fully_encoded(outputs, encoding):
    mixed_rows = outputs["source_mixing"].collect()
    a, b, c = (
        sum(len(row.text.split()) for row in mixed_rows if row.source == name)
        for name in "abc"
    )
    assert (b / a, c / a) == pytest.approx((2, 3), rel=0.05)
    expected = [
        (row.doc_id, encoding.encode_ordinary(row.text), True) for row in mixed_rows
    ]
    assert sort_rows(
        outputs["byte_bpe"].select("doc_id", "token_ids", "lossless")
    ) == sort_rows(expected)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
