"""Test the positive-unlabeled (PU) quality classifier on held-out documents."""

import numpy as np
import pytest

from tests.llm.support import (
    assert_extra_columns_preserved,
    create_documents_df,
    junk,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tillstar.llm.quality_classifier import (
    drop_low_quality,
    non_negative_risk,
    train_quality_model,
    with_quality,
)


def is_good(doc_id: int) -> bool:
    return doc_id % 10 < 7


def create_web_corpus(spark, ids: range):
    return create_documents_df(
        spark, [(n, (prose if is_good(n) else junk)(n, 40 + n % 300)) for n in ids]
    )


@pytest.fixture(scope="module")
def model(spark):
    docs = create_web_corpus(spark, range(1200)).union(
        create_documents_df(spark, make_edge_case_rows(5000))
    )
    positive_df = docs.filter("doc_id % 10 < 7 AND doc_id < 400 OR doc_id IS NULL")
    return train_quality_model(
        with_conflicting_columns(docs),
        positive_df.union(positive_df),
        max_examples=1000,
    )


def test_class_prior_matches_positive_fraction(model):
    assert model.prior == pytest.approx(0.7, abs=0.05)


def test_classifies_held_out_documents(spark, model):
    docs = create_web_corpus(spark, range(2000, 2500))
    scored_rows = with_quality(docs, model).collect()
    assert (
        np.mean([row.predicted == is_good(row.doc_id) for row in scored_rows]) >= 0.98
    )
    retained_ids = {row.doc_id for row in drop_low_quality(docs, model).collect()}
    assert retained_ids == {row.doc_id for row in scored_rows if row.predicted}


def test_scores_edge_case_rows_using_full_text(spark, model):
    corrupted_tail_row = (1, prose(1, 3000) + " " + junk(0, 9000))
    scored_rows = with_quality(
        create_documents_df(spark, [*make_edge_case_rows(), corrupted_tail_row]), model
    ).collect()
    assert len(scored_rows) == len(make_edge_case_rows()) + 1 and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    scores_by_text = {row.text: row.score for row in scored_rows}
    assert scores_by_text[None] == pytest.approx(scores_by_text[""])
    assert scores_by_text[corrupted_tail_row[1]] < 0.5


def test_negative_class_risk_below_zero_is_clamped_with_corrective_gradient():
    positive = np.array([[1.0]])
    unlabeled = np.array([[-1.0]])
    weights = np.array([2.0])
    risk, gradient = non_negative_risk(weights, positive, unlabeled, prior=0.9)
    assert risk == pytest.approx(0.9 / (1 + np.exp(2))) and gradient > 0


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    positive = rng.random((20, 3))
    unlabeled = rng.random((30, 3))
    weights = rng.standard_normal(3)
    risk, gradient = non_negative_risk(weights, positive, unlabeled, 0.4)
    perturbed_risks = [
        non_negative_risk(weights + step, positive, unlabeled, 0.4)[0]
        for step in 1e-7 * np.eye(3)
    ]
    assert (np.array(perturbed_risks) - risk) / 1e-7 == pytest.approx(
        gradient, abs=1e-6
    )


def test_keeps_all_documents_without_positive_examples(spark):
    docs = create_web_corpus(spark, range(10))
    empty_df = create_documents_df(spark, [])
    assert drop_low_quality(docs, train_quality_model(docs, empty_df)).count() == 10
    assert with_quality(empty_df, train_quality_model(empty_df, docs)).collect() == []


def test_handles_conflicting_columns(spark, model):
    docs = with_conflicting_columns(create_web_corpus(spark, range(100, 103)))
    assert_extra_columns_preserved(with_quality(docs, model), "score")
    assert_extra_columns_preserved(drop_low_quality(docs, model))
