"""Document quality classifier trained with positive-unlabelled (PU) learning.

Trusted documents are the positives; the unlabelled corpus is a mixture of positives and negatives.
Given the class prior (the fraction of positives), the negative risk is the unlabelled risk minus
the prior-weighted contribution of the positives. A flexible model would overfit by driving this
estimate below zero, so it is clamped at zero: Kiryo et al., "Positive-unlabeled learning with
non-negative risk estimator" (2017). The prior comes from the best-bin estimator of Garg et al.,
"Mixture proportion estimation and PU learning" (2021), computed over the whole corpus.

The model sums penalties for each text feature's deviation from the mean of the trusted documents.
"""

import math
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm import corpus
from tillstar.llm.frames import checkpoint_with_shuffle_cleanup
from tillstar.operators.joins import lookup_join
from tillstar.operators.sampling import sample_exactly

MAX_EXAMPLES = 20_000

# Unicode categories whose character ratios are used as features.
_CHARACTER_GROUPS = ("Lu", "N", "P", "S", "C")
_NUM_FEATURES = len(_CHARACTER_GROUPS) + 7
# Smoothing terms added to ratio denominators, so very short texts don't become outliers by chance.
_PRIOR_WORDS, _PRIOR_CHARACTERS = 10, 50

# Knots of the piecewise-linear penalty, in standard deviations. Normal variation is not penalized;
# otherwise a small trusted set would cause every unusual but good document to be rejected.
_KNOTS = np.array([3.0, 6.0, 12.0, 24.0, 48.0])
_MIN_SPREAD = 0.005

_STEPS, _STEP_SIZE = 300, 0.05
# Divided by the number of trusted examples.
_WEIGHT_DECAY = 0.1
_SCORE_BINS = 1000
_DEFAULT_PRIOR = 0.5


@dataclass(frozen=True)
class QualityModel:
    """Additive model with a bias and a non-positive weight per feature, sign and knot interval."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float = _DEFAULT_PRIOR

    @classmethod
    def centred_on(cls, features: np.ndarray) -> "QualityModel":
        """Create an untrained model standardized on `features`. It scores every document 0.5."""
        features = features if len(features) else np.zeros((1, _NUM_FEATURES))
        weights = np.zeros(1 + 2 * _NUM_FEATURES * (len(_KNOTS) - 1))
        return cls(
            features.mean(axis=0),
            np.maximum(features.std(axis=0), _MIN_SPREAD),
            weights,
        )

    def inputs(self, features: np.ndarray) -> np.ndarray:
        z_scores = (features - self.mean) / self.spread
        knot_offsets = np.hstack([z_scores, -z_scores])[:, :, None] - _KNOTS[:-1]
        ramps = np.clip(knot_offsets / np.diff(_KNOTS), 0, 1).reshape(
            -1, len(self.weights) - 1
        )
        return np.column_stack([np.ones(len(features)), ramps])

    def score(self, features: Column) -> Column:
        """Return a score from 0 to 1, where higher means more likely to be high quality."""

        @F.arrow_udf("double")
        def score_batch(feature_vectors: pa.Array) -> pa.Array:
            feature_matrix = (
                feature_vectors.flatten().to_numpy().reshape(-1, _NUM_FEATURES)
            )
            return pa.array(_sigmoid(self.inputs(feature_matrix) @ self.weights))

        return score_batch(features)


def train_quality_model(
    docs: DataFrame, trusted_ids: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Train a model with the trusted documents as positives and all documents as unlabelled data.

    The weights are fitted on a hash-based sample of at most `max_examples` from each set. The prior
    is estimated on all documents. With no trusted documents, the model scores everything 0.5.
    """
    trusted = trusted_ids.select(
        corpus.doc_id().alias("doc_id"), F.lit(True).alias("trusted")
    )
    features_df = docs.select(
        corpus.doc_id().alias("doc_id"), text_features(corpus.text()).alias("features")
    )
    examples = checkpoint_with_shuffle_cleanup(
        lookup_join(features_df, trusted.distinct(), "doc_id", "left")
    )
    positives, unlabelled = _sample_features(
        examples.filter("trusted"), max_examples
    ), _sample_features(examples, max_examples)
    model = QualityModel.centred_on(positives)
    if not len(positives):
        return model
    positives, unlabelled = model.inputs(positives), model.inputs(unlabelled)
    optimize = partial(_optimize_with_adam, decay=_WEIGHT_DECAY / len(positives))
    ranker = replace(
        model,
        weights=optimize(
            lambda w: _logistic_loss_gradient(w, positives, unlabelled), model.weights
        ),
    )
    prior = _estimate_prior(examples, ranker)
    weights = optimize(
        lambda w: non_negative_risk(w, positives, unlabelled, prior)[1], ranker.weights
    )
    return replace(model, weights=weights, prior=prior)


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, based only on the full text, and `predicted`, which is 1 if score >= 0.5.

    Null text is scored as empty, and identical texts get identical scores. Rows are scored
    independently, so ids may be null or duplicated. Other columns are preserved unless their names
    collide with an output column.
    """
    scored = docs.withColumn("score", model.score(text_features(corpus.text())))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_low_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Keep the rows that `with_quality` predicts to be high quality, without adding columns."""
    return docs.filter(model.score(text_features(corpus.text())) >= 0.5)


def text_features(text: Column) -> Column:
    """Compute language-agnostic character, word and repetition features."""

    @F.arrow_udf("array<double>")
    def featurize_batch(texts: pa.Array) -> pa.Array:
        group_lookup = np.array(list(_iter_character_groups()), np.uint8)
        return pa.array(
            [_extract_features(value.as_py(), group_lookup) for value in texts],
            pa.list_(pa.float64()),
        )

    return featurize_batch(text)


def non_negative_risk(
    weights: np.ndarray, positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> tuple[float, np.ndarray]:
    """Return the non-negative PU risk under the sigmoid loss and the gradient for the next step.

    If the estimated negative-class risk is below zero, the step increases that risk instead.
    """
    positive_scores = _sigmoid(positives @ weights)
    unlabelled_scores = _sigmoid(unlabelled @ weights)
    positive_grad = positive_scores * (1 - positive_scores) @ positives / len(positives)
    negative_grad = (
        unlabelled_scores * (1 - unlabelled_scores) @ unlabelled / len(unlabelled)
        - prior * positive_grad
    )
    positive_risk = prior * (1 - positive_scores.mean())
    negative_risk = unlabelled_scores.mean() - prior * positive_scores.mean()
    if negative_risk < 0:
        return positive_risk, -negative_grad
    return positive_risk + negative_risk, negative_grad - prior * positive_grad


def _iter_character_groups() -> Iterator[int]:
    """Yield each BMP code point's 1-based index in _CHARACTER_GROUPS, or 0 if it has no group."""
    group_ids = {name: index + 1 for index, name in enumerate(_CHARACTER_GROUPS)}
    for character in map(chr, range(2**16)):
        category = unicodedata.category(character)
        yield (
            0
            if character.isspace()
            else group_ids.get(category) or group_ids.get(category[0], 0)
        )


def _extract_features(text: str, group_lookup: np.ndarray) -> list[float]:
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    group_counts = np.bincount(
        group_lookup[code_points[code_points < 2**16]],
        minlength=len(_CHARACTER_GROUPS) + 1,
    )
    words = text.split()
    lines = [line for line in text.splitlines() if line.strip()]
    word_lengths = np.fromiter(map(len, words), np.int32, len(words))
    word_counts = Counter(words)
    smoothed_total = len(words) + _PRIOR_WORDS
    return [
        *(group_counts[1:] / (len(text) + _PRIOR_CHARACTERS)),
        math.log((word_lengths.sum() + _PRIOR_CHARACTERS) / smoothed_total),
        np.count_nonzero(word_lengths == 1) / smoothed_total,
        (len(words) - len(word_counts)) / smoothed_total,
        (max(word_counts.values(), default=1) - 1) / smoothed_total,
        (len(words[1:]) - len(set(zip(words, words[1:])))) / smoothed_total,
        (len(lines) - len(set(lines))) / (len(lines) + 1),
        len(lines) / smoothed_total,
    ]


def _sample_features(examples: DataFrame, sample_size: int) -> np.ndarray:
    sample = sample_exactly(examples, sample_size, seed=0).select("features")
    return np.array(sample.collect(), float).reshape(-1, _NUM_FEATURES)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _logistic_loss_gradient(
    weights: np.ndarray, positives: np.ndarray, unlabelled: np.ndarray
) -> np.ndarray:
    """Return the logistic loss gradient for classifying positive versus unlabelled documents."""
    positive_scores = _sigmoid(positives @ weights)
    unlabelled_scores = _sigmoid(unlabelled @ weights)
    return unlabelled_scores @ unlabelled / len(unlabelled) - (
        1 - positive_scores
    ) @ positives / len(positives)


def _optimize_with_adam(
    gradient_at: Callable[[np.ndarray], np.ndarray], weights: np.ndarray, decay: float
) -> np.ndarray:
    """Run full-batch Adam. All weights except the bias are L2-regularized and clamped to <= 0."""
    penalty_mask = np.arange(len(weights)) > 0
    first_moment, second_moment = np.zeros((2, len(weights)))
    for step in range(1, _STEPS + 1):
        gradient = gradient_at(weights) + decay * penalty_mask * weights
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
        weights = np.minimum(
            weights - _STEP_SIZE * update, np.where(penalty_mask, 0, np.inf)
        )
    return weights


def _estimate_prior(examples: DataFrame, ranker: QualityModel) -> float:
    """Estimate the fraction of positive documents with the best-bin estimator.

    For a score threshold that only positives reach, the prior is the fraction of the corpus above
    it divided by the fraction of the trusted set above it. The threshold is chosen to minimize an
    upper confidence bound on that ratio.
    """
    score_bin = F.floor(ranker.score(F.col("features")) * _SCORE_BINS).alias("bin")
    bins = examples.groupBy(score_bin).agg(F.count("trusted"), F.count("*")).collect()
    _, cum_positive, cum_unlabelled = (
        np.array(sorted(bins, reverse=True)).cumsum(axis=0).T
    )
    positive_share = cum_positive[cum_positive > 0] / cum_positive[-1]
    unlabelled_share = cum_unlabelled[cum_positive > 0] / cum_unlabelled[-1]
    error_margin = 1 / math.sqrt(cum_positive[-1]) + 1 / math.sqrt(cum_unlabelled[-1])
    best_bin = np.argmin((unlabelled_share + error_margin) / positive_share)
    return min(1.0, float(unlabelled_share[best_bin] / positive_share[best_bin]))
