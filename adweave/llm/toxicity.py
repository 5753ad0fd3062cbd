"""Toxicity scores from class-conditional Kneser-Ney language models.

A text is scored by its per-token log-likelihood ratio between the toxic and non-toxic classes. Even
a toxic text is mostly ordinary words, so the toxic likelihood is a mixture that weights the toxic
model by ``TOXIC_BASE_RATE`` and the non-toxic model by the remainder. This keeps noise in the
minority class from overwhelming the few informative words. A logistic regression, fitted on
held-out examples, calibrates the ratio to a probability.

Spark counts the n-grams, and each task then scores its own texts; no text is shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adweave.llm.kneser_ney import ClassModels, count_ngrams, build_tokenizer
from adweave.llm.tables import bounded_sample, select_doc_texts
from adweave.llm.words import iter_text_slices

THRESHOLD = 0.7
TOXIC_BASE_RATE = 0.02

SMOOTHING_TOKENS = 50
"""Added to a text's length when normalizing, so one unusual word cannot dominate a short text."""

# Mean and standard deviation of the Gaussian prior on the calibration intercept and slope.
_PRIOR_MEAN = np.array([-3.0, 8.0])
_PRIOR_STD = np.array([3.0, 5.0])
_CALIBRATION_MODULUS = 4


@dataclass(frozen=True)
class ToxicityModel:
    """The two language models and the logistic calibration of their likelihood ratio."""

    models: ClassModels
    intercept: float
    slope: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic, without truncating long texts.

        The score depends only on the text, so identical texts score the same regardless of other
        columns. Null and empty texts provide no evidence and get the low baseline score.
        """
        return 1 / (
            1
            + F.exp(
                -self.intercept
                - self.slope * _scaled_log_likelihood_ratio(text, self.models)
            )
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 1_000_000
) -> ToxicityModel:
    """Fit a model on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    At most ``max_examples`` labels are used, sampled by a hash of their ids. This is the only bound
    on the broadcast size: the models include every token in those documents, however rare.

    Labels containing nulls are ignored, and a document with multiple labels is toxic if any is 1.
    Duplicate documents count once per occurrence. Unless both classes have examples, all texts get
    the same score.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("label"))
    sampled_labels = bounded_sample(doc_labels, F.xxhash64("doc_id"), max_examples)
    # Split by text so that duplicates of a holdout example cannot leak into the training set.
    is_holdout = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_MODULUS)) == 0
    examples = select_doc_texts(docs).join(F.broadcast(sampled_labels), "doc_id")
    ngrams = count_ngrams(examples.withColumn("is_spare", is_holdout))

    raw_score = _scaled_log_likelihood_ratio(
        "text", ClassModels.estimate(ngrams, "most")
    )
    holdout = (
        examples.filter(is_holdout)
        .select(raw_score.alias("evidence"), "label")
        .toArrow()
    )
    coefs = _fit_logistic_regression(
        holdout["evidence"].to_numpy(), holdout["label"].to_numpy()
    )
    return ToxicityModel(ClassModels.estimate(ngrams, "all"), *coefs)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``."""
    return docs.filter(model.score("text") < threshold)


def _scaled_log_likelihood_ratio(text: Column | str, models: ClassModels) -> Column:
    """Return the per-token log-likelihood ratio, asinh-scaled to limit the effect of outliers."""
    # Broadcast the models; in the UDF closure they would be copied several times per task.
    broadcast_models = SparkSession.active().sparkContext.broadcast(models)

    @F.arrow_udf("double")
    def log_likelihood_ratio(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for tokens in map(build_tokenizer(), iter_text_slices(batches)):
            lengths = tokens.value_lengths().to_numpy() + SMOOTHING_TOKENS
            yield pa.array(
                broadcast_models.value.log_ratios(tokens, TOXIC_BASE_RATE) / lengths
            )

    return F.asinh(log_likelihood_ratio(text) / TOXIC_BASE_RATE)


def _fit_logistic_regression(raw_scores: np.ndarray, labels: np.ndarray) -> list[float]:
    """Return the MAP intercept and slope of a logistic regression, using Newton's method."""
    features = np.column_stack([np.ones(len(raw_scores)), raw_scores])
    precision = np.diag(_PRIOR_STD**-2)
    coefs = np.zeros(2)
    for _ in range(30):
        probs = (1 + np.tanh(features @ coefs / 2)) / 2
        gradient = features.T @ (probs - labels) + precision @ (coefs - _PRIOR_MEAN)
        hessian = features.T * (probs * (1 - probs)) @ features + precision
        coefs -= np.linalg.solve(hessian, gradient)
    intercept, slope = coefs.round(9).tolist()
    # Even with few or imbalanced examples, a text with no evidence must not be flagged as toxic.
    return [min(intercept, 0.0), max(slope, 0.0)]
