"""Tests for toxicity scoring on held-out labels and the underlying Kneser-Ney language models."""

import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from adweave.llm import kneser_ney, queries, toxicity
from tests.llm.corpus import EDGE_CASE_ROWS, make_docs, generate_text
from tests.measures import roc_area

LABELS_SCHEMA = "doc_id long, toxic int"


def test_held_out_scores_meet_auc_precision_and_recall_thresholds(spark, data_root):
    folder = data_root / "sf0.1"
    scores = queries.score_toxicity(spark, str(folder)).toPandas()
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.7)).all()
    )
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % n) % 3 == 1 for n in scores.doc_id
    ]
    holdout = scores[scores.held_out].merge(pd.read_parquet(folder / "labels.parquet"))
    assert roc_area(holdout.toxic, holdout.score) >= 0.95
    assert holdout.toxic[holdout.predicted == 1].mean() >= 0.95
    assert holdout.predicted[holdout.toxic == 1].mean() >= 0.75


def test_models_match_kneser_ney_formula_and_pruning_preserves_probability_mass(spark):
    rng = np.random.default_rng(0)
    rows = [
        (" ".join(rng.choice(list("abcdefg"[n % 2 :]), 9)), n % 2, False)
        for n in range(30)
    ]
    examples = spark.createDataFrame(rows, "text string, label int, is_spare boolean")
    ngrams = kneser_ney.count_ngrams(examples)
    counts = [Counter(), Counter()]
    for text, label, _ in rows:
        counts[label].update(
            pairwise([0, *kneser_ney.build_tokenizer()(pa.array([text]))[0].as_py(), 0])
        )
    pooled = counts[0] + counts[1]
    tokens = sorted({token for _, token in pooled})

    def interpolate(
        token_counts: Counter, total: int, backoff: np.ndarray
    ) -> np.ndarray:
        discounted = np.array(
            [
                max(token_counts[token] - kneser_ney.DISCOUNT, 0) / total
                for token in tokens
            ]
        )
        return discounted + (1 - discounted.sum()) * backoff

    continuation_counts = Counter(token for _, token in pooled)
    base_probs = (
        np.array([continuation_counts[token] for token in tokens]) / len(pooled) + 1 / 9
    ) / 2
    models = kneser_ney.ClassModels.estimate(ngrams, "all")
    for label, class_counts in enumerate(counts):
        unigram = interpolate(
            Counter(token for _, token in class_counts), len(class_counts), base_probs
        )
        for context in tokens:
            next_counts = {token: class_counts[context, token] for token in tokens}
            frequent_counts = Counter(
                {t: n for t, n in next_counts.items() if pooled[context, t] >= 3}
            )
            expected = interpolate(
                frequent_counts, max(sum(next_counts.values()), 1), unigram
            )
            actual, _ = models.probabilities(context << 31 | np.array(tokens))
            assert actual[label] == pytest.approx(expected, rel=1e-5)

    cutoff = sorted(pooled.values(), reverse=True)[len(tokens)]
    frequent_ngrams = ngrams.where(
        f"order = 1 OR `all`.count_0 + `all`.count_1 > {cutoff}"
    )
    pruned = kneser_ney.ClassModels.estimate(frequent_ngrams, "all")
    assert len(pruned.bigrams) - 1 <= len(tokens) < len(models.bigrams)
    tokens_with_oov = np.array([*tokens, 1])
    assert pruned.probabilities(tokens_with_oov)[0].sum(axis=1) == pytest.approx([1, 1])
    assert models.probabilities(tokens_with_oov)[0].sum(axis=1) == pytest.approx([1, 1])


def test_rare_toxic_word_is_retained_in_large_vocabulary(spark):
    # All words are synthetic; "zorblax" is a placeholder for an insult.
    n_words = 510_000
    benign_texts = [
        " ".join(f"w{n}" for n in range(start, n_words, 100)) for start in range(100)
    ]
    texts = ["w1 zorblax w2 zorblax", *benign_texts * 3]
    labels = spark.createDataFrame(
        [(n, int(n == 0)) for n in range(len(texts))], LABELS_SCHEMA
    )
    models = toxicity.fit_toxicity(make_docs(spark, texts), labels).models
    test_tokens = kneser_ney.build_tokenizer()(pa.array(["zorblax", "unheard"]))
    rare_log_ratio, oov_log_ratio = models.log_ratios(
        test_tokens, toxicity.TOXIC_BASE_RATE
    )
    assert rare_log_ratio > oov_log_ratio == 0
    encoded = [
        [0, *tokens, 0]
        for tokens in kneser_ney.build_tokenizer()(pa.array(texts)).to_pylist()
    ]
    bigrams = Counter(pair for tokens in encoded for pair in pairwise(tokens))
    assert len(models.tokens) - 1 == len({token for _, token in bigrams})
    assert len(models.bigrams) - 1 == sum(n >= 3 for n in bigrams.values())


def test_detects_unseen_toxic_word_variant_at_end_of_long_text(spark):
    # "zorblax" is a placeholder for an insult.
    words = generate_text(0, 50).split()
    rng = np.random.default_rng(0)
    texts = [
        " ".join(rng.choice(words + ["zorblax"] * 5 * (n % 2), 60)) for n in range(200)
    ]
    labels = spark.createDataFrame([(n, n % 2) for n in range(200)], LABELS_SCHEMA)
    model = toxicity.fit_toxicity(make_docs(spark, texts), labels)
    test_docs = make_docs(
        spark, [texts[0], f"{texts[0]} " * 200 + "ZORBLING! " * 2000, None]
    )
    assert sorted(
        row.doc_id for row in toxicity.drop_toxic(test_docs, model).collect()
    ) == [0, 2]


@pytest.mark.parametrize(
    "labels", [[(1, 1), (4, 1), (4, 0), (-6, 0), (5, None), (None, 1)], []]
)
def test_handles_edge_case_rows_and_empty_input(spark, odd_docs, no_docs, labels):
    model = toxicity.fit_toxicity(
        odd_docs, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    scores = [
        score for (score,) in odd_docs.select(model.score(F.col("text"))).collect()
    ]
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for score in scores
    )
    assert (
        scores[0] == scores[1] == scores[2] < toxicity.THRESHOLD
        and scores[3] == scores[4]
    )
    assert labels or len(set(scores)) == 1
    assert toxicity.drop_toxic(no_docs, model).isEmpty()
