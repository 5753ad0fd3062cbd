"""Two interpolated Kneser-Ney bigram models, one per class, with a shared lowest-order backoff.

For a class *c*, with the discount *D*::

    P_c(w | v) = max(count_c(v w) - D, 0) / count_c(v)      + rest * P_c(w)
    P_c(w)     = max(contexts_c(w) - D, 0) / all contexts_c + rest * P(w)

``contexts(w)`` is the continuation count, the number of distinct tokens that precede *w*. Each
``rest`` is a backoff weight, the probability mass left by the first term. ``P(w)`` is an equal
mixture of the continuation distribution pooled over both classes and the uniform distribution. A
rare expression is thus about equally likely in both classes, and only one that recurs in different
contexts discriminates between them.

A word longer than ``STEM_LENGTH`` yields two tokens, its prefix and then the full word, so
inflected forms share statistics.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adweave.llm.words import (
    CachedWordEncoder,
    offsets_to_parent_indices,
    iter_row_slices,
    terms,
    unpack_lists,
    word_hash,
)
from adweave.storage.scratch import materialize

DISCOUNT = 0.75
STEM_LENGTH = 4
MIN_BIGRAM_COUNT = 3

_TOKEN_BITS = 31
_BOUNDARY = 0
_SENTINEL_KEY = np.iinfo(np.int64).max


def build_tokenizer() -> CachedWordEncoder:
    """Build a tokenizer that maps each text to a list of token hashes."""

    def tokenize_word(word: str) -> list[int]:
        hashes = []
        for term in terms(word):
            if len(term) > STEM_LENGTH:
                hashes.append(word_hash(term[:STEM_LENGTH]) >> 64 - _TOKEN_BITS)
            hashes.append(word_hash(term) >> 64 - _TOKEN_BITS)
        return hashes

    return CachedWordEncoder(lambda words: list(map(tokenize_word, words)), pa.int32())


def count_ngrams(examples: DataFrame) -> DataFrame:
    """Count tokens and bigrams in rows of ``text``, ``label`` (0 or 1) and ``is_spare``.

    The materialized result has one row per token or bigram, with two sets of counts: ``all`` covers
    every example, and ``most`` excludes the held-out (``is_spare``) examples.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize = build_tokenizer()
        for rows in iter_row_slices(batches):
            tokens, offsets = unpack_lists(tokenize(rows["text"]))
            # Append a boundary to each text so that every token occurrence is also a context.
            tokens = np.insert(tokens.astype(np.int64), offsets[1:], _BOUNDARY)
            bigrams = np.roll(tokens, 1) << _TOKEN_BITS | tokens
            groups = rows["group"].to_numpy().repeat(np.diff(offsets) + 1)
            for group in np.unique(rows["group"]):
                keys, counts = np.unique(bigrams[groups == group], return_counts=True)
                yield pa.record_batch(
                    {"key": keys, "group": group.repeat(len(keys)), "n": counts}
                )

    def build_struct_sql(scope: str, *fields: str) -> str:
        return (
            f"struct({', '.join(field.format(scope) for field in fields)}) AS `{scope}`"
        )

    scopes = {"all": "group % 2", "most": "group"}
    bigrams = (
        examples.selectExpr("text", "int(label) + 2 * int(is_spare) AS group")
        .mapInArrow(count_partition, "key long, group int, n long")
        .groupBy("key")
        .agg(
            *(
                F.expr(f"sum(IF({group} = {label}, n, 0)) AS {scope}_{label}")
                for scope, group in scopes.items()
                for label in (0, 1)
            )
        )
    )
    token_fields = (
        "sum({}_0) AS count_0",
        "sum({}_1) AS count_1",
        "count_if({}_0 > 0) AS contexts_0",
        "count_if({}_1 > 0) AS contexts_1",
        "count_if({0}_0 + {0}_1 > 0) AS contexts",
    )
    tokens = bigrams.groupBy((F.col("key") % (1 << _TOKEN_BITS)).alias("key")).agg(
        F.lit(1).alias("order"),
        *(F.expr(build_struct_sql(scope, *token_fields)) for scope in scopes),
    )
    frequent_bigrams = bigrams.filter(
        F.expr("all_0 + all_1") >= MIN_BIGRAM_COUNT
    ).selectExpr(
        "key",
        "2 AS order",
        *(build_struct_sql(s, "{}_0 AS count_0", "{}_1 AS count_1") for s in scopes),
    )
    # Materialize as one table so both sides reuse the shuffle and rare bigrams are never written.
    return materialize(tokens.unionByName(frequent_bigrams, allowMissingColumns=True))


@dataclass(frozen=True)
class ClassModels:
    """Sorted n-gram keys with one row of probabilities per class.

    The last entry of each table is the fallback for unknown keys.
    """

    tokens: np.ndarray
    unigram: np.ndarray
    rest: np.ndarray
    bigrams: np.ndarray
    discounted: np.ndarray

    @classmethod
    def estimate(cls, ngrams: DataFrame, scope: str) -> "ClassModels":
        """Estimate both models from the ``all`` or ``most`` counts of :func:`count_ngrams`.

        The models include every token in that scope, and every bigram seen at least
        ``MIN_BIGRAM_COUNT`` times. The mass of rarer bigrams goes to the backoff, so the
        probabilities still sum to 1.
        """
        counts = ngrams.select("key", "order", f"`{scope}`.*")
        all_tokens = counts.filter("order = 1").drop("order")
        sums = (
            f"coalesce(sum({name}), 0)"
            for name in ("contexts", "contexts_0", "contexts_1")
        )
        n_tokens, n_contexts, *class_contexts = all_tokens.selectExpr(
            "count(*)", *sums
        ).first()
        all_bigrams = counts.filter("order = 2").select("key", "count_0", "count_1")
        has_both_classes = F.lit(all(class_contexts))
        tokens = _collect_sorted_counts(all_tokens.filter(has_both_classes), 1)

        # Free the counts as they are consumed, since they use more memory than the models.
        def pop_class_counts(table: dict[str, np.ndarray], name: str) -> np.ndarray:
            return np.stack([table.pop(f"{name}_0"), table.pop(f"{name}_1")])

        shared_probs = (
            tokens.pop("contexts") / max(n_contexts, 1) + 1 / (n_tokens + 1)
        ) / 2
        class_probs = (pop_class_counts(tokens, "contexts") - DISCOUNT).clip(0) / np.c_[
            class_contexts
        ].clip(1)
        unigram = np.float32(
            class_probs + (1 - class_probs.sum(axis=1, keepdims=True)) * shared_probs
        )
        del class_probs, shared_probs

        bigrams = _collect_sorted_counts(
            all_bigrams.filter(has_both_classes), MIN_BIGRAM_COUNT
        )
        contexts = _find_key_indices(tokens["key"], bigrams["key"] >> _TOKEN_BITS)
        totals = pop_class_counts(tokens, "count")[:, contexts]
        discounted = (
            (pop_class_counts(bigrams, "count") - DISCOUNT).clip(0)
            * (totals > 0)
            / totals.clip(1)
        )
        backoff = [
            1 - np.bincount(contexts, mass, len(tokens["key"])) for mass in discounted
        ]
        return cls(
            tokens["key"],
            unigram,
            np.float32(backoff),
            bigrams["key"],
            np.float32(discounted),
        )

    def probabilities(self, bigrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return ``P_c(w | v)`` for each class and bigram, and whether *w* is in the vocabulary."""
        contexts, tokens = (
            _find_key_indices(self.tokens, x)
            for x in np.divmod(bigrams, 1 << _TOKEN_BITS)
        )
        discounted = self.discounted[:, _find_key_indices(self.bigrams, bigrams)]
        in_vocabulary = tokens < len(self.tokens) - 1
        return (
            discounted + self.rest[:, contexts] * self.unigram[:, tokens],
            in_vocabulary,
        )

    def log_ratios(self, texts: pa.ListArray, mixture_weight: float) -> np.ndarray:
        """Return each tokenized text's log-likelihood ratio of a two-class mixture to class 0.

        ``mixture_weight`` is the weight of class 1. Out-of-vocabulary tokens contribute zero.
        """
        tokens, offsets = unpack_lists(texts)
        tokens = tokens.astype(np.int64)
        previous = np.roll(tokens, 1)
        previous[offsets[offsets < len(tokens)]] = _BOUNDARY
        # Sorting and deduplicating the bigrams makes the lookup several times faster.
        bigrams, inverse = np.unique(
            previous << _TOKEN_BITS | tokens, return_inverse=True
        )
        (probs_0, probs_1), in_vocabulary = self.probabilities(bigrams)
        bigram_scores = (
            np.log1p(mixture_weight * (probs_1 / probs_0 - 1)) * in_vocabulary
        )
        return np.bincount(
            offsets_to_parent_indices(offsets), bigram_scores[inverse], len(texts)
        )


def _find_key_indices(keys: np.ndarray, query_keys: np.ndarray) -> np.ndarray:
    """Return the index of each query key in the sorted ``keys``, or the last index if missing."""
    indices = np.searchsorted(keys, query_keys)
    return np.where(keys[indices] == query_keys, indices, len(keys) - 1)


def _collect_sorted_counts(counts: DataFrame, min_count: int) -> dict[str, np.ndarray]:
    """Collect n-grams seen at least ``min_count`` times into NumPy columns sorted by key.

    A sentinel row with zero counts is appended.
    """
    table = counts.filter(F.col("count_0") + F.col("count_1") >= min_count).toArrow()
    sort_order = np.argsort(table["key"])
    columns = {
        name: np.append(
            table[name].to_numpy()[sort_order], _SENTINEL_KEY if name == "key" else 0
        )
        for name in table.column_names
    }
    del table
    pa.default_memory_pool().release_unused()
    return columns
