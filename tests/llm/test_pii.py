"""Test PII detection and redaction. All names, numbers and addresses here are synthetic."""

import re
from hashlib import sha256
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adweave.llm import pii, queries
from adweave.llm.crf import ChainCrf
from adweave.llm.pii_examples import generate_examples
from adweave.llm.pii_patterns import find_regex_spans
from adweave.llm.tables import read_table
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, make_docs, read_texts


def extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def passes_luhn(text: str) -> bool:
    weighted = (
        digit * (1 + pos % 2) for pos, digit in enumerate(extract_digits(text)[::-1])
    )
    return sum(extract_digits("".join(map(str, weighted)))) % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda t: 14 <= len(extract_digits(t)) <= 19 and passes_luhn(t),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}
TEXT_FRAGMENTS = [
    *"a@.-+ (_é01",
    "a@b.c",
    "255.",
    "256.",
    "1.2",
    "0000",
    "+49 30",
    "4111 1111 ",
    "1111 ",
]


def find_reference_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def tagger(spark, sample) -> ChainCrf:
    return pii.fit_tagger(generate_examples(read_table(spark, sample, "documents")))


@settings(max_examples=1000, deadline=None, database=None)
@given(text=st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_linear_time_search_matches_reference_regexes(text):
    assert sorted(find_regex_spans(text)) == sorted(find_reference_spans(text))


@pytest.mark.parametrize("unit", ["a", "1", "1 ", "a@", "+1", "@a"])
def test_regexes_avoid_catastrophic_backtracking(unit):
    assert list(find_regex_spans(unit * 200_000 + " a@b.c"))[0][0] == "email"


def test_viterbi_and_gradients_match_brute_force():
    rng = np.random.default_rng(0)
    model = ChainCrf.fit(
        np.array([1]), np.array([0]), np.array([0, 1]), n_symbols=4, n_tags=3
    )
    for params in (model.weights, model.transitions):
        params[:] = rng.normal(size=params.shape)

    def score_all_paths(symbols: list[int]) -> dict[tuple, float]:
        emissions = model.emissions(np.array(symbols)[:, None])[:, 0]
        return {
            tags: emissions[range(len(tags)), tags].sum(dtype=float)
            + sum(
                float(model.transitions[transition])
                for transition in pairwise([0, *tags, 0])
            )
            for tags in product(range(3), repeat=len(symbols))
        }

    sequences = [[1, 2, 3, 1, 1], [2], [3, 3, 1]]
    best_paths = [
        max(scores, key=scores.get) for scores in map(score_all_paths, sequences)
    ]
    actual = model.decode(np.concatenate(sequences), np.array([0, 5, 5, 6, 9]))
    assert actual.tolist() == np.concatenate(best_paths).tolist()

    def compute_loss() -> float:
        scores = score_all_paths([3, 3, 1])
        return np.logaddexp.reduce(list(scores.values())) - scores[1, 2, 0]

    gradients = model.gradients(np.c_[[3, 3, 1, 0]], np.c_[[1, 2, 0, 0]])
    for params, gradient in zip((model.weights, model.transitions), gradients):
        step = rng.normal(size=params.shape) / 1000
        loss_before = compute_loss()
        params += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=0.05
        )


def test_tagger_is_accurate_on_held_out_examples(spark, sample, tagger):
    held_out = generate_examples(read_table(spark, sample, "documents"), 900, seed=1)
    rows = held_out.select(
        "spans", pii.find_spans("text", tagger).alias("found")
    ).collect()
    is_correct = [
        [span[:3] for span in predicted] == list(map(tuple, expected))
        for expected, predicted in rows
    ]
    assert np.mean(is_correct) >= 0.95


def test_predicted_spans_are_added_and_redacted(spark, tagger):
    cases = {
        "😀 call (030) 555-0199 now or a@b.org": "😀 call <phone> now or <email>",
        "ask Dr. Nora Vell or write to nora at site dot org": "ask <name> or write to <email>",
        "version 2.0. came at noon on 2024-06-10": "version 2.0. came at noon on 2024-06-10",
        f"{LONG_TEXT} id 000-12-3456": f"{LONG_TEXT} id <national_id>",
    }
    redacted = make_docs(spark, cases).select(
        pii.redact("text", pii.find_spans("text", tagger))
    )
    assert [text[-60:] for (text,) in redacted.collect()] == [
        text[-60:] for text in cases.values()
    ]


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    for examples in (
        generate_examples(odd_docs, 2000),
        generate_examples(no_docs).limit(0),
    ):
        spans = pii.find_spans("text", pii.fit_tagger(examples))
        actual = odd_docs.select(spans, pii.redact("text", spans)).collect()
        assert actual == [([], text) for _, text in EDGE_CASE_ROWS]
        assert no_docs.select(spans).isEmpty()


def test_sample_corpus_matches_reference(spark, sample):
    texts, n_tagger_only_docs = read_texts(sample), 0
    for row in queries.detect_pii(spark, sample).collect():
        spans = find_reference_spans(texts.pop(row.doc_id))
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in PII_RULES
        ]
        assert row.base_sha256 == sha256(",".join(formatted_spans).encode()).hexdigest()
        assert set(formatted_spans) <= set(row.spans.split(","))
        n_tagger_only_docs += not spans and bool(row.spans)
    assert not texts and n_tagger_only_docs <= 2
