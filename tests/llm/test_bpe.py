"""Test BPE against the tokenizers library as the reference implementation."""

from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from adweave.llm import bpe, queries
from adweave.llm.tables import resolve_tokenizer_path
from adweave.llm.words import CachedWordEncoder
from tests.llm.corpus import EDGE_CASE_ROWS, read_texts
from tests.support import collect_sorted_rows

TEXT_FRAGMENTS = [
    *"ab'sé1.<|",
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "　",
    "\x1c",
    "😀",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
)


@pytest.fixture(scope="module")
def path() -> str:
    return resolve_tokenizer_path(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def library(path) -> Tokenizer:
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def vocabulary(path) -> bpe.Vocabulary:
    return bpe.Vocabulary(path)


@pytest.fixture(scope="module")
def encode(vocabulary):
    encoder = vocabulary.encoder()
    return lambda texts: encoder(pa.array(texts)).to_pylist()


@settings(max_examples=300, deadline=None, database=None)
@given(texts=TEXTS)
def test_encode_matches_reference(encode, library, texts):
    assert encode(texts) == [library.encode(text).ids for text in texts]


@pytest.mark.parametrize(
    "length",
    [
        bpe.SHORT_WORD_LENGTH - 1,
        bpe.SHORT_WORD_LENGTH,
        bpe.SHORT_WORD_LENGTH + 1,
        50_001,
    ],
)
def test_encode_matches_reference_for_long_words_and_tied_ranks(
    encode, library, length
):
    texts = [(unit * length)[:length] for unit in ("a", "the", "=", " ", "ñan", "0")]
    assert encode(texts) == [library.encode(text).ids for text in texts]


@settings(max_examples=100, deadline=None, database=None)
@given(
    lists=st.lists(
        st.lists(st.integers(0, 300) | st.integers(50_200, 50_300)), min_size=1
    )
)
def test_decode_matches_reference(vocabulary, library, lists):
    decoded = vocabulary.decode(pa.array(lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == library.decode_batch(lists, skip_special_tokens=False)


def test_encoder_is_correct_after_cache_eviction():
    encoder = CachedWordEncoder(
        lambda words: [list(map(ord, w)) for w in words], pa.int32(), max_words=4
    )
    for text in ["a b c d e f g", "g f e h", "a h i j k l", "b"] * 2:
        assert encoder(pa.array([text])).to_pylist() == [
            list(map(ord, text.replace(" ", "")))
        ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary(resolve_tokenizer_path(queries.WORD_TOKENIZER))


def test_round_trips_edge_cases_and_empty_input(odd_docs, no_docs, path):
    decoded = bpe.decode(bpe.encode("text", path), path)
    assert odd_docs.select("doc_id", decoded).collect() == [
        (n, t or "") for n, t in EDGE_CASE_ROWS
    ]
    assert queries.compute_token_digests(no_docs).isEmpty()


def test_decode_skips_null_and_invalid_ids(spark, path):
    ids_df = spark.sql("VALUES (NULL), (array(64, NULL, -1, 65)) AS lists(ids)")
    assert collect_sorted_rows(ids_df.select(bpe.decode("ids", path))) == [
        ("",),
        ("ab",),
    ]


def test_sample_corpus_matches_reference(spark, sample, library):
    expected = []
    for doc_id, text in read_texts(sample).items():
        ids = library.encode(text).ids
        hash_inputs = ",".join(map(str, ids)), library.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (doc_id, len(ids), *(sha256(t.encode()).hexdigest() for t in hash_inputs))
        )
    assert sorted(queries.round_trip_documents(spark, sample).collect()) == sorted(
        expected
    )
