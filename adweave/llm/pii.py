"""PII detection with validated regex matches and a conditional random field (CRF).

The CRF's only features are token shapes, such as "a capitalised word" or "four digits with no
preceding space", and a few cue words. It can therefore be trained on a small labelled dataset, and
detects formats the regexes miss: national phone numbers, spelled-out email addresses and names
after a title. Each task decodes its own lines in batches, with no shuffle.
"""

import re
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from adweave.llm.crf import ChainCrf
from adweave.llm.pii_patterns import is_card, find_regex_spans
from adweave.llm.tables import bounded_sample
from adweave.llm.words import CachedWordEncoder, iter_text_slices, unpack_lists
from adweave.storage.scratch import materialize

REGEX_PII_TYPES = ("email", "ip", "card", "phone")
PII_TYPES = (*REGEX_PII_TYPES, "national_id", "name", "address")

# Words that often appear in or next to PII, grouped by role.
CUE_WORDS = {
    "at": "at",
    "dot": "dot",
    "domain": "com org net edu gov",
    "title": "mr mrs ms miss dr prof herr frau monsieur madame señor señora",
    "street": "street road avenue lane drive boulevard",
}

_CUE_ROLES = {word: role for role, words in CUE_WORDS.items() for word in words.split()}
_PUNCTUATION = "@.-+():/_,[]*"
_SHAPES = (
    *(
        "letter",
        "lower",
        "Capital",
        "UPPER",
        "miXed",
        "sign",
        "octet",
        "card",
        "long number",
    ),
    *("9" * n for n in range(1, 12)),
    *_PUNCTUATION,
    *CUE_WORDS,
)
# Each shape has two symbols: its ID after whitespace, and ID + 1 directly after another token.
_SHAPE_IDS = {shape: 2 * index + 1 for index, shape in enumerate(_SHAPES)}
_TOKEN_PATTERN = re.compile(r"[^\W\d_]+|[0-9]+|[^ \t\n\v\f\r]")
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "learned": pa.bool_(),
        }
    )
)


def fit_tagger(examples: DataFrame, max_examples: int = 10_000) -> ChainCrf:
    """Train a CRF tagger on short rows of ``text`` and ``spans`` (``kind``, ``start``, ``end``).

    Samples at most ``max_examples`` rows by hash. Null texts, null spans and types not in
    ``PII_TYPES`` are ignored. A tagger trained on no examples detects nothing.
    """
    valid_spans = F.filter(
        F.coalesce("spans", F.array()),
        lambda span: span["kind"].isin(*PII_TYPES) & (span["start"] < span["end"]),
    )
    valid_examples = examples.where(F.col("text").isNotNull()).select(
        "text", valid_spans.alias("spans")
    )
    sample_key = F.xxhash64("text", "spans")
    sample = bounded_sample(
        materialize(valid_examples), sample_key, max_examples
    ).toArrow()
    symbols, line_offsets, _ = _encode_shapes(
        sample["text"].combine_chunks(), _build_shape_encoder()
    )
    tags = [
        max(
            (
                _get_tag_id(s["kind"])
                for s in row["spans"]
                if s["start"] <= offset < s["end"]
            ),
            default=0,
        )
        for row in sample.to_pylist()
        for offset in map(re.Match.start, _TOKEN_PATTERN.finditer(row["text"]))
    ]
    n_symbols = 2 * len(_SHAPES) + 1
    n_tags = len(PII_TYPES) + 1
    return ChainCrf.fit(
        symbols, np.array(tags, np.int8), line_offsets, n_symbols, n_tags
    )


def find_spans(text: Column | str, tagger: ChainCrf) -> Column:
    """Return the PII spans in a text of any length, sorted by start and then ``PII_TYPES`` order.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and a ``learned``
    flag set if the tagger predicted it. All regex spans are kept, and predicted spans are added
    only if they overlap none of them. Null and empty texts have no spans. This is a column
    expression, so duplicate rows and null or missing other columns are unaffected.
    """

    @F.arrow_udf(from_arrow_type(_SPANS_TYPE))
    def detect_pii_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        shape_encoder = _build_shape_encoder()
        for texts in iter_text_slices(batches):
            symbols, line_offsets, text_offsets = _encode_shapes(texts, shape_encoder)
            tags = np.split(tagger.decode(symbols, line_offsets), text_offsets[1:-1])
            yield pa.array(
                list(map(_extract_spans, texts.to_pylist(), tags)), _SPANS_TYPE
            )

    return detect_pii_udf(text)


def redact(text: Column | str, spans: Column | str) -> Column:
    """Replace each span from :func:`find_spans` with ``<kind>``. Null texts stay null."""

    def redact_text(text: str | None, spans: list[dict] | None) -> str | None:
        parts, cursor = [], 0
        for span in spans or ():
            if span["end"] > cursor:
                parts += [text[cursor : span["start"]], f"<{span['kind']}>"]
                cursor = span["end"]
        return "".join([*parts, text[cursor:]]) if parts else text

    @F.arrow_udf("string")
    def redact_pii_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(redact_text, texts.to_pylist(), span_lists.to_pylist()), pa.string()
        )

    return redact_pii_udf(text, spans)


def _get_tag_id(pii_type: str) -> int:
    return PII_TYPES.index(pii_type) + 1


def _get_token_shape(token: str) -> str:
    if token.isalpha():
        if role := _CUE_ROLES.get(token.lower()):
            return role
        if len(token) == 1:
            return "letter"
        if token.islower():
            return "lower"
        return "Capital" if token.istitle() else "UPPER" if token.isupper() else "miXed"
    if not "0" <= token[0] <= "9":
        return token if token in _PUNCTUATION else "sign"
    if len(token) > 11:
        return "card" if is_card(token) else "long number"
    return "octet" if len(token) == 3 and "100" <= token <= "255" else "9" * len(token)


def _build_shape_encoder() -> CachedWordEncoder:
    def encode_word(word: str) -> list[int]:
        return [
            _SHAPE_IDS[_get_token_shape(token)] + (i > 0)
            for i, token in enumerate(_TOKEN_PATTERN.findall(word))
        ]

    return CachedWordEncoder(lambda words: list(map(encode_word, words)), pa.int16())


def _encode_shapes(
    texts: pa.Array, shape_encoder: CachedWordEncoder
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a flat array of token shape symbols, plus the line and text offsets into it."""
    lines = pc.split_pattern(texts, "\n")
    symbols, line_offsets = unpack_lists(shape_encoder(lines.values))
    return symbols, line_offsets, line_offsets[lines.offsets.to_numpy()]


def _extract_spans(text: str, tags: np.ndarray) -> list[tuple[str, int, int, bool]]:
    spans = [(*span, False) for span in find_regex_spans(text)]
    if tags.any():
        regex_mask = np.zeros(len(text), bool)
        for _, start, end, _ in spans:
            regex_mask[start:end] = True
        for pii_type, start, end in _tags_to_spans(text, tags):
            if not regex_mask[start:end].any():
                spans.append((pii_type, start, end, True))
    return sorted(spans, key=lambda span: (span[1], _get_tag_id(span[0])))


def _tags_to_spans(text: str, tags: np.ndarray) -> list[tuple[str, int, int]]:
    """Merge consecutive tokens with the same tag into spans, without crossing line breaks."""
    spans = []
    for i, token in zip(
        np.flatnonzero(tags), compress(_TOKEN_PATTERN.finditer(text), tags.tolist())
    ):
        start = token.start()
        if i and tags[i - 1] == tags[i] and "\n" not in text[spans[-1][2] : start]:
            _, start, _ = spans.pop()
        spans.append((PII_TYPES[tags[i] - 1], start, token.end()))
    return spans
