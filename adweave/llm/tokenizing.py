"""Encode texts as token ids with the tokenizers library, caching results for repeated words."""

import json
import re
from collections.abc import Callable

import pyarrow as pa
from tokenizers import Tokenizer

from adweave.llm.bpe import byte_to_code_point_table
from adweave.llm.words import CachedWordEncoder

# Normalizers and pre-tokenizers of an uncased word-level BPE, where whitespace only delimits words.
_WORD_LEVEL_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Latin-1 letters and trailing punctuation, which the steps above only lowercase and split apart.
_PLAIN_WORD_PATTERN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")


def build_text_encoder(tokenizer_json: str) -> Callable[[pa.Array], pa.ListArray]:
    """Build a function that encodes texts without truncation, padding or added special tokens.

    ``tokenizer_json`` is the content of a tokenizer's JSON file. The ids always match the library's
    output, but an uncased word-level BPE is encoded word by word, which is about ten times faster.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    if not _is_word_level(json.loads(tokenizer_json)):
        return lambda texts: pa.array(
            map(encode, texts.to_pylist()), pa.list_(pa.uint32())
        )

    byte_table = byte_to_code_point_table()
    tokenize = tokenizer.model.tokenize

    def encode_piece(piece: str) -> list[int]:
        if piece.startswith(" "):
            return encode(piece)
        symbols = (
            piece
            if piece.isascii()
            else piece.encode().decode("latin-1").translate(byte_table)
        )
        return [token.id for token in tokenize(symbols)]

    def pre_tokenize(word: str) -> tuple[str, ...]:
        """Split a plain word for the model. A space prefix flags others for the full pipeline."""
        match = _PLAIN_WORD_PATTERN.fullmatch(word)
        return (match[1].lower(), match[2]) if match else (f" {word}",)

    piece_encoder = CachedWordEncoder(
        lambda pieces: list(map(encode_piece, pieces)), pa.uint32()
    )

    def encode_words(words: list[str]) -> pa.ListArray:
        return piece_encoder.code_lists(
            pa.array(list(map(pre_tokenize, words)), pa.list_(pa.string()))
        )

    return CachedWordEncoder(encode_words, pa.uint32())


def _is_word_level(config: dict) -> bool:
    steps = [
        *(config["normalizer"] or {}).get("normalizers", ()),
        *(config["pre_tokenizer"] or {}).get("pretokenizers", ()),
    ]
    # Added tokens must not span multiple words or be able to occur inside a plain word.
    contents = (token["content"] for token in config["added_tokens"])
    return steps == _WORD_LEVEL_STEPS and all(
        re.fullmatch(r"[<\[]\S*", text) for text in contents
    )
