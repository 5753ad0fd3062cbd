"""Synthetic training data for the PII tagger, for use with an unlabelled corpus.

Synthetic values are inserted into corpus passages, so their spans are known and the tagger learns
what ordinary text in the corpus looks like. Hard negatives, such as dates and version numbers, are
inserted without a label. Hand-labelled rows can supplement or replace the generated ones.
"""

import random
import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from adweave.llm.pii import CUE_WORDS
from adweave.llm.pii_patterns import is_card
from adweave.llm.tables import bounded_sample

# Templates per PII type. _fill_template replaces # with a digit and {name} with a generated value.
PII_TEMPLATES = {
    "email": (
        "{word}.{word}@{word}.{domain}",
        "{word}##@{word}.{word}.{domain}",
        "{word}.##@{word}#.{word}.{domain}",
        "{word} at {word} dot {domain}",
        "{word} [at] {word} [dot] {domain}",
        "{word}.{word}(at){word}.{domain}",
    ),
    "ip": (
        "{octet}.{octet}.{octet}.{octet}",
        "{hex}:{hex}:{hex}:{hex}:{hex}:{hex}:{hex}:{hex}",
    ),
    "card": (
        "{card}",
        "####.####.####.####",
        "**** **** **** ####",
        "####-****-****-####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0## #### ####",
        "0###/#######",
    ),
    "national_id": ("###-##-####", "###.###.###-##"),
    "name": ("{Title}. {Word} {Word}", "{Title} {Word} {Word}"),
    "address": (
        "## {Word} {Street}",
        "### {Word} {Street}",
        "#### {Word} {Word} {Street}",
    ),
}
HARD_NEGATIVE_TEMPLATES = (
    *(
        "#",
        "##",
        "###",
        "####",
        "#####",
        "#########",
        "################",
        "(####)",
        "[##]",
    ),
    *(
        "#.#",
        "#.##.#",
        "v#.#.#",
        "#,###.##",
        "###,###",
        "$##.##",
        "##%",
        "##-##",
        "####-####",
    ),
    *(
        "####-##-##",
        "##.##.####",
        "##/##/####",
        "##:##",
        "##:##:##",
        "###-#-##-######-#",
    ),
    *(
        "{Word} #.#.",
        "{word} #.",
        "{WORD}-{WORD} #.#.",
        "### {word} {word}",
        "## {Word} {Word}",
    ),
    *(
        "{hex}{hex}{hex}{hex}{hex}{hex}{hex}{hex}",
        '{word} = "{hex}{hex}{hex}{hex}{hex}{hex}"',
    ),
    *("{key}", "{KEY}", "{word}={key}", "{word}={hex}{hex}{hex}{hex}"),
    *(
        "https://www.{word}.{domain}/{word}",
        "{word}.{domain}",
        "{word}*** {word}***",
        "@{word}",
    ),
    *(
        "at",
        "dot",
        "{domain}",
        "{street}",
        "{title}",
        "{Title}",
        "{Title}. {Word} {word}",
    ),
)
# Sequences of these, as in headings, menus and spam, resemble names and spelled-out addresses.
FILLER_TEMPLATES = (
    *("{word}", "{word}.", "{Word}", "{Word}.", "{Word},", "{WORD}", "{Word}{Word}"),
    *(
        "A",
        "a",
        "at",
        "|",
        "{word}.{word}",
        "{Word}.{word}",
        "{word}-{word}",
        "{word}***",
    ),
)
PASSAGE_LENGTH = 120

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
_EXAMPLE_SCHEMA = pa.schema({"text": pa.string(), "spans": pa.list_(_SPAN_TYPE)})


def generate_examples(
    docs: DataFrame, n_examples: int = 10_000, seed: int = 0
) -> DataFrame:
    """Generate up to ``n_examples`` rows of ``text`` and ``spans``, about half containing PII.

    Half use passages from documents sampled by a hash of ``doc_id`` as context, and the rest use
    random words. Passages containing a digit or an @ may hold real PII and are not used.
    """
    sample_key = F.xxhash64(F.lit(seed), "doc_id")
    start = (
        F.pmod(
            F.hash(sample_key), F.greatest(F.length("text") - PASSAGE_LENGTH, F.lit(1))
        )
        + 1
    )
    passage = F.substring("text", start, PASSAGE_LENGTH)
    passages = docs.select(
        sample_key.alias("draw"),
        F.when(~passage.rlike("[0-9@]"), passage).alias("passage"),
    )
    sampled_passages = bounded_sample(passages, F.col("draw"), n_examples // 2)
    row_ids = docs.sparkSession.range(n_examples // 2, numPartitions=1)
    null_passages = row_ids.select(F.xxhash64("id", F.lit(seed)), F.lit(None))

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [_generate_example(**r) for r in batch.to_pylist()], _EXAMPLE_SCHEMA
            )

    return sampled_passages.union(null_passages).mapInArrow(
        generate_batches, from_arrow_schema(_EXAMPLE_SCHEMA)
    )


def _generate_example(draw: int, passage: str | None) -> dict:
    rng = random.Random(draw)
    words = (
        passage or _fill_template("{Word} {word} {word}, {word}. {Word} {word}", rng)
    ).split(" ")
    pii_type = rng.choice(list(PII_TEMPLATES)) if rng.random() < 0.5 else None
    template = rng.choice(PII_TEMPLATES.get(pii_type, HARD_NEGATIVE_TEMPLATES))
    if not pii_type and rng.random() < 0.5:
        runs = (
            [word] * rng.choice([1, 1, 2, 6])
            for word in rng.choices(FILLER_TEMPLATES, k=6)
        )
        template = " ".join(word for run in runs for word in run)
    value = _fill_template(template, rng)
    insert_index = rng.randint(0, len(words))
    prefix = "".join(f"{word} " for word in words[:insert_index])
    suffix = rng.choice(["", "", "", ".", ",", "!"]) + "".join(
        f" {word}" for word in words[insert_index:]
    )
    spans = [(pii_type, len(prefix), len(prefix) + len(value))] if pii_type else []
    return {"text": prefix + value + suffix, "spans": spans}


def _fill_template(template: str, rng: random.Random) -> str:
    def random_string(alphabet: str, length: int) -> str:
        return "".join(rng.choices(alphabet, k=length))

    def generate_value(name: str) -> str:
        if name == "word":
            return random_string(string.ascii_lowercase, rng.randint(2, 9))
        if name == "hex":
            return random_string("0123456789abcdef", 4)
        if name == "key":
            return random_string(string.ascii_lowercase + string.digits, 20)
        if name == "octet":
            return str(rng.randrange(256))
        if name == "card":
            payload = random_string(string.digits, 15)
            return next(
                filter(
                    is_card, (payload + check_digit for check_digit in string.digits)
                )
            )
        return rng.choice(CUE_WORDS[name].split())

    def replace_placeholder(match: re.Match) -> str:
        if (name := match[1]) is None:
            return random_string(string.digits, 1)
        apply_case = (
            str.upper if name.isupper() else str.title if name.istitle() else str
        )
        return apply_case(generate_value(name.lower()))

    return re.sub(r"#|\{(\w+)\}", replace_placeholder, template)
