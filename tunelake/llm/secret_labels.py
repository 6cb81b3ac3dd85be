"""Bootstrap labelled training data for the secret scanner from a corpus with no reviewed findings.

The corpus supplies the unambiguous labels: rule matches are positives, while numbers, hostnames and compound words
are negatives. It has no labelled examples of what the rules miss, so random keys in other formats, and benign
tokens that resemble them, are generated with corpus text as context. No generated value is a real credential.
"""

from __future__ import annotations

import base64
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tunelake.llm.rows import split_batches, repartition_if_small, whole_text
from tunelake.llm.secret_candidates import (
    CONTEXT_CHARS,
    LEARNED_KIND,
    find_candidates,
    ends_with_keyword,
)
from tunelake.operators.ranking import hash_to_unit_interval

FINDINGS_SCHEMA = (
    "kind string, before string, value string, after string, is_secret boolean"
)

_BENIGN_PATTERNS = {
    "number": r"[0-9]+([.-][0-9]+)*",
    "host": r"([a-z][a-z-]*[0-9]{0,3}\.)+[a-z]{2,6}",
    "words": r"[A-Za-z][a-z]+([._-]?[A-Z][a-z]{2,}|[._-][a-z]+)*[._-]?[0-9]{0,4}",
}
# Words that are common in variable names, file names and URLs.
_NAME_WORDS = (
    "account add api app buffer build cache client config count create data default docs error event file get handler "
    "image index item library list load manager message model name page parse query read release report request "
    "response server service session set source static string table test update user value version view write"
).split()
# (prefix, suffix) pairs for values that are not simply surrounded by spaces.
_SECRET_CONTEXTS = [
    ("Authorization: Bearer ", ""),
    ("key=", ""),
    ('"auth": "', '",'),
    ("ACCESS_KEY='", "'"),
    ("pwd: ", ""),
]
_BENIGN_CONTEXTS = [
    ("name=", ""),
    ('"id": "', '",'),
    ("FILE='", "'"),
    ("version: ", ""),
    ("", "("),
    ("", "@example.org"),
]
_KEYWORDS = "password passwd pwd passphrase secret token api_key access_key auth credentials".split()
_SYMBOLS = "!#$%&()*+,-./:;<=>?@[]^_{|}~"


def _random_string(random: Random, alphabet: str, min_length: int = 16) -> str:
    return "".join(random.choices(alphabet, k=random.randint(min_length, 48)))


def _random_words(random: Random) -> list[str]:
    """Return a mix of common words and pseudowords, so the network generalises instead of memorising a word list."""

    def make_pseudoword() -> str:
        pattern = "".join(
            random.choices(["cv", "cvc", "vc", "ccv", "cvcc"], k=random.randint(1, 3))
        )
        return "".join(
            random.choice("aeeiouy" if kind == "v" else "bcdfghjkllmnnpqrrssttvwxz")
            for kind in pattern
        )

    return [
        random.choice([word, make_pseudoword()])
        for word in random.sample(_NAME_WORDS, random.randint(3, 5))
    ]


def _random_dotted_number(random: Random, num_parts: int, max_value: int) -> str:
    return ".".join(str(random.randint(0, max_value)) for _ in range(num_parts))


def _random_keyword_context(random: Random, value: str) -> tuple[str, str]:
    needs_quotes = " " in value or value[-1] in ".,;"
    if not needs_quotes and random.random() < 0.25:
        return random.choice(["Authorization: Bearer ", "Bearer ", "bearer "]), ""
    keyword = random.choice([str.lower, str.lower, str.upper, str.title])(
        random.choice(_KEYWORDS)
    )
    quote = random.choice(['"', "'"] if needs_quotes else ['"', "'", ""])
    return keyword + random.choice(["=", " = ", ": ", '": ']) + quote, quote


def _random_word_password(random: Random) -> str:
    words = (
        random.choice([word, word.title()]).replace(*random.choice(["o0", "a4", "e3"]))
        for word in _random_words(random)
    )
    return (
        random.choice("!#$%&*@").join(words)[: random.randint(6, 16)]
        + f"{random.randint(0, 99)}!"
    )


_SECRET_GENERATORS: dict[str, Callable[[Random], str]] = {
    "alphanumeric key": lambda random: _random_string(
        random, ascii_letters + digits, 14
    ),
    "one-case key": lambda random: _random_string(
        random, random.choice([ascii_lowercase, ascii_uppercase, "ABCDEF"]) + digits, 20
    ),
    "prefixed key": lambda random: random.choice(["sk_", "pat_", "key_live_"])
    + _random_string(random, ascii_letters + digits),
    "base64 key": lambda random: base64.b64encode(
        random.randbytes(random.randint(14, 96))
    ).decode(),
    "signed token": lambda random: ".".join(
        _random_string(random, ascii_letters + digits + "_-") for _ in range(3)
    ),
}
_BENIGN_GENERATORS: dict[str, Callable[[Random], str]] = {
    "identifier": lambda random: random.choice(["", "get", "on"])
    + "".join(map(str.title, _random_words(random))),
    "file name": lambda random: f"{random.choice('_-').join(_random_words(random))}_{random.randint(1, 2030)}.csv",
    "path": lambda random: f"/{'/'.join(_random_words(random))}/v{random.randint(1, 99)}",
    "constant": lambda random: f"{'_'.join(_random_words(random)).upper()}{random.choice([8, 16, 32, 64])}",
    "release": lambda random: f"{random.choice(_NAME_WORDS)}-{_random_dotted_number(random, 3, 20)}-rc{random.randint(1, 9)}",
    "address": lambda random: _random_dotted_number(random, 4, 255),
    "host": lambda random: f"{random.choice(_NAME_WORDS)}{random.randint(1, 99)}.{random.choice(_NAME_WORDS)}.example",
    "time": lambda random: f"{random.randint(1990, 2030)}-{random.randint(1, 12):02}-{random.randint(1, 28):02}T10",
    "uuid": lambda random: str(uuid.UUID(int=random.getrandbits(128), version=4)),
}
# Generators for values that are only candidates when they follow a keyword, keyed by the is_secret label.
_KEYWORD_VALUE_GENERATORS: dict[bool, dict[str, Callable[[Random], str]]] = {
    True: {
        "password": lambda random: _random_string(
            random, ascii_letters + digits + _SYMBOLS
        )[: random.randint(10, 32)],
        "respelled password": _random_word_password,
        "letter key": lambda random: _random_string(
            random, random.choice([ascii_lowercase, ascii_uppercase]), 20
        ),
    },
    False: {
        "word": lambda random: random.choice([str.lower, str.title])(
            _random_words(random)[0]
        ),
        "literal": lambda random: random.choice(
            "None null true false required of the 0 3600 ********".split()
        ),
        "placeholder": lambda random: random.choice(
            ["${%s}", "<%s>", "self.%s", "%s()"]
        )
        % _random_words(random)[0],
    },
}


def bootstrap_findings(documents_df: DataFrame, generated: int = 8000) -> DataFrame:
    """Return labelled findings from all documents, plus about ``generated`` synthetic ones, as ``FINDINGS_SCHEMA``.

    Synthetic findings use document text as context. Ambiguous candidates are omitted, since classifying them is
    the model's job. Empty input gives an empty result.
    """
    schema = to_arrow_schema(StructType.fromDDL(FINDINGS_SCHEMA))
    examples_per_doc = generated / max(documents_df.count(), 1)

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            findings = list(_label_unambiguous_findings(batch["text"]))
            for row in batch.filter(batch["examples"].cast(pa.bool_())).to_pylist():
                findings += _generate_synthetic_findings(row["text"], row["examples"])
            yield pa.RecordBatch.from_pylist(
                [dict(zip(schema.names, finding)) for finding in findings], schema
            )

    # Use hash-based stochastic rounding, since a large corpus has far more documents than requested examples.
    num_examples = F.floor(examples_per_doc + hash_to_unit_interval("text"))
    return (
        repartition_if_small(documents_df)
        .select(whole_text().alias("text"), num_examples.alias("examples"))
        .mapInArrow(label_batches, FINDINGS_SCHEMA)
    )


def _label_unambiguous_findings(texts: pa.Array) -> Iterator[tuple]:
    for candidate in find_candidates(texts):
        if candidate.kind != LEARNED_KIND:
            yield candidate.kind, candidate.before, candidate.value, candidate.after, True
        elif ends_with_keyword(candidate.before):
            continue
        elif benign_kinds := [
            kind
            for kind, pattern in _BENIGN_PATTERNS.items()
            if re.fullmatch(pattern, candidate.value)
        ]:
            yield benign_kinds[
                0
            ], candidate.before, candidate.value, candidate.after, False


def _generate_synthetic_findings(text: str, count: int) -> Iterator[tuple]:
    random = Random(zlib.crc32(text.encode()))
    for _ in range(count):
        is_secret = random.random() < 0.5
        generators = (
            _SECRET_GENERATORS if is_secret else _BENIGN_GENERATORS
        ) | _KEYWORD_VALUE_GENERATORS[is_secret]
        kind, generate_value = random.choice(list(generators.items()))
        value = generate_value(random)
        typical_contexts = _SECRET_CONTEXTS if is_secret else _BENIGN_CONTEXTS
        # Context is only a weak signal, so some values get no prefix or suffix and some get the opposite label's.
        prefix, suffix = random.choice(
            random.choice(
                [typical_contexts, _SECRET_CONTEXTS + _BENIGN_CONTEXTS, [("", "")]]
            )
        )
        if kind in _KEYWORD_VALUE_GENERATORS[is_secret]:
            prefix, suffix = _random_keyword_context(random, value)
        position = random.randint(0, len(text))
        left_chars, right_chars = (
            random.choice([0, CONTEXT_CHARS, CONTEXT_CHARS, CONTEXT_CHARS])
            for _ in range(2)
        )
        before = f"{text[max(position - left_chars, 0) : position]} {prefix}".lstrip()[
            -CONTEXT_CHARS:
        ]
        after = f"{suffix} {text[position : position + right_chars]}".rstrip()[
            :CONTEXT_CHARS
        ]
        yield kind, before, value, after, is_secret
