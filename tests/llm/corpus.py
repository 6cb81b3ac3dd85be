"""Synthetic documents for the corpus tests."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.sources.tables import create_small_df

# Output and intermediate column names used by the operators, plus two names that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "id version key row document task words term hash weight bucket digest start end offset length ids pieces file "
    "record node leader fingerprint component_id SCORE lang_pred n_words n_hit item_ids contaminated secrets masked "
    "examples repeats quality count place a.b c`d"
).split()


def generate_text(
    seed: object,
    num_words: int,
    syllables: str = "ka ro mi tu sen al vo pe dri un ba lo",
) -> str:
    """Generate a text of random pseudo-words, deterministic for a given seed."""
    rng = Random(repr(seed))
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: object, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = Random(repr(seed)), text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = generate_text((seed, position), 1, "zu xi qo wy")
    return " ".join(words)


LONG_TEXT = "\n".join(generate_text(("long", line), 400) for line in range(300))

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n "),
    (4, "123 ... !?"),
    (5, "one"),
    (6, "ÉCOLE İstanbul STRAẞE K é 😀 日本語のテキスト x\x00y\x1cz"),
    (7, LONG_TEXT),
    *[(8, generate_text("twice", 80))] * 2,
    (9, generate_text("one id", 70)),
    (9, generate_text("two texts", 70)),
    (None, generate_text("twice", 80)),
    (None, None),
    (-(2**63), generate_text("least", 60)),
    (2**63 - 2, generate_text("greatest", 60)),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    return create_small_df(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column with the literal value 'extra' for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return df.select(
        "*", *[F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )
