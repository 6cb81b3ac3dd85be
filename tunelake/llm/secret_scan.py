"""Detect and redact credentials in a corpus.

Fixed rules match well-known formats. A character-level CNN scores every candidate with its surrounding context and
also reports those that reach a probability threshold. Probabilities are calibrated on a holdout set, which is also
used to choose a threshold that meets a target recall for every kind of secret.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelake.llm.convnet import ConvNet, sigmoid
from tunelake.llm.rows import add_arrow_columns, repartition_if_small, whole_text
from tunelake.llm.secret_candidates import (
    CONTEXT_CHARS,
    LEARNED_KIND,
    Candidate,
    find_candidates,
)
from tunelake.operators.ranking import sample_distinct_rows
from tunelake.operators.unions import union_all
from tunelake.sources.files import materialize

_SECRETS_SCHEMA = "secrets array<struct<kind: string, start: bigint, end: bigint, probability: double, match_start: bigint>>"
_TEXT_COLUMNS = ["before", "value", "after"]
_MAX_EXAMPLE_CHARS = 4096
# Holdout logits are aggregated into a histogram with at most a few thousand bins.
_BINS_PER_LOGIT, _MAX_LOGIT = 20, 50


@dataclass(frozen=True)
class SecretModel:
    """A trained network with its Platt scaling coefficients and the probability threshold for reporting a candidate."""

    network: ConvNet
    slope: float
    intercept: float
    threshold: float

    def probabilities(self, findings: Iterable[tuple[str, str, str]]) -> np.ndarray:
        """Return the calibrated probability that each ``(before, value, after)`` finding is a secret."""
        return sigmoid(
            self.slope * self.network.logits(_encode_findings(findings))
            + self.intercept
        )


def fit_secret_model(
    findings_df: DataFrame,
    min_recall: float = 0.98,
    max_examples: int = 12_000,
    steps: int = 600,
) -> SecretModel:
    """Train a model on findings with ``kind``, ``before``, ``value``, ``after`` and the label ``is_secret``.

    A quarter of the values are held out by hash. The network is trained on at most ``max_examples`` of the rest,
    with an equal quota per label and values of up to 4,096 characters. The full holdout set is used for Platt
    scaling and to find the threshold that achieves ``min_recall`` for each kind of secret. The model uses the lowest
    of these, capped at 0.5. Findings are deduplicated, unlabelled rows are dropped, and null text fields are treated
    as empty. If the holdout set has no secrets, recall cannot be estimated and the model reports only rule matches.
    """
    text_cols = [whole_text(name).alias(name) for name in _TEXT_COLUMNS]
    labelled_df = materialize(
        findings_df.dropna(subset="is_secret")
        .select("kind", *text_cols, "is_secret")
        .distinct()
    )
    is_held_out = F.pmod(F.xxhash64("value"), F.lit(4)) == 0

    train_df = labelled_df.filter(
        ~is_held_out & (F.length("value") <= _MAX_EXAMPLE_CHARS)
    )
    per_label_dfs = [
        train_df.filter(F.col("is_secret") == label) for label in (False, True)
    ]
    sampled_df = union_all(
        sample_distinct_rows(df, max_examples // 2) for df in per_label_dfs
    )
    examples = sampled_df.toArrow()
    network = ConvNet.fit(
        _encode_findings(zip(*(examples[name].to_pylist() for name in _TEXT_COLUMNS))),
        examples["is_secret"].to_numpy(),
        steps,
    )

    histogram_df = materialize(
        _build_logit_histogram(labelled_df.filter(is_held_out), network)
    )
    logit_threshold = _find_logit_threshold(histogram_df, min_recall)
    if logit_threshold is None:
        return SecretModel(network, slope=1, intercept=0, threshold=np.inf)
    slope, intercept = _calibrate(histogram_df)
    return SecretModel(
        network,
        slope,
        intercept,
        threshold=min(0.5, float(sigmoid(slope * logit_threshold + intercept))),
    )


def find_secrets(documents_df: DataFrame, model: SecretModel) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start``, ``end`` and ``probability`` of each secret in the text.

    Offsets are in code points and ``end`` is exclusive. Spans are sorted by start, then kind, and may overlap. Rule
    matches are always reported; other candidates are reported as kind ``learned`` if they reach the model's
    threshold. A span covers only the secret. Its ``match_start`` is the start of the full match: the keyword's
    offset for kind ``assign``, and ``start`` for all other kinds.

    Null or empty text gives an empty array. Texts are never truncated, duplicate rows are scanned independently, and
    empty input gives an empty result. Other columns pass through unread, and an existing ``secrets`` is replaced.
    """

    def scan_batch(texts: pa.Array) -> dict[str, object]:
        spans = [[] for _ in range(len(texts))]
        for secret, probability in _detect_secrets(texts, model):
            spans[secret.row].append(
                (secret.kind, secret.start, secret.end, probability, secret.match_start)
            )
        return {"secrets": spans}

    return add_arrow_columns(
        repartition_if_small(documents_df), scan_batch, _SECRETS_SCHEMA
    )


def redact_secrets(
    documents_df: DataFrame,
    model: SecretModel,
    mask: str = "[SECRET]",
    length_column: str | None = None,
) -> DataFrame:
    """Replace each span that ``find_secrets`` detects with ``mask``, merging overlapping spans into one mask.

    If ``length_column`` exists, it is updated to the new text length in redacted rows. All rows are kept, and all
    other values, including null texts, are unchanged.
    """

    def redact_batch(texts: pa.Array) -> dict[str, object]:
        masked_texts = [None] * len(texts)
        for row, secrets in groupby(
            (secret for secret, _ in _detect_secrets(texts, model)),
            key=lambda secret: secret.row,
        ):
            masked_texts[row] = mask.join(
                _split_around_secrets(texts[row].as_py(), secrets)
            )
        return {"masked": masked_texts}

    masked_df = add_arrow_columns(
        repartition_if_small(documents_df).select(
            F.struct("*").alias("document"), "text"
        ),
        redact_batch,
        "masked string",
    )
    redacted_document = F.col("document").withField("text", F.col("masked"))
    if length_column in documents_df.columns:
        redacted_document = redacted_document.withField(
            length_column,
            F.length("masked").cast(documents_df.schema[length_column].dataType),
        )
    document = F.when(F.isnull("masked"), F.col("document")).otherwise(
        redacted_document
    )
    return masked_df.select(document.alias("document")).select("document.*")


def measure_recall(findings_df: DataFrame, model: SecretModel) -> DataFrame:
    """Compute ``recall`` per ``kind``: the fraction of secrets fully covered by a span when scanned in context.

    A secret that never becomes a candidate counts as a false negative, as does one that the network rejects.
    """

    def scan_batch(
        texts: pa.Array, starts: pa.Array, ends: pa.Array
    ) -> dict[str, object]:
        detected = np.zeros(len(texts))
        for secret, _ in _detect_secrets(texts, model):
            if (
                secret.start <= starts[secret.row].as_py()
                and ends[secret.row].as_py() <= secret.end
            ):
                detected[secret.row] = 1
        return {"caught": detected}

    before, value, after = map(whole_text, _TEXT_COLUMNS)
    input_cols = [
        F.concat(before, value, after),
        F.length(before),
        F.length(before) + F.length(value),
    ]
    scanned_df = add_arrow_columns(
        findings_df.filter("is_secret"), scan_batch, "caught double", input_cols
    )
    return scanned_df.groupBy("kind").agg(F.avg("caught").alias("recall"))


def _detect_secrets(
    texts: pa.Array, model: SecretModel
) -> list[tuple[Candidate, float]]:
    candidates = list(find_candidates(texts))
    probabilities = model.probabilities(
        (candidate.before, candidate.value, candidate.after) for candidate in candidates
    ).tolist()
    scored = zip(candidates, probabilities)
    return [
        (candidate, probability)
        for candidate, probability in scored
        if candidate.kind != LEARNED_KIND or probability >= model.threshold
    ]


def _split_around_secrets(text: str, secrets: Iterable[Candidate]) -> Iterator[str]:
    """Yield the text segments before, between and after ``secrets``, which must be sorted by start offset."""
    cursor = 0
    for secret in secrets:
        if secret.start >= cursor:
            yield text[cursor : secret.start]
        cursor = max(cursor, secret.end)
    yield text[cursor:]


def _encode_findings(findings: Iterable[tuple[str, str, str]]) -> pa.Array:
    """Encode each character as one ASCII byte ('?' if non-ASCII), setting the high bit on the bytes of the value."""
    high_bit_table = bytes(byte | 0x80 for byte in range(256))
    encoded = (
        [
            part.encode("ascii", "replace")
            for part in (before[-CONTEXT_CHARS:], value, after[:CONTEXT_CHARS])
        ]
        for before, value, after in findings
    )
    return pa.array(
        [
            before + value.translate(high_bit_table) + after
            for before, value, after in encoded
        ],
        pa.large_binary(),
    )


def _build_logit_histogram(findings_df: DataFrame, network: ConvNet) -> DataFrame:
    """Count findings by ``kind``, label and logit bin. The ``logit`` column is the bin's lower edge."""

    def score_batch(
        values: pa.Array, left_contexts: pa.Array, right_contexts: pa.Array
    ) -> dict[str, object]:
        return {
            "logit": network.logits(
                _encode_findings(
                    zip(
                        left_contexts.to_pylist(),
                        values.to_pylist(),
                        right_contexts.to_pylist(),
                    )
                )
            )
        }

    scored_df = add_arrow_columns(
        findings_df,
        score_batch,
        "logit double",
        [F.col("value"), F.col("before"), F.col("after")],
    )
    clipped_logit = F.greatest(F.least("logit", F.lit(_MAX_LOGIT)), F.lit(-_MAX_LOGIT))
    logit_bin = F.floor(clipped_logit * _BINS_PER_LOGIT) / _BINS_PER_LOGIT
    return scored_df.groupBy("kind", "is_secret", logit_bin.alias("logit")).count()


def _find_logit_threshold(histogram_df: DataFrame, min_recall: float) -> float | None:
    kind_window = Window.partitionBy("kind")
    recall = F.sum("count").over(kind_window.orderBy(F.desc("logit"))) / F.sum(
        "count"
    ).over(kind_window)
    eligible_bins_df = (
        histogram_df.filter("is_secret")
        .withColumn("recall", recall)
        .filter(F.col("recall") >= min_recall)
    )
    return (
        eligible_bins_df.groupBy("kind")
        .agg(F.max("logit").alias("logit"))
        .agg(F.min("logit"))
        .first()[0]
    )


def _calibrate(histogram_df: DataFrame) -> tuple[float, float]:
    """Fit a logistic regression of the labels on the logits with Newton's method and return (slope, intercept)."""
    bins = (
        histogram_df.groupBy("is_secret", "logit")
        .sum("count")
        .orderBy("is_secret", "logit")
        .toArrow()
    )
    labels, logits, weights = (column.to_numpy() for column in bins.columns)
    # Platt's smoothed targets keep the coefficients finite when the network separates the labels perfectly.
    targets = np.where(
        labels, 1 - 1 / (weights[labels].sum() + 2), 1 / (weights[~labels].sum() + 2)
    )
    features = np.column_stack([logits + 0.5 / _BINS_PER_LOGIT, np.ones(len(logits))])
    coefficients = np.zeros(2)
    for _ in range(50):
        probabilities = sigmoid(features @ coefficients)
        hessian = (
            features.T * weights * probabilities * (1 - probabilities)
        ) @ features + 1e-6 * np.eye(2)
        coefficients -= np.linalg.solve(
            hessian, features.T @ (weights * (probabilities - targets))
        )
    # Keep the slope positive, since the threshold relies on probability increasing with the logit.
    return max(float(coefficients[0]), 1e-6), float(coefficients[1])
