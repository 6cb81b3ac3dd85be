"""Document quality scoring with a byte-level convolutional network."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelake.llm.convnet import ConvNet, sigmoid
from tunelake.llm.rows import add_arrow_columns, repartition_if_small, whole_text
from tunelake.operators.ranking import sample_distinct_rows
from tunelake.sources.files import materialize


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 6000,
    max_bytes: int = 32 << 20,
    steps: int = 500,
) -> ConvNet:
    """Train a binary ``quality`` classifier on document text alone, joining ``labels`` on ``doc_id``.

    The network is trained on a hash-based sample of at most ``max_examples`` labeled documents whose full texts total
    at most ``max_bytes``. Labels that are null, are not 0 or 1, or have no matching document are ignored. Duplicate
    rows count once, and conflicting labels are both used. With no training examples, every score is 0.5.
    """
    valid_labels = labels.filter(
        F.col("quality").isin(0, 1) & F.isnotnull("doc_id")
    ).select("doc_id", "quality")
    texts = documents.select("doc_id", whole_text().alias("text")).filter(
        F.octet_length("text") <= max_bytes
    )
    matched_labels = valid_labels.join(
        documents.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled = texts.join(
        F.broadcast(sample_distinct_rows(matched_labels, max_examples)), "doc_id"
    ).distinct()
    examples = _collect_bounded_sample(sampled, max_examples, max_bytes)
    return ConvNet.fit(
        examples["text"].combine_chunks(), examples["quality"].to_numpy(), steps
    )


def score_quality(documents: DataFrame, model: ConvNet) -> DataFrame:
    """Add a ``score`` column with the predicted probability that each text has quality 1.

    Every chunk of a text contributes, regardless of text length. Null texts are scored as empty strings, duplicate
    rows are each scored, and empty input returns no rows. Other columns pass through without being read, and an
    existing ``score`` column is replaced.
    """

    def score_batch(texts: pa.Array) -> dict[str, object]:
        return {"score": sigmoid(model.logits(texts))}

    return add_arrow_columns(
        repartition_if_small(documents), score_batch, "score double"
    )


def _collect_bounded_sample(
    sampled: DataFrame, max_examples: int, max_bytes: int
) -> pa.Table:
    """Collect the first examples in hash order that fit within ``max_examples`` and ``max_bytes``.

    Examples are selected using their sizes, so only the selected texts are collected to the driver.
    """
    sort_keys = ["lot", "quality"]
    candidates = materialize(
        sampled.withColumns(
            {"lot": F.xxhash64("doc_id", "text"), "size": F.octet_length("text")}
        )
    )
    sizes = (
        candidates.select(*sort_keys, "size").orderBy(*sort_keys).limit(max_examples)
    )
    cumulative_bytes = F.sum("size").over(Window.orderBy(*sort_keys))
    selected = sizes.withColumn("bytes", cumulative_bytes).filter(
        F.col("bytes") <= max_bytes
    )
    examples = candidates.join(F.broadcast(selected), sort_keys, "left_semi").toArrow()
    return examples.sort_by([(name, "ascending") for name in sort_keys])
