"""Pipeline from raw documents to training sequences: language filter, deduplication, decontamination, redaction, packing.

Every stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the
source directory. All stages but the last preserve the input columns, including extra ones, and every stage returns
an empty table for empty input. Texts are never truncated, regardless of length.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.llm.decontamination import drop_contaminated
from tunelake.llm.jobs import PACKING_END_ID, PACKING_TOKENIZER, read_table
from tunelake.llm.language import (
    fit_language_model,
    fit_spelling_model,
    filter_by_spelling,
    filter_by_language,
)
from tunelake.llm.near_duplicates import drop_near_duplicates
from tunelake.llm.packing import explode_pieces, pack_documents
from tunelake.llm.secret_labels import bootstrap_findings
from tunelake.llm.secret_scan import fit_secret_model, redact_secrets
from tunelake.llm.tokenizer import resolve_tokenizer_path
from tunelake.session import build_session
from tunelake.sources.files import materialize, materialized


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents identified as one of the languages learned from the ``lang`` column.

    Drops texts that are null, contain no letters or use an unknown script. Also drops gibberish and unseen languages
    whose spelling likelihood is far below that of held-out documents, unless they have only a few words. A row's own
    ``lang``, null or not, is ignored when filtering, and duplicate rows are kept or dropped together. If no language
    can be learned, every text containing a letter is kept. The language and spelling models are trained on all
    labelled rows.
    """
    model = fit_language_model(docs, examples_per_language=None)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    # Materialize between the filters: running both in one task would double an executor's Python workers and their memory.
    identified_df = materialize(filter_by_language(docs, model))
    return filter_by_spelling(identified_df, model, fit_spelling_model(docs, model))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, linking SimHashes of 4-word shingles within Hamming distance 4.

    The lowest id is kept, with nulls last. Null and blank texts form one cluster, and duplicate rows collapse to one.
    """
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap the source directory's ``benchmark`` table.

    Null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in every text and update ``n_chars`` for the texts that change.

    All rows are kept, including duplicates, and null texts remain null.
    """
    return redact_secrets(
        docs, fit_secret_model(bootstrap_findings(docs)), length_column="n_chars"
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece with its position and token ids.

    Every row is packed regardless of its id. A null or empty text yields only the end token.
    """
    return explode_pieces(
        pack_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID)
    )


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each output as Parquet in the shared directory."""
    return _read_stage_output(spark, sf_dir, len(STAGES) - 1)


@materialized
def _read_stage_output(spark: SparkSession, sf_dir: str, number: int) -> DataFrame:
    """Return a stage's materialized output. The previous stage's output is deleted once consumed."""
    _, stage = STAGES[number]
    return stage(
        spark,
        (
            _read_stage_output(spark, sf_dir, number - 1)
            if number
            else read_table(spark, sf_dir)
        ),
        sf_dir,
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a table of documents into packed training sequences."
    )
    parser.add_argument(
        "--source", required=True, help="folder of the tables documents and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the packed pieces as Parquet"
    )
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.source).write.parquet(
        arguments.output
    )
