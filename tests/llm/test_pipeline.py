"""Tests for each stage of the corpus pipeline. The credential in the fixture data is fake."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import assert_same_rows
from tunelake.llm import __main__ as command_line
from tunelake.sources.files import materialize
from tunelake.sources.tables import create_small_df

BENCHMARK_ITEM = generate_text("item", 30)
FIXTURE_ROWS = [
    *[(100 + i, generate_text(i, 300)) for i in range(30)],
    (200, generate_text(0, 300).upper()),
    (201, generate_text(1, 300) + " ka"),
    (202, f"{generate_text('host', 100)} {BENCHMARK_ITEM}"),
    (203, f"{generate_text('leak', 50)} password=correct-horse-battery"),
]


def write_source_dir(spark, folder, rows):
    document_rows = [
        (
            *row,
            "ka" if row in FIXTURE_ROWS else None,
            None,
            len(row[1]) if row[1] else None,
        )
        for row in rows
    ]
    documents_df = create_small_df(
        spark,
        document_rows,
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
    )
    with_conflicting_columns(documents_df).write.parquet(f"{folder}/documents.parquet")
    create_small_df(
        spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    ).write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_language_filter_drops_only_gibberish_and_unknown_languages(spark):
    syllable_sets = [
        "ka ro mi tu sen al vo",
        "th sh ing ed ou wh er",
        "le eau ai ent que oi",
        "sch ich ung ge au en",
    ]
    rows = [
        (syllables[:2], generate_text(seed, 80, syllables))
        for syllables in syllable_sets
        for seed in range(40)
    ]
    rows += [
        (None, generate_text("unseen", num_words, syllables))
        for syllables in syllable_sets
        for num_words in (1, 5, 400)
    ]
    rows += [
        (
            None,
            " ".join(
                generate_text(
                    "mixed", 30 + 90 * (syllables == syllable_sets[0]), syllables
                )
                for syllables in syllable_sets
            ),
        )
    ]
    # Synthetic gibberish and a synthetic language that is absent from the training data.
    invalid_rows = [
        (None, generate_text(0, 60, syllables))
        for syllables in (
            " ".join("abcdefghijklmnopqrstuvwxyz"),
            "ka szy prz nie wa ro ej",
        )
    ]
    input_df = create_small_df(
        spark, [*rows, *invalid_rows], "lang string, text string"
    )
    assert_same_rows(corpus_pipeline.filter_languages(spark, input_df, ""), rows)


def test_duplicates_do_not_displace_language_training_samples(spark):
    unique_rows = [("ka", generate_text(seed, 80)) for seed in range(12)]
    input_df = create_small_df(
        spark, [*unique_rows, *[("ka", "404")] * 200_000], "lang string, text string"
    )
    # Synthetic gibberish.
    gibberish_df = create_small_df(
        spark,
        [(None, generate_text(0, 60, " ".join("abcdefghijklmnopqrstuvwxyz")))],
        input_df.schema,
    )
    assert_same_rows(
        corpus_pipeline.filter_languages(spark, input_df.union(gibberish_df), ""),
        unique_rows,
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_source_dir(spark, tmp_path, [])).isEmpty()


def test_job_runs_from_cli(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    source_dir = write_source_dir(spark, tmp_path, FIXTURE_ROWS)
    output_dir = str(tmp_path / "result")
    command_line.main(
        ["benchmark_contamination", "--source", source_dir, "--output", output_dir]
    )
    assert_same_rows(
        spark.read.parquet(output_dir).filter("contaminated").select("doc_id"), [(202,)]
    )
