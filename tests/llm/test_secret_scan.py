"""Tests for the secret scanner. All credentials in this file are fake."""

from __future__ import annotations

import hashlib
import re
from random import Random
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_table
from tunelake.llm.secret_candidates import find_candidates
from tunelake.llm.secret_labels import FINDINGS_SCHEMA, bootstrap_findings
from tunelake.llm.secret_scan import (
    find_secrets,
    fit_secret_model,
    measure_recall,
    redact_secrets,
)
from tunelake.sources.tables import create_small_df

REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
]


def reference_matches(text, full_match=False):
    spans = [
        (kind, *match.span(0 if full_match else group))
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def make_corpus_df(spark, seed):
    return make_documents_df(
        spark, [(i, generate_text((seed, i), 40)) for i in range(200)]
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_secret_model(bootstrap_findings(make_corpus_df(spark, "training")))


def test_rules_match_reference_regexes_on_edge_cases(spark, model):
    keywords = ["token", "API_KEY", "paſſword", "toKen", "AKIA"]
    fragments = [
        *keywords,
        "=",
        " : ",
        '"',
        "'",
        " ",
        "é😀",
        "QRSTUVW",
        "abcdefab",
        "1",
    ]
    rng = Random(0)
    fuzzed_rows = [
        (100 + i, "".join(rng.choices(fragments, k=14))) for i in range(5000)
    ]
    rows = [*EDGE_CASE_ROWS, (99, f"{LONG_TEXT} secret={'x' * 3000}"), *fuzzed_rows]
    scanned_rows = find_secrets(
        with_conflicting_columns(make_documents_df(spark, rows)), model
    ).collect()
    rule_matches = [
        (
            row.doc_id,
            [tuple(span)[:3] for span in row.secrets if span.kind != "learned"],
        )
        for row in scanned_rows
    ]
    assert_same_rows(
        rule_matches, [(doc_id, reference_matches(text)) for doc_id, text in rows]
    )
    assert {kind for _, spans in rule_matches for kind, _, _ in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_model_detects_keys_missed_by_rules_without_false_positives(spark, model):
    rng = Random(0)
    keys = ["".join(rng.choices(ascii_letters + digits, k=32)) for _ in range(100)]
    non_secrets = "getElementsByTagName 192.168.100.200 2024-04-22T10 /usr/lib/python3/site annual_report_2023.pdf".split()
    texts = [
        f"{generate_text(value, 9)} {value} {generate_text(value, 3)}"
        for value in [*keys, *non_secrets]
    ]
    scanned_rows = find_secrets(
        make_documents_df(spark, enumerate(texts)), model
    ).collect()
    detected_values = {
        row.text[span.start : span.end] for row in scanned_rows for span in row.secrets
    }
    assert detected_values <= set(keys) and len(detected_values) >= 97


def test_model_meets_target_recall_on_holdout_findings(spark, model):
    holdout_pdf = bootstrap_findings(
        make_corpus_df(spark, "test"), generated=4000
    ).toPandas()
    holdout_pdf["caught"] = (
        model.probabilities(
            zip(holdout_pdf.before, holdout_pdf.value, holdout_pdf.after)
        )
        >= model.threshold
    )
    assert (
        holdout_pdf[holdout_pdf.is_secret].groupby("kind").caught.mean().min() >= 0.96
    )
    assert holdout_pdf[~holdout_pdf.is_secret].caught.mean() < 0.02


def test_full_value_after_keyword_is_a_candidate():
    texts = [
        "pwd: é!x, then",
        r'"password": "two \"odd\" words", 1',
        "auth: Bearer abc",
        'token="" and key=',
    ]
    values = [candidate.value for candidate in find_candidates(pa.array(texts))]
    assert values == ["é!x", r"two \"odd\" words", "Bearer", "abc"]


def test_redacts_passwords_with_symbols_and_alphabetic_keys(spark, model):
    # Both credentials are fake.
    texts = [
        'password = "Tr0ub4dor&3xK#9pLm"',
        "Bearer qzjxkvwpfhgmtbrdlcnsyqwx",
        "the bearer of it",
        "token = None",
    ]
    expected = ['password = "[SECRET]"', "Bearer [SECRET]", *texts[2:]]
    assert_same_rows(
        redact_secrets(make_documents_df(spark, enumerate(texts)), model),
        list(enumerate(expected)),
    )


def test_end_to_end_recall_meets_target_and_counts_non_candidates_as_misses(
    spark, model
):
    non_candidate_df = create_small_df(
        spark, [("bare", "a ", "qzjxkvwpfhgmtbrdlcnsyqwx", "", True)], FINDINGS_SCHEMA
    )
    holdout_df = bootstrap_findings(make_corpus_df(spark, "test"), generated=4000)
    recall_by_kind = dict(
        measure_recall(holdout_df.union(non_candidate_df), model).collect()
    )
    assert recall_by_kind.pop("bare") == 0
    assert {"password", "letter key"} <= set(recall_by_kind) and min(
        recall_by_kind.values()
    ) >= 0.96


def test_noisy_labels_give_calibrated_probabilities_and_lower_the_threshold(spark):
    rng = Random(0)
    positive_rates = {"ABCDEFGH": 0.9, "stuvwxyz": 0.2}
    samples = [
        ("".join(rng.choices(alphabet, k=16)), rate)
        for alphabet, rate in positive_rates.items()
        for _ in range(3000)
    ]
    findings_df = create_small_df(
        spark,
        [("key", None, value, "", rng.random() < rate) for value, rate in samples],
        FINDINGS_SCHEMA,
    )
    high_recall_model, low_recall_model = (
        fit_secret_model(findings_df, min_recall, steps=60)
        for min_recall in (0.99, 0.5)
    )
    mean_probabilities = (
        high_recall_model.probabilities(("", value, "") for value, _ in samples)
        .reshape(2, -1)
        .mean(axis=1)
    )
    assert np.abs(mean_probabilities - [0.9, 0.2]).max() < 0.05
    assert high_recall_model.threshold < 0.25 and low_recall_model.threshold == 0.5


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark, model):
    secret_row = (50, 'é😀 token = "0123456789abcdef01XY", AKIAABCDEFGHIJKLMN')
    input_df = with_conflicting_columns(
        make_documents_df(spark, [*EDGE_CASE_ROWS, secret_row])
    )
    expected_df = with_conflicting_columns(
        make_documents_df(
            spark, [*EDGE_CASE_ROWS, (50, 'é😀 token = "[SECRET]", [SECRET]')]
        )
    )
    assert_same_rows(redact_secrets(input_df, model), expected_df)


def test_falls_back_to_rules_without_training_data(spark):
    untrained_model = fit_secret_model(bootstrap_findings(make_documents_df(spark, [])))
    assert find_secrets(make_documents_df(spark, []), untrained_model).isEmpty()
    (row,) = find_secrets(
        make_documents_df(spark, [(1, "q8Zr2LmX0vTb7KwP 0123456789abcdef")]),
        untrained_model,
    ).collect()
    assert [tuple(span)[:3] for span in row.secrets] == [("hex", 17, 33)]
