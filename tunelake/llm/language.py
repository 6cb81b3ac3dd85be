"""Span-level language identification for documents.

The candidate languages for a word are those that use its script. Naive Bayes scores each candidate on character
unigram, character trigram and whole-word features, and Viterbi decoding labels the words with a penalty for each
language switch.

These scores only rank languages against each other. To check whether a text fits any language at all, its surprisal
(the negative log-likelihood of its character trigrams) is compared with that of held-out documents.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.llm.arrays import (
    group_values_by_row,
    lengths_to_offsets,
    runs,
    make_struct_array,
)
from tunelake.llm.rows import (
    add_arrow_columns,
    split_batches,
    repartition_if_small,
    whole_text,
)
from tunelake.llm.viterbi import decode_best_spans
from tunelake.operators.ordered import with_preceding_sum
from tunelake.operators.ranking import hash_to_unit_interval
from tunelake.sources.files import materialize

UNDETERMINED = "und"

# Inclusive Unicode code point ranges of the common scripts. All other letters map to a single fallback script.
SCRIPT_RANGES = {
    "Latin": [
        (0x0041, 0x02FF),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

_NO_LETTER, _MARK, _OTHER_SCRIPT = 0, 1, 2
_NUM_SCRIPTS = _OTHER_SCRIPT + 1 + len(SCRIPT_RANGES)
_MIN_SCRIPT_SHARE = 0.02

# Unigrams, trigrams and words each have a hashed count table. The weights compensate for their correlation.
_TABLE_BITS = (14, 17, 17)
_TABLE_WEIGHTS = (0.2, 0.35, 1.0)
_TABLE_OFFSETS = lengths_to_offsets(
    [*(1 << bits for bits in _TABLE_BITS), _NUM_SCRIPTS]
)
_SMOOTHING = 0.05
_POINTS_PER_NAT = 64
_MAX_NATS_PER_WORD = 6

# Threshold margin above a language's median per-letter surprisal: in median absolute deviations, with a floor in nats.
_LIMIT_DEVIATIONS, _MIN_LIMIT_NATS = 6, 1.5
# Approximate per-text allowance for letters that fit no language, such as a name or a key.
_FREE_LETTERS = 32
_UNSEEN_NATS = np.log((1 << _TABLE_BITS[1]) / _SMOOTHING)

_RESULT_SCHEMA = "lang_pred string, score double, lang_spans array<struct<start: bigint, end: bigint, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """Trained ``languages``, most frequent first, with one row per language in the score ``tables`` and ``scripts``."""

    languages: Sequence[str]
    tables: Sequence[np.ndarray]
    scripts: np.ndarray


@dataclass(frozen=True)
class SpellingModel:
    """Trigram surprisals (``surprises``) and per-letter thresholds (``limits``) for each model language, in nats."""

    surprises: np.ndarray
    limits: np.ndarray


def fit_language_model(
    documents: DataFrame,
    examples_per_language: int | None = 3000,
    max_languages: int = 512,
) -> LanguageModel:
    """Train on the ``text`` of about ``examples_per_language`` hash-sampled documents for each non-null ``lang``.

    Features are counted per partition and aggregated by Spark, so only fixed-size tables are collected. Texts with
    no letters or with the label ``und`` are ignored, so the model may contain no languages. Sampled texts are
    deduplicated. Pass ``examples_per_language=None`` to train on all texts.

    The model takes about 0.5 MB per language and is sent to every task, so exceeding ``max_languages`` is an error.
    """
    labelled = documents.select(
        F.col("lang").cast("string").alias("lang"), "text"
    ).filter(F.col("lang") != UNDETERMINED)
    language_counts = (
        labelled.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .take(max_languages + 1)
    )
    if len(language_counts) > max_languages:
        raise ValueError(
            f"The column lang has over {max_languages} values. Raise max_languages if all are languages."
        )
    languages = [language for language, _ in language_counts]

    language_id = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    ).cast("int")
    train_df = repartition_if_small(labelled)
    if examples_per_language is not None:
        sample_fractions = F.lit(
            [examples_per_language / count for _, count in language_counts]
        ).cast("array<double>")
        train_df = train_df.filter(
            hash_to_unit_interval("text") < F.get(sample_fractions, language_id)
        )
    texts = train_df.select(language_id.alias("language"), whole_text().alias("text"))

    counts = _collect_feature_counts(texts, len(languages), 0, int(_TABLE_OFFSETS[-1]))
    trained_ids = np.flatnonzero(counts.any(axis=1))
    *feature_counts, script_counts = np.split(
        counts[trained_ids], _TABLE_OFFSETS[1:-1], axis=1
    )
    return LanguageModel(
        languages=[languages[i] for i in trained_ids],
        tables=[
            _build_score_table(table, weight)
            for table, weight in zip(feature_counts, _TABLE_WEIGHTS)
        ],
        scripts=script_counts
        >= _MIN_SCRIPT_SHARE * script_counts.sum(axis=1, keepdims=True),
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, switch_penalty: float = 14
) -> DataFrame:
    """Add ``lang_spans`` for the full text, the dominant language ``lang_pred`` and a ``score`` to each row.

    Span offsets are in code points, end-exclusive, and each language switch costs ``switch_penalty`` nats. The dominant
    language has the most letters, with ties going to the more frequent language. The score is its fraction of the
    letters, with each span weighted by its label probability and letters in unknown scripts contributing 0.

    Null texts and texts without letters get ``und``, score 0 and no spans, as do all texts if the model has no
    languages. Texts are never truncated, duplicate rows are labelled independently, and empty input returns no rows.
    Other columns are passed through unread, except that existing columns with the output names are overwritten.
    """
    predict = partial(
        _predict_languages, model=model, penalty=round(switch_penalty * _POINTS_PER_NAT)
    )
    return add_arrow_columns(repartition_if_small(documents), predict, _RESULT_SCHEMA)


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.25,
) -> DataFrame:
    """Keep rows, unchanged, that reach ``min_score`` for one of ``languages`` (default: all model languages)."""
    predictions = identify_languages(
        documents.select(F.struct("*").alias("document"), "text"), model
    )
    is_target_language = F.col("lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    return predictions.filter(
        is_target_language & (F.col("score") >= min_score)
    ).select("document.*")


def fit_spelling_model(documents: DataFrame, model: LanguageModel) -> SpellingModel:
    """Fit trigram surprisals and thresholds on all documents in each model language. Texts are deduplicated.

    A quarter of the texts is held out by hash to calibrate the thresholds, and the rest provide the trigram counts.
    Thresholds are based on exact medians so that noisy examples do not inflate them. A language with too few texts
    for both training and calibration rejects nothing.
    """
    num_languages = len(model.languages)
    language_id = (
        F.array_position(
            F.lit(list(model.languages)).cast("array<string>"),
            F.col("lang").cast("string"),
        )
        - 1
    )
    labelled = documents.select(
        language_id.cast("int").alias("language"), "text"
    ).filter(F.col("language") >= 0)
    examples = repartition_if_small(labelled).select(
        "language", whole_text().alias("text")
    )
    is_held_out = F.pmod(F.xxhash64("language", "text"), F.lit(4)) == 0

    start, end = _TABLE_OFFSETS[1:3].tolist()
    counts = _collect_feature_counts(
        examples.filter(~is_held_out), num_languages, start, end
    )
    probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    surprisals = -np.log((1 - _SMOOTHING) * probs + _SMOOTHING / (end - start))

    def compute_mean_surprisal(
        texts: pa.Array, language_ids: pa.Array
    ) -> dict[str, object]:
        words = _LetterRuns(texts)
        nats = surprisals[
            np.repeat(language_ids.to_numpy(), np.diff(words.text_starts))[:-1],
            words.features[1],
        ]
        total = words.sum_by_text(words.sum_by_word(nats.astype(float)))
        return {
            "surprise": total
            / np.maximum(words.sum_by_text(words.ends - words.starts), 1)
        }

    held_out = examples.filter(is_held_out).distinct()
    scored = add_arrow_columns(
        held_out,
        compute_mean_surprisal,
        "surprise double",
        [F.col("text"), F.col("language")],
    )
    scored = materialize(
        scored.filter(F.col("surprise") > 0).select("language", "surprise")
    )
    medians = _median_by_language(scored, F.col("surprise"), num_languages)
    language_median = F.get(F.lit(medians.tolist()).cast("array<double>"), "language")
    deviations = _median_by_language(
        scored, F.abs(F.col("surprise") - language_median), num_languages
    )
    return SpellingModel(
        surprisals,
        medians + np.maximum(_LIMIT_DEVIATIONS * deviations, _MIN_LIMIT_NATS),
    )


def filter_by_spelling(
    documents: DataFrame, model: LanguageModel, spelling: SpellingModel
) -> DataFrame:
    """Keep rows, unchanged, whose full-text surprisal is within the ``spelling`` thresholds.

    Each word is scored in the best-fitting language for its script, so texts that mix known languages pass. So do very
    short texts, which provide too little evidence. Words in unknown scripts are left to ``filter_by_language``.
    """

    def check_spelling(texts: pa.Array) -> dict[str, object]:
        words = _LetterRuns(texts)
        # Each word's surprisal above the threshold, in units of unseen trigrams.
        excess = np.full(len(words.starts), np.inf)
        for surprisals, limit, scripts in zip(
            spelling.surprises, spelling.limits, model.scripts
        ):
            if (matches_script := scripts[words.word_scripts]).any():
                nats = words.sum_by_word(
                    surprisals.take(words.features[1]).astype(float)
                )
                nats -= limit * (words.ends - words.starts)
                language_excess = (
                    nats / (_UNSEEN_NATS - limit) if limit < _UNSEEN_NATS else 0
                )
                np.minimum(excess, language_excess, out=excess, where=matches_script)
        return {
            "fits": words.sum_by_text(np.nan_to_num(excess, posinf=0)) <= _FREE_LETTERS
        }

    checked = add_arrow_columns(
        documents.select(F.struct("*").alias("document"), "text"),
        check_spelling,
        "fits boolean",
    )
    return checked.filter("fits").select("document.*")


class _LetterRuns:
    """A batch of texts tokenized into words (runs of letters in a single script), with their hashed features."""

    def __init__(self, texts: pa.Array):
        code_points = np.frombuffer(
            "\n".join(["", *texts.to_pylist(), ""]).encode("utf-32-le"), np.uint32
        )
        self.text_starts = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
        lowercased, scripts = _classify_code_points(code_points)
        letters = lowercased[1:-1]
        self.scripts = scripts[1:-1]

        script_changes = np.flatnonzero(
            (self.scripts != scripts[:-2])
            & (np.minimum(self.scripts, scripts[:-2]) > _MARK)
        )
        starts, ends = runs(self.scripts != _NO_LETTER, script_changes)
        word_scripts = np.maximum.reduceat(self.scripts, starts)
        is_word = word_scripts > _MARK
        self.starts = starts[is_word]
        self.ends = ends[is_word]
        self.word_scripts = word_scripts[is_word]
        self.offsets = np.searchsorted(self.starts, self.text_starts)

        trigrams = _mix32(
            _mix32(lowercased[:-2] * np.uint32(0x1000193) + letters) + lowercased[2:]
        )
        hashes = (_mix32(letters), trigrams, _mix32(self.sum_by_word(trigrams)))
        self.features = [
            (hashed >> np.uint32(32 - bits)).astype(np.intp)
            for hashed, bits in zip(hashes, _TABLE_BITS)
        ]

    def sum_by_word(self, values: np.ndarray) -> np.ndarray:
        prefix_sums = np.zeros(len(values) + 1, values.dtype)
        np.cumsum(values, out=prefix_sums[1:], dtype=values.dtype)
        return prefix_sums[self.ends] - prefix_sums[self.starts]

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        counts = np.diff(self.offsets)
        return np.bincount(
            np.repeat(np.arange(len(counts)), counts), values, len(counts)
        )


def _mix32(values: np.ndarray) -> np.ndarray:
    values = values * np.uint32(0x9E3779B1)
    return (values ^ (values >> np.uint32(15))) * np.uint32(0x85EBCA6B)


def _classify_code_points(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased code points (0 for anything but letters and marks) and their script ids."""
    code_points = code_points.astype(np.intp)
    occurrences = np.bincount(code_points)
    lowercased = np.zeros(len(occurrences), np.uint32)
    scripts = np.zeros(len(occurrences), np.uint8)
    present = np.flatnonzero(occurrences)
    for code_point in present.tolist():
        if (category := unicodedata.category(chr(code_point))[0]) in "LM":
            lowercased[code_point], scripts[code_point] = ord(
                chr(code_point).lower()[0]
            ), (_MARK if category == "M" else _OTHER_SCRIPT)
    letters = present[scripts[present] == _OTHER_SCRIPT]
    for script, blocks in enumerate(SCRIPT_RANGES.values(), _OTHER_SCRIPT + 1):
        for first, last in blocks:
            scripts[letters[(letters >= first) & (letters <= last)]] = script
    return lowercased.take(code_points), scripts.take(code_points)


def _collect_feature_counts(
    texts: DataFrame, num_languages: int, start: int, end: int
) -> np.ndarray:
    """Count the features with ids in ``[start, end)`` across the distinct texts of each ``language``."""
    partial_counts = texts.distinct().mapInArrow(
        _count_features, "language bigint, feature bigint, count bigint"
    )
    totals = (
        partial_counts.filter(F.col("feature").between(start, end - 1))
        .groupBy("language", "feature")
        .sum("count")
    )
    # Materializing the totals releases the texts' shuffle data immediately.
    language_ids, features, occurrences = (
        column.to_numpy() for column in materialize(totals).toArrow().columns
    )
    counts = np.zeros((num_languages, end - start), np.float32)
    counts[language_ids, features - start] = occurrences
    return counts


def _median_by_language(df: DataFrame, value: Column, num_languages: int) -> np.ndarray:
    """Return the exact median ``value`` per ``language``, or infinity if empty. Large groups are ranked in parallel."""
    values = df.select("language", value.alias("value"))
    language_counts = F.broadcast(values.groupBy("language").count())
    ranked = with_preceding_sum(values, ["language"], ["value"], F.lit(1), "rank").join(
        language_counts, "language"
    )
    middle_rows = ranked.filter(F.abs(2 * F.col("rank") + 1 - F.col("count")) <= 1)
    medians = dict(middle_rows.groupBy("language").avg("value").collect())
    return np.array(
        [medians.get(language, np.inf) for language in range(num_languages)]
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[int, np.ndarray] = {}
    for batch in split_batches(batches):
        for language in batch["language"].unique().to_pylist():
            words = _LetterRuns(
                batch["text"].filter(pc.equal(batch["language"], language))
            )
            unigrams, trigrams, whole_words = words.features
            in_word = words.scripts != _NO_LETTER
            ids_by_table = (
                unigrams[in_word],
                trigrams[in_word],
                whole_words,
                words.scripts[words.scripts > _MARK],
            )
            features = np.concatenate(
                [ids + offset for ids, offset in zip(ids_by_table, _TABLE_OFFSETS)]
            )
            counts[language] = counts.get(language, 0) + np.bincount(
                features, minlength=_TABLE_OFFSETS[-1]
            )
    for language, table in counts.items():
        features = np.flatnonzero(table)
        languages = np.full(len(features), language)
        yield pa.record_batch(
            {"language": languages, "feature": features, "count": table[features]}
        )


def _build_score_table(counts: np.ndarray, weight: float) -> np.ndarray:
    """Compute each feature's log-likelihood ratio against the language average, smoothing rare features more."""
    probs = counts / counts.sum(axis=1, keepdims=True)
    mean_probs = np.maximum(
        probs.sum(axis=0) / max(len(probs), 1), np.finfo(np.float32).tiny
    )
    shrinkage = _SMOOTHING + (1 - _SMOOTHING) / (1 + counts.sum(axis=0))
    return np.round(
        weight
        * _POINTS_PER_NAT
        * np.log((1 - shrinkage) * probs / mean_probs + shrinkage)
    ).astype(np.int16)


def _score_words(
    words: _LetterRuns, model: LanguageModel, penalty: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate languages for the scripts in the batch, and each candidate's score for every word."""
    is_candidate = model.scripts[
        :, np.flatnonzero(np.bincount(words.word_scripts))
    ].any(axis=1)
    # Always include the most frequent language as the fallback for texts in an unknown script.
    is_candidate[0] = True
    candidates = np.flatnonzero(is_candidate)
    scores = np.empty((len(candidates), len(words.starts)), np.int32)
    for row, language in zip(scores, candidates):
        unigram_scores, trigram_scores, word_scores = (
            table[language].take(ids)
            for table, ids in zip(model.tables, words.features)
        )
        row[:] = (
            words.sum_by_word(np.add(unigram_scores, trigram_scores, dtype=np.int32))
            + word_scores
        )

    script_mismatch = (~model.scripts[candidates] & model.scripts.any(axis=0)).take(
        words.word_scripts, axis=1
    )
    score_floor = -_MAX_NATS_PER_WORD * _POINTS_PER_NAT
    best_scores = np.where(script_mismatch, np.iinfo(np.int32).min, scores).max(axis=0)
    return candidates, np.where(
        script_mismatch,
        score_floor - 2 * penalty - 1,
        np.maximum(scores - best_scores, score_floor),
    )


def _predict_languages(
    texts: pa.Array, model: LanguageModel, penalty: int
) -> dict[str, object]:
    if not model.languages:
        num_texts = len(texts)
        return {
            "lang_pred": [UNDETERMINED] * num_texts,
            "score": np.zeros(num_texts),
            "lang_spans": [[]] * num_texts,
        }
    words = _LetterRuns(texts)
    candidates, scores = _score_words(words, model, penalty)
    starts, ends, labels = decode_best_spans(scores, words.offsets, penalty)
    row_indices = np.searchsorted(words.offsets, starts, "right") - 1

    logits = np.add.reduceat(scores, starts, axis=1, dtype=np.int64) / _POINTS_PER_NAT
    odds = np.exp(logits - logits.max(axis=0))
    confidence = odds[labels, np.arange(len(labels))] / odds.sum(axis=0)
    word_lengths = words.ends - words.starts
    known_script_lengths = word_lengths * model.scripts.any(axis=0)[words.word_scripts]
    letter_counts, weighted_counts = np.zeros((2, len(texts), len(candidates)))
    np.add.at(
        letter_counts, (row_indices, labels), np.add.reduceat(word_lengths, starts)
    )
    np.add.at(
        weighted_counts,
        (row_indices, labels),
        confidence * np.add.reduceat(known_script_lengths, starts),
    )

    dominant_labels = letter_counts.argmax(axis=1)
    total_letters = letter_counts.sum(axis=1)
    names = pa.array(
        [*(model.languages[language] for language in candidates), UNDETERMINED]
    )
    text_starts = words.text_starts[row_indices]
    spans = make_struct_array(
        start=words.starts[starts] - text_starts,
        end=words.ends[ends - 1] - text_starts,
        lang=names.take(labels),
    )
    return {
        "lang_pred": names.take(
            np.where(total_letters > 0, dominant_labels, len(candidates))
        ),
        "score": weighted_counts[np.arange(len(texts)), dominant_labels]
        / np.maximum(total_letters, 1),
        "lang_spans": group_values_by_row(row_indices, spans, len(texts)),
    }
