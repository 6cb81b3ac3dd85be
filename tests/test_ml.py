"""Tests for training, the model registry and scoring, evaluated on held-out rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from tests.support import assert_same_rows, write_tables
from tunelake.ml import training
from tunelake.schemas import AUDIO_FEATURES
from tunelake.session import run_concurrently

USABLE_TRACK_COUNT = 600


def make_training_tables(num_tracks: int) -> dict:
    """Generate synthetic tracks with popularity derived from energy and genre from tempo, plus some invalid rows."""
    rng = random.Random(0)
    feature_rows = [
        {name: rng.random() for name in AUDIO_FEATURES} for _ in range(num_tracks)
    ]
    tracks = [
        {"id": f"t{number}", **features, "liveness": 0.5}
        for number, features in enumerate(feature_rows)
    ]
    historical_tracks = [
        {"id": track["id"], "popularity": int(track["energy"] * 101)}
        for track in tracks[20:]
    ]
    genres = [
        None,
        "",
        "one of a kind",
        *(["slow", "mid, tempo", "Fast"][int(t["tempo"] * 3)] for t in tracks[3:]),
    ]
    global_tracks = [
        {"track_id": track["id"], "artist_genres": genre}
        for track, genre in zip(tracks, genres)
    ]
    invalid_tracks = [
        {**tracks[0], "id": f"odd{value}", "valence": value}
        for value in (None, math.nan, math.inf)
    ]
    catalog_tracks = [*tracks, tracks[0], *invalid_tracks, {**tracks[0], "id": None}]
    return {
        "catalog_tracks": catalog_tracks,
        "historical_tracks": historical_tracks,
        "global_tracks": global_tracks,
    }


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("learnable"), **make_training_tables(USABLE_TRACK_COUNT)
    )


@pytest.fixture(scope="module")
def models_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("models"))


@pytest.fixture(scope="module")
def popularity(spark, source, models_dir):
    return training.train_popularity_model(spark, source, models_dir).toPandas()


@pytest.fixture(scope="module")
def genres(spark, source, models_dir):
    return training.train_genre_classifier(spark, source, models_dir).toPandas()


def test_popularity_model_beats_mean_baseline_on_held_out_rows(popularity):
    assert len(popularity) == popularity.track_id.nunique() == USABLE_TRACK_COUNT
    assert 0.15 < popularity.is_test.mean() < 0.25
    test_pdf = popularity[popularity.is_test]
    train_mean = popularity[~popularity.is_test].popularity_label.mean()
    assert ((test_pdf.prediction - test_pdf.popularity_label) ** 2).mean() < 0.5 * (
        (train_mean - test_pdf.popularity_label) ** 2
    ).mean()


def test_genre_model_is_accurate_on_held_out_rows(genres):
    assert len(genres) == USABLE_TRACK_COUNT - 2
    assert set(genres.predicted_genre) <= set(genres[~genres.is_test].genre)
    test_pdf = genres[genres.is_test]
    assert (test_pdf.genre == test_pdf.predicted_genre).mean() > 0.9


def test_score_model_predicts_popularity_for_unlabelled_tracks(spark, source):
    scores_pdf = training.train_popularity_score(spark, source).toPandas()
    assert (
        len(scores_pdf) == USABLE_TRACK_COUNT
        and scores_pdf.prediction.between(0, 100).all()
    )
    assert (
        (scores_pdf.split_name == "unlabelled") == scores_pdf.popularity.isna()
    ).all() and scores_pdf.popularity.isna().sum() == 20
    test_pdf = scores_pdf[scores_pdf.split_name == "test"]
    assert (test_pdf.prediction - test_pdf.popularity).abs().mean() < 5


def test_models_meet_metric_thresholds_on_largest_dataset(spark, data_dir):
    def split_train_test(pdf, is_test):
        assert 0.14 <= is_test.mean() <= 0.26
        return pdf[~is_test], pdf[is_test]

    def compute_relative_mse(train_pdf, test_pdf, label_col):
        return ((test_pdf.prediction - test_pdf[label_col]) ** 2).mean() / (
            (train_pdf[label_col].mean() - test_pdf[label_col]) ** 2
        ).mean()

    jobs = (
        training.train_popularity_model,
        training.train_popularity_score,
        training.train_genre_classifier,
    )
    popularity_pdf, scores_pdf, genres_pdf = run_concurrently(
        spark, lambda job: job(spark, str(data_dir / "sf0.1")).toPandas(), jobs
    )
    assert (
        compute_relative_mse(
            *split_train_test(popularity_pdf, popularity_pdf.is_test),
            "popularity_label",
        )
        < 1
    )
    labelled_pdf = scores_pdf[scores_pdf.split_name != "unlabelled"]
    assert (
        compute_relative_mse(
            *split_train_test(labelled_pdf, labelled_pdf.split_name == "test"),
            "popularity",
        )
        <= 0.9**2
    )
    train_pdf, test_pdf = split_train_test(genres_pdf, genres_pdf.is_test)
    assert (test_pdf.genre == test_pdf.predicted_genre).mean() >= (
        test_pdf.genre == train_pdf.genre.mode()[0]
    ).mean() + 0.1
