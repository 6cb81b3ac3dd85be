"""Listener behaviour reports built on the event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunelake.functions.events import (
    SESSION_GAP,
    is_event_type,
    skip_rate,
    count_by_event_type,
)
from tunelake.functions.numbers import total
from tunelake.functions.text import distinct_items, has_text
from tunelake.functions.times import week_start
from tunelake.operators.ordered import with_lag
from tunelake.operators.ranking import top_n_per_group, with_rank
from tunelake.operators.sessions import summarise_sessions
from tunelake.operators.skew import lookup_join
from tunelake.plans.marts import read_track_attributes
from tunelake.plans.staging import explode_artist_credits, read_catalog_columns
from tunelake.sources.files import materialize
from tunelake.sources.lake import Lake

# Labels for the grouping sets of a two-column cube, indexed by grouping id.
_GRAINS = ["country_device", "country", "device", "total"]

# A listener's day is flagged if listening time exceeds MAX_DAILY_SECONDS, or if one track
# accounts for most of the plays and is played at least MIN_SUSPICIOUS_REPEATS times.
MAX_DAILY_SECONDS = 20 * 3600
MIN_SUSPICIOUS_REPEATS = 10
MAX_PLAY_SECONDS = 3600


def rank_artists(events: DataFrame, artist_credits: DataFrame) -> DataFrame:
    """Count plays, listeners and tracks played per artist, and rank by plays in ``place``.

    A play counts in full for every credited artist.
    """
    plays = (
        events.filter(is_event_type("play"))
        .select("track_id", "user_id")
        .dropna(subset="track_id")
    )
    artist_plays = lookup_join(
        plays, artist_credits.select("track_id", "artist_key"), ["track_id"], "inner"
    )
    artist_metrics = artist_plays.groupBy("artist_key").agg(
        F.count("*").alias("plays"),
        F.count_distinct("user_id").alias("listeners"),
        F.count_distinct("track_id").alias("tracks_played"),
    )
    return with_rank(materialize(artist_metrics), "plays")


def aggregate_genre_engagement(events: DataFrame, tracks: DataFrame) -> DataFrame:
    """Aggregate daily engagement metrics per genre. An event counts once for each of its track's genres."""
    track_genres = tracks.filter(has_text("genre")).select(
        "track_id", distinct_items(F.lower("genre")).alias("genres")
    )
    dated_events = events.dropna(subset=["track_id", "ts"]).withColumn(
        "play_date", F.to_date("ts")
    )
    return (
        lookup_join(
            dated_events.select("track_id", "user_id", "event_type", "play_date"),
            track_genres,
            ["track_id"],
            "inner",
        )
        .withColumn("genre", F.explode("genres"))
        .groupBy("play_date", "genre")
        .agg(
            *count_by_event_type(name="{}s"),
            F.count_distinct("user_id").alias("listeners"),
        )
        .withColumn("skip_rate", skip_rate())
    )


def aggregate_track_engagement(events: DataFrame, tracks: DataFrame) -> DataFrame:
    """Aggregate engagement metrics for each track that has events.

    Completion is the play duration divided by the track duration, capped at 1.
    """
    track_events = events.select(
        "track_id", "user_id", "event_type", "duration_played"
    ).dropna(subset="track_id")
    durations = tracks.select("track_id", "duration_ms").filter(
        F.col("duration_ms") > 0
    )
    is_timed_play = (
        is_event_type("play")
        & (F.col("duration_played") >= 0)
        & F.isnotnull("duration_ms")
    )
    completion = F.when(
        is_timed_play,
        F.least(F.col("duration_played") * 1000.0 / F.col("duration_ms"), F.lit(1.0)),
    )
    metrics = (
        lookup_join(track_events, durations, ["track_id"])
        .groupBy("track_id")
        .agg(
            *count_by_event_type(("play", "skip", "like", "share"), "{}s"),
            F.count_distinct("user_id").alias("listeners"),
            F.avg(completion).alias("completion"),
        )
    )
    return metrics.withColumns(
        {"skip_rate": skip_rate(), "avg_completion": F.col("completion")}
    ).drop("completion")


def build_weekly_charts(events: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` tracks by plays per country and week, with their previous week's chart position."""
    country = F.upper(F.trim("country"))
    plays = events.filter(is_event_type("play") & has_text(country)).dropna(
        subset=["ts", "track_id"]
    )
    weekly_groups = plays.groupBy(
        country.alias("country"), week_start("ts").alias("week_start"), "track_id"
    )
    play_counts = weekly_groups.agg(F.count("*").alias("plays"))
    chart = top_n_per_group(
        play_counts,
        ["country", "week_start"],
        count,
        [F.desc("plays"), "track_id"],
        "chart_position",
    )
    previous_week = (
        Window.partitionBy("country", "track_id")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    previous_position = (
        F.max("chart_position").over(previous_week).alias("previous_position")
    )
    return chart.select(
        "country",
        "week_start",
        "chart_position",
        "track_id",
        "plays",
        previous_position,
    )


def build_listening_cube(events: DataFrame) -> DataFrame:
    """Cube events, listeners, plays and seconds played by country and device; ``grain`` labels the grouping set."""
    seconds = F.when(
        is_event_type("play") & (F.col("duration_played") > 0), F.col("duration_played")
    )
    # Pre-aggregate by listener because the cube expands each input row into four.
    listener_totals = events.groupBy("country", "device_type", "user_id").agg(
        F.count("*").alias("events"),
        F.count_if(is_event_type("play")).alias("plays"),
        total(seconds).alias("seconds"),
    )
    cube = listener_totals.cube("country", "device_type").agg(
        F.get(F.lit(_GRAINS), F.grouping_id().cast("int")).alias("grain"),
        F.sum("events").alias("event_count"),
        F.count_distinct("user_id").alias("listeners"),
        F.sum("plays").alias("plays"),
        F.sum("seconds").alias("seconds_played"),
    )
    return cube.select(
        "grain",
        "country",
        "device_type",
        "event_count",
        "listeners",
        "plays",
        "seconds_played",
    )


def compute_weekly_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by each listener's first week. Any event counts as activity."""
    active_weeks = (
        events.dropna(subset=["user_id", "ts"])
        .select("user_id", week_start("ts").alias("week"))
        .distinct()
    )
    cohorts = (
        active_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_week",
            (F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        )
        .agg(F.count("*").alias("active_users"))
    )
    # Every listener is active in their first week, so the maximum active count equals the cohort size.
    with_cohort_size = cohorts.withColumn(
        "cohort_size", F.max("active_users").over(Window.partitionBy("cohort_week"))
    )
    return with_cohort_size.withColumn(
        "retention", F.col("active_users") / F.col("cohort_size")
    )


def find_top_transitions(events: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` next tracks for each track, with their share of its outgoing transitions.

    Consecutive plays of the same track are not counted as transitions.
    """
    plays = (
        events.filter(is_event_type("play"))
        .select("user_id", "ts", "event_id", "track_id")
        .dropna()
    )
    lagged_plays = with_lag(
        plays, ["user_id"], ["ts", "event_id"], ["track_id"], "previous"
    )
    is_transition = (F.col("track_id") != F.col("previous.track_id")) & (
        F.col("ts") - F.col("previous.ts") <= SESSION_GAP
    )
    transition_counts = (
        lagged_plays.filter(is_transition)
        .select(
            F.col("previous.track_id").alias("track_id"),
            F.col("track_id").alias("next_track_id"),
        )
        .groupBy("track_id", "next_track_id")
        .agg(F.count("*").alias("transitions"))
    )
    outgoing_totals = transition_counts.groupBy("track_id").agg(
        F.sum("transitions").alias("leaving")
    )
    top_transitions = top_n_per_group(
        transition_counts, ["track_id"], count, [F.desc("transitions"), "next_track_id"]
    )
    share = (F.col("transitions") / F.col("leaving")).alias("transition_share")
    return top_transitions.join(outgoing_totals, "track_id").select(
        "track_id", "place", "next_track_id", "transitions", share
    )


def detect_suspicious_days(events: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return listener-days that look automated, with the most played track and the reasons in ``signs``.

    Clients sometimes report implausible durations, so each play is capped at both its track's duration and
    ``MAX_PLAY_SECONDS``. Plays with a null track id count towards listening time but not as repeats.
    """
    plays = events.filter(is_event_type("play")).dropna(subset=["user_id", "ts"])
    durations = tracks.filter(F.col("duration_ms") > 0).select(
        "track_id", "duration_ms"
    )
    plays_with_duration = lookup_join(
        plays.select("user_id", "ts", "track_id", "duration_played"),
        durations,
        ["track_id"],
    )
    reported_seconds = F.greatest("duration_played", F.lit(0))
    capped_seconds = F.least(
        reported_seconds, F.ceil(F.col("duration_ms") / 1000), F.lit(MAX_PLAY_SECONDS)
    )
    track_totals = plays_with_duration.groupBy(
        "user_id", F.to_date("ts").alias("play_date"), "track_id"
    ).agg(
        F.count("*").alias("plays"),
        F.count("track_id").alias("repeats"),
        F.sum(capped_seconds).alias("seconds"),
    )
    daily_totals = track_totals.groupBy("user_id", "play_date").agg(
        F.sum("plays").alias("plays"),
        F.sum("seconds").alias("seconds_played"),
        F.min(F.struct(-F.col("repeats"), "track_id"))["track_id"].alias(
            "top_track_id"
        ),
        F.max("repeats").alias("top_track_plays"),
    )
    repeats = F.col("top_track_plays")
    duration_flag = F.when(F.col("seconds_played") > MAX_DAILY_SECONDS, "too_long")
    repeat_flag = F.when(
        (repeats >= MIN_SUSPICIOUS_REPEATS) & (repeats * 2 > F.col("plays")),
        "on_repeat",
    )
    return daily_totals.withColumn(
        "signs", F.concat_ws(",", duration_flag, repeat_flag)
    ).filter(has_text("signs"))


def artist_leaderboard(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rank artists by play count; ties share a rank."""
    lake = Lake(spark, source_dir, warehouse_dir)
    return rank_artists(
        lake.events(), explode_artist_credits(read_catalog_columns(lake, "artists"))
    )


def genre_daily_engagement(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count plays, skips, likes and listeners by day and individual genre."""
    lake = Lake(spark, source_dir, warehouse_dir)
    return aggregate_genre_engagement(lake.events(), read_track_attributes(lake))


def track_engagement(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return plays, skips, likes, shares, listeners and average completion rate per track."""
    lake = Lake(spark, source_dir, warehouse_dir)
    return aggregate_track_engagement(
        lake.events(), read_catalog_columns(lake, "duration_ms")
    )


def country_weekly_chart(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    count: int = 10,
) -> DataFrame:
    """List each country's weekly top tracks with their previous week's position."""
    return build_weekly_charts(Lake(spark, source_dir, warehouse_dir).events(), count)


def country_device_rollup(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate listening metrics by country and device, with all subtotals."""
    return build_listening_cube(Lake(spark, source_dir, warehouse_dir).events())


def listening_sessions(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Sessionize each listener's events, ending a session after more than 30 minutes of inactivity."""
    aggregations = [
        F.count("*").alias("event_count"),
        *count_by_event_type(("play", "skip")),
        F.count_distinct("track_id").alias("distinct_tracks"),
    ]
    return summarise_sessions(
        Lake(spark, source_dir, warehouse_dir).events(),
        "user_id",
        "ts",
        SESSION_GAP,
        aggregations,
    )


def listener_retention(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute retention for each weekly cohort of new listeners."""
    return compute_weekly_retention(Lake(spark, source_dir, warehouse_dir).events())


def next_track_transitions(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    count: int = 3,
) -> DataFrame:
    """Find the tracks most often played after each track within a listening session."""
    return find_top_transitions(Lake(spark, source_dir, warehouse_dir).events(), count)


def suspicious_listeners(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find accounts that may be inflating play counts, with the affected dates and tracks."""
    lake = Lake(spark, source_dir, warehouse_dir)
    return detect_suspicious_days(
        lake.events(), read_catalog_columns(lake, "duration_ms")
    )
