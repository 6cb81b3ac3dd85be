"""Registry of the jobs available from the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tunelake.ml import evaluation, forecast, recommend, scoring, sound, training
from tunelake.plans import (
    batch,
    export,
    features,
    incremental,
    ingest,
    marts,
    publishing,
    staging,
)
from tunelake.quality import audits, checks, profiles
from tunelake.reports import (
    catalog,
    dashboard,
    estimates,
    listening,
    monitoring,
    networks,
)
from tunelake.streaming import landing, listeners, windows
from tunelake.streaming.job import StreamJob

Job = Callable[..., DataFrame]

JOBS_BY_AREA: dict[str, tuple[Job, ...]] = {
    "Loading": (
        ingest.load_raw_files,
        ingest.load_csv_exports,
        ingest.load_catalog_files,
        ingest.load_chart_files,
        ingest.capped_load_summary,
        ingest.csv_header_audit,
    ),
    "Staging": (
        staging.enrich_tracks,
        staging.stage_chart_songs,
        staging.stage_global_tracks,
        staging.stage_play_windows,
        staging.tracks_with_chart,
        staging.clean_historical_tracks,
        staging.merge_tracks_full,
        staging.track_artist_credits,
        staging.parse_play_messages,
    ),
    "Warehouse": (
        batch.hourly_batch_run,
        marts.build_star_schema,
        publishing.publish_warehouse,
        marts.dim_track,
        marts.dim_artist,
        marts.dim_platform,
        marts.fact_tracks_only,
        marts.fact_streams,
        features.feature_store,
        features.rolling_30d_plays,
        incremental.window_counts_backfill,
        incremental.upsert_catalog_delivery,
        incremental.refresh_dim_artist,
        incremental.daily_plays_increment,
        export.database_table_reload,
    ),
    "Streams": (
        windows.stream_window_counts,
        windows.stream_closed_windows,
        windows.stream_window_upsert,
        windows.stream_trending_hourly,
        windows.stream_genre_counts,
        landing.stream_land_events,
        landing.stream_dead_letters,
        listeners.stream_listening_sessions,
        listeners.stream_like_attribution,
    ),
    "Quality": (
        checks.quality_gate,
        checks.quality_raw_suite,
        checks.quality_staging_suite,
        checks.quality_fact_suite,
        checks.model_key_tests,
        checks.quality_rule_runner,
        audits.referential_integrity,
        audits.quarantine_catalog_rows,
        audits.duplicate_track_report,
        audits.duplicate_event_audit,
        audits.chart_match_audit,
        profiles.column_profile,
        profiles.delivery_feature_drift,
    ),
    "Monitoring": (
        monitoring.stream_health_monitor,
        monitoring.stream_consumer_lag,
        monitoring.source_freshness,
        monitoring.ingestion_latency,
        monitoring.event_outages,
        monitoring.late_event_audit,
    ),
    "Dashboard": (
        dashboard.platform_kpis,
        dashboard.top_genres,
        dashboard.decade_trend,
        dashboard.audio_sample,
        dashboard.tempo_histogram,
        dashboard.live_feed_volume,
        dashboard.trending_tracks,
    ),
    "Listening reports": (
        listening.artist_leaderboard,
        listening.genre_daily_engagement,
        listening.track_engagement,
        listening.country_weekly_chart,
        listening.country_device_rollup,
        listening.listening_sessions,
        listening.listener_retention,
        listening.next_track_transitions,
        listening.suspicious_listeners,
        estimates.approx_daily_listeners,
        estimates.approx_heavy_tracks,
    ),
    "Catalogue reports": (
        catalog.platform_reach_share,
        catalog.calendar_play_totals,
        catalog.calendar_activity,
        catalog.audio_popularity_correlation,
        estimates.approx_audio_quantiles,
        networks.artist_collaboration_groups,
        networks.artist_influence_rank,
        networks.recording_identity_groups,
    ),
    "Models": (
        training.train_popularity_model,
        training.train_genre_classifier,
        training.train_popularity_score,
        scoring.score_tracks,
        evaluation.model_run_log,
        evaluation.popularity_feature_importance,
        evaluation.genre_confusion_matrix,
        sound.similar_tracks,
        sound.audio_mood_clusters,
        recommend.recommend_tracks,
        recommend.recommendation_backtest,
        forecast.forecast_track_plays,
    ),
}
JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_AREA.values() for job in jobs
}

# Streaming jobs that can run against a live source, keyed by output table name.
STREAM_JOBS: dict[str, type[StreamJob]] = {
    job.name: job
    for job in (
        windows.WindowCounts,
        windows.ClosedWindows,
        windows.ExactWindowCounts,
        windows.TrendingTracks,
        windows.GenreCounts,
        landing.EventLanding,
        landing.DeadLetters,
        listeners.ListeningSessions,
        listeners.LikeAttribution,
    )
}

# SQL predicates for jobs that act as quality gates. The run fails if any result row matches.
FAILURE_CONDITIONS = {
    "load_raw_files": "files IS NULL",
    "load_csv_exports": "status = 'error'",
    "quality_raw_suite": "NOT passed",
    "quality_staging_suite": "NOT passed",
    "quality_fact_suite": "NOT passed",
    "quality_gate": "NOT passed",
    "model_key_tests": "NOT passed",
    "quality_rule_runner": "status <> 'pass'",
    "delivery_feature_drift": "drift = 'major'",
    "stream_health_monitor": "is_stale",
    "source_freshness": "status = 'error'",
}
