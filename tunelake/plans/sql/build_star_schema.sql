-- The size of each model.
-- uses: dim_track, dim_artist, dim_date, dim_platform, fact_streams
SELECT 'enrich_tracks' AS model, 'staging' AS layer, 'view' AS materialized_as, count(*) AS row_count
FROM enrich_tracks
UNION ALL SELECT 'stage_chart_songs', 'staging', 'view', count(*) FROM stage_chart_songs
UNION ALL SELECT 'stage_global_tracks', 'staging', 'view', count(*) FROM stage_global_tracks
UNION ALL SELECT 'stage_play_windows', 'staging', 'view', count(*) FROM stage_play_windows
UNION ALL SELECT 'tracks_with_chart', 'intermediate', 'view', count(*) FROM tracks_with_chart
UNION ALL SELECT 'dim_track', 'marts', 'table', count(*) FROM dim_track
UNION ALL SELECT 'dim_artist', 'marts', 'table', count(*) FROM dim_artist
UNION ALL SELECT 'dim_date', 'marts', 'table', count(*) FROM dim_date
UNION ALL SELECT 'dim_platform', 'marts', 'table', count(*) FROM dim_platform
UNION ALL SELECT 'fact_streams', 'marts', 'table', count(*) FROM fact_streams
