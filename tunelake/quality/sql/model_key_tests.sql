-- Null rows and repeated values in the key columns of all models.
-- uses: dim_track, dim_artist, dim_date, dim_platform, fact_streams
WITH entries(model, column_name, is_key, entry) AS (
    SELECT 'enrich_tracks', 'track_id', true, track_id FROM enrich_tracks
    UNION ALL SELECT 'dim_track', 'track_id', true, track_id FROM dim_track
    UNION ALL SELECT 'dim_artist', 'artist_id', true, artist_id FROM dim_artist
    UNION ALL SELECT 'dim_date', 'date_id', true, date_id::VARCHAR FROM dim_date
    UNION ALL SELECT 'dim_platform', 'platform_id', true, platform_id FROM dim_platform
    UNION ALL SELECT 'fact_streams', 'stream_id', true, stream_id FROM fact_streams
), keys(model, column_name) AS (
    VALUES ('enrich_tracks', 'track_id'), ('dim_track', 'track_id'), ('dim_artist', 'artist_id'),
           ('dim_date', 'date_id'), ('dim_platform', 'platform_id'), ('fact_streams', 'stream_id')
), repeats AS (
    SELECT model, column_name, entry, count(entry) AS copies, count(is_key) - count(entry) AS nulls
    FROM keys LEFT JOIN entries USING (model, column_name)
    GROUP BY ALL
), tests(model, column_name, test, failures) AS (
    SELECT model, column_name, 'unique', count(*) FILTER (copies > 1) FROM repeats GROUP BY ALL
    UNION ALL SELECT model, column_name, 'not_null', sum(nulls)::BIGINT FROM repeats GROUP BY ALL
    UNION ALL SELECT 'stage_chart_songs', 'track_name', 'not_null', count(*) - count(track_name) FROM stage_chart_songs
    UNION ALL SELECT 'stage_global_tracks', 'track_id', 'not_null', count(*) - count(track_id) FROM stage_global_tracks
    UNION ALL
    SELECT 'stage_play_windows', 'window_start', 'not_null', count(*) - count(window_start) FROM stage_play_windows
    UNION ALL
    SELECT 'stage_play_windows', 'window_end', 'not_null', count(*) - count(window_end) FROM stage_play_windows
    UNION ALL SELECT 'stage_play_windows', 'track_id', 'not_null', count(*) - count(track_id) FROM stage_play_windows
    UNION ALL SELECT 'tracks_with_chart', 'track_id', 'not_null', count(*) - count(track_id) FROM tracks_with_chart
    UNION ALL SELECT 'dim_artist', 'artist_name', 'not_null', count(*) - count(artist_name) FROM dim_artist
    UNION ALL SELECT 'fact_streams', 'track_id', 'not_null', count(*) - count(track_id) FROM fact_streams
)
SELECT *, failures = 0 AS passed FROM tests
