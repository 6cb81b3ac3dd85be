-- Rows whose track or date is not in its dimension.
-- uses: fact_streams, dim_date, dim_track
WITH children(child_column, dimension, child_key) AS (
    SELECT 'fact_streams.date_id', 'date', date_id::VARCHAR FROM fact_streams
    UNION ALL SELECT 'fact_streams.track_id', 'track', track_id FROM fact_streams
    UNION ALL SELECT 'play_events.track_id', 'track', track_id FROM play_events
    UNION ALL SELECT 'play_windows.track_id', 'track', track_id FROM play_windows
    UNION ALL SELECT 'global_tracks.track_id', 'track', track_id FROM global_tracks
), parents(dimension, parent_key) AS (
    SELECT 'date', date_id::VARCHAR FROM dim_date UNION ALL SELECT 'track', track_id FROM dim_track
), wanted(child_column) AS (
    VALUES ('fact_streams.date_id'), ('fact_streams.track_id'), ('play_events.track_id'),
           ('play_windows.track_id'), ('global_tracks.track_id')
)
SELECT child_column, count(c.dimension) AS child_rows, count(c.dimension) - count(child_key) AS null_keys,
       count(child_key) FILTER (parent_key IS NULL) AS orphan_rows,
       count(DISTINCT child_key) FILTER (parent_key IS NULL) AS orphan_keys
FROM wanted
LEFT JOIN children AS c USING (child_column)
LEFT JOIN parents AS p ON p.dimension = c.dimension AND parent_key = child_key
GROUP BY child_column
