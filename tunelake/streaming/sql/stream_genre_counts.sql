-- Hourly activity by genre text.
-- uses: parse_play_messages, dim_track
SELECT date_trunc('hour', event_ts) AS hour_start, nullif(genre, '') AS genre, count(*) AS event_count,
       count(*) FILTER (event_type = 'play') AS play_count, count(*) FILTER (event_type = 'skip') AS skip_count
FROM parse_play_messages LEFT JOIN dim_track USING (track_id)
GROUP BY ALL
