-- The eight most played tracks of each hour that starts on a quarter hour.
-- uses: parse_play_messages
WITH spread AS (
    SELECT track_id, time_bucket(INTERVAL 15 MINUTE, event_ts) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM parse_play_messages
    WHERE event_type = 'play' AND track_id IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end,
       (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, track_id))::INT AS place,
       track_id, count(*) AS plays
FROM spread
GROUP BY window_start, track_id
QUALIFY place <= 8
