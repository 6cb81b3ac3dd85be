-- Each listener's sessions, split at gaps of more than 30 minutes.
WITH marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE AS after_gap
    FROM play_events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
), numbered AS (
    SELECT *, (1 + count(*) FILTER (after_gap) OVER (PARTITION BY user_id ORDER BY ts))::INT AS session_no
    FROM marked
)
SELECT user_id, session_no, min(ts) AS session_start, max(ts) AS session_end, count(*) AS event_count,
       count(*) FILTER (event_type = 'play') AS play_count, count(*) FILTER (event_type = 'skip') AS skip_count,
       count(DISTINCT track_id) AS distinct_tracks
FROM numbered
GROUP BY ALL
