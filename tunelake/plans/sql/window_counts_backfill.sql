-- Event counts per five-minute window and track.
SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, ts) + INTERVAL 5 MINUTE AS window_end, track_id,
       count(*) FILTER (event_type = 'play') AS play_count,
       count(*) FILTER (event_type = 'skip') AS skip_count,
       count(*) FILTER (event_type = 'like') AS like_count
FROM play_events
WHERE ts IS NOT NULL
GROUP BY ALL
