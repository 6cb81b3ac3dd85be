-- Neighbouring event times more than ten minutes apart.
SELECT lag(ts) OVER (ORDER BY ts) AS last_seen_at, ts AS resumed_at,
       (epoch_us(ts) - epoch_us(last_seen_at)) // 1000000 AS silent_seconds
FROM play_events
WHERE ts IS NOT NULL
QUALIFY ts > last_seen_at + INTERVAL 10 MINUTE
