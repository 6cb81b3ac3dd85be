-- Five-minute track counts over the first message of each event id.
-- uses: parse_play_messages
WITH counted AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, event_ts) AS window_start
    FROM parse_play_messages
    QUALIFY event_id IS NULL
         OR row_number() OVER (PARTITION BY event_id ORDER BY arrived_at, msg_shard, msg_offset) = 1
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, track_id,
       count(*) FILTER (event_type = 'play') AS play_count, count(*) FILTER (event_type = 'skip') AS skip_count,
       count(*) FILTER (event_type = 'like') AS like_count
FROM counted
GROUP BY ALL
