-- Each listener's sessions in the message stream.
-- uses: parse_play_messages
WITH marked AS (
    SELECT *, event_ts > lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) + INTERVAL 30 MINUTE AS after_gap
    FROM parse_play_messages
    WHERE user_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY user_id ORDER BY event_ts) AS session_no FROM marked
)
SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS event_count,
       count(*) FILTER (event_type = 'play') AS play_count
FROM numbered
GROUP BY user_id, session_no
