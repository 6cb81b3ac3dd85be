-- The three commonest successors of each track.
WITH steps AS (
    SELECT track_id, ts, lead(track_id) OVER history AS next_track_id, lead(ts) OVER history AS next_ts
    FROM play_events
    WHERE event_type = 'play' AND user_id IS NOT NULL AND track_id IS NOT NULL AND ts IS NOT NULL
    WINDOW history AS (PARTITION BY user_id ORDER BY ts, event_id)
)
SELECT track_id, (row_number() OVER (PARTITION BY track_id ORDER BY count(*) DESC, next_track_id))::INT AS place,
       next_track_id, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY track_id) AS transition_share
FROM steps
WHERE next_track_id <> track_id AND next_ts <= ts + INTERVAL 30 MINUTE
GROUP BY track_id, next_track_id
QUALIFY place <= 3
