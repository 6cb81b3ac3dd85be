-- The event history, and the first message of every event id that it lacks.
-- uses: parse_play_messages
SELECT *, false AS is_new FROM play_events
UNION ALL
SELECT event_id, user_id, track_id, event_type, duration_played, device_type, country, event_ts, true
FROM parse_play_messages ANTI JOIN play_events USING (event_id)
WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrived_at, msg_shard, msg_offset) = 1
