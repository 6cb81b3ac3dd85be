-- Messages more than ten minutes behind the newest event that had arrived with or before them.
-- uses: parse_play_messages
SELECT msg_shard, msg_offset, track_id, event_ts, max(event_ts) OVER (ORDER BY arrived_at) AS newest_event_ts,
       (epoch_us(newest_event_ts) - epoch_us(event_ts)) // 1000000 AS behind_seconds
FROM parse_play_messages
QUALIFY newest_event_ts > event_ts + INTERVAL 10 MINUTE
