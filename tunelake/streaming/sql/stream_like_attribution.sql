-- Each like with the listener's latest play of the track in the ten minutes up to it.
-- uses: parse_play_messages
SELECT l.msg_shard, l.msg_offset, l.user_id, l.track_id, l.event_ts AS liked_at, max(p.event_ts) AS played_at
FROM parse_play_messages AS l
LEFT JOIN parse_play_messages AS p
       ON p.event_type = 'play' AND p.user_id = l.user_id AND p.track_id = l.track_id
      AND p.event_ts BETWEEN l.event_ts - INTERVAL 10 MINUTE AND l.event_ts
WHERE l.event_type = 'like' AND l.user_id IS NOT NULL AND l.track_id IS NOT NULL
GROUP BY ALL
