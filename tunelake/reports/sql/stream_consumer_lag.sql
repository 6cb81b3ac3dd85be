-- Per shard, the usable messages whose event is not in the event table.
-- uses: parse_play_messages
WITH pending AS (
    SELECT msg_shard, count(*) AS pending_messages, min(arrived_at) AS oldest_pending_at
    FROM parse_play_messages ANTI JOIN play_events USING (event_id)
    WHERE event_id IS NOT NULL
    GROUP BY msg_shard
), shards AS (
    SELECT msg_shard, count(*) AS messages FROM play_messages GROUP BY msg_shard
)
SELECT msg_shard, messages, coalesce(pending_messages, 0) AS pending_messages, oldest_pending_at,
       greatest((epoch_us(TIMESTAMP '2024-04-24') - epoch_us(oldest_pending_at)) // 1000000, 0) AS lag_seconds
FROM shards LEFT JOIN pending USING (msg_shard)
