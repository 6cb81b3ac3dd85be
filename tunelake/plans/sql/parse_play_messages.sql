-- The events of all messages that have a usable time.
-- uses: decoded_messages
SELECT msg_shard, msg_offset, arrived_at,
       event ->> '$.event_id' AS event_id, event ->> '$.user_id' AS user_id,
       event ->> '$.track_id' AS track_id, event ->> '$.event_type' AS event_type,
       CASE WHEN json_type(event, '$.duration_played') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(event ->> '$.duration_played' AS INT) END AS duration_played,
       event ->> '$.device_type' AS device_type, event ->> '$.country' AS country, event_ts
FROM decoded_messages
WHERE event_ts IS NOT NULL
