-- The messages without a usable event, and why.
-- uses: decoded_messages
SELECT msg_shard, msg_offset, arrived_at, coalesce(octet_length(msg_value), 0)::INT AS value_bytes,
       CASE WHEN value_bytes = 0 THEN 'empty' WHEN event IS NULL THEN 'malformed'
            WHEN (event ->> '$.ts') IS NULL THEN 'missing_ts' ELSE 'bad_ts' END AS reason
FROM decoded_messages
WHERE event_ts IS NULL
