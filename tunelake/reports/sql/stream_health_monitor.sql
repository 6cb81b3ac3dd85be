-- The state of topic and event table at the end of the archived events.
SELECT TIMESTAMP '2024-04-22' AS as_of, (SELECT count(DISTINCT msg_shard) FROM play_messages) AS shards,
       count(*) AS total_events, count(*) FILTER (ts >= TIMESTAMP '2024-04-21 23:50:00') AS recent_events,
       recent_events = 0 AS is_stale
FROM play_events
