-- The age of each timed source at the end of the archived messages.
WITH newest AS (
    SELECT 'play_events' AS source_table, max(ts) AS newest_at FROM play_events
    UNION ALL SELECT 'play_windows', max(window_end) FROM play_windows
    UNION ALL SELECT 'play_messages', max(arrived_at) FROM play_messages
    UNION ALL SELECT 'landing_files', max(delivered_at) FROM landing_files
)
SELECT *, floor((epoch_us(TIMESTAMP '2024-04-24') - epoch_us(newest_at)) / 1e6)::BIGINT AS age_seconds,
       CASE WHEN newest_at IS NULL OR newest_at < TIMESTAMP '2024-04-23 18:00:00' THEN 'error'
            WHEN newest_at < TIMESTAMP '2024-04-23 22:00:00' THEN 'warn' ELSE 'pass' END AS status
FROM newest
