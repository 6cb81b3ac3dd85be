-- Exact latency percentiles per hour of arrival.
-- uses: parse_play_messages
WITH hours AS (
    SELECT date_trunc('hour', arrived_at) AS arrival_hour, count(*) AS messages,
           list_sort(list(floor((epoch_us(arrived_at) - epoch_us(event_ts)) / 1000)::BIGINT)) AS latencies
    FROM parse_play_messages
    GROUP BY ALL
)
SELECT arrival_hour, messages, latencies[(messages * 50 + 99) // 100] AS p50_ms,
       latencies[(messages * 95 + 99) // 100] AS p95_ms, latencies[messages] AS max_ms
FROM hours
