-- Listening by country and device at four grains.
SELECT CASE grouping(country, device_type) WHEN 0 THEN 'country_device' WHEN 1 THEN 'country'
            WHEN 2 THEN 'device' ELSE 'total' END AS grain,
       country, device_type, count(*) AS event_count, count(DISTINCT user_id) AS listeners,
       count(*) FILTER (event_type = 'play') AS plays,
       coalesce(sum(duration_played) FILTER (event_type = 'play' AND duration_played > 0), 0)::BIGINT AS seconds_played
FROM play_events
GROUP BY CUBE (country, device_type)
HAVING count(*) > 0
