-- Events that are stored under more than one id.
SELECT user_id, track_id, event_type, duration_played, device_type, country, ts,
       count(*) AS copies, min(event_id) AS first_event_id
FROM play_events
GROUP BY ALL
HAVING copies > 1
