-- Daily track counts over the history and the newly landed events.
-- uses: stream_land_events
SELECT ts::DATE AS play_date, track_id,
       count(*) FILTER (event_type = 'play') AS play_count,
       count(*) FILTER (event_type = 'skip') AS skip_count,
       count(*) FILTER (event_type = 'like') AS like_count,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
            ELSE 'unchanged' END AS change_type
FROM stream_land_events
WHERE ts IS NOT NULL AND track_id IS NOT NULL
GROUP BY ALL
