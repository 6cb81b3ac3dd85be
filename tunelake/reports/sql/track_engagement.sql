-- What listeners do with each track.
-- uses: enrich_tracks
SELECT track_id, count(*) FILTER (event_type = 'play') AS plays, count(*) FILTER (event_type = 'skip') AS skips,
       count(*) FILTER (event_type = 'like') AS likes, count(*) FILTER (event_type = 'share') AS shares,
       count(DISTINCT user_id) AS listeners, skips / nullif(plays + skips, 0) AS skip_rate,
       avg(least(duration_played::DOUBLE * 1000 / duration_ms, 1))
           FILTER (event_type = 'play' AND duration_played >= 0 AND duration_ms > 0) AS avg_completion
FROM play_events LEFT JOIN enrich_tracks USING (track_id)
WHERE track_id IS NOT NULL
GROUP BY track_id
