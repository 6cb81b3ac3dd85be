-- Daily activity for each single genre.
-- uses: dim_track
WITH genres AS (
    SELECT DISTINCT track_id, lower(trim(unnest(string_split(genre, ',')), ' ')) AS single FROM dim_track
)
SELECT ts::DATE AS play_date, single AS genre,
       count(*) FILTER (event_type = 'play') AS plays, count(*) FILTER (event_type = 'skip') AS skips,
       count(*) FILTER (event_type = 'like') AS likes, count(DISTINCT user_id) AS listeners,
       skips / nullif(plays + skips, 0) AS skip_rate
FROM play_events JOIN genres USING (track_id)
WHERE ts IS NOT NULL AND single <> ''
GROUP BY play_date, single
