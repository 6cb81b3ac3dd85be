-- Every calendar day with its releases and plays.
-- uses: dim_date, fact_tracks_only, rolling_30d_plays
SELECT d.*,
       (SELECT count(*) FROM fact_tracks_only WHERE date_id = d.date_id) AS tracks_released,
       (SELECT count(*) FROM rolling_30d_plays AS r WHERE play_date = d.date_id AND r.plays > 0) AS tracks_played,
       (SELECT coalesce(sum(r.plays), 0)::BIGINT FROM rolling_30d_plays AS r WHERE play_date = d.date_id) AS plays
FROM dim_date AS d
