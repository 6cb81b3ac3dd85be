-- Plays by month, weekend and release decade.
-- uses: fact_streams, dim_date, dim_track
SELECT d.year AS play_year, d.month AS play_month, d.is_weekend, t.decade AS release_decade,
       sum(play_count)::BIGINT AS plays, sum(skip_count)::BIGINT AS skips, sum(like_count)::BIGINT AS likes,
       count(DISTINCT track_id) AS tracks_played
FROM fact_streams JOIN dim_date AS d USING (date_id) JOIN dim_track AS t USING (track_id)
WHERE play_count > 0
GROUP BY ALL
