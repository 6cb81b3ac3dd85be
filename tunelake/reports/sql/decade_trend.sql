-- Tracks and mean popularity per decade.
-- uses: dim_track
SELECT decade, avg(popularity) AS avg_popularity, count(*) AS track_count,
       (row_number() OVER (ORDER BY decade NULLS LAST))::INT AS place
FROM dim_track
GROUP BY decade
