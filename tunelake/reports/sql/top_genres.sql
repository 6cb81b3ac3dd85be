-- The ten genre texts with most tracks.
-- uses: dim_track
SELECT genre, count(*) AS volume, (row_number() OVER (ORDER BY count(*) DESC, genre))::INT AS place
FROM dim_track
WHERE genre <> ''
GROUP BY genre
QUALIFY place <= 10
