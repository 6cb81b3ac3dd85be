-- Tracks with some popularity per ten beats a minute.
-- uses: dim_track
SELECT (floor(tempo / 10) * 10)::BIGINT AS bin_start, count(*) AS track_count,
       count(*) / sum(count(*)) OVER () AS track_share
FROM dim_track
WHERE popularity > 0 AND isfinite(tempo)
GROUP BY bin_start
