-- The eight most played tracks.
-- uses: stage_play_windows
SELECT track_id, coalesce(sum(play_count), 0)::BIGINT AS score,
       (row_number() OVER (ORDER BY score DESC, track_id))::INT AS place
FROM stage_play_windows
WHERE track_id IS NOT NULL
GROUP BY track_id
QUALIFY place <= 8
