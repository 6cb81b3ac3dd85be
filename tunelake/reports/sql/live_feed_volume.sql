-- Plays in each of the fifty latest windows.
-- uses: stage_play_windows
SELECT window_start, coalesce(sum(play_count), 0)::BIGINT AS volume
FROM stage_play_windows
WHERE window_start IS NOT NULL
GROUP BY window_start
ORDER BY window_start DESC
LIMIT 50
