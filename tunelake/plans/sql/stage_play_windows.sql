-- The greatest running totals of each window and track.
SELECT window_start, max(window_end) AS window_end, track_id,
       max(play_count) AS play_count, max(skip_count) AS skip_count, max(like_count) AS like_count
FROM play_windows
GROUP BY window_start, track_id
