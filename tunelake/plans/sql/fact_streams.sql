-- Each track on its release date and on the days of its windows.
-- uses: fact_tracks_only, stage_play_windows
WITH entries AS (
    SELECT track_id, window_start::DATE AS date_id, play_count, skip_count, like_count
    FROM stage_play_windows
    WHERE window_start IS NOT NULL
    UNION ALL
    SELECT track_id, date_id, 0, 0, 0 FROM fact_tracks_only
)
SELECT md5(track_id || '-' || coalesce(e.date_id::VARCHAR, '_dbt_utils_surrogate_key_null_')) AS stream_id,
       track_id, e.date_id, artist_name,
       coalesce(sum(e.play_count), 0)::BIGINT AS play_count,
       coalesce(sum(e.skip_count), 0)::BIGINT AS skip_count,
       coalesce(sum(e.like_count), 0)::BIGINT AS like_count,
       total_streams, popularity, chart_position, is_charting
FROM entries AS e JOIN fact_tracks_only USING (track_id)
GROUP BY ALL
