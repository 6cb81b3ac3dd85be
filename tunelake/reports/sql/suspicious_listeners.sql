-- The days on which a listener played more, or more one-sidedly, than a person would.
-- uses: enrich_tracks
WITH tracks AS (
    SELECT user_id, ts::DATE AS play_date, track_id, count(*) AS track_plays, count(track_id) AS repeats,
           sum(least(greatest(duration_played, 0), CASE WHEN duration_ms > 0 THEN ceil(duration_ms / 1000) END, 3600))
               AS seconds
    FROM play_events LEFT JOIN enrich_tracks USING (track_id)
    WHERE event_type = 'play' AND user_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT user_id, play_date, sum(track_plays)::BIGINT AS plays, sum(seconds)::BIGINT AS seconds_played,
           first(track_id ORDER BY repeats DESC, track_id) AS top_track_id, max(repeats) AS top_track_plays
    FROM tracks
    GROUP BY ALL
)
SELECT *, concat_ws(
    ',',
    CASE WHEN seconds_played > 20 * 3600 THEN 'too_long' END,
    CASE WHEN top_track_plays >= 10 AND top_track_plays * 2 > plays THEN 'on_repeat' END
) AS signs
FROM days
WHERE signs <> ''
