-- Each track with the genre of its most popular listing.
-- uses: tracks_with_chart, stage_global_tracks
SELECT t.track_id, t.track_name, t.explicit, danceability, energy, loudness, speechiness, acousticness,
       instrumentalness, liveness, valence, tempo, duration_ms, time_signature, energy_dance_ratio, decade,
       g.artist_genres AS genre, is_charting, coalesce(t.popularity, 0) AS popularity
FROM tracks_with_chart AS t LEFT JOIN stage_global_tracks AS g ON g.track_id = t.track_id
QUALIFY row_number() OVER (
    PARTITION BY t.track_id ORDER BY g.track_popularity DESC NULLS FIRST, g.artist_genres NULLS LAST
) = 1
