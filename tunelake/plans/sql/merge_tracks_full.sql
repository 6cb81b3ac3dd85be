-- The tracks of either source, with the catalogue's details where it has the track.
-- uses: enrich_tracks, clean_historical_tracks
SELECT track_id, track_name, artists, duration_ms, release_year, popularity,
       true AS in_catalog, in_both_sources AS in_historical
FROM enrich_tracks
WHERE track_id IS NOT NULL
UNION ALL
SELECT track_id, track_name, artists, duration_ms, release_year, popularity, false, true
FROM clean_historical_tracks ANTI JOIN enrich_tracks USING (track_id)
WHERE track_id IS NOT NULL
