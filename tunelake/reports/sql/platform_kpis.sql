-- The dashboard's headline counts.
-- uses: dim_track
SELECT (SELECT count(*) FROM dim_track) AS track_catalog,
       (SELECT count(*) FROM play_windows) AS live_stream_volume,
       (SELECT count(*) FROM enrich_tracks) AS enriched_records
