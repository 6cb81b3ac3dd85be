-- Each enriched track with its most streamed chart row of the same title and lead artist.
-- uses: enrich_tracks, stage_chart_songs
SELECT t.* EXCLUDE (track_number, disc_number),
       s.service_streams, s.service_popularity AS chart_popularity, s.video_views, s.clip_views,
       s.lookup_counts, s.store_playlist_count, s.rival_playlist_count,
       s.track_name IS NOT NULL AS is_charting
FROM enrich_tracks AS t
LEFT JOIN stage_chart_songs AS s
       ON lower(trim(s.track_name, ' ')) = lower(trim(t.track_name, ' '))
      AND lower(trim(s.artist_name, ' ')) = lower(trim(string_split(t.artists, ',')[1], ' '))
QUALIFY row_number() OVER (PARTITION BY t.track_id ORDER BY s.service_streams DESC NULLS LAST, s) = 1
