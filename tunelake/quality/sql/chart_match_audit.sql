-- Each chart song with the number of tracks that match it.
-- uses: enrich_tracks
WITH songs AS (
    SELECT lower(trim(track, ' ')) AS title_key, lower(trim(artist, ' ')) AS artist_key, count(*) AS chart_rows
    FROM chart_songs
    GROUP BY ALL
)
SELECT title_key, artist_key, chart_rows, count(track_name) AS matched_tracks,
       CASE count(track_name) WHEN 0 THEN 'unmatched' WHEN 1 THEN 'matched' ELSE 'ambiguous' END AS status
FROM songs
LEFT JOIN enrich_tracks
       ON lower(trim(track_name, ' ')) = title_key AND lower(trim(string_split(artists, ',')[1], ' ')) = artist_key
GROUP BY title_key, artist_key, chart_rows
