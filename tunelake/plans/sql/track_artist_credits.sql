-- The first mention of each artist in each track's artist list.
-- uses: enrich_tracks
WITH pieces AS (
    SELECT track_id, trim(unnest(string_split(artists, ',')), ' ') AS artist_name,
           generate_subscripts(string_split(artists, ','), 1)::INT AS credit_no
    FROM enrich_tracks
    WHERE track_id IS NOT NULL
)
SELECT track_id, lower(artist_name) AS artist_key, artist_name, credit_no
FROM pieces
WHERE artist_name <> ''
QUALIFY row_number() OVER (PARTITION BY track_id, lower(artist_name) ORDER BY credit_no) = 1
