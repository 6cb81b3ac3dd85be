-- The genre-carrying source with typed numbers and upper-case album types.
WITH numbers AS (
    SELECT * EXCLUDE (track_number, track_popularity, artist_popularity, artist_followers, album_total_tracks),
           round_even(TRY_CAST(regexp_extract(
               COLUMNS('_(number|popularity|followers|total_tracks)$'),
               '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1
           ) AS DOUBLE), 0)
    FROM global_tracks
)
SELECT track_id, track_name, TRY_CAST(track_number AS INT) AS track_number,
       TRY_CAST(track_popularity AS INT) AS track_popularity, explicit, artist_name,
       TRY_CAST(artist_popularity AS INT) AS artist_popularity,
       TRY_CAST(artist_followers AS BIGINT) AS artist_followers, artist_genres, album_id, album_name,
       album_release_date, TRY_CAST(album_total_tracks AS INT) AS album_total_tracks,
       upper(album_type) AS album_type, track_duration_min
FROM numbers
