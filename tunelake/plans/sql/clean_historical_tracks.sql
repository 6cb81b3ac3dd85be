-- The least row of each id of the historical source.
SELECT id AS track_id, name AS track_name, popularity, duration_ms, explicit, artists,
       id_artists AS artist_ids, release_date,
       danceability::FLOAT::DOUBLE AS danceability, energy::FLOAT::DOUBLE AS energy, musical_key,
       loudness::FLOAT::DOUBLE AS loudness, musical_mode, speechiness::FLOAT::DOUBLE AS speechiness,
       acousticness::FLOAT::DOUBLE AS acousticness, instrumentalness::FLOAT::DOUBLE AS instrumentalness,
       liveness::FLOAT::DOUBLE AS liveness, valence::FLOAT::DOUBLE AS valence, tempo::FLOAT::DOUBLE AS tempo,
       time_signature,
       CASE WHEN regexp_full_match(left(release_date, 4), ' *[+-]?[0-9]+ *')
            THEN TRY_CAST(left(release_date, 4) AS INT) END AS release_year
FROM (
    SELECT * FROM historical_tracks AS whole_row
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY whole_row) = 1
)
