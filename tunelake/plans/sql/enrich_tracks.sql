-- The least row of each catalogue id, with its historical popularity, ratio and decade.
-- uses: clean_historical_tracks
WITH surviving AS (
    SELECT * FROM catalog_tracks AS whole_row
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY whole_row) = 1
), cleaned AS (
    SELECT id AS track_id, name AS track_name, * EXCLUDE (id, name) REPLACE (
        danceability::FLOAT::DOUBLE AS danceability, energy::FLOAT::DOUBLE AS energy,
        loudness::FLOAT::DOUBLE AS loudness, speechiness::FLOAT::DOUBLE AS speechiness,
        acousticness::FLOAT::DOUBLE AS acousticness, instrumentalness::FLOAT::DOUBLE AS instrumentalness,
        liveness::FLOAT::DOUBLE AS liveness, valence::FLOAT::DOUBLE AS valence, tempo::FLOAT::DOUBLE AS tempo
    )
    FROM surviving
)
SELECT c.*, h.popularity,
       CASE WHEN c.danceability > 0 THEN c.energy / c.danceability END AS energy_dance_ratio,
       TRY_CAST(floor(c.release_year / 10) * 10 AS INT) AS decade,
       h.track_id IS NOT NULL AS in_both_sources
FROM cleaned AS c LEFT JOIN clean_historical_tracks AS h ON h.track_id = c.track_id
