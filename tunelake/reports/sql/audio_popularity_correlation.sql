-- Pearson's coefficient of each audio feature and popularity, per decade.
-- uses: dim_track
WITH readings AS (
    SELECT decade, feature, popularity, CASE WHEN isfinite(reading) THEN reading END AS x
    FROM dim_track UNPIVOT INCLUDE NULLS (reading FOR feature IN (
        danceability, energy, loudness, speechiness, acousticness, instrumentalness, liveness, valence, tempo
    ))
    WHERE popularity > 0 AND decade IS NOT NULL
)
SELECT decade, feature, count(x) AS track_count, avg(x) AS mean_value,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT popularity) FILTER (x IS NOT NULL) > 1
            THEN corr(x, popularity) END AS correlation
FROM readings
GROUP BY decade, feature
