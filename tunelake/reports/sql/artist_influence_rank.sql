-- Twenty iterations of weighted PageRank over pairs of collaborating artists.
-- uses: track_artist_credits
WITH RECURSIVE links AS (
    SELECT a.artist_key AS one, b.artist_key AS other,
           count(*) / sum(count(*)) OVER (PARTITION BY a.artist_key) AS share
    FROM track_artist_credits AS a JOIN track_artist_credits AS b USING (track_id)
    WHERE a.artist_key <> b.artist_key
    GROUP BY a.artist_key, b.artist_key
), artists AS (
    SELECT one AS artist_key, count(*) AS collaborators, 1 / count(*) OVER () AS even FROM links GROUP BY one
), scores(iteration, artist_key, even, influence) AS (
    SELECT 0, artist_key, even, even FROM artists
    UNION ALL
    SELECT iteration + 1, other, even, 0.15 * even + 0.85 * sum(influence * share)
    FROM scores JOIN links ON one = artist_key
    WHERE iteration < 20
    GROUP BY iteration, other, even
)
SELECT artist_key, collaborators, influence FROM scores JOIN artists USING (artist_key) WHERE iteration = 20
