-- Each artist with the least artist that any chain of shared tracks leads to.
-- uses: track_artist_credits
WITH RECURSIVE links AS (
    SELECT DISTINCT a.artist_key AS one, b.artist_key AS other
    FROM track_artist_credits AS a JOIN track_artist_credits AS b USING (track_id)
), reached(artist_key, group_key) USING KEY (artist_key) AS (
    SELECT DISTINCT one, one FROM links
    UNION ALL
    SELECT links.other, min(news.group_key)
    FROM reached AS news
    JOIN links ON links.one = news.artist_key
    JOIN recurring.reached AS known ON known.artist_key = links.other AND news.group_key < known.group_key
    GROUP BY links.other
)
SELECT artist_key, group_key, count(*) OVER (PARTITION BY group_key) AS group_size FROM reached
