-- Each track id with the least id that any chain of equal titles and lead artists leads to.
WITH RECURSIVE listings AS (
    SELECT id, nullif(lower(trim(name, ' ')), '') AS title,
           nullif(lower(trim(string_split(artists, ',')[1], ' ')), '') AS artist
    FROM (
        SELECT id, name, artists FROM catalog_tracks
        UNION SELECT id, name, artists FROM historical_tracks
        UNION SELECT track_id, track_name, artist_name FROM global_tracks
    )
    WHERE id IS NOT NULL
), links AS (
    SELECT DISTINCT a.id AS one, b.id AS other FROM listings AS a JOIN listings AS b USING (title, artist)
), reached(track_id, song_id) USING KEY (track_id) AS (
    SELECT DISTINCT id, id FROM listings
    UNION ALL
    SELECT links.other, min(news.song_id)
    FROM reached AS news
    JOIN links ON links.one = news.track_id
    JOIN recurring.reached AS known ON known.track_id = links.other AND news.song_id < known.song_id
    GROUP BY links.other
)
SELECT track_id, song_id, count(*) OVER (PARTITION BY song_id) AS group_size FROM reached
