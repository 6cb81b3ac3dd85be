-- The twelve rules on the raw catalogue.
WITH ranges(rule_no, column_name, checked, failing, share) AS (
    SELECT 8, 'danceability', count(danceability), count(*) FILTER (danceability NOT BETWEEN 0 AND 1), 0.95
    FROM catalog_tracks
    UNION ALL
    SELECT 9, 'energy', count(energy), count(*) FILTER (energy NOT BETWEEN 0 AND 1), 0.95 FROM catalog_tracks
    UNION ALL
    SELECT 10, 'tempo', count(tempo), count(*) FILTER (tempo NOT BETWEEN 40 AND 250), 0.90 FROM catalog_tracks
    UNION ALL
    SELECT 11, 'loudness', count(loudness), count(*) FILTER (loudness NOT BETWEEN -60 AND 5), 0.95
    FROM catalog_tracks
)
SELECT rule_no, 'column_exists' AS rule_type, wanted AS column_name, NULL::BIGINT AS checked,
       NULL::BIGINT AS failing, wanted IN (SELECT d.column_name FROM (DESCRIBE catalog_tracks) AS d) AS passed
FROM (VALUES (1, 'id'), (2, 'name'), (3, 'danceability'), (4, 'energy'), (5, 'tempo')) AS v(rule_no, wanted)
UNION ALL
SELECT 6, 'not_null', 'id', count(*), count(*) - count(id), coalesce(bool_and(id IS NOT NULL), false)
FROM catalog_tracks
UNION ALL
SELECT 7, 'not_null', 'name', count(*), count(*) - count(name), coalesce(bool_and(name IS NOT NULL), false)
FROM catalog_tracks
UNION ALL
SELECT rule_no, 'between', column_name, checked, failing, checked = 0 OR (checked - failing) / checked >= share
FROM ranges
UNION ALL
SELECT 12, 'row_count', NULL, count(*), NULL, count(*) >= 100000 FROM catalog_tracks
