-- The eight rules on the enriched tracks.
-- uses: enrich_tracks
SELECT 1 AS rule_no, 'not_null' AS rule_type, 'track_id' AS column_name, count(*) AS checked,
       count(*) - count(track_id) AS failing, checked > 0 AND failing = 0 AS passed
FROM enrich_tracks
UNION ALL
SELECT 2, 'not_null', 'energy_dance_ratio', count(*), count(*) - count(energy_dance_ratio),
       count(*) > 0 AND count(energy_dance_ratio) / count(*) >= 0.90
FROM enrich_tracks
UNION ALL SELECT 3, 'column_type', 'danceability', NULL, NULL, typeof(min(danceability)) = 'DOUBLE' FROM enrich_tracks
UNION ALL SELECT 4, 'column_type', 'energy', NULL, NULL, typeof(min(energy)) = 'DOUBLE' FROM enrich_tracks
UNION ALL SELECT 5, 'column_type', 'loudness', NULL, NULL, typeof(min(loudness)) = 'DOUBLE' FROM enrich_tracks
UNION ALL SELECT 6, 'column_type', 'valence', NULL, NULL, typeof(min(valence)) = 'DOUBLE' FROM enrich_tracks
UNION ALL
SELECT 7, 'unique', 'track_id', count(track_id), count(*) FILTER (copies > 1), count(*) FILTER (copies > 1) = 0
FROM (SELECT track_id, count(track_id) OVER (PARTITION BY track_id) AS copies FROM enrich_tracks)
UNION ALL
SELECT 8, 'row_count', NULL, count(*), NULL, count(*) >= 100000 FROM enrich_tracks
