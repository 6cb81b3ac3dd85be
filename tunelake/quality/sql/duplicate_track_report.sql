-- Repeated track ids of each source, with their number of different rows.
WITH ids(source_table, track_id, row_count, versions) AS (
    SELECT 'catalog_tracks', id, count(*), count(DISTINCT t) FROM catalog_tracks AS t GROUP BY id
    UNION ALL SELECT 'historical_tracks', id, count(*), count(DISTINCT t) FROM historical_tracks AS t GROUP BY id
    UNION ALL SELECT 'global_tracks', track_id, count(*), count(DISTINCT t) FROM global_tracks AS t GROUP BY track_id
)
SELECT *, versions > 1 AS is_conflicting FROM ids WHERE track_id IS NOT NULL AND row_count > 1
