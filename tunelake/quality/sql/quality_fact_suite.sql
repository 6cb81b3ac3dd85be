-- The four rules on the stream fact.
-- uses: fact_streams
SELECT 1 AS rule_no, 'not_null' AS rule_type, 'stream_id' AS column_name, count(*) AS checked,
       count(*) - count(stream_id) AS failing, checked > 0 AND failing = 0 AS passed
FROM fact_streams
UNION ALL
SELECT 2, 'not_null', 'track_id', count(*), count(*) - count(track_id) AS failing, count(*) > 0 AND failing = 0
FROM fact_streams
UNION ALL
SELECT 3, 'between', 'play_count', count(play_count),
       count(*) FILTER (play_count NOT BETWEEN 0 AND 10000000) AS failing, failing = 0
FROM fact_streams
UNION ALL
SELECT 4, 'row_count', NULL, count(*), NULL, count(*) >= 1000 FROM fact_streams
