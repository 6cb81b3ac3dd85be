-- The verdict of each rule in quality_rules, from a list of all cells of the three target tables.
WITH cells AS (
    SELECT 'historical_tracks' AS target_table, * FROM (SELECT COLUMNS(*)::VARCHAR FROM historical_tracks)
    UNPIVOT (cell FOR target_column IN (COLUMNS(*)))
    UNION ALL
    SELECT 'artist_profiles', * FROM (SELECT COLUMNS(*)::VARCHAR FROM artist_profiles)
    UNPIVOT (cell FOR target_column IN (COLUMNS(*)))
    UNION ALL
    SELECT 'play_events', * FROM (SELECT COLUMNS(*)::VARCHAR FROM play_events)
    UNPIVOT (cell FOR target_column IN (COLUMNS(*)))
), sizes(target_table, table_rows) AS (
    SELECT 'historical_tracks', count(*) FROM historical_tracks
    UNION ALL SELECT 'artist_profiles', count(*) FROM artist_profiles
    UNION ALL SELECT 'play_events', count(*) FROM play_events
), described(target_table, target_column, sql_type) AS (
    SELECT 'historical_tracks', column_name, column_type FROM (DESCRIBE historical_tracks)
    UNION ALL SELECT 'artist_profiles', column_name, column_type FROM (DESCRIBE artist_profiles)
    UNION ALL SELECT 'play_events', column_name, column_type FROM (DESCRIBE play_events)
), measured AS (
    SELECT rule_id, rule_type, min_value, max_value, mostly, expected_type, table_rows,
           CASE sql_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(sql_type) END AS found_type,
           coalesce(sum(copies), 0) AS filled, coalesce(sum(copies) FILTER (copies > 1), 0) AS repeated,
           coalesce(sum(copies) FILTER (isnan(number) OR number < min_value OR number > max_value), 0) AS outside
    FROM quality_rules
    LEFT JOIN sizes USING (target_table)
    LEFT JOIN described USING (target_table, target_column)
    LEFT JOIN (SELECT *, TRY_CAST(cell AS DOUBLE) AS number, count(*) AS copies FROM cells GROUP BY ALL)
        USING (target_table, target_column)
    GROUP BY ALL
), counted AS (
    SELECT *,
           table_rows IS NOT NULL AND CASE
               WHEN rule_type IN ('row_count', 'column_exists') THEN true
               WHEN rule_type IN ('column_type', 'not_null', 'unique') THEN found_type IS NOT NULL
               WHEN rule_type = 'between' THEN coalesce(found_type IN ('int', 'bigint', 'double'), false)
               ELSE false END AS sound,
           CASE WHEN sound AND rule_type IN ('row_count', 'not_null') THEN table_rows
                WHEN sound AND rule_type IN ('between', 'unique') THEN filled END::BIGINT AS checked,
           CASE WHEN sound THEN CASE rule_type WHEN 'not_null' THEN table_rows - filled
                WHEN 'between' THEN outside WHEN 'unique' THEN repeated END END::BIGINT AS failing
    FROM measured
)
SELECT rule_id, checked, failing,
       CASE WHEN NOT sound THEN 'error'
            WHEN CASE
                WHEN rule_type = 'row_count'
                    THEN checked BETWEEN coalesce(min_value, checked) AND coalesce(max_value, checked)
                WHEN rule_type = 'column_exists' THEN found_type IS NOT NULL
                WHEN rule_type = 'column_type' THEN found_type = expected_type
                WHEN checked = 0 THEN rule_type <> 'not_null'
                ELSE (checked - failing) / checked >= coalesce(mostly, 1) END THEN 'pass'
            ELSE 'fail' END AS status
FROM counted
