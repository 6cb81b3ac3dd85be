-- The outcome of each suite, and of all together.
-- uses: quality_raw_suite, quality_staging_suite, quality_fact_suite
WITH verdicts(suite, ok) AS (
    SELECT 'raw', passed FROM quality_raw_suite
    UNION ALL SELECT 'staging', passed FROM quality_staging_suite
    UNION ALL SELECT 'marts', passed FROM quality_fact_suite
)
SELECT suite, count(*)::INT AS rules, (count(*) FILTER (ok))::INT AS rules_passed, bool_and(ok) AS passed,
       bool_and(bool_and(ok)) OVER () AS all_passed
FROM verdicts
GROUP BY suite
