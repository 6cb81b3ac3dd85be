-- Active listeners of each weekly cohort, week by week.
WITH visits AS (
    SELECT user_id, date_trunc('week', ts)::DATE AS week,
           date_trunc('week', min(ts) OVER (PARTITION BY user_id))::DATE AS cohort_week
    FROM play_events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
), cohorts AS (
    SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM visits GROUP BY ALL
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since, count(DISTINCT user_id) AS active_users,
       cohort_size, active_users / cohort_size AS retention
FROM visits JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, weeks_since, cohort_size
