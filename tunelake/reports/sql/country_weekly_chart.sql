-- Each country's weekly top ten, with last week's positions.
WITH weekly AS (
    SELECT upper(trim(country, ' ')) AS country, date_trunc('week', ts)::DATE AS week_start, track_id,
           count(*) AS plays
    FROM play_events
    WHERE event_type = 'play' AND ts IS NOT NULL AND track_id IS NOT NULL AND trim(country, ' ') <> ''
    GROUP BY ALL
), chart AS (
    SELECT country, week_start,
           (row_number() OVER (PARTITION BY country, week_start ORDER BY plays DESC, track_id))::INT AS chart_position,
           track_id, plays
    FROM weekly
    QUALIFY chart_position <= 10
)
SELECT c.*, p.chart_position AS previous_position
FROM chart AS c
LEFT JOIN chart AS p ON p.country = c.country AND p.track_id = c.track_id AND p.week_start = c.week_start - 7
