-- Every message with its JSON object, if it holds one, and that object's time in UTC, if it has one.
WITH texts AS (
    SELECT *, TRY(decode(msg_value)) AS body FROM play_messages
), objects AS (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS event FROM texts
), stamps AS (
    SELECT *, regexp_extract(
        event ->> '$.ts',
        '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d+)?)(?:Z|([+-])(\d\d):([0-5]\d))?$',
        ['clock', 'sign', 'hours', 'minutes']
    ) AS stamp
    FROM objects
)
SELECT msg_shard, msg_offset, arrived_at, msg_value, event,
       CASE WHEN stamp.clock NOT LIKE '0000%' THEN TRY_CAST(stamp.clock AS TIMESTAMP) END - to_minutes(coalesce(
           TRY_CAST(stamp.sign || stamp.hours AS INT) * 60 + TRY_CAST(stamp.sign || stamp.minutes AS INT), 0
       )) AS event_ts
FROM stamps
