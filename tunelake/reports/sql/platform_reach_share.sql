-- Each charting artist's reach by platform.
-- uses: dim_platform
WITH figures AS (
    UNPIVOT (SELECT *, lower(trim(artist_name, ' ')) AS artist_key FROM dim_platform)
    ON service_streams, video_views, clip_views, webradio_streams, upload_streams
    INTO NAME platform VALUE figure
)
SELECT artist_key, platform, count(*) AS songs, TRY_CAST(sum(figure) AS BIGINT) AS reach,
       sum(figure) / nullif(sum(sum(figure)) OVER (PARTITION BY artist_key), 0) AS reach_share
FROM figures
WHERE artist_key <> ''
GROUP BY artist_key, platform
