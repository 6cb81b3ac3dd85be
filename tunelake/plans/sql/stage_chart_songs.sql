-- The chart with its figures read as numbers and rounded half to even.
WITH numbers AS (
    SELECT track, album_name, artist, release_date, isrc, explicit_track,
           TRY_CAST(regexp_extract(
               replace(COLUMNS(* EXCLUDE (track, album_name, artist, release_date, isrc, explicit_track)), ',', ''),
               '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1
           ) AS DOUBLE)
    FROM chart_songs
)
SELECT track AS track_name, album_name, artist AS artist_name, release_date, isrc,
       TRY_CAST(round_even(all_time_rank, 0) AS INT) AS all_time_rank,
       CASE WHEN isfinite(track_score) THEN track_score END AS track_score,
       TRY_CAST(round_even(service_streams, 0) AS BIGINT) AS service_streams,
       TRY_CAST(round_even(service_playlist_count, 0) AS INT) AS service_playlist_count,
       TRY_CAST(round_even(service_playlist_reach, 0) AS BIGINT) AS service_playlist_reach,
       TRY_CAST(round_even(service_popularity, 0) AS INT) AS service_popularity,
       TRY_CAST(round_even(video_views, 0) AS BIGINT) AS video_views,
       TRY_CAST(round_even(video_likes, 0) AS BIGINT) AS video_likes,
       TRY_CAST(round_even(clip_posts, 0) AS BIGINT) AS clip_posts,
       TRY_CAST(round_even(clip_likes, 0) AS BIGINT) AS clip_likes,
       TRY_CAST(round_even(clip_views, 0) AS BIGINT) AS clip_views,
       TRY_CAST(round_even(video_playlist_reach, 0) AS BIGINT) AS video_playlist_reach,
       TRY_CAST(round_even(store_playlist_count, 0) AS INT) AS store_playlist_count,
       TRY_CAST(round_even(airplay_spins, 0) AS INT) AS airplay_spins,
       TRY_CAST(round_even(satellite_spins, 0) AS INT) AS satellite_spins,
       TRY_CAST(round_even(rival_playlist_count, 0) AS INT) AS rival_playlist_count,
       TRY_CAST(round_even(rival_playlist_reach, 0) AS BIGINT) AS rival_playlist_reach,
       TRY_CAST(round_even(retail_playlist_count, 0) AS INT) AS retail_playlist_count,
       TRY_CAST(round_even(webradio_streams, 0) AS BIGINT) AS webradio_streams,
       TRY_CAST(round_even(webradio_track_stations, 0) AS INT) AS webradio_track_stations,
       TRY_CAST(round_even(upload_streams, 0) AS BIGINT) AS upload_streams,
       TRY_CAST(round_even(lookup_counts, 0) AS BIGINT) AS lookup_counts,
       TRY_CAST(round_even(hifi_popularity, 0) AS INT) AS hifi_popularity,
       explicit_track
FROM numbers
