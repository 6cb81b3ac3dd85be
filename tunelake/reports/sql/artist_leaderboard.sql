-- Artists ranked by the plays of their tracks.
-- uses: track_artist_credits
SELECT artist_key, count(*) AS plays, count(DISTINCT user_id) AS listeners,
       count(DISTINCT track_id) AS tracks_played, rank() OVER (ORDER BY count(*) DESC) AS place
FROM play_events JOIN track_artist_credits USING (track_id)
WHERE event_type = 'play'
GROUP BY artist_key
