WITH t AS (
  SELECT DISTINCT tweet_id, username, utc_time, country_code, place_name FROM geo_tweets WHERE place_type = 'city'),
s AS (
  SELECT username, utc_time, country_code, place_name, lag(utc_time) OVER w AS from_time,
         lag(country_code) OVER w AS from_country_code, lag(place_name) OVER w AS from_place_name
  FROM t WINDOW w AS (PARTITION BY username ORDER BY utc_time, tweet_id))
SELECT from_country_code, from_place_name, country_code AS to_country_code, place_name AS to_place_name,
       count(*)::BIGINT AS trip_count, count(DISTINCT username)::BIGINT AS user_count,
       median(utc_time - from_time) / 3600000 AS median_hours
FROM s WHERE from_time IS NOT NULL AND (from_country_code, from_place_name) != (country_code, place_name)
GROUP BY ALL
