WITH t AS (
  SELECT tweet_id, utc_time,
         coalesce(country_name, '') AS country_name, coalesce(country_code, '') AS country_code,
         coalesce(place_type, '') AS place_type, coalesce(place_name, '') AS place_name,
         coalesce(language, '') AS language, coalesce(username, '') AS username,
         coalesce(tweet_text, '') AS tweet_text, timezone_offset, latitude, longitude
  FROM geo_tweets),
h AS (SELECT country_name, place_name, country_code, place_type, CAST((((CAST(floor(utc_time / 1000) AS BIGINT) + timezone_offset) % 86400) + 86400) % 86400 // 3600 AS INTEGER) AS local_hour FROM t WHERE timezone_offset IS NOT NULL)
SELECT country_name, local_hour, count(*)::BIGINT AS tweet_count FROM h GROUP BY country_name, local_hour
