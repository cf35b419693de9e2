WITH t AS (
  SELECT tweet_id, utc_time,
         coalesce(country_name, '') AS country_name, coalesce(country_code, '') AS country_code,
         coalesce(place_type, '') AS place_type, coalesce(place_name, '') AS place_name,
         coalesce(language, '') AS language, coalesce(username, '') AS username,
         coalesce(tweet_text, '') AS tweet_text, timezone_offset, latitude, longitude
  FROM geo_tweets)
SELECT country_name, count(*)::BIGINT AS tweet_count FROM t GROUP BY country_name HAVING count(*) > 10
