WITH t AS (
  SELECT tweet_id, utc_time,
         coalesce(country_name, '') AS country_name, coalesce(country_code, '') AS country_code,
         coalesce(place_type, '') AS place_type, coalesce(place_name, '') AS place_name,
         coalesce(language, '') AS language, coalesce(username, '') AS username,
         coalesce(tweet_text, '') AS tweet_text, timezone_offset, latitude, longitude
  FROM geo_tweets),
c AS (SELECT country_name, count(*) AS n FROM t GROUP BY country_name)
SELECT (row_number() OVER (ORDER BY n DESC, country_name) - 1)::BIGINT AS line_no, country_name || chr(9) || CAST(n AS VARCHAR) AS line FROM c
