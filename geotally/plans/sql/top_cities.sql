WITH t AS (
  SELECT tweet_id, utc_time,
         coalesce(country_name, '') AS country_name, coalesce(country_code, '') AS country_code,
         coalesce(place_type, '') AS place_type, coalesce(place_name, '') AS place_name,
         coalesce(language, '') AS language, coalesce(username, '') AS username,
         coalesce(tweet_text, '') AS tweet_text, timezone_offset, latitude, longitude
  FROM geo_tweets),
c AS (SELECT place_name, count(*) AS n FROM t WHERE country_code = 'US' AND place_type = 'city' GROUP BY place_name)
SELECT * FROM (SELECT row_number() OVER (ORDER BY n DESC, place_name)::BIGINT AS city_rank, place_name, n::BIGINT AS tweet_count FROM c) WHERE city_rank <= 5
