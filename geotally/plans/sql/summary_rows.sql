WITH t AS (
  SELECT tweet_id, utc_time,
         coalesce(country_name, '') AS country_name, coalesce(country_code, '') AS country_code,
         coalesce(place_type, '') AS place_type, coalesce(place_name, '') AS place_name,
         coalesce(language, '') AS language, coalesce(username, '') AS username,
         coalesce(tweet_text, '') AS tweet_text, timezone_offset, latitude, longitude
  FROM geo_tweets),
sm AS (SELECT count(*)::BIGINT AS tweet_count,
       count(DISTINCT username)::BIGINT AS user_count,
       count(DISTINCT country_name)::BIGINT AS country_count,
       count(DISTINCT place_name)::BIGINT AS place_count,
       count(DISTINCT language)::BIGINT AS language_count,
       min(latitude) AS min_latitude, min(longitude) AS min_longitude,
       max(latitude) AS max_latitude, max(longitude) AS max_longitude,
       avg(length(tweet_text)) AS avg_chars, avg(len(string_split(tweet_text, ' '))) AS avg_words
FROM t)
SELECT 0::BIGINT AS position, 'tweet_count' AS metric, CAST(tweet_count AS DOUBLE) AS value FROM sm
UNION ALL
SELECT 1::BIGINT AS position, 'user_count' AS metric, CAST(user_count AS DOUBLE) AS value FROM sm
UNION ALL
SELECT 2::BIGINT AS position, 'country_count' AS metric, CAST(country_count AS DOUBLE) AS value FROM sm
UNION ALL
SELECT 3::BIGINT AS position, 'place_count' AS metric, CAST(place_count AS DOUBLE) AS value FROM sm
UNION ALL
SELECT 4::BIGINT AS position, 'language_count' AS metric, CAST(language_count AS DOUBLE) AS value FROM sm
UNION ALL
SELECT 5::BIGINT AS position, 'min_latitude' AS metric, CAST(min_latitude AS DOUBLE) AS value FROM sm
UNION ALL
SELECT 6::BIGINT AS position, 'min_longitude' AS metric, CAST(min_longitude AS DOUBLE) AS value FROM sm
UNION ALL
SELECT 7::BIGINT AS position, 'max_latitude' AS metric, CAST(max_latitude AS DOUBLE) AS value FROM sm
UNION ALL
SELECT 8::BIGINT AS position, 'max_longitude' AS metric, CAST(max_longitude AS DOUBLE) AS value FROM sm
UNION ALL
SELECT 9::BIGINT AS position, 'avg_chars' AS metric, CAST(avg_chars AS DOUBLE) AS value FROM sm
UNION ALL
SELECT 10::BIGINT AS position, 'avg_words' AS metric, CAST(avg_words AS DOUBLE) AS value FROM sm
