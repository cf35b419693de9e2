WITH t AS (
  SELECT tweet_id, utc_time,
         coalesce(country_name, '') AS country_name, coalesce(country_code, '') AS country_code,
         coalesce(place_type, '') AS place_type, coalesce(place_name, '') AS place_name,
         coalesce(language, '') AS language, coalesce(username, '') AS username,
         coalesce(tweet_text, '') AS tweet_text, timezone_offset, latitude, longitude
  FROM geo_tweets)
SELECT count(*)::BIGINT AS tweet_count,
       count(DISTINCT username)::BIGINT AS user_count,
       count(DISTINCT country_name)::BIGINT AS country_count,
       count(DISTINCT place_name)::BIGINT AS place_count,
       count(DISTINCT language)::BIGINT AS language_count,
       min(latitude) AS min_latitude, min(longitude) AS min_longitude,
       max(latitude) AS max_latitude, max(longitude) AS max_longitude,
       avg(length(tweet_text)) AS avg_chars, avg(len(string_split(tweet_text, ' '))) AS avg_words
FROM t WHERE substr(md5('5:' || CAST(tweet_id AS VARCHAR)), 1, 8) < '1999999a'
