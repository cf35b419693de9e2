WITH t AS (
  SELECT tweet_id, utc_time,
         coalesce(country_name, '') AS country_name, coalesce(country_code, '') AS country_code,
         coalesce(place_type, '') AS place_type, coalesce(place_name, '') AS place_name,
         coalesce(language, '') AS language, coalesce(username, '') AS username,
         coalesce(tweet_text, '') AS tweet_text, timezone_offset, latitude, longitude
  FROM geo_tweets),
tok AS (SELECT t.*, unnest(string_split(lower(regexp_replace(replace(tweet_text, 'İ', 'i' || chr(775)), '(\p{L})Σ($|[^\p{L}])', '\1ς\2', 'g')), ' ')) AS word FROM t)
SELECT country_name, count(DISTINCT word)::BIGINT AS distinct_words, count(*)::BIGINT AS token_count FROM tok GROUP BY country_name
