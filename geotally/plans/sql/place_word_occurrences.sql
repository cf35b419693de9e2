WITH t AS (
  SELECT tweet_id, utc_time,
         coalesce(country_name, '') AS country_name, coalesce(country_code, '') AS country_code,
         coalesce(place_type, '') AS place_type, coalesce(place_name, '') AS place_name,
         coalesce(language, '') AS language, coalesce(username, '') AS username,
         coalesce(tweet_text, '') AS tweet_text, timezone_offset, latitude, longitude
  FROM geo_tweets),
stop AS (SELECT DISTINCT regexp_replace(coalesce(word, ''), '^\s+|\s+$', '', 'g') AS word FROM stop_words),
tok AS (SELECT t.*, unnest(string_split(lower(regexp_replace(replace(tweet_text, 'İ', 'i' || chr(775)), '(\p{L})Σ($|[^\p{L}])', '\1ς\2', 'g')), ' ')) AS word FROM t)
SELECT place_name, word, count(*)::BIGINT AS word_count FROM tok WHERE  length(word) >= 3 AND word NOT IN (SELECT word FROM stop) GROUP BY place_name, word
