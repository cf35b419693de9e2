WITH d AS (SELECT DISTINCT tweet_id, coalesce(tweet_text, '') AS tweet_text FROM geo_tweets),
stop AS (SELECT DISTINCT regexp_replace(coalesce(word, ''), '^\s+|\s+$', '', 'g') AS word FROM stop_words),
x AS (SELECT tweet_id, string_split(lower(regexp_replace(replace(tweet_text, 'İ', 'i' || chr(775)), '(\p{L})Σ($|[^\p{L}])', '\1ς\2', 'g')), ' ') AS w FROM d),
y AS (SELECT tweet_id, (i - 1)::BIGINT AS position, w[i] AS word FROM (SELECT tweet_id, w, generate_subscripts(w, 1) AS i FROM x))
SELECT * FROM y WHERE length(word) >= 2 AND word NOT IN (SELECT word FROM stop)
