WITH d AS (SELECT DISTINCT tweet_id, coalesce(tweet_text, '') AS tweet_text FROM geo_tweets),
x AS (SELECT DISTINCT tweet_id, unnest(string_split(lower(regexp_replace(replace(tweet_text, 'İ', 'i' || chr(775)), '(\p{L})Σ($|[^\p{L}])', '\1ς\2', 'g')), ' ')) AS word FROM d)
SELECT word, count(*)::BIGINT AS tweet_count FROM x GROUP BY word
