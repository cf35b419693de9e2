WITH x AS (SELECT DISTINCT rid, place_name, unnest(string_split(lower(regexp_replace(replace(text, 'İ', 'i' || chr(775)), '(\p{L})Σ($|[^\p{L}])', '\1ς\2', 'g')), ' ')) AS word FROM (SELECT row_number() OVER () AS rid, coalesce(place_name, '') AS place_name, coalesce(country_name, '') AS country_name, coalesce(tweet_text, '') AS text FROM geo_tweets))
SELECT place_name, word, count(*)::BIGINT AS tweets_with_word FROM x GROUP BY place_name, word
