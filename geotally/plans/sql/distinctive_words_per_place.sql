WITH t AS (SELECT coalesce(place_name, '') AS place_name, list_distinct(string_split(lower(regexp_replace(replace(coalesce(tweet_text, ''), 'İ', 'i' || chr(775)), '(\p{L})Σ($|[^\p{L}])', '\1ς\2', 'g')), ' ')) AS words FROM geo_tweets),
stop AS (SELECT DISTINCT regexp_replace(coalesce(word, ''), '^\s+|\s+$', '', 'g') AS word FROM stop_words),
w AS (SELECT place_name, unnest(words) AS word FROM t),
c AS (SELECT place_name, word, count(*) AS a FROM w WHERE length(word) >= 3 AND word NOT IN (SELECT word FROM stop) GROUP BY ALL),
m AS (
  SELECT *, sum(a) OVER (PARTITION BY word) AS w_all, (SELECT count(*) FROM t) AS n
  FROM c JOIN (SELECT place_name, count(*) AS p FROM t GROUP BY ALL) USING (place_name)),
f AS (SELECT place_name, word, a, a::DOUBLE AS o1, p::DOUBLE - a AS o2, w_all::DOUBLE - a AS o3, n::DOUBLE - p - w_all + a AS o4 FROM m WHERE a * n > w_all * p),
s AS (
  SELECT place_name, word, a, 2 * (
    CASE WHEN o1 > 0 THEN o1 * ln(o1 / ((o1 + o2) * (o1 + o3) / (o1 + o2 + o3 + o4))) ELSE 0 END +
    CASE WHEN o2 > 0 THEN o2 * ln(o2 / ((o1 + o2) * (o2 + o4) / (o1 + o2 + o3 + o4))) ELSE 0 END +
    CASE WHEN o3 > 0 THEN o3 * ln(o3 / ((o3 + o4) * (o1 + o3) / (o1 + o2 + o3 + o4))) ELSE 0 END +
    CASE WHEN o4 > 0 THEN o4 * ln(o4 / ((o3 + o4) * (o2 + o4) / (o1 + o2 + o3 + o4))) ELSE 0 END) AS score
  FROM f)
SELECT place_name, row_number() OVER (PARTITION BY place_name ORDER BY score DESC, word) AS word_rank, word, a::BIGINT AS tweets_with_word, score
FROM s QUALIFY word_rank <= 10
