WITH t AS (
  SELECT DISTINCT ON (tweet_id) coalesce(country_name, '') AS country_name, CAST(floor(utc_time / 86400000) AS INTEGER) AS d,
         list_distinct(string_split(lower(regexp_replace(replace(coalesce(tweet_text, ''), 'İ', 'i' || chr(775)), '(\p{L})Σ($|[^\p{L}])', '\1ς\2', 'g')), ' ')) AS words FROM geo_tweets),
stop AS (SELECT DISTINCT regexp_replace(coalesce(word, ''), '^\s+|\s+$', '', 'g') AS word FROM stop_words),
c AS (SELECT country_name, d, word, count(*) AS n FROM (SELECT country_name, d, unnest(words) AS word FROM t)
      WHERE length(word) >= 3 AND word NOT IN (SELECT word FROM stop) GROUP BY ALL),
days AS (SELECT country_name, d, count(*) AS total FROM t GROUP BY ALL),
b AS (
  SELECT x.country_name, x.d, x.total, sum(y.total) AS base_total
  FROM days x JOIN days y ON x.country_name = y.country_name AND y.d BETWEEN x.d - 7 AND x.d - 1 GROUP BY ALL),
r AS (
  SELECT c.country_name, c.d, c.word, c.n, b.total, b.base_total, coalesce(sum(y.n), 0) AS base_n
  FROM c JOIN b ON c.country_name = b.country_name AND c.d = b.d
  LEFT JOIN c y ON c.country_name = y.country_name AND c.word = y.word AND y.d BETWEEN c.d - 7 AND c.d - 1 GROUP BY ALL)
SELECT country_name, DATE '1970-01-01' + d AS day,
       row_number() OVER (PARTITION BY country_name, d ORDER BY n * base_total - base_n * total DESC, word) AS word_rank,
       word, n / total AS share, base_n / base_total AS base_share
FROM r WHERE n * base_total > base_n * total QUALIFY word_rank <= 10
