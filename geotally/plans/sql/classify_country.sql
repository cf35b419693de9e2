WITH train AS (SELECT row_number() OVER () AS rid, coalesce(place_name, '') AS place_name, coalesce(country_name, '') AS country_name, coalesce(tweet_text, '') AS text FROM geo_tweets),
prior AS (SELECT country_name, count(*) AS n, count(*) / sum(count(*)) OVER () AS prior FROM train GROUP BY country_name),
tw AS (SELECT DISTINCT country_name, unnest(list_distinct(string_split(lower(regexp_replace(replace(text, 'İ', 'i' || chr(775)), '(\p{L})Σ($|[^\p{L}])', '\1ς\2', 'g')), ' '))) AS word, rid FROM train),
cw AS (SELECT country_name, word, count(*) AS c FROM tw GROUP BY country_name, word),
qs AS (SELECT query_id, list_distinct(string_split(lower(regexp_replace(replace(coalesce(text, ''), 'İ', 'i' || chr(775)), '(\p{L})Σ($|[^\p{L}])', '\1ς\2', 'g')), ' ')) AS ws FROM (SELECT query_id, text FROM query_texts)),
q AS (SELECT query_id, len(ws) AS qsize, unnest(ws) AS word FROM qs),
s AS (
  SELECT q.query_id, c.country_name, sum(ln(c.c / pr.n)) AS ll
  FROM q JOIN cw c ON q.word = c.word
  JOIN prior pr ON pr.country_name = c.country_name
  GROUP BY q.query_id, c.country_name
  ),
scores AS (SELECT s.query_id, s.country_name, ln(pr.prior) + s.ll AS log_score, exp(ln(pr.prior) + s.ll) AS score
  FROM s JOIN prior pr ON pr.country_name = s.country_name),
wins AS (SELECT * FROM scores QUALIFY log_score >= max(log_score) OVER (PARTITION BY query_id) - 1e-9)
SELECT query_id, country_name, log_score FROM wins
