WITH train AS (SELECT row_number() OVER () AS rid, coalesce(place_name, '') AS place_name, coalesce(country_name, '') AS country_name, coalesce(tweet_text, '') AS text FROM geo_tweets),
prior AS (SELECT place_name, count(*) AS n, count(*) / sum(count(*)) OVER () AS prior FROM train GROUP BY place_name),
tw AS (SELECT DISTINCT place_name, unnest(list_distinct(string_split(lower(regexp_replace(replace(text, 'İ', 'i' || chr(775)), '(\p{L})Σ($|[^\p{L}])', '\1ς\2', 'g')), ' '))) AS word, rid FROM train),
cw AS (SELECT place_name, word, count(*) AS c FROM tw GROUP BY place_name, word),
qs AS (SELECT query_id, list_distinct(string_split(lower(regexp_replace(replace(coalesce(text, ''), 'İ', 'i' || chr(775)), '(\p{L})Σ($|[^\p{L}])', '\1ς\2', 'g')), ' ')) AS ws FROM (SELECT query_id, text FROM query_texts)),
q AS (SELECT query_id, len(ws) AS qsize, unnest(ws) AS word FROM qs),
s AS (
  SELECT q.query_id, c.place_name, sum(ln(c.c / pr.n)) AS ll
  FROM q JOIN cw c ON q.word = c.word
  JOIN prior pr ON pr.place_name = c.place_name
  GROUP BY q.query_id, c.place_name
  ),
scores AS (SELECT s.query_id, s.place_name, ln(pr.prior) + s.ll AS log_score, exp(ln(pr.prior) + s.ll) AS score
  FROM s JOIN prior pr ON pr.place_name = s.place_name),
wins AS (SELECT * FROM scores QUALIFY log_score >= max(log_score) OVER (PARTITION BY query_id) - 1e-9),
o AS (SELECT *, lag(log_score) OVER (PARTITION BY query_id ORDER BY log_score DESC, place_name) AS prev FROM scores),
g AS (SELECT *, sum(CASE WHEN prev IS NULL OR prev - log_score > 1e-9 THEN 1 ELSE 0 END) OVER (PARTITION BY query_id ORDER BY log_score DESC, place_name ROWS UNBOUNDED PRECEDING) AS grp FROM o)
SELECT * FROM (SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY grp, place_name)::BIGINT AS place_rank, place_name, log_score FROM g) WHERE place_rank <= 3
