WITH train AS (SELECT row_number() OVER () AS rid, coalesce(place_name, '') AS place_name, coalesce(tweet_text, '') AS text FROM geo_tweets WHERE tweet_id % 100 <> 0),
prior AS (SELECT place_name, count(*) AS n, count(*) / sum(count(*)) OVER () AS prior FROM train GROUP BY place_name),
tw AS (SELECT DISTINCT place_name, unnest(list_distinct(string_split(lower(regexp_replace(replace(text, 'İ', 'i' || chr(775)), '(\p{L})Σ($|[^\p{L}])', '\1ς\2', 'g')), ' '))) AS word, rid FROM train),
cw AS (SELECT place_name, word, count(*) AS c FROM tw GROUP BY place_name, word),
qs AS (SELECT query_id, list_distinct(string_split(lower(regexp_replace(replace(coalesce(text, ''), 'İ', 'i' || chr(775)), '(\p{L})Σ($|[^\p{L}])', '\1ς\2', 'g')), ' ')) AS ws FROM (SELECT DISTINCT tweet_id AS query_id, tweet_text AS text FROM geo_tweets WHERE tweet_id % 100 = 0)),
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
truth AS (SELECT DISTINCT tweet_id AS query_id, coalesce(place_name, '') AS true_place FROM geo_tweets WHERE tweet_id % 100 = 0),
per AS (SELECT w.query_id, max(CASE WHEN w.place_name = tr.true_place THEN 1 ELSE 0 END) AS hit FROM wins w JOIN truth tr USING (query_id) GROUP BY w.query_id)
SELECT count(*)::BIGINT AS test_count, count(per.hit)::BIGINT AS predicted_count, coalesce(sum(per.hit), 0)::BIGINT AS correct_count,
       CASE WHEN count(*) > 0 THEN coalesce(sum(per.hit), 0) / count(*) END AS accuracy
FROM truth LEFT JOIN per USING (query_id)
