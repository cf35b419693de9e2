WITH c AS (SELECT username, coalesce(country_name, '') AS country_name, count(*) AS n FROM geo_tweets GROUP BY ALL)
SELECT coalesce(username, '') AS username, country_name, n::BIGINT AS tweet_count, n / sum(n) OVER (PARTITION BY username) AS share
FROM c QUALIFY row_number() OVER (PARTITION BY username ORDER BY n DESC, country_name) = 1
