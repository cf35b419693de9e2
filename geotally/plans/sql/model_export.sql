SELECT coalesce(place_name, '') AS place_name, count(*)::BIGINT AS tweet_count, count(*) / sum(count(*)) OVER () AS prior FROM geo_tweets GROUP BY 1
