SELECT tweet_id, count(*)::BIGINT AS copies FROM geo_tweets GROUP BY tweet_id HAVING count(*) > 1
