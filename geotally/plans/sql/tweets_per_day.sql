SELECT coalesce(country_name, '') AS country_name,
       DATE '1970-01-01' + CAST(floor(utc_time / 86400000) AS INTEGER) AS day,
       count(*)::BIGINT AS tweet_count
FROM geo_tweets
GROUP BY 1, 2
