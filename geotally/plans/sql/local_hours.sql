SELECT DISTINCT tweet_id, CASE WHEN timezone_offset IS NOT NULL THEN CAST((((CAST(floor(utc_time / 1000) AS BIGINT) + timezone_offset) % 86400) + 86400) % 86400 // 3600 AS INTEGER) END AS local_hour FROM geo_tweets
