SELECT DISTINCT tweet_id, CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'missing' ELSE 'out_of_range' END AS issue FROM geo_tweets WHERE latitude IS NULL OR longitude IS NULL OR latitude NOT BETWEEN -90 AND 90 OR longitude NOT BETWEEN -180 AND 180
