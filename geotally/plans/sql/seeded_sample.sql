SELECT * FROM geo_tweets WHERE substr(md5('5:' || CAST(tweet_id AS VARCHAR)), 1, 8) < '1999999a'
