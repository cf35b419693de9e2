SELECT DISTINCT * FROM geo_tweets
