SELECT 'tweet_id' AS column_name, count(DISTINCT tweet_id)::BIGINT AS distinct_count, count(*) FILTER (WHERE tweet_id IS NULL)::BIGINT AS null_count FROM geo_tweets
UNION ALL
SELECT 'utc_time' AS column_name, count(DISTINCT utc_time)::BIGINT AS distinct_count, count(*) FILTER (WHERE utc_time IS NULL)::BIGINT AS null_count FROM geo_tweets
UNION ALL
SELECT 'country_name' AS column_name, count(DISTINCT country_name)::BIGINT AS distinct_count, count(*) FILTER (WHERE country_name IS NULL)::BIGINT AS null_count FROM geo_tweets
UNION ALL
SELECT 'country_code' AS column_name, count(DISTINCT country_code)::BIGINT AS distinct_count, count(*) FILTER (WHERE country_code IS NULL)::BIGINT AS null_count FROM geo_tweets
UNION ALL
SELECT 'place_type' AS column_name, count(DISTINCT place_type)::BIGINT AS distinct_count, count(*) FILTER (WHERE place_type IS NULL)::BIGINT AS null_count FROM geo_tweets
UNION ALL
SELECT 'place_name' AS column_name, count(DISTINCT place_name)::BIGINT AS distinct_count, count(*) FILTER (WHERE place_name IS NULL)::BIGINT AS null_count FROM geo_tweets
UNION ALL
SELECT 'language' AS column_name, count(DISTINCT language)::BIGINT AS distinct_count, count(*) FILTER (WHERE language IS NULL)::BIGINT AS null_count FROM geo_tweets
UNION ALL
SELECT 'username' AS column_name, count(DISTINCT username)::BIGINT AS distinct_count, count(*) FILTER (WHERE username IS NULL)::BIGINT AS null_count FROM geo_tweets
UNION ALL
SELECT 'user_screen_name' AS column_name, count(DISTINCT user_screen_name)::BIGINT AS distinct_count, count(*) FILTER (WHERE user_screen_name IS NULL)::BIGINT AS null_count FROM geo_tweets
UNION ALL
SELECT 'timezone_offset' AS column_name, count(DISTINCT timezone_offset)::BIGINT AS distinct_count, count(*) FILTER (WHERE timezone_offset IS NULL)::BIGINT AS null_count FROM geo_tweets
UNION ALL
SELECT 'number_of_friends' AS column_name, count(DISTINCT number_of_friends)::BIGINT AS distinct_count, count(*) FILTER (WHERE number_of_friends IS NULL)::BIGINT AS null_count FROM geo_tweets
UNION ALL
SELECT 'tweet_text' AS column_name, count(DISTINCT tweet_text)::BIGINT AS distinct_count, count(*) FILTER (WHERE tweet_text IS NULL)::BIGINT AS null_count FROM geo_tweets
UNION ALL
SELECT 'latitude' AS column_name, count(DISTINCT latitude)::BIGINT AS distinct_count, count(*) FILTER (WHERE latitude IS NULL)::BIGINT AS null_count FROM geo_tweets
UNION ALL
SELECT 'longitude' AS column_name, count(DISTINCT longitude)::BIGINT AS distinct_count, count(*) FILTER (WHERE longitude IS NULL)::BIGINT AS null_count FROM geo_tweets
