WITH t AS (
  SELECT DISTINCT ON (tweet_id) username, radians(latitude) AS f, CASE WHEN longitude = 180 THEN -180 ELSE longitude END AS lon
  FROM geo_tweets WHERE latitude BETWEEN -85.0511 AND 85.0511 AND longitude BETWEEN -180 AND 180)
SELECT zoom::INT AS zoom, floor((lon + 180) / 360 * 2 ** zoom)::BIGINT AS tile_x,
       floor((1 - ln(tan(f) + 1 / cos(f)) / pi()) / 2 * 2 ** zoom)::BIGINT AS tile_y,
       count(*) AS tweet_count, count(DISTINCT username) AS user_count
FROM t, range(13) z(zoom) GROUP BY ALL
