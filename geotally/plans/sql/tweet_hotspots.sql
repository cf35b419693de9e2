WITH RECURSIVE busy AS (
  SELECT floor(latitude * 10)::BIGINT AS lat_cell, floor((CASE WHEN longitude = 180 THEN -180 ELSE longitude END) * 10)::BIGINT AS lon_cell, count(*) AS tweets
  FROM (SELECT DISTINCT ON (tweet_id) * FROM geo_tweets)
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
  GROUP BY ALL HAVING count(*) > 10),
reached AS (
  SELECT lat_cell, lon_cell, lat_cell AS lat_from, lon_cell AS lon_from FROM busy
  UNION
  SELECT b.lat_cell, b.lon_cell, lat_from, lon_from FROM reached r JOIN busy b
    ON abs(b.lat_cell - r.lat_cell) <= 1 AND (abs(b.lon_cell - r.lon_cell) <= 1 OR abs(b.lon_cell - r.lon_cell) = 3599)),
areas AS (SELECT lat_cell, lon_cell, min((lat_from, lon_from)) AS area FROM reached GROUP BY ALL)
SELECT arg_min(lat_cell, (-tweets, lat_cell, lon_cell)) AS lat_cell, arg_min(lon_cell, (-tweets, lat_cell, lon_cell)) AS lon_cell,
       count(*) AS cell_count, sum(tweets)::BIGINT AS tweet_count
FROM areas JOIN busy USING (lat_cell, lon_cell) GROUP BY area
