WITH cities AS (
  SELECT coalesce(country_code, '') AS country_code, coalesce(place_name, '') AS place_name,
         radians(avg(latitude)) AS lat, radians(avg(longitude)) AS lon
  FROM geo_tweets WHERE place_type = 'city'
  GROUP BY ALL HAVING count(*) > 10 AND lat IS NOT NULL AND lon IS NOT NULL),
points AS (
  SELECT DISTINCT ON (tweet_id) tweet_id, radians(latitude) AS lat, radians(longitude) AS lon FROM geo_tweets
  WHERE coalesce(place_type, '') <> 'city' AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
pairs AS (
  SELECT tweet_id, country_code, place_name,
         2 * 6371.0088 * asin(sqrt(least(1, sin((p.lat - c.lat) / 2) ** 2 + cos(p.lat) * cos(c.lat) * sin((p.lon - c.lon) / 2) ** 2))) AS distance_km
  FROM points p, cities c)
SELECT tweet_id, country_code, place_name, distance_km FROM (
  SELECT *, min(distance_km) OVER (PARTITION BY tweet_id) AS nearest FROM pairs)
WHERE distance_km <= nearest + 0.000001
QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY country_code, place_name) = 1
