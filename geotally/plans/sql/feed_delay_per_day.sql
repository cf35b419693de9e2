WITH f AS (
  SELECT file_name, received_at, line_no, line, string_split(line, chr(9)) AS s FROM tweet_feed_lines),
v AS (
  SELECT *, CASE
      WHEN len(s) < 13 THEN 'field_count'
      WHEN NOT coalesce(regexp_full_match(trim(s[1], ' ' || chr(13)), '[+-]?[0-9]+')
                        AND TRY_CAST(trim(s[1], ' ' || chr(13)) AS BIGINT) IS NOT NULL, false) THEN 'utc_time'
      WHEN NOT coalesce(regexp_full_match(trim(s[12], ' ' || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false) THEN 'latitude'
      WHEN NOT coalesce(regexp_full_match(trim(s[13], ' ' || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false) THEN 'longitude'
    END AS reason
  FROM f),
d AS (
  SELECT DISTINCT file_name, received_at, line_no, (epoch_us(received_at)::HUGEINT - CAST(trim(s[1], ' ' || chr(13)) AS HUGEINT) * 1000)::DOUBLE / 1e6 AS delay
  FROM v WHERE reason IS NULL)
SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS arrival_day, count(*) AS valid_count, quantile_disc(delay, 0.5) AS p50_seconds,
       quantile_disc(delay, 0.9) AS p90_seconds, quantile_disc(delay, 0.99) AS p99_seconds
FROM d GROUP BY 1
