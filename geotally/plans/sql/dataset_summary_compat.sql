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
p AS (
  SELECT file_name, received_at, line_no,
    CAST(trim(s[1], ' ' || chr(13)) AS BIGINT) AS utc_time,
    s[2] AS country_name, s[3] AS country_code, s[4] AS place_type, s[5] AS place_name,
    s[6] AS language, s[7] AS username, s[8] AS user_screen_name,
    CASE WHEN regexp_full_match(trim(s[9], ' ' || chr(13)), '[+-]?[0-9]+') THEN TRY_CAST(trim(s[9], ' ' || chr(13)) AS INTEGER) END AS timezone_offset,
    CASE WHEN regexp_full_match(trim(s[10], ' ' || chr(13)), '[+-]?[0-9]+') THEN TRY_CAST(trim(s[10], ' ' || chr(13)) AS INTEGER) END AS number_of_friends,
    s[11] AS tweet_text,
    CAST(trim(s[12], ' ' || chr(13)) AS DOUBLE) AS latitude,
    CAST(trim(s[13], ' ' || chr(13)) AS DOUBLE) AS longitude
  FROM (SELECT DISTINCT file_name, received_at, line_no, s FROM v WHERE reason IS NULL)),
c AS (SELECT s[7] AS username, s[2] AS country_name, s[5] AS place_name, s[6] AS language, s[11] AS tweet_text,
             trim(s[12], ' ' || chr(13)) AS latitude, trim(s[13], ' ' || chr(13)) AS longitude FROM v WHERE reason IS NULL)
SELECT count(*)::BIGINT AS tweet_count,
       count(DISTINCT username)::BIGINT AS user_count,
       count(DISTINCT country_name)::BIGINT AS country_count,
       count(DISTINCT place_name)::BIGINT AS place_count,
       count(DISTINCT language)::BIGINT AS language_count,
       min(latitude) AS min_latitude, min(longitude) AS min_longitude,
       max(latitude) AS max_latitude, max(longitude) AS max_longitude,
       CAST(floor(avg(length(tweet_text))) AS BIGINT) AS avg_chars, CAST(floor(avg(len(string_split(tweet_text, ' ')))) AS BIGINT) AS avg_words
FROM c
