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
firsts AS (SELECT file_name, min(received_at) AS received_at FROM tweet_feed_lines GROUP BY file_name),
loaded AS (SELECT p.* FROM p JOIN firsts USING (file_name, received_at)),
x AS (SELECT DISTINCT rid, place_name, unnest(string_split(lower(regexp_replace(replace(text, 'İ', 'i' || chr(775)), '(\p{L})Σ($|[^\p{L}])', '\1ς\2', 'g')), ' ')) AS word FROM (SELECT row_number() OVER () AS rid, place_name, text FROM (SELECT coalesce(place_name, '') AS place_name, coalesce(tweet_text, '') AS text FROM geo_tweets UNION ALL SELECT place_name, tweet_text FROM loaded))),
n AS (SELECT place_name, count(*) AS n FROM (SELECT row_number() OVER () AS rid, place_name, text FROM (SELECT coalesce(place_name, '') AS place_name, coalesce(tweet_text, '') AS text FROM geo_tweets UNION ALL SELECT place_name, tweet_text FROM loaded)) GROUP BY 1)
SELECT place_name, word, count(*)::BIGINT AS tweets_with_word, any_value(n.n)::BIGINT AS place_tweet_count FROM x JOIN n USING (place_name) GROUP BY place_name, word
