WITH f AS (SELECT DISTINCT file_name, received_at, line_no, string_split(line, chr(9)) AS s FROM tweet_feed_lines)
SELECT file_name, received_at, line_no, s[1] AS utc_time, s[2] AS country_name, s[3] AS country_code, s[4] AS place_type, s[5] AS place_name, s[6] AS language, s[7] AS username, s[8] AS user_screen_name, s[9] AS timezone_offset, s[10] AS number_of_friends, s[11] AS tweet_text, s[12] AS latitude, s[13] AS longitude FROM f WHERE len(s) >= 13
