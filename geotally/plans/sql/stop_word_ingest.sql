WITH stop AS (SELECT DISTINCT regexp_replace(coalesce(word, ''), '^\s+|\s+$', '', 'g') AS word FROM stop_words)
SELECT word FROM stop
