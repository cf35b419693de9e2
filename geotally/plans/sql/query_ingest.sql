SELECT (row_number() OVER (ORDER BY query_id) - 1)::BIGINT AS line_no, coalesce(text, '') AS text FROM query_texts
