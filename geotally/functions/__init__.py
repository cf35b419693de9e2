"""Column expressions shared by the jobs; all are built-in Spark functions."""

from geotally.functions.feed import (
    feed_failure_reason,
    feed_fields,
    is_decimal_text,
    is_integer_text,
    parsed_feed_columns,
    raw_feed_columns,
)
from geotally.functions.text import (
    blank_if_null,
    char_count,
    piece_count,
    tokens,
    word_set,
)
from geotally.functions.hashing import md5_sample_key

__all__ = [
    "blank_if_null",
    "char_count",
    "feed_failure_reason",
    "feed_fields",
    "is_decimal_text",
    "is_integer_text",
    "md5_sample_key",
    "parsed_feed_columns",
    "piece_count",
    "raw_feed_columns",
    "tokens",
    "word_set",
]
