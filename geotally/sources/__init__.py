"""Readers for the stored tweet tables, delivered feed lines and line files."""

from geotally.sources.feed import (
    earliest_deliveries,
    first_delivery_lines,
    parse_feed_lines,
    quarantine_feed_lines,
    raw_feed_lines,
    split_feed_lines,
)
from geotally.sources.tables import (
    read_feed_lines,
    read_geo_tweets,
    read_query_texts,
    read_stop_words,
    read_table,
    stop_word_list,
)

__all__ = [
    "earliest_deliveries",
    "first_delivery_lines",
    "parse_feed_lines",
    "quarantine_feed_lines",
    "raw_feed_lines",
    "read_feed_lines",
    "read_geo_tweets",
    "read_query_texts",
    "read_stop_words",
    "read_table",
    "split_feed_lines",
    "stop_word_list",
]
