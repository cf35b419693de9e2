"""Parsing of delivered tab-separated tweet lines.

A line is split at every tab. It is valid when it has at least 13 fields
(extra fields are ignored), field 0 is an integer and fields 11 and 12 are
plain decimal numbers. Numbers may be surrounded by spaces or carriage
returns; any other character, such as a byte-order mark, makes them invalid.
Fields 8 and 9 become null unless they are integers. String fields are kept
exactly: no trimming, ``''`` stays ``''`` and a leading quote is data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from geotally.schema import TWEET_FIELDS

MIN_FIELDS = 13

# Characters allowed around a number.
_NUMBER_PADDING = " \r"
_INTEGER = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# Reasons a line is set aside, in the order they are checked.
FAILURE_REASONS = ("field_count", "utc_time", "latitude", "longitude")


def feed_fields(line: Column | str = "line") -> Column:
    """The tab-separated fields of a line, empty fields kept."""
    c = F.col(line) if isinstance(line, str) else line
    return F.split(c, "\t", -1)


def _field(fields: Column, i: int) -> Column:
    return F.get(fields, i)


def _number_text(c: Column) -> Column:
    return F.btrim(c, F.lit(_NUMBER_PADDING))


def is_integer_text(c: Column) -> Column:
    """True when the text is an integer that fits a long, padding allowed."""
    t = _number_text(c)
    return F.coalesce(t.rlike(_INTEGER) & t.try_cast("long").isNotNull(), F.lit(False))


def is_decimal_text(c: Column) -> Column:
    """True when the text is a plain decimal number (no exponent), padding allowed."""
    return F.coalesce(_number_text(c).rlike(_DECIMAL), F.lit(False))


def _integer_or_null(c: Column, type_name: str) -> Column:
    t = _number_text(c)
    return F.when(t.rlike(_INTEGER), t.try_cast(type_name))


def feed_failure_reason(fields: Column) -> Column:
    """Why a split line is malformed, or null when it is valid."""
    return (
        F.when(F.size(fields) < MIN_FIELDS, F.lit("field_count"))
        .when(~is_integer_text(_field(fields, 0)), F.lit("utc_time"))
        .when(~is_decimal_text(_field(fields, 11)), F.lit("latitude"))
        .when(~is_decimal_text(_field(fields, 12)), F.lit("longitude"))
    )


def parsed_feed_columns(fields: Column) -> list[Column]:
    """The 13 typed tweet columns of a split line (meaningful for valid lines)."""
    out = []
    for i, name in enumerate(TWEET_FIELDS):
        f = _field(fields, i)
        if name == "utc_time":
            c = _number_text(f).try_cast("long")
        elif name in ("timezone_offset", "number_of_friends"):
            c = _integer_or_null(f, "int")
        elif name in ("latitude", "longitude"):
            c = F.when(is_decimal_text(f), _number_text(f).try_cast("double"))
        else:
            c = f
        out.append(c.alias(name))
    return out


def raw_feed_columns(fields: Column) -> list[Column]:
    """The 13 fields of a split line as their original text."""
    return [_field(fields, i).alias(name) for i, name in enumerate(TWEET_FIELDS)]
