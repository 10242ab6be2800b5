"""Zone-free timestamp parsing with an ordered list of formats.

Every format is matched against the whole text and built into a
``timestamp_ntz`` without going through the session time zone, so a
daylight-saving gap can never move or null a value. Results outside the
nanosecond-timestamp range (1677-09-21 to 2262-04-11) become null, like any
text no format matches.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of

ISO_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd")

EARLIEST = "1677-09-21 00:00:00"
LATEST_EXCLUSIVE = "2262-04-12 00:00:00"

# Pattern letters understood by parse_timestamp and the text each one matches.
_FIELDS = {
    "yyyy": ("year", r"(\d{4})"),
    "MM": ("month", r"(\d{2})"),
    "M": ("month", r"(\d{1,2})"),
    "dd": ("day", r"(\d{2})"),
    "d": ("day", r"(\d{1,2})"),
    "HH": ("hour", r"(\d{2})"),
    "H": ("hour", r"(\d{1,2})"),
    "mm": ("minute", r"(\d{2})"),
    "ss": ("second", r"(\d{2})"),
}
_FIELD_RE = re.compile("yyyy|MM|M|dd|d|HH|H|mm|ss")


def _compile(fmt: str) -> tuple[str, dict[str, int]]:
    """Regex for a date pattern and the capture group of each field."""
    regex, groups, pos = "^", {}, 0
    for m in _FIELD_RE.finditer(fmt):
        regex += re.escape(fmt[pos:m.start()])
        name, part = _FIELDS[m.group(0)]
        if name in groups:
            raise ValueError(f"field {name} repeats in date format {fmt!r}")
        groups[name] = len(groups) + 1
        regex += part
        pos = m.end()
    regex += re.escape(fmt[pos:]) + r"\z"
    for required in ("year", "month", "day"):
        if required not in groups:
            raise ValueError(f"date format {fmt!r} lacks a {required} field")
    return regex, groups


def _parse_one(c: Column, fmt: str) -> Column:
    regex, groups = _compile(fmt)
    if fmt in ISO_FORMATS:
        # ISO text casts straight to timestamp_ntz; the cast rejects impossible dates.
        built = c.try_cast("timestamp_ntz")
    else:
        def part(name: str) -> Column:
            if name not in groups:
                return F.lit(0)
            return F.regexp_extract(c, regex, groups[name]).cast("int")
        built = F.try_make_timestamp_ntz(
            part("year"), part("month"), part("day"), part("hour"), part("minute"), part("second")
        )
    return F.when(c.rlike(regex), built)


def in_timestamp_range(ts: Column) -> Column:
    return (ts >= F.lit(EARLIEST).cast("timestamp_ntz")) & (
        ts < F.lit(LATEST_EXCLUSIVE).cast("timestamp_ntz")
    )


def parse_timestamp(c: str | Column, formats=None) -> Column:
    """First format matching the whole text, as timestamp_ntz; else null."""
    c = col_of(c)
    formats = list(formats) if formats else list(ISO_FORMATS)
    parsed = F.coalesce(*[_parse_one(c, f) for f in formats]) if len(formats) > 1 else _parse_one(c, formats[0])
    return F.when(in_timestamp_range(parsed), parsed)


def ntz_literal(value) -> Column:
    """A timestamp_ntz literal from a naive datetime or ISO text, free of time zones."""
    text = value if isinstance(value, str) else value.isoformat(sep=" ")
    return F.lit(text).cast("timestamp_ntz")


EPOCH = "1970-01-01 00:00:00"


def micros_between(start, end) -> Column:
    """Microseconds from ``start`` to ``end`` (timestamp_ntz), without time zones."""
    return F.timestamp_diff("MICROSECOND", col_of(start), col_of(end))


def micros_since_epoch(c) -> Column:
    """A timestamp_ntz as microseconds since 1970-01-01 00:00, without time zones."""
    return F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), col_of(c))
