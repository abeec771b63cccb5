"""Text and time helpers: recipe names, tag extraction, timestamps.

Time helpers work on zone-less timestamps without going through a time zone:
truncation subtracts the fractional second as an interval, and formatting
casts the truncated value to text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spclens.config import RESIST_TAG, SUBSET_LABEL


def truncate_to_second(ts: Column) -> Column:
    """Drop the fractional second of a zone-less timestamp."""
    fraction = F.date_part(F.lit("SECOND"), ts) - F.second(ts)
    return ts - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), fraction)


def format_timestamp(ts: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' in 24-hour time; fractions are dropped, null stays null."""
    return truncate_to_second(ts).cast("string")


def parse_timestamp(text: Column) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' text back to a zone-less timestamp."""
    return F.to_timestamp_ntz(text, F.lit("yyyy-MM-dd HH:mm:ss"))


def spread_timestamp(ts: Column, minutes: Column) -> Column:
    """Shift a timestamp by a whole number of minutes."""
    return ts + F.make_dt_interval(F.lit(0), F.lit(0), minutes.cast("int"))


def operation_text(col: Column) -> Column:
    """An operation code as text; null stays null."""
    return col.cast("string")


def normalize_recipe(col: Column) -> Column:
    """Merge suffix variants of a recipe name.

    Removes one '-V' or '-v' followed only by white space up to the end, then
    strips white space from both ends. White space is Unicode white space,
    including tab and no-break space. 'C-1-V-V' keeps one '-V'; 'C-V1' is
    unchanged; the case of the rest is kept.
    """
    no_suffix = F.regexp_replace(col, r"(?U)-[Vv]\s*$", "")
    return F.regexp_replace(no_suffix, r"(?U)^\s+|\s+$", "")


def extract_tag(col: Column, key: str = RESIST_TAG) -> Column:
    """Value of the first `key=` occurrence followed by a non-empty value, up to ';'.

    Matching is case-sensitive and not anchored to a tag start, so
    'PHOTORESIST=x' yields 'x'. Null when absent.
    """
    pattern = r"\Q" + key + r"=\E([^;]+)"
    return F.nullif(F.regexp_extract(col, pattern, 1), F.lit(""))


def strip_label(col: Column, label: str = SUBSET_LABEL) -> Column:
    """Remove every occurrence of `label`, not only a prefix."""
    return F.replace(col, F.lit(label), F.lit(""))


def seconds_between(start: Column, end: Column) -> Column:
    """end - start in seconds, as a double with microsecond precision."""
    return micros_between(start, end).cast("double") / F.lit(1_000_000.0)


def micros_between(start: Column, end: Column) -> Column:
    """end - start of two zone-less times in whole microseconds.

    The times are subtracted as they are, so no daylight-saving gap counts.
    """
    seconds = (end - start).cast("interval second").cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("long")
