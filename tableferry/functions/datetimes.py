"""Format and parse dates and timestamps using database-style format masks such as ``DD-MON-RR``.

Values are formatted and parsed field by field. Spark's built-in pattern functions use the session
time zone, which shifts wall-clock times that fall in a daylight saving time gap.
Timezone-aware timestamps are formatted and parsed as UTC.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, TimestampType

from tableferry.errors import OptionError

# Common format masks for exports and incoming files.
SHORT_DATE = "DD-MON-RR"
LONG_DATE = "DD-MON-RRRR HH.MI.SS AM"
SLASH_DATE = "YYYY/MM/DD"
COMPACT_DATE = "YYYYMMDD"
ISO_DATE = "YYYY-MM-DD"
SHORT_TIMESTAMP = "DD-MON-RR HH.MI.SSXFF AM"
LONG_TIMESTAMP = "DD-MON-RRRR HH.MI.SSXFF AM"
SLASH_TIMESTAMP = "YYYY/MM/DD HH24:MI:SS"
SLASH_TIMESTAMP_12H = "YYYY/MM/DD HH.MI.SS AM"
ISO_TIMESTAMP = "YYYY-MM-DD HH24:MI:SS.FF"

MONTHS = (
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
)

# Maps each mask element to its width and validation regex.
_MASK_ELEMENTS = {
    "YYYY": (4, "(?!0000)[0-9]{4}"),
    "RR": (2, "[0-9]{2}"),
    "MON": (3, f"(?:{'|'.join(MONTHS)})"),
    "MM": (2, "(?:0[1-9]|1[0-2])"),
    "DD": (2, "[0-3][0-9]"),
    "HH24": (2, "(?:[01][0-9]|2[0-3])"),
    "HH": (2, "(?:0[1-9]|1[0-2])"),
    "MI": (2, "[0-5][0-9]"),
    "SS": (2, "[0-5][0-9]"),
    "FF": (6, "[0-9]{6}"),
    "AM": (2, "[AP]M"),
}
_ELEMENT_ALIASES = {
    "RRRR": "YYYY",
    "YY": "RR",
    "HH12": "HH",
    "FF6": "FF",
    "PM": "AM",
    "X": ".",
}
_MASK_TOKEN_PATTERN = re.compile(
    "|".join(
        [*sorted([*_MASK_ELEMENTS, *_ELEMENT_ALIASES], key=len, reverse=True), "."]
    )
)

_MIDNIGHT = {
    "HH24": "00",
    "HH": "12",
    "MI": "00",
    "SS": "00",
    "FF": "000000",
    "AM": "AM",
}


def _tokenize_mask(mask: str) -> list[str]:
    """Split a format mask into elements and individual punctuation characters."""
    tokens = [
        _ELEMENT_ALIASES.get(token, token)
        for token in _MASK_TOKEN_PATTERN.findall(mask.upper())
    ]
    if any(token.isalnum() and token not in _MASK_ELEMENTS for token in tokens):
        raise OptionError(
            f"mask {mask!r} may only use {', '.join([*_MASK_ELEMENTS, *_ELEMENT_ALIASES])}"
        )
    return tokens


def mask_width(mask: str) -> int:
    """Return the number of characters in a value formatted with ``mask``."""
    return sum(
        _MASK_ELEMENTS[token][0] if token in _MASK_ELEMENTS else 1
        for token in _tokenize_mask(mask)
    )


def _zero_pad(number: Column, width: int) -> Column:
    return F.lpad(number.cast("string"), width, "0")


def _format_element(element: str, value: Column) -> Column:
    match element:
        case "YYYY":
            year = F.year(value)
            return F.when(year > 999, year.cast("string")).otherwise(
                F.format_string("%04d", year)
            )
        case "RR":
            return _zero_pad(F.year(value) % 100, 2)
        case "MON":
            return F.elt(F.month(value), *map(F.lit, MONTHS))
        case "MM":
            return _zero_pad(F.month(value), 2)
        case "DD":
            return _zero_pad(F.dayofmonth(value), 2)
        case "HH24":
            return _zero_pad(F.hour(value), 2)
        case "HH":
            return _zero_pad((F.hour(value) + 11) % 12 + 1, 2)
        case "MI":
            return _zero_pad(F.minute(value), 2)
        case "SS":
            return _zero_pad(F.second(value), 2)
        case "FF":
            return F.substring(
                F.date_part(F.lit("SECOND"), value).cast("string"), -6, 6
            )
        case "AM":
            return F.when(F.hour(value) < 12, "AM").otherwise("PM")
    return F.lit(element)


def format_date(date_col: Column, mask: str) -> Column:
    """Format a date. Time elements in the mask are rendered as midnight."""
    parts = [
        (
            F.lit(_MIDNIGHT[token])
            if token in _MIDNIGHT
            else _format_element(token, date_col)
        )
        for token in _tokenize_mask(mask)
    ]
    return F.concat(*parts)


def format_timestamp(timestamp_col: Column, mask: str) -> Column:
    """Format a ``TIMESTAMP_NTZ`` column. Fields not in the mask are dropped without rounding."""
    return F.concat(
        *[_format_element(token, timestamp_col) for token in _tokenize_mask(mask)]
    )


def to_utc_timestamp_ntz(timestamp_col: Column) -> Column:
    """Convert a timezone-aware timestamp to a ``TIMESTAMP_NTZ`` in UTC."""
    microsecond = F.expr("INTERVAL '0.000001' SECOND")
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + microsecond * F.unix_micros(
        timestamp_col
    )


def _iso_date(parts: dict[str, Column], mask: str) -> Column:
    if "RR" in parts:
        parts["YYYY"] = F.concat(
            F.when(parts["RR"] < "50", "20").otherwise("19"), parts["RR"]
        )
    if "MON" in parts:
        month = F.find_in_set(F.upper(parts["MON"]), F.lit(",".join(MONTHS)))
        parts["MM"] = month.cast("string")
    if not {"YYYY", "MM", "DD"} <= parts.keys():
        raise OptionError(f"mask {mask!r} needs a year, a month and a day to be read")
    return F.concat_ws("-", parts["YYYY"], parts["MM"], parts["DD"])


def _iso_time(parts: dict[str, Column]) -> Column:
    if "HH" in parts:
        is_pm = F.upper(parts.get("AM", F.lit("AM"))) == "PM"
        hour = parts["HH"].cast("int") % 12 + F.when(is_pm, 12).otherwise(0)
        parts["HH24"] = hour.cast("string")
    time_str = F.concat_ws(
        ":", *[parts.get(element, F.lit("0")) for element in ("HH24", "MI", "SS")]
    )
    return F.concat_ws(".", time_str, parts["FF"]) if "FF" in parts else time_str


def _parse_with_mask(text: Column, mask: str, data_type: DataType) -> Column:
    parts, pattern, position = {}, "", 1
    for token in _tokenize_mask(mask):
        width, token_pattern = _MASK_ELEMENTS.get(token, (1, re.escape(token)))
        if token in _MASK_ELEMENTS:
            parts[token] = F.substring(text, position, width)
        pattern += token_pattern
        position += width
    iso_str = _iso_date(parts, mask)
    if not isinstance(data_type, DateType):
        tz_suffix = "Z" if isinstance(data_type, TimestampType) else ""
        iso_str = F.concat(iso_str, F.lit(" "), _iso_time(parts), F.lit(tz_suffix))
    return F.when(text.rlike(rf"(?i)\A{pattern}\z"), iso_str.try_cast(data_type))


def parse_datetime(text: Column, masks: Sequence[str], data_type: DataType) -> Column:
    """Parse a string column using the first mask that fully matches, ignoring case.

    Invalid dates and times yield null. Two-digit years 00 to 49 are interpreted as 20xx, and 50 to
    99 as 19xx.
    """
    return F.coalesce(*[_parse_with_mask(text, mask, data_type) for mask in masks])
