"""Spark SQL expressions for parsing and formatting dates.

A date is rewritten in ISO order with a single regex and then cast. This accepts only the documented
formats, regardless of the session time zone and parser policy. Anything else becomes null.
"""

from tillbook.functions.text import PADDING

_YEAR = r"((?!0000)\d{4})"
_MONTH_FIRST = rf"(\d\d?)/(\d\d?)/{_YEAR}"
_YEAR_FIRST = rf"{_YEAR}-(\d\d?)-(\d\d?)"
_TIME_OF_DAY = r"[ T](?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d)?"


def month_first_date(text: str) -> str:
    """Parse a month-first date such as ``1/8/2023`` or ``01/08/2023``."""
    return _parse_date_format(text, _MONTH_FIRST, "$3-$1-$2")


def flexible_date(text: str) -> str:
    """Parse a date such as ``1/8/2023`` or ``2023-01-08``, ignoring a trailing time of day."""
    pattern = f"(?:{_MONTH_FIRST}|{_YEAR_FIRST})(?:{_TIME_OF_DAY})?"
    return _parse_date_format(text, pattern, "$3$4-$1$5-$2$6")


def year_month(date: str) -> str:
    """Format ``date`` as ``yyyy-MM``, which sorts chronologically."""
    return f"substring(cast({date} AS string), 1, 7)"


def _parse_date_format(text: str, pattern: str, iso_replacement: str) -> str:
    pattern_with_fallback = rf"(?s)\A(?:{PADDING}{pattern}{PADDING}\z|.*)"
    return f"try_cast(regexp_replace({text}, r'{pattern_with_fallback}', '{iso_replacement}') AS date)"
