"""Detect and parse dates in text, and rewrite them in their original format."""

import re
from collections.abc import Callable, Sequence
from datetime import date

# Patterns whose first group captures a candidate date, either numeric or with a month name.
NUMERIC_DATE = r"(?<!\d\.)\b(\d{4}([-/])\d\d?\2\d\d?|\d\d?([-/.])\d\d?\3\d{4})(?!\d)"
NAMED_DATE = (
    r"(?i)\b(\d\d?(?:st|nd|rd|th|\.)? (?:of |de )?[^\s\d]{3,10} (?:de )?\d{4}"
    r"|[a-z]{3,9}\.? \d\d?(?:st|nd|rd|th)?,? \d{4})(?!\d)"
)

# Month names in English, German, French and Spanish.
_ENGLISH_MONTHS = "january february march april may june july august september october november december"
_GERMAN_MONTHS = (
    "januar februar märz april mai juni juli august september oktober november dezember"
)
_FRENCH_MONTHS = "janvier février mars avril mai juin juillet août septembre octobre novembre décembre"
_SPANISH_MONTHS = "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre"

_DAY = r"(?P<day>\d\d?)"
_MONTH = r"(?P<month>\w+)"
_YEAR = r"(?P<year>\d{4})"
_ORDINAL_DAY = _DAY + "(?P<ordinal>st|nd|rd|th)?"
_ORDINAL_SUFFIXES = {1: "st", 2: "nd", 3: "rd", 21: "st", 22: "nd", 23: "rd", 31: "st"}

# Each pattern with its month names, if any. The first that parses to a valid date is used.
_DATE_FORMATS = [
    (rf"{_YEAR}\D{_MONTH}\D{_DAY}", ()),
    (rf"{_DAY}\D{_MONTH}\D{_YEAR}", ()),
    (rf"{_MONTH}\D{_DAY}\D{_YEAR}", ()),
    (rf"{_DAY}\. {_MONTH} {_YEAR}", _GERMAN_MONTHS.split()),
    (rf"{_DAY} {_MONTH} {_YEAR}", _FRENCH_MONTHS.split()),
    (rf"{_DAY} de {_MONTH} de {_YEAR}", _SPANISH_MONTHS.split()),
    *(
        (rf"{prefix},? {_YEAR}", [name[:length] for name in _ENGLISH_MONTHS.split()])
        for length in (None, 3)
        for prefix in (
            rf"{_ORDINAL_DAY} (?:of )?{_MONTH}\.?",
            rf"{_MONTH}\.? {_ORDINAL_DAY}",
        )
    ),
]


def rewrite_date(value: str, transform: Callable[[date], date | None]) -> str | None:
    """Apply ``transform`` to the date in ``value``, preserving its format.

    Return None if ``value`` is not a valid date or ``transform`` returns None.
    """
    for pattern, month_names in _DATE_FORMATS:
        match = re.fullmatch(pattern, value, re.IGNORECASE)
        if match and (parsed_date := _read(match, month_names)):
            new_date = transform(parsed_date)
            return new_date and _write(new_date, match, month_names)
    return None


def _read(match: re.Match, month_names: Sequence[str]) -> date | None:
    try:
        month = (
            month_names.index(match["month"].lower()) + 1
            if month_names
            else int(match["month"])
        )
        return date(int(match["year"]), month, int(match["day"]))
    except ValueError:
        return None


def _write(new_date: date, match: re.Match, month_names: Sequence[str]) -> str:
    """Format ``new_date`` like ``match``. If zero-padding is ambiguous, pad only numeric dates."""
    if month_names:
        width = 2 if match["day"].startswith("0") else 1
    else:
        width = min(len(match["day"]), len(match["month"]))
    fields = {
        "day": f"{new_date.day:0{width}}",
        "month": (
            month_names[new_date.month - 1]
            if month_names
            else f"{new_date.month:0{width}}"
        ),
        "year": str(new_date.year),
        "ordinal": _ORDINAL_SUFFIXES.get(new_date.day, "th"),
    }
    text = match.string
    for name in sorted(match.groupdict(), key=match.start, reverse=True):
        if old := match[name]:
            apply_case = (
                str.upper
                if old.isupper()
                else str.title if old.istitle() else str.lower
            )
            text = (
                text[: match.start(name)]
                + apply_case(fields[name])
                + text[match.end(name) :]
            )
    return text
