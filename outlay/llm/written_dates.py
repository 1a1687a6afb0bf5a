"""Matching and pseudonymization of dates in text, either numeric or with English month names."""

import re
from collections.abc import Sequence
from datetime import date, timedelta

from outlay.llm.feistel import FeistelCipher

FIRST_DATE = date(1900, 1, 1)
LAST_DATE = date(2099, 12, 31)
MONTHS = (
    "january february march april may june july august september october november december"
).split()

_MONTH = f"(?i:{'|'.join([*MONTHS, 'sept', *(month[:3] for month in MONTHS)])})"
_DAY = r"\d\d?(?i:st|nd|rd|th)?"
_YEAR = r"(?:19|20)\d\d"
DATE_PATTERN = (
    r"\d{4}[-/]\d\d[-/]\d\d|\d\d[-/.]\d\d[-/.]\d{4}"
    rf"|(?<!\d[-/.])(?:\d\d?[-/.]\d\d?[-/.]{_YEAR}|{_YEAR}[-/]\d\d?[-/]\d\d?)(?![-/.]\d)"
    rf"|{_DAY}[ -]{_MONTH}(?:-|\.?,? ){_YEAR}|{_MONTH}\.? {_DAY},? {_YEAR}"
)
# Ambiguous dates use the first field order that yields a valid date.
_FIELD_ORDERS = (
    ("year", "month", "day"),
    ("day", "month", "year"),
    ("month", "day", "year"),
)
_MONTH_NUMBERS = {month[:3]: number for number, month in enumerate(MONTHS, start=1)}
_ORDINAL_SUFFIXES = {1: "st", 2: "nd", 3: "rd", 21: "st", 22: "nd", 23: "rd", 31: "st"}


def permute_date(value: str, cipher: FeistelCipher) -> str | None:
    """Return another date in the same format, lowercase without separators, or None if invalid.

    Uses cycle walking: all dates form one keyed cycle, and the pseudonym is the next date with the
    same field widths and parsed field order. A date therefore has one pseudonym across fixed-width
    formats such as ``1985-03-03`` and ``03 Mar 1985``. A variable-width date like ``3 March 1985``
    maps consistently with the same date written at the same widths, and leaks those widths.
    """
    fields = re.findall(r"\w+", value.lower())
    if (parsed := _read(fields)) is None:
        return None
    order, day = parsed
    num_days = (LAST_DATE - FIRST_DATE).days + 1
    while True:
        day = FIRST_DATE + timedelta(
            cipher.derange((day - FIRST_DATE).days, num_days, "date")
        )
        formatted = _format_date_fields(fields, order, day)
        if list(map(len, formatted)) == list(map(len, fields)) and _read(formatted) == (
            order,
            day,
        ):
            return "".join(formatted)


def _read(fields: list[str]) -> tuple[Sequence[str], date] | None:
    numbers = [
        _MONTH_NUMBERS.get(field[:3]) or int(re.sub(r"\D", "", field))
        for field in fields
    ]
    for order in _FIELD_ORDERS:
        try:
            day = date(**dict(zip(order, numbers)))
        except ValueError:
            continue
        if (
            FIRST_DATE <= day <= LAST_DATE
            and _format_date_fields(fields, order, day) == fields
        ):
            return order, day
    return None


def _format_date_fields(
    fields: list[str], order: Sequence[str], day: date
) -> list[str]:
    def format_field(template: str, unit: str) -> str:
        number = getattr(day, unit)
        if unit == "month" and template.isalpha():
            name = MONTHS[number - 1]
            is_abbreviated = len(template) == 3 or name[: len(template)] == "sept"
            return name[: len(template)] if is_abbreviated else name
        if unit == "day" and not template.isdigit():
            return f"{number}{_ORDINAL_SUFFIXES.get(number, 'th')}"
        return str(number).zfill(len(template))

    return list(map(format_field, fields, order))
