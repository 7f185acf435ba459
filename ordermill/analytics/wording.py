"""Parsing of natural-language questions into exact-match filters, a date range and a row limit.

Matched text is consumed so that the caller can see what remains unparsed. The text is never interpolated into
SQL.
"""

import re
from datetime import date, timedelta

from ordermill.functions.dates import Period

# Keywords that refer to each dimension column.
DIMENSION_PATTERNS = {
    "product_name": r"products?",
    "store_name": r"stores?",
    "category": r"category|categories",
    "shipping_state": r"(?:shipping )?states?",
    "customer_id": r"customers?",
    "order_date": r"days?",
}
_DATE_PATTERN = r"(\d{4}-\d{2}-\d{2})"
# Phrases in which a filter value may be unquoted.
_UNQUOTED_NAME_PATTERNS = {
    "store_name": r"(?<=from )store (.+?)(?= on )",
    "customer_id": r"(?<=did )customer (\S+)",
}


class UnclearQuestion(ValueError):
    """Raised when a question cannot be answered as asked. The message requests clarification."""


class ParsedQuestion:
    """A question's ``filters`` and unparsed text (``rest``). Case and whitespace matter only in filter values."""

    def __init__(self, text: str):
        self.rest = text
        self.filters = {}
        for column, keyword in DIMENSION_PATTERNS.items():
            if column != "order_date" and (
                match := self.take(rf"""(?:{keyword})\s+(["'])(.*?)\1""")
            ):
                self.filters[column] = match[2]
        self.rest = " ".join(self.rest.replace("’", "'").split())
        for column, pattern in _UNQUOTED_NAME_PATTERNS.items():
            if match := self.take(pattern):
                self.filters[column] = match[1]

    def find(self, pattern: str) -> re.Match | None:
        """Return the first case-insensitive, whole-word match in the unparsed text."""
        return re.search(rf"(?<!\w)(?:{pattern})(?!\w)", self.rest, re.IGNORECASE)

    def take(self, pattern: str) -> re.Match | None:
        """Return the match from :meth:`find` and remove it from the unparsed text."""
        if match := self.find(pattern):
            self.rest = f"{self.rest[: match.start()]} {self.rest[match.end() :]}"
        return match

    def take_period(self, today: date) -> Period | None:
        """Extract the date range. "Last week" and "last month" are calendar periods; "last N days" ends yesterday."""
        if match := self.take(
            rf"{_DATE_PATTERN} ?(?:and|to|through|[-–—]|\.\.) ?{_DATE_PATTERN}"
        ) or self.take(rf"on (?:date )?{_DATE_PATTERN}"):
            period = Period(_parse_date(match[1]), _parse_date(match[match.lastindex]))
            if period.start > period.end:
                raise UnclearQuestion(f"Do you mean {period.end} to {period.start}?")
            return period
        if match := self.take(r"on date (\S+)"):
            raise UnclearQuestion(f"Which day do you mean by {match[1]}?")
        if match := self.take(r"last ([1-9]\d{0,3}) days"):
            return Period.days_before(today, int(match[1]))
        if self.take("last week"):
            return Period.days_before(today - timedelta(today.weekday()), 7)
        if self.take("last month"):
            return Period.month_before(today)
        return Period.days_before(today, 1) if self.take("yesterday") else None

    def take_count(self) -> int | None:
        """Extract the row limit, as in "top 10" or "the 3 worst"."""
        match = self.take(
            r"(?:(?<=top )|(?<=best )|(?<=worst )|(?<=bottom ))\d{1,9}|\d{1,9}(?= best| worst)"
        )
        return int(match[0]) if match else None


def _parse_date(text: str) -> date:
    try:
        return date.fromisoformat(text)
    except ValueError:
        raise UnclearQuestion(f"Which day do you mean by {text}?") from None
