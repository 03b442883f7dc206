"""Strict parsers for the numeric, date and timestamp strings in an export.

A value is *missing* if it is null or the exact string `NULL`. Any other value that does not match
its format is *malformed*. Both parse to null. The parsers never raise and are independent of the
session time zone and ANSI mode.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_TEXT = "NULL"

# Number of distinct dates in the supported range, 1900 through 2099.
SUPPORTED_DAY_COUNT = 73_049


@dataclass(frozen=True)
class TextFormat:
    """A string format and its parser. Leading and trailing spaces are ignored.

    Attributes:
        name: Format name shown in reports.
        pattern: Regular expression that matches exactly the valid values.
        data_type: Spark type of the parsed value.
        normalise: SQL template that converts a matching string, `{0}`, into one Spark can cast.
    """

    name: str
    pattern: str
    data_type: str
    normalise: str = "{0}"

    def sql(self, text: str) -> str:
        """Return SQL that parses the column or expression `text`."""
        cast_sql = f"try_cast({self.normalise.format(text)} AS {self.data_type})"
        return f"CASE WHEN {self.fits_sql(text)} THEN {cast_sql} END"

    def fits_sql(self, text: str) -> str:
        """Return a SQL predicate for whether `text` matches this format. Nulls propagate."""
        return rf"{text} RLIKE r'^ *{self.pattern} *\z'"

    def fits(self, text: str) -> Column:
        """Check whether the column or expression `text` matches this format. Nulls propagate."""
        return F.expr(self.fits_sql(text))

    def __call__(self, text: str) -> Column:
        """Parse the column or expression `text`."""
        return F.expr(self.sql(text))


_YEAR = "(?:19|20)[0-9]{2}"
_LEAP_YEAR = "(?:(?:19|20)(?:0[48]|[2468][048]|[13579][26])|2000)"

# (year, month, day) patterns for the valid calendar dates from 1900 through 2099.
_DATE_PART_PATTERNS = (
    (_YEAR, "(?:0[1-9]|1[0-2])", "(?:0[1-9]|1[0-9]|2[0-8])"),
    (_YEAR, "(?:0[13-9]|1[0-2])", "(?:29|30)"),
    (_YEAR, "(?:0[13578]|1[02])", "31"),
    (_LEAP_YEAR, "02", "29"),
)

_INTEGER = "-?[0-9]{1,9}"
_ISO = (
    "(?:"
    + "|".join(f"{year}-{month}-{day}" for year, month, day in _DATE_PART_PATTERNS)
    + ")"
)
_DMY = (
    "(?:"
    + "|".join(f"{day}/{month}/{year}" for year, month, day in _DATE_PART_PATTERNS)
    + ")"
)
_TIMESTAMP = _ISO + " (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:[.][0-9]{1,7})?"


def _make_decimal_format(scale: int) -> TextFormat:
    pattern = f"{_INTEGER}(?:[.,][0-9]{{1,{scale}}})?"
    return TextFormat(
        f"dec{scale}", pattern, f"decimal(18,{scale})", "replace({0}, ',', '.')"
    )


integer = TextFormat("whole", _INTEGER, "bigint")
identifier = TextFormat("id", "[0-9]{1,18}", "bigint")
dec2 = _make_decimal_format(2)
dec3 = _make_decimal_format(3)
dec7 = _make_decimal_format(7)
iso_date = TextFormat("iso", _ISO, "date")
dmy_date = TextFormat(
    "dmy",
    _DMY,
    "date",
    "concat_ws('-', substr(trim({0}), 7, 4), substr(trim({0}), 4, 2), substr(trim({0}), 1, 2))",
)
timestamp = TextFormat("time", _TIMESTAMP, "timestamp", "concat(trim({0}), 'Z')")
timestamp_date = TextFormat("day_of_time", _TIMESTAMP, "date")

TEXT_FORMATS = {
    fmt.name: fmt
    for fmt in (integer, identifier, dec2, dec3, dec7, iso_date, dmy_date, timestamp)
}


def present(text: str) -> Column:
    """Return the column or expression `text`, converting the string `NULL` to null."""
    return F.nullif(F.expr(text), F.lit(NULL_TEXT))


def is_open(completion_col: str) -> Column:
    """Check whether an order line is open. Only the exact string `NULL` counts, not a SQL null."""
    return F.col(completion_col) == NULL_TEXT
