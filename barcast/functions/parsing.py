"""Parsers for raw feed strings. Malformed input returns null, regardless of the session's ANSI mode.

Spark's casts alone are too permissive: they accept ``2024`` as a date and ``1.5d`` as a number, so the
format is validated before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_DATE_TEXT_PATTERN = rf"^ *{_DATE_PATTERN}(?:(?:T| +)\d\d?:\d\d.*)? *\z"
_TIMESTAMP_TEXT_PATTERN = rf"^{_DATE_PATTERN} \d\d:\d\d:\d\d\z"
_PRICE_TEXT_PATTERN = r"(?i)^\s*[+-]?(?:[\d.]+(?:e[+-]?\d+)?|nan|inf|infinity)\s*\z"


def parse_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd``, ignoring surrounding spaces and a trailing time."""
    # Fast path: nearly all values are bare dates, for which the cast accepts only digits, so they skip the regex.
    has_date_layout = (
        (F.octet_length(text) == 10)
        & (text.substr(5, 1) == "-")
        & (text.substr(8, 1) == "-")
    )
    is_bare_date = (
        has_date_layout & (text >= "0001") & text.substr(10, 1).between("0", "9")
    )
    return F.when(is_bare_date | text.rlike(_DATE_TEXT_PATTERN), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse exactly ``yyyy-MM-dd HH:mm:ss`` as a ``timestamp_ntz``."""
    return F.when(text.rlike(_TIMESTAMP_TEXT_PATTERN), text.try_cast("timestamp_ntz"))


def parse_price(text: Column) -> Column:
    """Parse a decimal number. Surrounding whitespace, exponents and ``NaN`` are allowed; commas are not."""
    return F.when(text.rlike(_PRICE_TEXT_PATTERN), text.try_cast("double"))


def parse_volume(text: Column) -> Column:
    """Parse an integer with no fractional part or exponent."""
    return text.try_cast("bigint")


def pair_name() -> Column:
    """Concatenate ``from_symbol`` and ``to_symbol`` with an underscore."""
    return F.concat_ws("_", "from_symbol", "to_symbol")


def quote_currency(pair: Column | str) -> Column:
    """Return the substring after a pair's last underscore, or the whole name if it has none."""
    return F.substring_index(pair, "_", -1)
