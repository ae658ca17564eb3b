"""Parse numbers, dates and prices from string columns.

A cast alone is too lenient (it accepts `1d` and `0x1p3` as numbers), so a regex validates the input to every
cast. The patterns are possessive and never backtrack, so their cost is linear in the length of the string.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat_ws,
    lit,
    lower,
    regexp_replace,
    regexp_substr,
    replace,
    split,
    try_make_timestamp_ntz,
    when,
)

from barwright.functions.prices import finite_or_null

_SPACE = r"\p{IsWhite_Space}"
_UNSIGNED_DECIMAL = r"(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

# Placeholders that a feed sends for missing numeric values.
_NON_FINITE_LITERALS = ("nan", "inf", "infinity")

# Chart display formats: number formatting characters, month names, and tooltip labels and numbers.
_FORMATTING_CHARS = "+%(),"
_MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)
_TOOLTIP_LABELS = ("Open:", "High:", "Low:", "Close:")
_TOOLTIP_NUMBER = r"[+-]?[0-9][0-9,]*+(?:\.[0-9]++)?"


def _extract_groups(text: Column, pattern: str, n_groups: int) -> Column:
    """Match `pattern` once at the start of `text` and return the first `n_groups` capture groups as an array.

    The groups are empty strings if there is no match. Captured values must not contain spaces.
    """
    replacement = " ".join(f"${index}" for index in range(1, n_groups + 1))
    return split(regexp_replace(text, rf"(?s)\A(?:{pattern})?.*+", replacement), " ")


def are_parseable(*texts: Column) -> Column:
    """Check that every feed value is a decimal number or a missing-value marker: null, `nan` or infinity.

    The values are concatenated and matched as one string, trying a fast-path pattern that fits most rows first.
    """
    line = concat_ws(";", *[coalesce(text, lit("0")) for text in texts])
    non_finite = "|".join(_NON_FINITE_LITERALS)
    fast_regex = r"[0-9]++\.?[0-9]*+"
    full_regex = rf"{_SPACE}*+[+-]?(?:{_UNSIGNED_DECIMAL}|(?i:{non_finite})){_SPACE}*+"
    fast_match, full_match = (
        line.rlike(rf"\A{';'.join([regex] * len(texts))}\z")
        for regex in (fast_regex, full_regex)
    )
    return fast_match | full_match


def parse_measure(text: Column) -> Column:
    """Parse a feed value as a finite double or null. The value must pass `are_parseable`."""
    # The cast trims ASCII whitespace itself; the fallback handles the rare non-ASCII whitespace.
    return finite_or_null(
        coalesce(
            text.try_cast("double"), regexp_replace(text, _SPACE, "").try_cast("double")
        )
    )


def displayed_number(text: Column) -> Column:
    """Parse a formatted number such as `+1,234.50` or `(0.45%)`, returning null if it is invalid.

    Parentheses don't negate the value, a comma is never a decimal separator, and percentages aren't rescaled.
    """
    stripped = regexp_replace(text, f"[{_FORMATTING_CHARS}{_SPACE}]++", "")
    return finite_or_null(
        regexp_substr(stripped, lit(rf"\A-?{_UNSIGNED_DECIMAL}\z")).try_cast("double")
    )


def extract_label_parts(label: Column) -> Column:
    """Extract the month, day and year strings from a label such as `Jan 05 2024`, for `parse_label_time`."""
    pattern = rf"{_SPACE}*+([A-Za-z]{{3}}){_SPACE}++([0-9]{{1,2}}){_SPACE}++([0-9]{{4}}){_SPACE}*+\z"
    return _extract_groups(label, pattern, 3)


def parse_label_time(parts: Column) -> Column:
    """Convert the output of `extract_label_parts` to a midnight timestamp, or null if the date is invalid."""
    month = array_position(lit(list(_MONTHS)), lower(parts[0])).cast("int")
    day = parts[1].try_cast("int")
    year = parts[2].try_cast("int")
    midnight = try_make_timestamp_ntz(year, month, day, lit(0), lit(0), lit(0))
    return when((month > 0) & (year > 0), midnight)


def extract_tooltip_parts(tooltip: Column) -> Column:
    """Extract the numeric string after each OHLC label, matched in order, for `parse_tooltip_price`."""
    pattern = "".join(
        f"(?>.*?{label}{_SPACE}*+({_TOOLTIP_NUMBER}))" for label in _TOOLTIP_LABELS
    )
    return _extract_groups(tooltip, pattern, len(_TOOLTIP_LABELS))


def parse_tooltip_price(part: Column) -> Column:
    """Parse one element from `extract_tooltip_parts`, returning null if it is missing or overflows a double."""
    return finite_or_null(replace(part, lit(",")).try_cast("double"))
