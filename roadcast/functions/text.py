"""Parse labels and numbers from manually entered text, and format numbers for reports."""

from collections.abc import Iterable, Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    create_map,
    format_number,
    lit,
    nullif,
    replace,
    try_element_at,
    when,
)

# All characters with the Unicode White_Space property. Spark's built-in trim only removes spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
PADDING_PATTERN = r"\p{IsWhite_Space}*+"

_NUMBER = r"[+-]?\d+(?:\.\d+)?"
_NUMBER_PATTERN = rf"^{PADDING_PATTERN}{_NUMBER}{PADDING_PATTERN}\z"
_PLAIN_NUMBER_PATTERN = rf"^{_NUMBER} *\z"


def trim(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def clean_label(text: Column) -> Column:
    """Trim a label, preserving case. Blank labels become null."""
    return nullif(trim(text), lit(""))


def strip_units(text: Column, units: Iterable[str]) -> Column:
    """Remove every occurrence of each unit, without converting the value."""
    for unit in units:
        text = replace(text, lit(unit))
    return text


def parse_number(text: Column, units: Iterable[str] = ()) -> Column:
    """Parse a plain decimal with optional units. Other input, including `nan`, becomes null."""
    stripped = strip_units(text, units)
    # Validate first, since each failed cast incurs an exception. The cast ignores ASCII spaces.
    fast_path = when(stripped.rlike(_PLAIN_NUMBER_PATTERN), stripped)
    return fast_path.when(stripped.rlike(_NUMBER_PATTERN), trim(stripped)).try_cast(
        "double"
    )


def format_fixed_decimals(value: Column, digits: int) -> Column:
    """Format a number with exactly `digits` decimals and no exponent or separators."""
    return replace(format_number(value, digits), lit(","))


def recode(value: Column, mapping: Mapping) -> Column:
    """Look up values in a fixed mapping. Unmapped values become null."""
    return try_element_at(create_map(*map(lit, chain(*mapping.items()))), value)
