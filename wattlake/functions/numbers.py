"""Number parsing, safe division and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattlake.functions._col import as_col
from wattlake.functions.text import strip_blanks

# Whole numbers in text: digits, optionally followed by a zero fraction
# (``011003`` and ``11003.0`` both read as 11003).
WHOLE_NUMBER_PATTERN = r"^[0-9]+(\.0*)?$"
# Plain whole numbers only, as used for meter column headers.
DIGITS_PATTERN = r"^[0-9]+$"


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null, so it neither compares nor averages."""
    return F.nanvl(as_col(c), F.lit(None).cast("double"))


def lenient_double(c: Column | str) -> Column:
    """Text to double; empty, blank or non-numeric text gives null.

    The cast itself ignores surrounding white space (spaces, tabs, line breaks).
    """
    return nan_to_null(as_col(c).try_cast("double"))


def whole_number(c: Column | str, allow_zero_fraction: bool = True) -> Column:
    """Text to bigint when it is a whole number after trimming, else null."""
    t = strip_blanks(c)
    pattern = WHOLE_NUMBER_PATTERN if allow_zero_fraction else DIGITS_PATTERN
    digits = F.regexp_extract(t, r"^([0-9]+)", 1)
    return F.when(t.rlike(pattern), digits.try_cast("bigint"))


def safe_divide(num: Column | str, den: Column | str) -> Column:
    """Division that gives null for a zero or null divisor."""
    return F.try_divide(as_col(num), as_col(den))


def round_half_away(c: Column | str, places: int) -> Column:
    """Round the exact decimal value half away from zero, as a double.

    The double is first read as a decimal with twenty places, so a value such as
    0.29949999999999 rounds to 0.299 and 0.5005 to 0.501.
    """
    return F.round(as_col(c).try_cast("decimal(38,20)"), places).cast("double")


def round_half_even(c: Column | str, places: int = 0) -> Column:
    """Banker's rounding of a double."""
    return F.bround(as_col(c), places)
