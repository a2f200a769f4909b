"""Unit conversion between power and speed units."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattlake.functions._col import as_col

WATTS_PER_MEGAWATT = 1_000_000.0
KW_PER_MW = 1000.0
KMH_PER_MS = 3.6

# Supported conversions: (from unit, to unit, operation, factor).  Units are
# compared after lower-casing only.
CONVERSIONS = [
    ("kw", "mw", "divide", KW_PER_MW),
    ("mw", "kw", "multiply", KW_PER_MW),
    ("m/s", "km/h", "multiply", KMH_PER_MS),
    ("mw", "w", "multiply", WATTS_PER_MEGAWATT),
]


def convert_units(value: Column | str, from_unit: Column | str, to_unit: Column | str) -> Column:
    """Converted value, or null for an unsupported pair or a null input."""
    f = F.lower(as_col(from_unit))
    t = F.lower(as_col(to_unit))
    v = as_col(value)
    out = None
    for src, dst, op, factor in CONVERSIONS:
        cond = (f == src) & (t == dst)
        expr = v / F.lit(factor) if op == "divide" else v * F.lit(factor)
        out = F.when(cond, expr) if out is None else out.when(cond, expr)
    return out.cast("double")


def to_watts(mw: Column | str) -> Column:
    """Megawatts to watts."""
    return as_col(mw) * F.lit(WATTS_PER_MEGAWATT)
