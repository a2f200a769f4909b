"""Text cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattlake.functions._col import as_col

# Leading or trailing white space of any kind (spaces, tabs, line breaks);
# ``trim`` alone only removes spaces.
SURROUNDING_BLANKS = r"^\s+|\s+$"
BYTE_ORDER_MARK = "\ufeff"


def strip_blanks(c: Column | str) -> Column:
    """Remove surrounding spaces, tabs and line breaks."""
    return F.regexp_replace(as_col(c), SURROUNDING_BLANKS, "")


def strip_bom(c: Column | str) -> Column:
    """Drop a leading byte-order mark."""
    return F.regexp_replace(as_col(c), "^" + BYTE_ORDER_MARK, "")


def clean_json_name(name: str) -> str:
    """Flattened JSON names: lower case, dots and spaces become underscores."""
    return name.lower().replace(".", "_").replace(" ", "_")


def clean_csv_name(name: str) -> str:
    """CSV headers: trimmed, quotes removed, lower case, spaces to underscores."""
    return name.strip().replace('"', "").lower().replace(" ", "_")
