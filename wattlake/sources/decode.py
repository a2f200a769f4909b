"""Decoding raw file bytes: UTF-8, else cp1252, else Latin-1.

Runs as column expressions on a binary column (for example from the
``binaryFile`` source), so many files decode in parallel without Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattlake.functions._col import as_col

# The five byte values that cp1252 leaves undefined (0x81, 0x8D, 0x8F, 0x90,
# 0x9D); a file containing one of them is not cp1252 and stays Latin-1.
CP1252_UNDEFINED = bytes([0x81, 0x8D, 0x8F, 0x90, 0x9D])


def _cp1252_upper_half() -> tuple[str, str]:
    """Latin-1 characters U+0080..U+009F and what cp1252 maps those bytes to.

    Derived from Python's standard cp1252 codec; bytes cp1252 leaves undefined
    keep their Latin-1 meaning.
    """
    src, dst = [], []
    for b in range(0x80, 0xA0):
        if bytes([b]) in CP1252_UNDEFINED:
            continue
        src.append(chr(b))
        dst.append(bytes([b]).decode("cp1252"))
    return "".join(src), "".join(dst)


CP1252_FROM, CP1252_TO = _cp1252_upper_half()


def _has_cp1252_gap(b: Column) -> Column:
    """True when the bytes contain a value cp1252 leaves undefined."""
    alternatives = "|".join(f"{x:02X}" for x in CP1252_UNDEFINED)
    return F.hex(b).rlike(f"^(..)*({alternatives})")


def decode_text(raw: Column | str) -> Column:
    """Text of a binary column: UTF-8 when valid, else cp1252, else Latin-1."""
    b = as_col(raw)
    latin1 = F.decode(b, "ISO-8859-1")
    return (
        F.when(F.is_valid_utf8(b.cast("string")), F.decode(b, "UTF-8"))
        .when(_has_cp1252_gap(b), latin1)
        .otherwise(F.translate(latin1, CP1252_FROM, CP1252_TO))
    )


def detected_encoding(raw: Column | str) -> Column:
    """Which of the three encodings ``decode_text`` chose."""
    b = as_col(raw)
    return (
        F.when(F.is_valid_utf8(b.cast("string")), F.lit("utf-8"))
        .when(_has_cp1252_gap(b), F.lit("latin-1"))
        .otherwise(F.lit("cp1252"))
    )
