"""Compare two result sets as multisets, with a tolerance for floats.

Used to cross-check a Spark job against its plain-SQL statement.
"""

from __future__ import annotations

import datetime as _dt
import math
from collections import Counter
from decimal import Decimal


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, places) if abs(v) < 1e15 else float(f"{v:.{places + 6}g}")
    if isinstance(v, Decimal):
        return round(float(v), places)
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    return v


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        return all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def diff_rows(left: list[tuple], right: list[tuple], places: int = 6, rel: float = 1e-6, abs_tol: float = 1e-5):
    """Rows only in ``left`` and only in ``right``, after tolerant matching."""
    l = Counter(tuple(_norm(v, places) for v in r) for r in left)
    r = Counter(tuple(_norm(v, places) for v in row) for row in right)
    only_l = list((l - r).elements())
    only_r = list((r - l).elements())
    # pair remaining rows that agree within tolerance
    still_r = list(only_r)
    unmatched_l = []
    for row in only_l:
        for i, cand in enumerate(still_r):
            if len(cand) == len(row) and all(_close(a, b, rel, abs_tol) for a, b in zip(row, cand)):
                del still_r[i]
                break
        else:
            unmatched_l.append(row)
    return unmatched_l, still_r
