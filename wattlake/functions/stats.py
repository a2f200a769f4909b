"""Aggregate expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattlake.functions._col import as_col


def pearson_r(x: Column | str, y: Column | str) -> Column:
    """Pearson correlation over the rows where both sides are non-null.

    Null with fewer than two pairs or a constant side.  Built from the
    ``regr_*`` sums rather than ``corr``, which raises on a constant side
    under ANSI mode.  Every part is a mergeable partial aggregate.
    """
    xc, yc = as_col(x), as_col(y)
    sxy = F.regr_sxy(yc, xc)
    sxx = F.regr_sxx(yc, xc)
    syy = F.regr_syy(yc, xc)
    return F.try_divide(sxy, F.sqrt(sxx * syy))
