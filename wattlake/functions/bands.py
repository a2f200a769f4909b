"""Dashboard thresholds expressed as columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattlake.functions._col import as_col

# Buy threshold: renewable production covering at least 30 % of the load.
BUY_THRESHOLD = 0.30
# Net demand zones, in MW: green below 6000, yellow below 7000, red above.
NET_DEMAND_GREEN_BELOW_MW = 6000.0
NET_DEMAND_YELLOW_BELOW_MW = 7000.0
# Score bands: red below 0.2, yellow below 0.3, green from 0.3 on.
SCORE_RED_BELOW = 0.2
SCORE_YELLOW_BELOW = 0.3


def buy_flag(ratio: Column | str, threshold: float = BUY_THRESHOLD) -> Column:
    """1 when the unrounded ratio is at least the threshold, else 0 (null gives 0)."""
    return F.when(as_col(ratio) >= F.lit(threshold), F.lit(1)).otherwise(F.lit(0)).cast("int")


def net_demand_zone(mw: Column | str) -> Column:
    """green / yellow / red zone of a net demand in MW; null stays null."""
    c = as_col(mw)
    return (
        F.when(c < NET_DEMAND_GREEN_BELOW_MW, F.lit("green"))
        .when(c < NET_DEMAND_YELLOW_BELOW_MW, F.lit("yellow"))
        .when(c >= NET_DEMAND_YELLOW_BELOW_MW, F.lit("red"))
    )


def score_band(score: Column | str) -> Column:
    """red / yellow / green band of a buy score; null stays null."""
    c = as_col(score)
    return (
        F.when(c < SCORE_RED_BELOW, F.lit("red"))
        .when(c < SCORE_YELLOW_BELOW, F.lit("yellow"))
        .when(c >= SCORE_YELLOW_BELOW, F.lit("green"))
    )


def buy_label(flag: Column | str) -> Column:
    """yes for flag 1, else no."""
    return F.when(as_col(flag) == 1, F.lit("yes")).otherwise(F.lit("no"))
