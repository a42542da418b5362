"""Exact quantiles without sorting or shuffling the values.

Spark's ``percentile`` collects every distinct value of a group in one task's memory. This module instead
builds a histogram of bounded size, and each further scan subdivides the bins that contain a target rank
until they hold a single distinct value. Integer values below about 500 need one scan; a trillion distinct
doubles need four or five.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quadrel.functions.sql_text import literal, literals

QUARTILES = (0.25, 0.5, 0.75)

_BINS_PER_LOG_UNIT = 512
_BINS_PER_SPLIT = 4096


@dataclass(frozen=True)
class _Bin:
    """A histogram bin of one series, covering values ``low`` to ``high`` and ranks ``start`` to ``end - 1``."""

    series: int
    low: float
    high: float
    start: int
    end: int


def exact_quantiles(
    df: DataFrame, series: Sequence[str], probabilities: Sequence[float] = QUARTILES
) -> list[tuple[float, ...] | None]:
    """Compute the quantiles of each SQL expression in ``series``, linearly interpolated at position p(n - 1).

    Null, NaN and infinite values are ignored. The result is ``None`` for a series with no remaining values.
    """
    value_exprs = [f"double({expression})" for expression in series]
    bins, sizes = _find_coarse_bins(df, value_exprs, probabilities)
    positions = {
        series_idx: [p * (size - 1) for p in probabilities]
        for series_idx, size in sizes.items()
    }
    target_ranks = {
        series_idx: {*map(math.floor, ranks), *map(math.ceil, ranks)}
        for series_idx, ranks in positions.items()
    }
    while unresolved_bins := [bin_ for bin_ in bins if bin_.low < bin_.high]:
        bins = [bin_ for bin_ in bins if bin_.low == bin_.high] + _refine_bins(
            df, value_exprs, unresolved_bins, target_ranks
        )

    def get_value_at_rank(series_idx: int, rank: int) -> float:
        return next(
            bin_.low
            for bin_ in bins
            if bin_.series == series_idx and bin_.start <= rank < bin_.end
        )

    def interpolate(series_idx: int, position: float) -> float:
        lower = get_value_at_rank(series_idx, math.floor(position))
        upper = get_value_at_rank(series_idx, math.ceil(position))
        return (
            lower
            if lower == upper
            else lower * (1 - position % 1) + upper * (position % 1)
        )

    return [
        (
            tuple(
                interpolate(series_idx, position) for position in positions[series_idx]
            )
            if series_idx in positions
            else None
        )
        for series_idx in range(len(series))
    ]


def iqr_fences(q1: float, q3: float, multiplier: float = 1.5) -> tuple[float, float]:
    """Return Tukey's lower and upper outlier fences."""
    return q1 - multiplier * (q3 - q1), q3 + multiplier * (q3 - q1)


def _find_coarse_bins(
    df: DataFrame, value_exprs: Sequence[str], probabilities: Sequence[float]
) -> tuple[list[_Bin], dict[int, int]]:
    """Return the bins containing the quantiles, and each series' size. Bins are log-scaled to suit any value range."""
    bin_expr = f"floor(signum(value) * log1p(abs(value)) * {_BINS_PER_LOG_UNIT})"
    positions = [f"{literal(float(p))} * (size - 1)" for p in probabilities]
    has_target_rank = " OR ".join(
        f"(start <= ceil({position}) AND floor({position}) < start + n)"
        for position in positions
    )
    bin_rows = (
        _build_histogram(df, value_exprs, bin_expr).filter(has_target_rank).collect()
    )
    bins = [
        _Bin(row.pos, row.low, row.high, row.start, row.start + row.n)
        for row in bin_rows
    ]
    return bins, {row.pos: row.size for row in bin_rows}


def _refine_bins(
    df: DataFrame,
    value_exprs: Sequence[str],
    bins: list[_Bin],
    target_ranks: dict[int, set[int]],
) -> list[_Bin]:
    """Split each bin into equal-width sub-bins and return those that contain a target rank."""
    masked_exprs = [
        f"CASE WHEN {value_exprs[bin_.series]} BETWEEN {literal(bin_.low)} AND {literal(bin_.high)} "
        f"THEN {value_exprs[bin_.series]} END"
        for bin_ in bins
    ]
    low = f"array({literals(bin_.low for bin_ in bins)})[pos]"
    width = f"array({literals(bin_.high - bin_.low for bin_ in bins)})[pos]"
    ranks = ", ".join(
        f"array({literals(rank - bin_.start for rank in target_ranks[bin_.series])})"
        for bin_ in bins
    )
    histogram = _build_histogram(
        df, masked_exprs, f"floor((value - {low}) / {width} * {_BINS_PER_SPLIT})"
    )
    sub_bins = []
    for row in histogram.filter(
        f"exists(array({ranks})[pos], rank -> rank >= start AND rank < start + n)"
    ).collect():
        start = bins[row.pos].start + row.start
        sub_bins.append(
            _Bin(bins[row.pos].series, row.low, row.high, start, start + row.n)
        )
    return sub_bins


def _build_histogram(
    df: DataFrame, value_exprs: Sequence[str], bin_expr: str
) -> DataFrame:
    return (
        df.selectExpr(f"posexplode(array({', '.join(value_exprs)})) AS (pos, value)")
        .filter("abs(value) < double('inf')")
        .groupBy("pos", expr(f"{bin_expr} AS cell"))
        .agg(
            expr("count(*) AS n"), expr("min(value) AS low"), expr("max(value) AS high")
        )
        .selectExpr(
            "*",
            "sum(n) OVER (PARTITION BY pos ORDER BY cell) - n AS start",
            "sum(n) OVER (PARTITION BY pos) AS size",
        )
    )
