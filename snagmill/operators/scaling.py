"""Z-score standardization of numeric columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

ScalingStats = Mapping[str, Sequence[float | None]]


def compute_scaling_stats(df: DataFrame, columns: Sequence[str]) -> ScalingStats:
    """Compute each column's mean and population standard deviation (exactly 0 for a constant column)."""
    stat_exprs = [
        f"array(avg({name}), IF(min({name}) < max({name}), stddev_pop({name}), 0))"
        for name in columns
    ]
    return dict(zip(columns, df.selectExpr(*stat_exprs).first()))


def z_score_exprs(stats: ScalingStats) -> list[str]:
    """Build a SQL z-score expression for each column. Zero-variance columns evaluate to 0."""
    return [
        f"(({name} - {mean!r}D) / {stddev!r}D)" if stddev else "0D"
        for name, (mean, stddev) in stats.items()
    ]


def fit_z_score_exprs(train_df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Build SQL z-score expressions using the means and population standard deviations of ``train_df``."""
    return z_score_exprs(compute_scaling_stats(train_df, columns))
